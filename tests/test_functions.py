from datetime import datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from orderloom.functions import numbers, records, text, times
from orderloom.tables import MONEY
from tests.support import make_dataframe


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that ``expression`` maps each key of ``cases``, in column ``v``, to its value."""
    rows = (
        make_dataframe(spark, f"v {data_type}", zip(cases)).select(expression).collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_clean_text_strips_only_unicode_whitespace(spark):
    cases = {
        "\t a \n": "a",
        "a\N{NO-BREAK SPACE}": "a",
        "\N{IDEOGRAPHIC SPACE}é": "é",
        text.WHITE_SPACE: None,
        "": None,
        "~a b~": "~a b~",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        None: None,
    }
    assert_expression_results(spark, "string", text.clean_text("v"), cases)


def test_identifier_and_literal_quoting_preserves_special_characters(spark):
    raw_text = "it's a.b `c` \\n"
    df = spark.range(1).selectExpr(
        f"{text.sql_string_literal(raw_text)} AS {text.quoted(raw_text)}"
    )
    assert df.first().asDict() == {raw_text: raw_text}


def test_parse_integer(spark):
    cases = {"1.0": 1, "-07": -7, "1.5": None, "x": None, "1e2": None, "9" * 19: None}
    assert_expression_results(spark, "string", numbers.parse_integer(F.col("v")), cases)


def test_parse_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "12,90": None,
        "NaN": None,
    }
    assert_expression_results(
        spark, "string", numbers.parse_decimal(F.col("v"), MONEY), cases
    )


def test_finite_or_null(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.finite_or_null("v"),
        {1.5: 1.5, inf: None, -inf: None, nan: None},
    )


def test_round_half_even(spark):
    cases = {0.125: 0.12, 2.675: 2.68, 1.015: 1.01}
    assert_expression_results(
        spark, "double", numbers.round_half_even(F.col("v"), 2), cases
    )


def test_parse_timestamp_normalizes_to_utc(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    cases = {
        "2024-03-10 02:30:00": dst_gap_timestamp,
        "2024-03-10T08:00:00+05:30": dst_gap_timestamp,
        "2024-03-10T02:00:00-00:30": dst_gap_timestamp,
        "2024-03-10T02:30:00.25Z": dst_gap_timestamp.replace(microsecond=250_000),
        "2024-03-10": datetime(2024, 3, 10),
        "2023-02-30": None,
        "today": None,
    }
    assert_expression_results(spark, "string", times.parse_timestamp(F.col("v")), cases)


def test_to_utc_ntz_preserves_instant(spark):
    cases = {
        f"2024-11-03 0{hour}:30:00Z": datetime(2024, 11, 3, hour, 30) for hour in (5, 6)
    }
    assert_expression_results(
        spark, "string", times.to_utc_ntz(F.to_timestamp("v")), cases
    )


@pytest.mark.parametrize(
    ("micros", "second"),
    [(500_000, 0), (1_500_000, 2), (500_000.5, 1), (1_499_999.5, 1)],
)
def test_shifted_timestamps_round_half_even(spark, micros, second):
    cases = {
        f"{year}-01-01": datetime(year, 1, 1, 0, 0, second)
        for year in (1960, 2024, 9999)
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        times.add_micros_and_round(F.col("v"), F.lit(micros)),
        cases,
    )


def test_days_between_rounds_down(spark):
    start_ts = F.expr("TIMESTAMP_NTZ '2024-01-10'")
    cases = {
        "2024-01-09 23:00:00": -1,
        "2024-01-10 10:00:00": 0,
        "2024-01-11": 1,
        None: None,
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.days_between(start_ts, F.col("v")), cases
    )


def test_split_fields(spark):
    cases = {
        "a, b ,": ["a", "b", ""],
        '"a,""b""",""," c "': ['a,"b"', "", "c"],
        "": [""],
        '"$1\\","","",x': ["$1\\", "", "", "x"],
        "\N{NO-BREAK SPACE}a \t b\N{LINE SEPARATOR},\x85,\x1f": ["a \t b", "", "\x1f"],
        "a" + " " * 50_000 + "b " * 50_000: ["a" + " " * 50_000 + "b " * 49_999 + "b"],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
    }
    assert_expression_results(spark, "string", records.split_fields(F.col("v")), cases)


def test_parse_json_object_accepts_only_single_object(spark):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": 1}]',
        "{'a': 1}",
        "[{}]",
        "{",
        "null",
        "1",
    ]
    cases = {'{"a": 1}': {"a": "1"}, "{}": {}, **dict.fromkeys(invalid)}
    assert_expression_results(
        spark, "string", records.parse_json_object(F.col("v")), cases
    )
