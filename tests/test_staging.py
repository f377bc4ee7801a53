from datetime import datetime
from math import nan

import pytest

from orderloom.operators.staging import SchemaError, conform_to_schema, stage
from orderloom.tables import PAYMENTS, PRODUCTS, SELLERS
from tests.records import seller
from tests.support import assert_same_rows, make_dataframe, make_table


def test_conform_to_schema_casts_to_declared_types(spark):
    raw = make_dataframe(
        spark,
        "` order_id ` string, payment_sequential string, payment_installments double",
        [(" a", "2.0", 3.0), ("b", "junk", 1.5), ("", "1", nan)],
    )
    conformed = conform_to_schema(raw, PAYMENTS)
    assert conformed.columns == [
        "order_id",
        "payment_sequential",
        "payment_installments",
    ]
    assert_same_rows(conformed, [("a", 2, 3), ("b", None, None), (None, 1, None)])


@pytest.mark.parametrize(
    "columns", ["seller_city string", "seller_id string, ` seller_id` string"]
)
def test_missing_or_duplicate_key_column_raises_schema_error(spark, columns):
    with pytest.raises(SchemaError, match="seller_id"):
        conform_to_schema(make_dataframe(spark, columns, []), SELLERS)


def test_unexpected_columns_are_preserved_and_logged(spark, caplog):
    raw = make_dataframe(
        spark,
        "seller_id string, JoinDate string, lifetime_value double, `a.note` string, active boolean",
        [("s", "2024-01-02", 9.5, " x ", True)],
    )
    assert_same_rows(stage(raw, SELLERS), [("s", datetime(2024, 1, 2), 9.5, "x", True)])
    assert "JoinDate" in caplog.text


def test_required_columns_are_configurable(spark):
    raw = make_table(spark, SELLERS, seller("a", city=" "), seller(" "))
    assert stage(raw, SELLERS).count() == 0
    assert stage(raw, SELLERS, required=SELLERS.key).count() == 1
