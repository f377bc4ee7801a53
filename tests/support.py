"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType

from orderloom.tables import DOUBLE, TIMESTAMP, Table
from orderloom.workspace import create_small_dataframe


def coerce_value(value: Any, data_type: DataType) -> Any:
    if value is None:
        return None
    if data_type == TIMESTAMP and isinstance(value, str):
        return datetime.fromisoformat(value)
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return float(value) if data_type == DOUBLE else value


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps may be ISO strings and decimals plain numbers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [
        [coerce_value(value, field.dataType) for value, field in zip(row, schema)]
        for row in rows
    ]
    return create_small_dataframe(spark, values, schema)


def make_table(
    spark: SparkSession, table: Table, *rows: Mapping[str, Any]
) -> DataFrame:
    """Create a DataFrame with the schema of ``table``. Omitted columns default to null."""
    return make_dataframe(
        spark, table.schema, [[row.get(name) for name in table.columns] for row in rows]
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of every scan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: Sequence) -> tuple:
    normalized = (
        value.normalize() if isinstance(value, Decimal) else value for value in row
    )
    non_float_keys = [repr(value) for value in normalized if type(value) is not float]
    return non_float_keys, [f"{value:.6g}" for value in row if type(value) is float]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
