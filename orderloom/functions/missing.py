"""Missing value helpers. Null and NaN count as missing; blank strings do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from orderloom.functions.text import quoted


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""

    def build_expr(field: StructField) -> str:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        return f"if(isnan({name}), null, {name}) AS {name}" if is_float else name

    return df.selectExpr(*map(build_expr, df.schema))


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of ``columns`` is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def all_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if all ``columns`` are null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NULL" for name in columns))
