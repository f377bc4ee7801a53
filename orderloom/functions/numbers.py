"""Numeric parsing, safe arithmetic and rounding."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderloom.functions.text import quoted
from orderloom.tables import MONEY_TOTAL

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.0+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse an integer such as ``2`` or ``2.0``; return null on fractions, bad input or overflow."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_decimal(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal string as ``data_type``, rounding half away from zero.

    Returns null on invalid input or overflow.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def sql_double(number: float | None) -> str:
    """Format ``number`` as a SQL double without losing precision."""
    if number is None:
        return "double(null)"
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def finite_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, null)"


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return F.expr(finite_sql(name))


def select_finite(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` unchanged and ``columns`` as doubles, with non-finite values set to null."""
    return df.selectExpr(
        *keep, *(f"{finite_sql(name)} AS {quoted(name)}" for name in columns)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    numerator_col = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator_col.cast("double"), denominator)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(F.try_multiply(part, F.lit(100.0)), total)


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary amount, exact to the cent regardless of partitioning."""
    return F.sum(amount).cast(MONEY_TOTAL)


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double as NumPy and pandas do: scale, round half to even, scale back."""
    return F.rint(value * 10**digits) / 10**digits
