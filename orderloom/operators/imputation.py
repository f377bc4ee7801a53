"""Impute missing and implausible values from other rows of the same table.

Each operator aggregates first and joins the result back, so a skewed group is never shuffled
to a single task. ``total`` is the row count, if the caller already knows it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.missing import all_null, any_null
from orderloom.operators.joins import MAX_BROADCAST_ROWS
from orderloom.operators.quantiles import MEDIAN, compute_group_quantiles
from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize


def compute_group_medians(
    rows: DataFrame, group: str, columns: Sequence[str], total: int | None = None
) -> DataFrame:
    """Compute each column's exact median per non-null ``group``, as ``median_<column>``."""
    quantiles_df = compute_group_quantiles(
        rows, columns, MEDIAN, by=[group], total=total
    )
    median_cols = (F.get(name, 0).alias(f"median_{name}") for name in columns)
    return quantiles_df.select(group, *median_cols)


def _broadcast_or_materialize(summary_df: DataFrame, total: int | None) -> DataFrame:
    """Broadcast a summary known to be small; otherwise materialize it so Spark knows its size."""
    is_small = total is not None and total <= MAX_BROADCAST_ROWS
    return F.broadcast(summary_df) if is_small else materialize(summary_df)


def _with_medians(
    rows: DataFrame, medians_df: DataFrame, group: str, total: int | None
) -> DataFrame:
    if total is not None and total <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(medians_df), group, "left")
    return lookup_join(
        rows, materialize(medians_df), group, "left", spread_by=rows.columns
    )


def replace_with_group_median(
    rows: DataFrame,
    group: str,
    column: str,
    implausible: Column,
    total: int | None = None,
) -> DataFrame:
    """Replace implausible values with the median of the remaining values in their group."""
    is_implausible = F.coalesce(implausible, F.lit(False))
    medians_df = compute_group_medians(
        rows.filter(~is_implausible), group, [column], total
    )
    imputed_col = F.when(is_implausible, F.col(f"median_{column}")).otherwise(
        F.col(column)
    )
    joined_df = _with_medians(rows, medians_df, group, total)
    return joined_df.withColumn(column, imputed_col).select(*rows.columns)


def fill_with_group_median(
    rows: DataFrame, group: str, columns: Sequence[str], total: int | None = None
) -> DataFrame:
    """Fill nulls with the group median, where one exists."""
    imputed_cols = {name: F.coalesce(name, f"median_{name}") for name in columns}
    medians_df = compute_group_medians(rows, group, columns, total)
    return (
        _with_medians(rows, medians_df, group, total)
        .withColumns(imputed_cols)
        .select(*rows.columns)
    )


def fill_empty_records(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Apply ``defaults`` to rows in which all of those columns are null."""
    is_empty = all_null(list(defaults))
    return rows.withColumns(
        {
            name: F.when(is_empty, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )


def fill_from_lookalikes(
    rows: DataFrame,
    match: Sequence[str],
    columns: Sequence[str],
    total: int | None = None,
) -> DataFrame:
    """Impute rows in which all ``columns`` are null from rows with the same ``match`` values.

    Each column is filled independently, and only when the matching rows have exactly one
    distinct non-null value. Only rows that need imputation are joined.
    """
    match = list(match)
    needs_fill = all_null(columns) & ~any_null(match)
    fill_aggs = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in columns
    ]
    groups_df = rows.groupBy(match).agg(
        *fill_aggs, F.bool_or(needs_fill).alias("_needed")
    )
    fill_values_df = _broadcast_or_materialize(
        groups_df.filter("_needed").drop("_needed"), total
    )
    imputed_df = (
        rows.filter(needs_fill).drop(*columns).join(fill_values_df, match, "left")
    )
    return rows.filter(~needs_fill).unionByName(imputed_df)
