"""Compare a table before and after a change, such as a repair."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderloom.functions.missing import nan_as_null
from orderloom.functions.numbers import finite_sql, percent
from orderloom.functions.text import quoted, sql_string_literal
from orderloom.functions.times import month_label, month_start
from orderloom.operators.reshape import aggregate_per_column
from orderloom.tables import LONG, TEXT, schema_of
from orderloom.workspace import run_in_parallel, create_small_dataframe

_SIDES = ("before", "after")
_CHANGES_SCHEMA = schema_of(
    column_name=TEXT,
    row_count=LONG,
    nulls_before=LONG,
    nulls_after=LONG,
    values_changed=LONG,
)


def _union_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    tagged = before.withColumn("side", F.lit("before"))
    return tagged.unionByName(after.withColumn("side", F.lit("after")))


def _per_side_aggregates_sql(**aggregates: str) -> str:
    """Build a SQL select list with each aggregate as ``<name>_before`` and ``<name>_after``."""
    return ", ".join(
        f"{sql} FILTER (WHERE side = '{side}') AS {name}_{side}"
        for name, sql in aggregates.items()
        for side in _SIDES
    )


def _row_counts_per_side(prefix: str) -> list[Column]:
    return [
        F.count_if(F.col("side") == side).alias(f"{prefix}_{side}") for side in _SIDES
    ]


def compare_numbers(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's count, mean and sample standard deviation, before and after."""

    def build_stats_sql(name: str) -> str:
        value = finite_sql(name)
        return _per_side_aggregates_sql(
            n=f"count({value})", mean=f"avg({value})", std=f"stddev_samp({value})"
        )

    return aggregate_per_column(
        _union_before_after(before, after),
        {name: build_stats_sql(name) for name in columns},
    )


def compare_categories(
    before: DataFrame, after: DataFrame, column: str, prefix: str
) -> DataFrame:
    """Count rows per value, including null, as ``<prefix>_before`` and ``<prefix>_after``."""
    return (
        _union_before_after(before, after)
        .groupBy(column)
        .agg(*_row_counts_per_side(prefix))
    )


def compare_months(
    before: DataFrame, after: DataFrame, columns: Sequence[str], prefix: str
) -> DataFrame:
    """Compute monthly row counts and percentages per time column. Nulls form a null month."""
    months = _union_before_after(before, after).select(
        "side", *(month_start(name).alias(name) for name in columns)
    )
    counts = (
        months.unpivot(["side"], list(columns), "column_name", "year_month")
        .groupBy("column_name", "year_month")
        .agg(*_row_counts_per_side(prefix))
    )
    column_window = Window.partitionBy("column_name")
    percentages = {
        f"pct_{side}": percent(
            f"{prefix}_{side}", F.sum(f"{prefix}_{side}").over(column_window)
        )
        for side in _SIDES
    }
    return counts.withColumns({"year_month": month_label("year_month"), **percentages})


def find_changed_values(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per value that differs between two tables. ``key`` must be unique in both.

    ``columns`` must have the same type, which ``value_before`` and ``value_after`` preserve.
    """
    structs_sql = ", ".join(
        f"""struct({sql_string_literal(name)} AS column_name,
            before.{quoted(name)} AS value_before, after.{quoted(name)} AS value_after)"""
        for name in columns
    )
    joined = (
        nan_as_null(before).alias("before").join(nan_as_null(after).alias("after"), key)
    )
    unpivoted = joined.selectExpr(key, f"inline(array({structs_sql}))")
    return unpivoted.filter("value_before IS DISTINCT FROM value_after")


def compare_values(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count each column's nulls before and after, and the values that changed for the same key.

    Rows of ``before`` with the same key must be exact duplicates. Each table is scanned to compute
    per-column checksums, and only columns whose checksums differ are compared with a join.
    """
    spark, before, after = before.sparkSession, nan_as_null(before), nan_as_null(after)
    scans = {
        side: partial(_compute_checksums, df, key)
        for side, df in zip(_SIDES, (before, after))
    }
    old_stats, new_stats = run_in_parallel(spark, scans).values()
    changed_columns = [
        name
        for name in old_stats
        if old_stats[name].checksum != new_stats[name].checksum
    ]
    change_counts = (
        _count_changes(before, after, key, changed_columns) if changed_columns else {}
    )
    report = [
        (
            name,
            new_stats[name].rows,
            old_stats[name].nulls,
            new_stats[name].nulls,
            change_counts.get(name, 0),
        )
        for name in old_stats
    ]
    return create_small_dataframe(spark, report, _CHANGES_SCHEMA)


def _compute_checksums(rows: DataFrame, key: Sequence[str]) -> dict[str, Row]:
    """Return each column's ``rows`` and ``nulls`` counts and a ``checksum`` of key-value pairs."""
    aggregates = {
        name: f"""
            count(*) AS rows, count_if({quoted(name)} IS NULL) AS nulls,
            sum(CAST(xxhash64(_key, {quoted(name)}) AS DECIMAL(19))) AS checksum"""
        for name in rows.columns
    }
    summary = aggregate_per_column(
        rows.withColumn("_key", F.xxhash64(*key)), aggregates
    )
    return {row.column_name: row for row in summary.collect()}


def _count_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> dict[str, int]:
    old_values = before.select(
        *key, F.struct(*map(quoted, columns)).alias("earlier")
    ).distinct()
    count_exprs = (
        f"count_if({name} IS DISTINCT FROM earlier.{name}) AS {name}"
        for name in map(quoted, columns)
    )
    return (
        after.join(old_values, list(key), "left")
        .selectExpr(*count_exprs)
        .first()
        .asDict()
    )
