"""Single-pass approximate statistics using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.operators.reshape import unpivot_numeric, aggregate_per_column

# 2^15 registers give a standard error of about 0.6%.
_REGISTER_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Keeps the count error for frequent values below 0.03% of the total count.
_MAX_TRACKED_VALUES = 10_000


def _distinct_sketch_sql(name: str) -> str:
    # Hash first so the sketch counts empty strings, which it would otherwise skip.
    column = quoted(name)
    return f"hll_sketch_agg(if({column} IS NULL, null, xxhash64({column})), {_REGISTER_BITS})"


def distinct_sketch(name: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch that can be merged with ``hll_union_agg``."""
    return F.expr(_distinct_sketch_sql(name))


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    aggregates = {name: f"""
            count({quoted(name)}) AS filled,
            least(count({quoted(name)}), hll_sketch_estimate({_distinct_sketch_sql(name)}))
                AS distinct_estimate""" for name in columns}
    return aggregate_per_column(df, aggregates)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exact ``n`` and approximate ``value`` per group, ``measure`` and ``percentile``."""
    values_df = unpivot_numeric(df, columns, ids=by)
    keys = [*by, "measure"]
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    summary_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded_df = summary_df.select(
        *keys, "n", F.explode("estimates").alias("percentile", "value")
    )
    return exploded_df.select(*keys, "percentile", "n", "value")


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``share`` of a column, with approximate counts.

    Values slightly below the threshold may be included, but none below half of it.
    """
    if not 0.002 <= share <= 1:
        raise ValueError(f"share must lie between 0.002 and 1, not {share}")
    cutoff = 0.75 * share
    aggregates = {name: f"""
            count({quoted(name)}) AS n,
            approx_top_k(string({quoted(name)}), {int(1 / cutoff) + 1}, {_MAX_TRACKED_VALUES})
                FILTER (WHERE {quoted(name)} IS NOT NULL) AS top""" for name in columns}
    candidates_df = aggregate_per_column(df, aggregates).select(
        "column_name", "n", F.inline("top")
    )
    frequent_df = candidates_df.filter(F.col("count") >= cutoff * F.col("n"))
    return frequent_df.selectExpr(
        "column_name", "item AS label", "n", "count AS row_count"
    )
