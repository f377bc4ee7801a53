"""Exact quantiles for groups of any size, without sorting or shuffling the raw values.

Spark's ``percentile`` holds all distinct values of a group in one task, so its input is kept
bounded. A large table is first aggregated into histogram buckets, each with a ``low``, ``high``
and ``count``. A quantile depends on just two ranks, so only the buckets containing a target
rank are refined. Every other bucket is represented by its minimum weighted by its count, which
does not change the quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import select_finite
from orderloom.functions.text import quoted
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.reshape import unpivot_numeric_by_position
from orderloom.workspace import materialize

MEDIAN = (0.5,)
QUARTILES = (0.25, 0.5, 0.75)
MAX_ROWS_PER_TASK = 250_000

# Initial buckets are log-scaled and about 0.2% wide; refining splits one into equal-width buckets.
_BUCKETS_PER_LOG_UNIT = 512
_BUCKETS_PER_SPLIT = 4096


def compute_group_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    total: int | None = None,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per group, with an array of quantiles for each of ``columns``.

    Quantiles are linearly interpolated over the finite values, or null if there are none. Rows
    with a null in ``by`` are dropped. ``total`` is the row count or an upper bound on it, if the
    caller already knows it.
    """
    df = df.dropna(subset=list(by)) if by else df
    probs = list(probabilities)
    if (df.count() if total is None else total) <= max_rows:
        quantile_aggs = (
            F.percentile(quoted(name), probs).alias(name) for name in columns
        )
        return select_finite(df, columns, keep=by).groupBy(*by).agg(*quantile_aggs)

    values_df = unpivot_numeric_by_position(df, columns, ids=by)
    buckets_df = _refine_buckets(values_df, [*by, "position"], probs, max_rows)
    quantile_aggs = (
        F.percentile(
            F.expr(f"if(position = {i}, low, null)"), probs, F.col("count")
        ).alias(name)
        for i, name in enumerate(columns)
    )
    return buckets_df.groupBy(*by).agg(*quantile_aggs)


def compute_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles over the whole table; all None if it has no finite values."""
    quantiles = compute_group_quantiles(df, columns, probabilities).first()
    return {name: quantiles[name] or [None] * len(probabilities) for name in columns}


def _refine_buckets(
    values_df: DataFrame, keys: list[str], probabilities: list[float], max_rows: int
) -> DataFrame:
    """Bucket the values and refine until each target rank falls in a single-valued bucket."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    signed_log = F.signum(value) * F.log1p(F.abs(value))
    buckets_df = _aggregate_buckets(
        values_df, keys, F.floor(signed_log * _BUCKETS_PER_LOG_UNIT)
    )
    while True:
        buckets_df, num_unresolved, max_bucket_rows = _mark_and_store_buckets(
            buckets_df, keys, probabilities
        )
        resolved_df = buckets_df.filter("NOT open").drop("open")
        if not num_unresolved:
            return resolved_df
        unresolved_df = broadcast_if_small(buckets_df.filter("open"), num_unresolved)
        candidates_df = values_df.join(unresolved_df, keys).filter(
            value.between(low, high)
        )
        if 2 * len(probabilities) * max_bucket_rows <= max_rows:
            singletons_df = candidates_df.withColumns(
                {"low": value, "high": value, "count": F.lit(1)}
            )
            return resolved_df.unionByName(singletons_df.select(resolved_df.columns))
        sub_bucket = F.floor((value - low) / (high - low) * _BUCKETS_PER_SPLIT)
        buckets_df = resolved_df.unionByName(
            _aggregate_buckets(candidates_df, keys, F.struct(low, sub_bucket))
        )


def _aggregate_buckets(
    values_df: DataFrame, keys: list[str], bucket: Column
) -> DataFrame:
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    grouped = values_df.groupBy(*keys, bucket.alias("bucket"))
    return grouped.agg(*bounds, F.count("*").alias("count")).drop("bucket")


def _mark_and_store_buckets(
    buckets_df: DataFrame, keys: list[str], probabilities: list[float]
) -> tuple[DataFrame, int, int]:
    """Flag unresolved buckets, those with a target rank and several distinct values, as ``open``.

    Returns the materialized buckets, the number flagged, and the largest flagged bucket's count.
    """
    window = Window.partitionBy(*keys)
    ranked_df = buckets_df.withColumns(
        {
            "end": F.sum("count").over(window.orderBy("low")),
            "n": F.sum("count").over(window),
        }
    )

    def contains_rank(probability: Column) -> Column:
        target_rank = probability * (F.col("n") - 1)
        return (F.col("end") - F.col("count") <= F.ceil(target_rank)) & (
            target_rank < F.col("end")
        )

    is_unresolved = F.exists(F.lit(probabilities), contains_rank) & (
        F.col("low") < F.col("high")
    )
    unresolved_size = F.when(F.col("open"), F.col("count"))
    observation = Observation()
    flagged_df = ranked_df.select(
        *buckets_df.columns, is_unresolved.alias("open")
    ).observe(
        observation,
        F.count(unresolved_size).alias("opened"),
        F.max(unresolved_size).alias("largest"),
    )
    return (
        materialize(flagged_df),
        observation.get.get("opened", 0),
        observation.get.get("largest") or 0,
    )
