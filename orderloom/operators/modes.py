"""Weighted mode per group, falling back to the latest value on ties."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vote(value: Column, weight: Column | int = 1, place: Column | int = 0) -> Column:
    """Build a weighted vote struct for ``value``. ``place`` orders the votes within a row."""
    return F.struct(
        value.cast("string").alias("value"),
        F.lit(weight).cast("long").alias("weight"),
        F.lit(place).cast("long").alias("place"),
    )


def compute_modes(
    df: DataFrame, key: str, vote_arrays: Mapping[str, Column], position: Column
) -> DataFrame:
    """Compute weighted modes per ``key`` as strings, with distinct counts in ``<name>_kinds``.

    ``vote_arrays`` maps each output name to an array of ``vote`` structs. The mode is the non-null
    value with the highest total weight. Without a unique mode, the latest value by ``position``
    is used, even if it is null or not among the tied values. All outputs are aggregated together
    without collecting any group's rows; input already partitioned by ``key`` is not reshuffled.
    """
    indexed_votes = F.posexplode(F.array(*vote_arrays.values())).alias(
        "ballot", "votes"
    )
    value, weight = F.col("value"), F.col("weight")
    # The mode is unique if the min and max of the highest-weighted values are equal.
    min_mode = F.min(F.when(value.isNotNull(), F.struct(-weight, value)))["value"]
    max_mode = F.max(F.when(value.isNotNull(), F.struct(weight, value)))["value"]
    mode = F.when(min_mode == max_mode, min_mode).otherwise(
        F.max(F.struct("last", value))["value"]
    )
    pivot_aggs = (
        F.max(F.when(F.col("ballot") == index, F.col(stat))).alias(name + suffix)
        for index, name in enumerate(vote_arrays)
        for stat, suffix in (("usual", ""), ("kinds", "_kinds"))
    )
    return (
        df.select(key, position.alias("position"), indexed_votes)
        .select(key, "position", "ballot", F.inline_outer("votes"))
        .groupBy(key, "ballot", value)
        .agg(
            F.sum(weight).alias("weight"),
            F.max(F.struct("position", "place")).alias("last"),
        )
        .groupBy(key, "ballot")
        .agg(mode.alias("usual"), F.count(value).alias("kinds"))
        .groupBy(key)
        .agg(*pivot_aggs)
    )
