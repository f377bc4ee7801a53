"""Data for distribution charts: histograms, kernel density estimates and 2D histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import finite_sql, sql_double
from orderloom.functions.tails import zero_if_negligible
from orderloom.functions.text import quoted
from orderloom.operators.reshape import (
    explode_column_pairs,
    to_long_format,
    resolve_pair_names,
    unpivot_numeric,
    aggregate_per_column,
)
from orderloom.tables import DOUBLE, INT, LONG, TEXT, schema_of
from orderloom.workspace import create_small_dataframe

# Kernel radius in bandwidths. At this distance, a Gaussian is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12
_BINS_SCHEMA = schema_of(
    measure=TEXT, bin_no=INT, bin_start=DOUBLE, bin_width=DOUBLE, n=LONG
)


def _compute_extents(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, float, float]]:
    """Return the count, min and max of each column's finite values, or zeros if there are none."""
    template = "count({0}) AS n, nvl(min({0}), 0) AS low, nvl(max({0}), 0) AS high"
    summary = aggregate_per_column(
        df, {name: template.format(finite_sql(name)) for name in columns}
    )
    return {name: (n, low, high) for name, n, low, high in summary.collect()}


def _bin_sql(column: str, low: float, high: float, bins: int) -> str:
    """Build SQL for a value's equal-width bin index. The last bin is closed; nulls stay null."""
    value = finite_sql(column)
    bin_index = (
        f"floor({bins} * ({value} - {sql_double(low)}) / {sql_double(high - low or 1)})"
    )
    return f"if({value} IS NULL, null, int(least({bin_index}, {bins - 1})))"


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute each column's count and density per equal-width bin, including empty bins."""
    bin_exprs, all_bins = {}, []
    for name, (n, low, high) in _compute_extents(df, columns).items():
        if low == high:
            low, high = low - 0.5, high + 0.5
        bin_exprs[name] = F.expr(_bin_sql(name, low, high, bins))
        span = high - low
        all_bins += [
            (name, i, low + i * span / bins, span / bins, n) for i in range(bins) if n
        ]
    counts = (
        to_long_format(df, bin_exprs)
        .groupBy("measure", F.col("value").alias("bin_no"))
        .count()
    )
    return (
        create_small_dataframe(df.sparkSession, all_bins, _BINS_SCHEMA)
        .join(F.broadcast(counts), ["measure", "bin_no"], "left")
        .withColumn("row_count", F.zeroifnull("count"))
        .withColumn(
            "density", F.try_divide("row_count", F.col("n") * F.col("bin_width"))
        )
        .drop("n", "count")
    )


def compute_2d_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per 2D bin for each column pair, as a scalable alternative to a scatter plot."""
    binned = df.selectExpr(
        *by,
        *(
            f"{_bin_sql(name, low, high, bins)} AS {quoted(name)}"
            for name, (_, low, high) in _compute_extents(df, columns).items()
        ),
    )
    bin_counts = (
        explode_column_pairs(binned, ids=by)
        .groupBy("pair", *by, F.col("x").alias("bin_x"), F.col("y").alias("bin_y"))
        .agg(F.count("*").alias("row_count"))
    )
    return resolve_pair_names(bin_counts, columns, "feature_x", "feature_y")


def estimate_kernel_densities(
    df: DataFrame, columns: Sequence[str], n_points: int = 200, overhang: float = 3.0
) -> DataFrame:
    """Compute a Gaussian KDE per column using Scott's bandwidth, skipping constant columns.

    The grid extends ``overhang`` bandwidths beyond the data. Rows are pre-aggregated by value, so
    the kernel is evaluated once per distinct value and nearby grid point.
    """
    values = unpivot_numeric(df, columns)
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    start = F.min("value") - overhang * bandwidth
    end = F.max("value") + overhang * bandwidth
    grids = (
        values.groupBy("measure")
        .agg(
            (F.min("value") < F.max("value")).alias("varies"),
            F.count("*").alias("n"),
            F.min("value").alias("least"),
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((end - start) / (n_points - 1)).alias("step"),
        )
        .filter("varies")
    )
    z = (F.col("x") - F.col("value")) / F.col("bandwidth")
    weight = F.col("count") / (F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        values.groupBy("measure", "value")
        .count()
        .join(F.broadcast(grids), "measure")
        .withColumn("weight", weight)
        .withColumn("point_no", F.explode(_grid_points_within_cutoff(n_points)))
        .withColumn("x", F.col("start") + F.col("point_no") * F.col("step"))
        .groupBy(F.col("measure").alias("column_name"), "point_no")
        .agg(
            F.first("x").alias("x"),
            F.first("bandwidth").alias("bandwidth"),
            zero_if_negligible(F.sum(F.col("weight") * F.exp(-0.5 * z * z))).alias(
                "density"
            ),
        )
    )


def _grid_points_within_cutoff(n_points: int) -> Column:
    """Return the indices of the grid points within the kernel cutoff of a value.

    The minimum value covers the whole grid, so every point appears in the output.
    """
    position = (F.col("value") - F.col("start")) / F.col("step")
    radius = _KERNEL_CUTOFF * F.col("bandwidth") / F.col("step")
    radius = F.when(F.col("value") == F.col("least"), n_points).otherwise(radius)
    first = F.greatest(F.floor(position - radius), F.lit(0))
    last = F.least(F.ceil(position + radius), F.lit(n_points - 1))
    return F.sequence(first.cast("int"), last.cast("int"))
