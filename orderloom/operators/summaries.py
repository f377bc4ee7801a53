"""Column summary statistics: moments, quartiles, box plots and IQR outliers.

A column's quartiles are only three numbers, so they are inlined into the query plan as literals
and each summary needs just one more scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import select_finite, sql_double
from orderloom.functions.text import quoted, sql_string_literal
from orderloom.operators.quantiles import QUARTILES, compute_quantiles
from orderloom.operators.reshape import (
    fill_missing_measures,
    unpivot_numeric,
    aggregate_per_column,
    unpivot_text,
)
from orderloom.tables import DOUBLE, TEXT, schema_of
from orderloom.workspace import create_small_dataframe

IQR_MULTIPLIER = 1.5
# An outlier must be more than this far outside a fence, so rounding error never produces one.
FENCE_TOLERANCE = 1e-9

_QUARTILE_SCHEMA = schema_of(column_name=TEXT, q1=DOUBLE, median=DOUBLE, q3=DOUBLE)
_NUMERIC_STATS = (
    "n",
    "mean",
    "std",
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
    "skewness",
)


class BoxplotStats(NamedTuple):
    """A column's quartiles and Tukey fences; all None if the column has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, median: float | None, q3: float | None
    ) -> BoxplotStats:
        """Build the statistics with fences ``IQR_MULTIPLIER`` IQRs below Q1 and above Q3."""
        if median is None:
            return cls()
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        return cls(q1, median, q3, q1 - fence_offset, q3 + fence_offset)

    def select_sql(self, *stat_names: str) -> str:
        """Return a SQL select list of the named statistics as literals."""
        return ", ".join(
            f"{sql_double(getattr(self, name))} AS {name}" for name in stat_names
        )

    def outside_sql(self, value: str) -> str:
        """Return a SQL predicate that is true when ``value`` is outside either fence."""
        lower = sql_double(self.lower_fence)
        upper = sql_double(self.upper_fence)
        return f"greatest({lower} - {value}, {value} - {upper}) > {FENCE_TOLERANCE}"


def compute_boxplot_stats(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, BoxplotStats]:
    """Compute the exact quartiles and the fences of each column."""
    return {
        name: BoxplotStats.around(*values)
        for name, values in compute_quantiles(rows, columns, QUARTILES).items()
    }


def boxplots(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of box plot statistics per column, with the column name in ``measure``."""

    def build_aggregates_sql(value: str, stats: BoxplotStats) -> str:
        is_outlier = stats.outside_sql(value)
        return f"""
            count({value}) AS n, min({value}) AS minimum, {stats.select_sql("q1", "median", "q3")},
            max({value}) AS maximum, {stats.select_sql("lower_fence", "upper_fence")},
            min(if({is_outlier}, null, {value})) AS low_whisker,
            max(if({is_outlier}, null, {value})) AS high_whisker,
            count_if({is_outlier}) AS outliers"""

    agg_exprs = {
        name: build_aggregates_sql(quoted(name), stats)
        for name, stats in compute_boxplot_stats(rows, columns).items()
    }
    return aggregate_per_column(
        select_finite(rows, columns), agg_exprs
    ).withColumnRenamed("column_name", "measure")


def find_outliers(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return each value outside its column's fences, with the side and the fence it crosses."""

    def build_outlier_sql(name: str, stats: BoxplotStats) -> str:
        value = quoted(name)
        lower = sql_double(stats.lower_fence)
        upper = sql_double(stats.upper_fence)
        return f"""
            if({stats.outside_sql(value)}, struct(
                {sql_string_literal(name)} AS measure, {value} AS observed,
                if({value} < {lower}, 'low', 'high') AS side,
                if({value} < {lower}, {lower}, {upper}) AS fence), null)"""

    outlier_exprs = ", ".join(
        build_outlier_sql(name, stats)
        for name, stats in compute_boxplot_stats(rows, columns).items()
    )
    return (
        select_finite(rows, columns, keep=id_columns)
        .selectExpr(*id_columns, f"explode(array({outlier_exprs})) AS finding")
        .filter("finding IS NOT NULL")
        .select(*id_columns, "finding.*")
    )


def describe(
    rows: DataFrame, numbers: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Summarize each column: exact distribution statistics if numeric, the mode if categorical."""
    categorical_stats_df = _describe_categorical_columns(rows, labels)
    return describe_numeric_columns(rows, numbers).unionByName(
        categorical_stats_df, allowMissingColumns=True
    )


def describe_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments and quartiles. Skewness is adjusted for sample size, and 0 if constant."""
    n = F.count("*").cast("double")
    is_constant = F.min("value") == F.max("value")
    adjusted_skewness = F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2)
    by_column = unpivot_numeric(rows, columns).groupBy(
        F.col("measure").alias("column_name")
    )
    moments_df = by_column.agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.when(n < 3, None)
        .when(is_constant, 0.0)
        .otherwise(adjusted_skewness)
        .alias("skewness"),
    )
    quartile_rows = [
        (name, *values)
        for name, values in compute_quantiles(rows, columns, QUARTILES).items()
    ]
    return (
        create_small_dataframe(rows.sparkSession, quartile_rows, _QUARTILE_SCHEMA)
        .join(F.broadcast(moments_df), "column_name", "left")
        .fillna(0, ["n"])
        .select("column_name", *_NUMERIC_STATS)
    )


def _describe_categorical_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = unpivot_text(rows, columns).groupBy("measure", "value").count()
    summary_df = counts_df.groupBy("measure").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("distinct_values"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    filled_df = fill_missing_measures(summary_df, columns).fillna(0, ["n"])
    return filled_df.withColumnRenamed("measure", "column_name")
