"""Pairwise association between columns: linear regressions and chi-square tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import select_finite, round_half_even
from orderloom.functions.tails import (
    chi_square_p_value,
    correlation_p_value,
    zero_if_negligible,
)
from orderloom.functions.text import quoted
from orderloom.operators.reshape import explode_column_pairs, fill_missing_pairs
from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize

SIGNIFICANCE = 0.05
# Absolute correlations above this threshold differ from 1 only by rounding error.
_PERFECT_CORRELATION = 1 - 1e-14


def _compute_moments(pairs: DataFrame) -> DataFrame:
    """Compute the count, means, standard deviations and Pearson's ``r`` for each pair.

    ``r`` is null if either column is constant.
    """
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.when(
        both_vary,
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    return pairs.groupBy("pair").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.stddev_pop("x").alias("std_x"),
        F.stddev_pop("y").alias("std_y"),
        F.when(F.abs(r) > _PERFECT_CORRELATION, F.signum(r)).otherwise(r).alias("r"),
    )


def fit_pairwise_regressions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run Pearson's test and a least-squares regression of each column on every earlier one."""
    r, dof = F.col("r"), F.col("n") - 2
    std_ratio = F.try_divide("std_y", "std_x")
    regressions = (
        _compute_moments(explode_column_pairs(select_finite(df, columns)))
        .withColumn("r", F.when(dof > 0, r))
        .select(
            "pair",
            "n",
            "r",
            F.when(
                r.isNotNull(), zero_if_negligible(correlation_p_value(r, dof))
            ).alias("p_value"),
            (r * std_ratio).alias("slope"),
            (F.col("mean_y") - r * std_ratio * F.col("mean_x")).alias("intercept"),
            (std_ratio * F.sqrt(F.try_divide((1 - r) * (1 + r), dof))).alias(
                "slope_error"
            ),
        )
    )
    return fill_missing_pairs(regressions, columns, "feature_x", "feature_y")


def compute_crosstabs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``observed`` count of each non-empty contingency table cell, per column pair."""
    labels = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    return (
        explode_column_pairs(labels)
        .groupBy("pair", "x", "y")
        .agg(F.count("*").alias("observed"))
    )


def _aggregate_contingency_tables(cells: DataFrame) -> DataFrame:
    """Aggregate sparse contingency tables into the sums needed for their test statistics."""
    cells = cells.withColumn("column", F.concat_ws(":", "pair", "y"))
    column_totals = materialize(
        cells.groupBy("column").agg(F.sum("observed").alias("total"))
    )
    proportion = F.col("observed") / F.col("total")
    row_sums = (
        lookup_join(cells, column_totals, "column", "inner", spread_by=["x"])
        .groupBy("pair", "x")
        .agg(
            F.sum("observed").alias("row_total"),
            F.sum(proportion).alias("shares"),
            F.sum(proportion * F.col("observed")).alias("squares"),
            F.sum(proportion / F.col("total")).alias("inverses"),
        )
    )
    n = F.sum("row_total")
    # Each column's proportions sum to one, so a sum weighted by them includes each column once.
    return row_sums.groupBy("pair").agg(
        n.alias("n"),
        F.count("*").alias("height"),
        F.round(F.sum("shares")).cast("bigint").alias("width"),
        F.greatest(
            n * (F.sum(F.col("squares") / F.col("row_total")) - 1), F.lit(0.0)
        ).alias("raw"),
        (n * F.sum(1 / F.col("row_total")) * F.sum("inverses")).alias(
            "inverse_expected"
        ),
    )


def chi_square_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the chi-square test of independence and Cramer's V for each pair of nominal columns.

    Only non-empty cells are built: over these, chi-square is ``n * (sum(O² / (R * C)) - 1)``.
    Yates' correction is applied to 2 x 2 tables, using the fact that all four cells have the same
    absolute residual.
    """
    dof, chi2 = F.col("dof"), F.col("exact")
    abs_residual = F.sqrt(F.col("raw") / F.col("inverse_expected"))
    corrected = F.pow(F.greatest(abs_residual - 0.5, F.lit(0.0)), 2) * F.col(
        "inverse_expected"
    )
    p_value = zero_if_negligible(chi_square_p_value(chi2, dof))
    cramers_v = F.sqrt(F.try_divide(chi2 / F.col("n"), F.least("height", "width") - 1))
    results = (
        _aggregate_contingency_tables(materialize(compute_crosstabs(df, columns)))
        .withColumn("dof", (F.col("height") - 1) * (F.col("width") - 1))
        .withColumn(
            "exact",
            F.when(dof > 1, F.col("raw")).when(dof == 1, corrected).otherwise(0.0),
        )
        .withColumn("p_value", F.when(dof > 0, p_value).otherwise(1.0))
        .select(
            "pair",
            "n",
            "dof",
            round_half_even(chi2, 2).alias("chi2"),
            "p_value",
            (F.col("p_value") < SIGNIFICANCE).alias("significant"),
            round_half_even(cramers_v, 4).alias("cramers_v"),
        )
    )
    return fill_missing_pairs(results, columns, "column_a", "column_b")
