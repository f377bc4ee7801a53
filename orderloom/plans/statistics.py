"""Jobs that compute univariate and bivariate statistics on customer profiles.

Each accepts a ``feature_file`` that overrides the stored profiles and a ``wanted`` segment filter.
"""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from orderloom.customers.population import Population, read_profiles
from orderloom.operators import association, densities, profiling, ranks, summaries
from orderloom.operators.reshape import resolve_pair_names
from orderloom.tables import (
    CONTINUOUS_FEATURES,
    COUNT_FEATURES,
    FEATURES,
    CATEGORICAL_FEATURES,
    PROFILES,
)

TOP_VALUES_LIMIT = 15
_CUSTOMER_COLUMN_RENAMES = {"measure": "feature", "row_count": "customers"}


def describe_profiles(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Compute moments, quartiles and skewness for numeric features, and modes for categoricals."""
    categorical_cols = ("customer_state", "favorite_category", "dominant_payment_type")
    return summaries.describe(
        read_profiles(spark, data_dir, **who), FEATURES, categorical_cols
    )


def top_profile_values(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Return the most frequent values of each discrete column."""
    profiles = read_profiles(spark, data_dir, **who)
    top_values = profiling.get_top_values(
        profiles, (*COUNT_FEATURES, *CATEGORICAL_FEATURES), TOP_VALUES_LIMIT
    )
    return top_values.withColumnsRenamed(_CUSTOMER_COLUMN_RENAMES)


def feature_histograms(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Compute a 30-bin histogram for each continuous feature."""
    bins = densities.compute_histograms(
        read_profiles(spark, data_dir, **who), CONTINUOUS_FEATURES
    )
    return bins.withColumnsRenamed(_CUSTOMER_COLUMN_RENAMES)


def feature_densities(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Compute a kernel density estimate to overlay on each feature's histogram."""
    profiles = read_profiles(spark, data_dir, **who)
    return densities.estimate_kernel_densities(
        profiles, CONTINUOUS_FEATURES, overhang=0
    )


def feature_boxplots(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Compute box plot quartiles, fences and whiskers for each continuous feature."""
    return summaries.boxplots(
        read_profiles(spark, data_dir, **who), CONTINUOUS_FEATURES
    )


def feature_outliers(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Find customers outside the IQR fences of each continuous feature."""
    profiles = read_profiles(spark, data_dir, **who)
    outliers = summaries.find_outliers(profiles, CONTINUOUS_FEATURES, PROFILES.key)
    return outliers.withColumnsRenamed(_CUSTOMER_COLUMN_RENAMES)


def spearman_matrix(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Compute the Spearman rank correlation for each pair of features."""
    return ranks.compute_spearman(read_profiles(spark, data_dir, **who), FEATURES)


def linear_fits(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Run a correlation test and fit a linear regression for each pair of continuous features."""
    return association.fit_pairwise_regressions(
        read_profiles(spark, data_dir, **who), CONTINUOUS_FEATURES
    )


def nominal_crosstabs(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Cross-tabulate customers for each pair of categorical columns, omitting empty cells."""
    crosstabs = association.compute_crosstabs(
        read_profiles(spark, data_dir, **who), CATEGORICAL_FEATURES
    )
    named_crosstabs = resolve_pair_names(
        crosstabs, CATEGORICAL_FEATURES, "column_a", "column_b"
    )
    return named_crosstabs.withColumnsRenamed(
        {"x": "label_a", "y": "label_b", "observed": "customers"}
    )


def nominal_associations(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Run a chi-square test and compute Cramer's V for each pair of categorical columns."""
    return association.chi_square_tests(
        read_profiles(spark, data_dir, **who), CATEGORICAL_FEATURES
    )


def pair_densities(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Compute a 2D histogram for each pair of continuous features, in place of scatter plots."""
    bins = densities.compute_2d_histograms(
        read_profiles(spark, data_dir, **who), CONTINUOUS_FEATURES
    )
    return bins.withColumnsRenamed(_CUSTOMER_COLUMN_RENAMES)
