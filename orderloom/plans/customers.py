"""Jobs that compute customer features and the data for the customer dashboard."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from orderloom.customers import dashboard, features, reports
from orderloom.customers.dashboard import SegmentFilter
from orderloom.customers.population import Population, read_profiles
from orderloom.operators.densities import compute_2d_histograms
from orderloom.operators.sampling import sample_rows
from orderloom.sources.csv import write_csv
from orderloom.sources.lake import Lake
from orderloom.sources.parquet import read_table, read_tables
from orderloom.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PROFILES
from orderloom.workspace import without_leftovers

HIGH_VALUE_SEGMENT = SegmentFilter(
    values={
        "customer_state": [],
        "dominant_payment_type": ["credit_card", "boleto"],
        "favorite_category": [],
    },
    ranges={"frequency": (1, 10), "recency": (1, 365), "monetary": (50, 5000)},
    high_value=True,
)


def _load_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_df, customers_df = read_tables(spark, data_dir, (ORDERS, CUSTOMERS)).values()
    return features.get_delivered_orders(orders_df, customers_df)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM)."""
    return features.compute_rfm(
        _load_delivered_orders(spark, data_dir), read_table(spark, data_dir, PAYMENTS)
    )


def customer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent zip, city and state, or the latest if there is a tie."""
    return features.location(_load_delivered_orders(spark, data_dir))


def customer_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's item count, category and payment type features."""
    return features.compute_basket_features(
        read_tables(spark, data_dir, features.FEATURE_INPUTS)
    )


def customer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's delivery time, delay and freight cost features."""
    return features.compute_delivery_features(
        read_tables(spark, data_dir, (ORDERS, CUSTOMERS, PAYMENTS, ITEMS))
    )


@without_leftovers
def customer_features(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Repair the raw tables, derive all seventeen features, and export them as CSV."""
    lake = Lake.at(spark, lake_dir)
    features_df = features.repair_and_store(
        read_tables(spark, data_dir, features.FEATURE_INPUTS), lake
    )
    features.export_features(features_df, lake.results)
    return features_df


def _load_or_build_features(
    spark: SparkSession, data_dir: str, lake: Lake, path: str | None
) -> DataFrame:
    """Read the feature file at ``path``, or build one from the raw tables if ``path`` is None."""
    if path is None:
        customer_features(spark, data_dir, lake.root)
        path = lake.results.latest_path(features.FEATURE_EXPORT)
    return features.read_feature_file(spark, path)


@without_leftovers
def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    wanted: SegmentFilter | None = None,
    feature_file: str | None = None,
    medians: bool = False,
) -> DataFrame:
    """Refresh all overview panels from the shop's customer features using one set of filters."""
    lake = Lake.at(spark, lake_dir)
    features_df = _load_or_build_features(spark, data_dir, lake, feature_file)
    return reports.refresh_panels(features_df, lake.results, wanted, medians)


@without_leftovers
def analyse_customer_features(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    feature_file: str | None = None,
) -> DataFrame:
    """Report which of the shop's customer features are skewed or redundant."""
    lake = Lake.at(spark, lake_dir)
    features_df = _load_or_build_features(spark, data_dir, lake, feature_file)
    return reports.analyse_features(features_df, lake.results)


def filter_domains(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Return the available values and ranges for the dashboard filters."""
    return dashboard.get_filter_options(read_profiles(spark, data_dir, **who))


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    wanted: SegmentFilter | None = None,
    feature_file: str | None = None,
) -> DataFrame:
    """Compute the dashboard's summary metrics, using the default filters if none are given."""
    segment_df = dashboard.select_segment(
        read_profiles(spark, data_dir, feature_file), wanted
    )
    return dashboard.overview(segment_df)


def dashboard_scatter(
    spark: SparkSession,
    data_dir: str,
    wanted: SegmentFilter | None = None,
    feature_file: str | None = None,
) -> DataFrame:
    """Compute 2D histograms of the dashboard segment's RFM features by payment type."""
    segment_df = dashboard.select_segment(
        read_profiles(spark, data_dir, feature_file), wanted
    )
    histograms_df = compute_2d_histograms(
        segment_df, dashboard.RANGE_FILTERS, by=["dominant_payment_type"]
    )
    return histograms_df.withColumnRenamed("row_count", "customers")


def export_high_value_segment(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    wanted: SegmentFilter = HIGH_VALUE_SEGMENT,
    feature_file: str | None = None,
) -> DataFrame:
    """Export the top spend quartile of the past year's credit card and boleto customers as CSV."""
    segment_df = dashboard.select_segment(
        read_profiles(spark, data_dir, feature_file), wanted
    )
    store = Lake.at(spark, lake_dir).results
    write_csv(
        segment_df.select(*PROFILES.columns), store.new_path("high_value_segment")
    )
    categorical_columns = (
        "customer_state",
        "favorite_category",
        "dominant_payment_type",
    )
    threshold_columns = ["threshold"] if wanted.high_value else []
    return segment_df.select(
        "profile_id", *categorical_columns, *dashboard.RANGE_FILTERS, *threshold_columns
    )


def sample_profiles(
    spark: SparkSession, data_dir: str, **who: Unpack[Population]
) -> DataFrame:
    """Return a deterministic uniform sample of customers for scatter plots."""
    profiles_df = read_profiles(spark, data_dir, **who).select(
        "profile_id",
        *dashboard.RANGE_FILTERS,
        "customer_state",
        "dominant_payment_type",
    )
    return sample_rows(profiles_df, "profile_id", dashboard.SCATTER_SAMPLE)
