"""Jobs that audit the source tables, repair them, and measure the impact of the repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import (
    densities,
    drift,
    imputation,
    nullity,
    profiling,
    sketches,
)
from orderloom.quality import money, structure, suspects, timelines
from orderloom.quality.cleaning import clean_tables
from orderloom.quality.repair import repair_orders, repair_products
from orderloom.sources.lake import Lake
from orderloom.sources.parquet import read_table, read_tables
from orderloom.tables import (
    CATEGORY,
    DELAYS,
    ITEMS,
    MILESTONES,
    ORDERS,
    PAYMENTS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_NUMERIC_COLUMNS,
    PRODUCTS,
)

_PROFILED_TABLES = (PAYMENTS, ITEMS, PRODUCTS, ORDERS)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are null or duplicated after trimming whitespace."""
    return structure.find_primary_key_violations(read_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    return structure.find_foreign_key_violations(read_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null rate of every source column."""
    return structure.profile_source_nulls(read_tables(spark, data_dir))


def null_profile_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null milestones per order status to distinguish expected nulls from data loss."""
    orders = read_table(spark, data_dir, ORDERS)
    profile = profiling.profile_nulls_by_group(orders, "order_status", MILESTONES)
    return profile.withColumnRenamed("row_count", "order_count")


def duplicate_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate rows in the order items export."""
    return profiling.find_duplicate_rows(read_table(spark, data_dir, ITEMS))


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each source table, excluding first occurrences."""
    return structure.count_duplicate_rows(read_tables(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per raw status value, including misspelled and null statuses."""
    counts = profiling.value_counts(read_table(spark, data_dir, ORDERS), "order_status")
    return counts.withColumnsRenamed({"row_count": "order_count", "pct": "order_pct"})


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nullity correlation for each pair of product attributes."""
    return nullity.nullity_correlation(
        read_table(spark, data_dir, PRODUCTS), PRODUCT_ATTRIBUTES
    )


def nullity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product attributes hierarchically by their missing-value patterns."""
    return nullity.nullity_dendrogram(
        read_table(spark, data_dir, PRODUCTS), PRODUCT_ATTRIBUTES
    )


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments, prices, freight, weights and approval times outside plausible ranges."""
    return suspects.find_suspect_values(read_tables(spark, data_dir, _PROFILED_TABLES))


def items_of_suspect_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items for suspect products, to cross-check against price and freight."""
    items, products = read_tables(spark, data_dir, (ITEMS, PRODUCTS)).values()
    return suspects.find_suspect_product_items(items, products)


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete products and list their missing attributes."""
    return suspects.find_incomplete_products(read_table(spark, data_dir, PRODUCTS))


def items_of_high_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items for implausibly high payments, to distinguish large orders from typos."""
    items, payments = read_tables(spark, data_dir, (ITEMS, PAYMENTS)).values()
    return suspects.find_high_payment_items(items, payments)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments against its total item price and freight."""
    items, payments = read_tables(spark, data_dir, (ITEMS, PAYMENTS)).values()
    return money.reconcile_payments(items, payments)


def staging_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item value by staging outcome to explain why warehouse totals are below the source."""
    items, orders = read_tables(spark, data_dir, (ITEMS, ORDERS)).values()
    return money.summarize_staging_losses(items, orders)


def sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose milestone timestamps are out of sequence."""
    return timelines.find_sequence_violations(read_table(spark, data_dir, ORDERS))


def cancellation_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cancelled order by the fulfillment stage it reached."""
    return timelines.classify_cancellation_stages(read_table(spark, data_dir, ORDERS))


def source_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for amounts, numeric product columns and order delays."""
    return suspects.compute_source_boxplots(
        read_tables(spark, data_dir, _PROFILED_TABLES)
    )


def monthly_shipping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by shipping deadline month to show volume and outlier dates."""
    monthly_counts = profiling.count_by_month(
        read_table(spark, data_dir, ITEMS), "shipping_limit_date"
    )
    return monthly_counts.withColumnsRenamed(
        {"row_count": "item_count", "pct": "item_pct"}
    )


def product_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric product column."""
    return densities.estimate_kernel_densities(
        read_table(spark, data_dir, PRODUCTS), PRODUCT_NUMERIC_COLUMNS
    )


def category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric product column per category."""
    products = read_table(spark, data_dir, PRODUCTS)
    return imputation.compute_group_medians(products, CATEGORY, PRODUCT_NUMERIC_COLUMNS)


def median_order_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median hours between milestones per status, used to impute timestamps."""
    return timelines.compute_median_delays(read_table(spark, data_dir, ORDERS))


def clean_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Repair the product catalogue and write it to the lake."""
    raw_tables = read_tables(spark, data_dir, [PRODUCTS])
    return clean_tables(raw_tables, Lake.at(spark, lake_dir).cleaned)[PRODUCTS.name]


def clean_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Repair order timestamps and write the orders to the lake."""
    raw_tables = read_tables(spark, data_dir, [ORDERS])
    return clean_tables(raw_tables, Lake.at(spark, lake_dir).cleaned)[ORDERS.name]


def product_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List old and new values for each numeric product attribute the repair replaces or imputes."""
    products = read_table(spark, data_dir, PRODUCTS)
    return drift.find_changed_values(
        products, repair_products(products), "product_id", PRODUCT_NUMERIC_COLUMNS
    )


def order_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List old and new timestamps for each milestone the repair nulls out, imputes or rounds."""
    orders = read_table(spark, data_dir, ORDERS)
    return drift.find_changed_values(
        orders, repair_orders(orders), "order_id", MILESTONES
    )


def product_repair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric product column's mean and standard deviation before and after repair."""
    products = read_table(spark, data_dir, PRODUCTS)
    return drift.compare_numbers(
        products, repair_products(products), PRODUCT_NUMERIC_COLUMNS
    )


def category_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category before and after repair."""
    products = read_table(spark, data_dir, PRODUCTS)
    return drift.compare_categories(
        products, repair_products(products), CATEGORY, "products"
    )


def order_repair_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month for each milestone before and after repair."""
    orders = read_table(spark, data_dir, ORDERS)
    return drift.compare_months(orders, repair_orders(orders), MILESTONES, "orders")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the order delays per status in a single pass."""
    delays = timelines.compute_delay_hours(
        read_table(spark, data_dir, ORDERS), ids=["order_status"]
    )
    estimates = sketches.estimate_quantiles(
        delays, list(DELAYS), (25, 50, 75), by=["order_status"]
    )
    return estimates.withColumnRenamed("value", "hours")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every string column of the source tables."""
    return structure.estimate_text_cardinality(read_tables(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit counts for sellers and products that account for at least 1% of all units."""
    items = read_table(spark, data_dir, ITEMS)
    frequent_values = sketches.estimate_frequent_values(
        items, ["seller_id", "product_id"]
    )
    return frequent_values.withColumnRenamed("row_count", "units")
