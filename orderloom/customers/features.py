"""Seventeen per-customer features computed from delivered orders.

Item counts, modes and averages are defined over detail rows: the cross product of each order's
payment rows and item rows. To avoid that join fan-out, payments and items are each pre-aggregated
by order and weighted by the other table's row count for that order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import safe_divide, sum_money
from orderloom.functions.times import days_between, is_after
from orderloom.operators.modes import compute_modes, vote
from orderloom.operators.skew import HotKeys, lookup_join, partition_unless_skewed
from orderloom.quality.cleaning import clean_tables
from orderloom.sources.csv import read_csv, write_csv
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.lake import Lake
from orderloom.sources.snapshots import SnapshotStore
from orderloom.tables import (
    CATEGORY,
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    FEATURES,
    ITEMS,
    CATEGORICAL_FEATURES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROFILES,
    PURCHASED_AT,
    Frames,
    Table,
)
from orderloom.workspace import materialize

log = logging.getLogger(__name__)

CUSTOMER_KEY = "customer_unique_id"
ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
BASKET_FEATURES = (
    "total_item",
    "unique_category",
    "payment_type_diversity",
    "favorite_category",
    "dominant_payment_type",
)
FEATURE_INPUTS = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS)
FEATURE_TABLE = "customer_features"
FEATURE_EXPORT = "customer_features_csv"
FEATURE_FILE = Table(
    FEATURE_EXPORT, PROFILES.schema[1:], key=(*FEATURES, *CATEGORICAL_FEATURES)
)


def get_delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return delivered orders joined with their customer key (which may be null) and address."""
    delivered = orders.filter(F.col("order_status") == "delivered")
    return lookup_join(
        delivered, customers, "customer_id", "inner", spread_by=ORDERS.key
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the payment row count and total amount ``paid`` per order."""
    return _aggregate_by_order(payments, _payment_aggregates())


def build_order_summary(
    tables: Frames, fan_out: bool = True, habits: bool = False
) -> DataFrame:
    """Build one row per delivered order with its customer, totals and weights.

    ``item_weight`` and ``payment_weight`` are the number of detail rows that each item row and
    payment row represents. If ``fan_out`` is false, both are 1, so split payments do not inflate
    an order's item count. If ``habits`` is true, each order also gets ``categories`` and
    ``payment_types`` arrays, computed in the same single scan of each table.
    """
    items = tables[ITEMS.name]
    payments = tables[PAYMENTS.name]
    if habits:
        hot_keys = HotKeys(items, "order_id", "product_id")
        category_lookup = tables[PRODUCTS.name].select("product_id", CATEGORY)
        enriched_items = hot_keys.join(
            items, category_lookup, "product_id", "left", spread_by=ITEMS.key
        )
        items = _aggregate_with_label_votes(
            hot_keys.partition(enriched_items, "order_id"),
            _item_aggregates(),
            CATEGORY,
            ITEMS,
            "categories",
        )
        partitioned_payments = partition_unless_skewed(payments, "order_id")
        payments = _aggregate_with_label_votes(
            partitioned_payments,
            _payment_aggregates(),
            "payment_type",
            PAYMENTS,
            "payment_types",
        )
    else:
        items = _aggregate_by_order(items, _item_aggregates())
        payments = aggregate_payments(payments)

    def get_weight(row_count_col: str) -> Column:
        return F.coalesce(row_count_col, F.lit(1)) if fan_out else F.lit(1)

    return (
        get_delivered_orders(tables[ORDERS.name], tables[CUSTOMERS.name])
        .select(
            "order_id",
            CUSTOMER_KEY,
            *ADDRESS_COLUMNS,
            PURCHASED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        .join(payments, "order_id", "left")
        .join(items, "order_id", "left")
        .withColumns(
            {
                "item_weight": get_weight("payment_rows"),
                "payment_weight": get_weight("item_rows"),
            }
        )
    )


def rfm_aggregates() -> list[Column]:
    """Return the recency, frequency and monetary aggregates for orders with a ``paid`` column."""
    return [
        F.count("*").alias("frequency"),
        F.max(PURCHASED_AT).alias("last_purchase"),
        sum_money(F.zeroifnull("paid")).alias("monetary"),
    ]


def compute_rfm(delivered: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each customer's order count, days since last purchase and total spend."""
    order_totals = delivered.join(aggregate_payments(payments), "order_id", "left")
    customer_totals = materialize(
        order_totals.groupBy(CUSTOMER_KEY).agg(*rfm_aggregates())
    )
    recency = _recency(customer_totals, "last_purchase").alias("recency")
    return _drop_null_customers(customer_totals).select(
        CUSTOMER_KEY, "frequency", recency, "monetary"
    )


def location(delivered: DataFrame) -> DataFrame:
    """Return each customer's most frequent zip prefix, city and state, computed independently."""
    orders = materialize(
        _drop_null_customers(delivered).select(
            CUSTOMER_KEY, "order_id", PURCHASED_AT, *ADDRESS_COLUMNS
        )
    )
    return _compute_customer_modes(orders, _address_votes()).select(
        CUSTOMER_KEY, *ADDRESS_COLUMNS
    )


def compute_basket_features(tables: Frames, fan_out: bool = True) -> DataFrame:
    """Compute each customer's item count, and category and payment type diversity and modes."""
    orders = _drop_null_customers(build_order_summary(tables, fan_out, habits=True))
    basket_cols = (
        "item_rows",
        "item_weight",
        "payment_weight",
        "categories",
        "payment_types",
    )
    baskets = materialize(
        orders.select("order_id", CUSTOMER_KEY, PURCHASED_AT, *basket_cols)
    )
    item_counts = baskets.groupBy(CUSTOMER_KEY).agg(_item_count())
    return item_counts.join(
        _compute_customer_modes(baskets, _preference_votes()), CUSTOMER_KEY
    ).select(CUSTOMER_KEY, *BASKET_FEATURES)


def compute_delivery_features(tables: Frames, fan_out: bool = True) -> DataFrame:
    """Compute each customer's delivery time, delay and freight cost metrics."""
    return (
        _drop_null_customers(build_order_summary(tables, fan_out))
        .groupBy(CUSTOMER_KEY)
        .agg(*_delivery_averages())
    )


def build_customer_features(tables: Frames, fan_out: bool = True) -> DataFrame:
    """Build all seventeen features for every customer with a delivered order."""
    if missing := [table.name for table in FEATURE_INPUTS if table.name not in tables]:
        raise ValueError(f"Features need the cleaned tables {', '.join(missing)}")
    all_orders = materialize(build_order_summary(tables, fan_out, habits=True))
    customer_orders = _drop_null_customers(all_orders)
    return (
        customer_orders.groupBy(CUSTOMER_KEY)
        .agg(*rfm_aggregates(), _item_count(), *_delivery_averages())
        .withColumn("recency", _recency(all_orders, PURCHASED_AT))
        .join(
            _compute_customer_modes(
                customer_orders, _address_votes() | _preference_votes()
            ),
            CUSTOMER_KEY,
        )
        .select(CUSTOMER_KEY, *FEATURES, *CATEGORICAL_FEATURES)
    )


def write_features(cleaned_tables: Frames, store: SnapshotStore) -> DataFrame:
    """Write the feature table, leaving out people without a dominant payment type."""
    missing_payment_type = F.isnull("dominant_payment_type")
    observation = Observation()
    features = build_customer_features(cleaned_tables).observe(
        observation, F.count_if(missing_payment_type).alias("untyped")
    )
    stored_features = store.write(FEATURE_TABLE, features.filter(~missing_payment_type))
    log.info(
        "%d people have no dominant payment type", observation.get.get("untyped", 0)
    )
    return stored_features


def repair_and_store(raw: Frames, lake: Lake) -> DataFrame:
    """Clean the raw tables, then build and write the feature table."""
    return write_features(clean_tables(raw, lake.cleaned), lake.results)


def export_features(features: DataFrame, store: SnapshotStore) -> str:
    """Drop the customer key, export the deduplicated features as CSV and return the path."""
    path = store.new_path(FEATURE_EXPORT)
    write_csv(features.drop(CUSTOMER_KEY).distinct(), path)
    return path


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature file and materialize it for repeated report scans; raise if it is missing."""
    FileSystem(spark, path).require(path)
    return materialize(
        read_csv(spark, path, FEATURE_FILE).select(*FEATURE_FILE.columns)
    )


def _drop_null_customers(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull(CUSTOMER_KEY))


def _payment_aggregates() -> dict[str, Column]:
    return {"payment_rows": F.count("*"), "paid": F.sum("payment_value")}


def _item_aggregates() -> dict[str, Column]:
    freight_ratio = safe_divide(
        "freight_value", F.col("price") + F.col("freight_value")
    )
    return {
        "item_rows": F.count("*"),
        "freight_rows": F.count("freight_value"),
        "freight_sum": F.sum("freight_value"),
        "ratio_rows": F.count(freight_ratio),
        "ratio_sum": F.sum(freight_ratio),
    }


def _aggregate_by_order(
    df: DataFrame, aggs: Mapping[str, Column], *group_cols: str
) -> DataFrame:
    return df.groupBy("order_id", *group_cols).agg(
        *(aggs[name].alias(name) for name in aggs)
    )


def _aggregate_with_label_votes(
    df: DataFrame,
    aggs: Mapping[str, Column],
    label_col: str,
    table: Table,
    votes_col: str,
) -> DataFrame:
    """Compute additive ``aggs`` per order and collect one weighted vote per distinct label."""
    vote_aggs = {"rows": F.count("*"), "last_row": F.max(table.key[-1])}
    votes = F.collect_list(vote(F.col(label_col), F.col("rows"), F.col("last_row")))
    per_label = _aggregate_by_order(df, {**aggs, **vote_aggs}, label_col)
    return _aggregate_by_order(
        per_label, {**{name: F.sum(name) for name in aggs}, votes_col: votes}
    )


def _recency(df: DataFrame, purchase_col: str) -> Column:
    """Return whole days from ``last_purchase`` to one day after the global max ``purchase_col``."""
    return (
        days_between(F.col("last_purchase"), df.agg(F.max(purchase_col)).scalar()) + 1
    )


def _item_count() -> Column:
    return F.sum(F.zeroifnull("item_rows") * F.col("item_weight")).alias("total_item")


def _delivery_averages() -> list[Column]:
    weight = F.col("item_weight").cast("double")
    detail_rows = weight * F.coalesce("item_rows", F.lit(1))

    def avg_order_metric(value: Column) -> Column:
        return F.sum(value * detail_rows) / F.sum(
            F.when(value.isNotNull(), detail_rows)
        )

    def avg_item_metric(prefix: str) -> Column:
        return safe_divide(
            F.sum(F.col(f"{prefix}_sum") * weight),
            F.sum(F.col(f"{prefix}_rows") * weight),
        )

    purchased_at = F.col(PURCHASED_AT)
    delivered_at = F.col(DELIVERED_AT)
    estimated_at = F.col(ESTIMATED_DELIVERY_AT)
    return [
        avg_order_metric(days_between(purchased_at, delivered_at)).alias(
            "avg_delivery_days"
        ),
        avg_order_metric(days_between(estimated_at, delivered_at)).alias(
            "avg_shipping_delay"
        ),
        avg_order_metric(
            is_after(DELIVERED_AT, ESTIMATED_DELIVERY_AT).cast("int")
        ).alias("late_delivery_ratio"),
        avg_item_metric("ratio").alias("avg_freight_ratio"),
        avg_item_metric("freight").alias("avg_freight_value"),
        avg_order_metric(days_between(purchased_at, estimated_at)).alias(
            "avg_estimated_gap"
        ),
    ]


def _address_votes() -> dict[str, Column]:
    return {name: F.array(vote(F.col(name))) for name in ADDRESS_COLUMNS}


def _preference_votes() -> dict[str, Column]:
    def apply_weight(votes_col: str, weight_col: str) -> Column:
        return F.transform(
            votes_col, lambda v: vote(v.value, v.weight * F.col(weight_col), v.place)
        )

    return {
        "favorite_category": apply_weight("categories", "item_weight"),
        "dominant_payment_type": apply_weight("payment_types", "payment_weight"),
    }


def _compute_customer_modes(
    orders: DataFrame, votes: Mapping[str, Column]
) -> DataFrame:
    """Compute per-customer modes, sequencing orders by purchase time (nulls last), then by ID."""
    sort_key = F.struct(F.isnull(PURCHASED_AT), PURCHASED_AT, "order_id")
    modes = compute_modes(
        partition_unless_skewed(orders, CUSTOMER_KEY), CUSTOMER_KEY, votes, sort_key
    )
    casts = {name: F.col(name).cast(PROFILES.schema[name].dataType) for name in votes}
    renames = {
        "favorite_category_kinds": "unique_category",
        "dominant_payment_type_kinds": "payment_type_diversity",
    }
    return modes.withColumns(casts).withColumnsRenamed(renames)
