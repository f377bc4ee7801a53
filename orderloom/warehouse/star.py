"""Transform staged tables into five dimensions and the sales fact table.

Each builder deduplicates after projecting its columns, so its input must be complete but may
contain duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import calendar_parts, date_key, is_after
from orderloom.operators.joins import null_safe_join
from orderloom.operators.ordering import deduplicate_and_number
from orderloom.operators.skew import HotKeys, lookup_join, partition_unless_skewed
from orderloom.sources.snapshots import SnapshotStore, current_stamp
from orderloom.tables import (
    APPROVED_AT,
    CATEGORY,
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    WEIGHT,
    Frames,
    Table,
)
from orderloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_INFO,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    Dimension,
)
from orderloom.workspace import HIGH_COMPRESSION_CODEC, run_in_parallel, materialize

_ORDER_ATTRIBUTES = ("order_status", "full_date", "is_late_delivery")


def item_value() -> Column:
    """Return the total value of an item: price plus freight."""
    return F.col("price") + F.col("freight_value")


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return the first non-null payment type and the maximum instalment count per order."""
    typed_payment = F.when(
        F.isnotnull("payment_type"), F.struct("payment_sequential", "payment_type")
    )
    # This is a sort-based aggregate. Repartitioning first avoids sorting on both sides of the shuffle.
    partitioned = partition_unless_skewed(payments, "order_id")
    return partitioned.groupBy("order_id").agg(
        F.min(typed_payment)["payment_type"].alias("payment_type"),
        F.max("payment_installments").alias("max_payment_installments"),
    )


def select_order_attributes(orders: DataFrame) -> DataFrame:
    """Select the order attributes used by the star schema; ``full_date`` is the approval date."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date(APPROVED_AT).alias("full_date"),
        is_after(DELIVERED_AT, ESTIMATED_DELIVERY_AT).alias("is_late_delivery"),
    )


def with_payments(outlines: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join orders to their payment summary, keeping orders without payments."""
    return outlines.join(summarize_payments(payments), "order_id", "left")


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the attributes of the customer dimension."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )


def select_seller_attributes(sellers: DataFrame) -> DataFrame:
    """Select the attributes of the seller dimension."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def select_product_attributes(products: DataFrame) -> DataFrame:
    """Select and derive the attributes of the product dimension."""
    volume = (
        F.col("product_width_cm")
        * F.col("product_height_cm")
        * F.col("product_length_cm")
    )
    photo_count = (
        F.round("product_photos_qty").try_cast("bigint").alias("product_photos_qty")
    )
    return products.select(
        "product_id", CATEGORY, WEIGHT, volume.alias("product_volume_cm3"), photo_count
    )


def _assign_surrogate_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate ``df`` and assign surrogate keys 1 to n, ordered by all columns."""
    return deduplicate_and_number(df, df.columns, dimension.surrogate)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per checkout-level customer id and address."""
    keyed_customers = _assign_surrogate_keys(
        select_customer_attributes(customers), DIM_CUSTOMER
    )
    return keyed_customers.withColumn("is_current", F.lit(True))


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller id and address."""
    return _assign_surrogate_keys(
        select_seller_attributes(sellers), DIM_SELLER
    ).withColumn("is_current", F.lit(True))


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product id and set of attributes."""
    return _assign_surrogate_keys(select_product_attributes(products), DIM_PRODUCT)


def order_info_dimension(paid_outlines: DataFrame) -> DataFrame:
    """Build a junk dimension of observed status, payment type, instalment and lateness values."""
    return _assign_surrogate_keys(
        paid_outlines.select(*DIM_ORDER_INFO.key), DIM_ORDER_INFO
    )


def date_dimension(outlines: DataFrame) -> DataFrame:
    """Build the date dimension from approval dates, without filling gaps or flagging holidays."""
    dates = outlines.select("full_date").dropna().distinct()
    date_attributes = {**calendar_parts("full_date"), "is_holiday": F.lit(False)}
    return dates.withColumns(date_attributes).select(*DIM_DATE.columns)


def resolve_order_keys(
    outlines: DataFrame, customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the order-level fact columns, plus extra ``attributes`` from either input.

    Fact rows must be distinct. Deduplicating orders and items before joining them is equivalent
    to deduplicating afterwards, and both sides reuse the shuffle that the join already needs.
    """
    return (
        lookup_join(outlines, customers, "customer_id", "left", spread_by=ORDERS.key)
        .select("order_id", "customer_key", *_ORDER_ATTRIBUTES, *attributes)
        .repartition("order_id")
        .distinct()
    )


def hot_item_keys(items: DataFrame) -> HotKeys:
    """Detect skewed order, product and seller keys in ``items``."""
    return HotKeys(items, *ITEMS.parents)


def resolve_item_keys(
    items: DataFrame,
    hot: HotKeys,
    sellers: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the item-level fact columns, plus extra seller or product ``attributes``."""
    items = hot.join(items, sellers, "seller_id", "left", spread_by=ITEMS.key)
    items = hot.join(items, products, "product_id", "left", spread_by=ITEMS.key)
    projected = items.withColumnRenamed("order_item_id", "order_id_item").select(
        *FACT_SALES.key,
        "product_key",
        "seller_key",
        "price",
        "freight_value",
        *attributes,
    )
    return (
        hot.partition(projected, "order_id")
        .distinct()
        .withColumn("total_item_value", item_value())
    )


def sales_fact(
    items: DataFrame, hot: HotKeys, paid_outlines: DataFrame, dimensions: Frames
) -> DataFrame:
    """Build one fact row per distinct item with five dimension keys, null where unmatched."""
    order_info = dimensions[DIM_ORDER_INFO.name]
    orders_with_info = null_safe_join(
        paid_outlines, order_info, DIM_ORDER_INFO.key, "left"
    )
    orders = resolve_order_keys(
        orders_with_info, dimensions[DIM_CUSTOMER.name], [DIM_ORDER_INFO.surrogate]
    )
    items = resolve_item_keys(
        items, hot, dimensions[DIM_SELLER.name], dimensions[DIM_PRODUCT.name]
    )
    facts = hot.join(items, orders, "order_id", "left", spread_by=FACT_SALES.key)
    return facts.withColumn("date_key", date_key("full_date")).select(
        *FACT_SALES.columns
    )


def transform(staged: Frames, store: SnapshotStore, stamp: str | None = None) -> Frames:
    """Write the dimensions, then the fact, under one run stamp and return the stored tables."""
    spark, stamp = store.spark, stamp or current_stamp()
    star_tables: dict[str, DataFrame] = {}

    def write(table: Table, build: Callable[..., DataFrame], *inputs: object) -> None:
        star_tables[table.name] = store.write(table.name, build(*inputs), stamp)

    def write_order_dimensions() -> DataFrame:
        orders = select_order_attributes(staged[ORDERS.name])
        orders = materialize(
            with_payments(orders, staged[PAYMENTS.name]), HIGH_COMPRESSION_CODEC
        )
        dimension_steps = {
            "order info": partial(write, DIM_ORDER_INFO, order_info_dimension, orders),
            "dates": partial(write, DIM_DATE, date_dimension, orders),
        }
        run_in_parallel(spark, dimension_steps)
        return orders

    steps = {
        "orders": write_order_dimensions,
        "customers": partial(
            write, DIM_CUSTOMER, customer_dimension, staged[CUSTOMERS.name]
        ),
        "sellers": partial(write, DIM_SELLER, seller_dimension, staged[SELLERS.name]),
        "products": partial(
            write, DIM_PRODUCT, product_dimension, staged[PRODUCTS.name]
        ),
        "hot keys": partial(hot_item_keys, staged[ITEMS.name]),
    }
    results = run_in_parallel(spark, steps)
    write(
        FACT_SALES,
        sales_fact,
        staged[ITEMS.name],
        results["hot keys"],
        results["orders"],
        star_tables,
    )
    return star_tables
