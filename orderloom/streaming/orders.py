"""Streaming jobs for orders: upserts, late delivery counts and per-customer purchase metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.customers.features import (
    CUSTOMER_KEY,
    get_delivered_orders,
    aggregate_payments,
    rfm_aggregates,
)
from orderloom.functions.numbers import safe_divide
from orderloom.functions.times import is_after, month_start
from orderloom.operators.joins import filter_by_batch_keys
from orderloom.operators.skew import lookup_join
from orderloom.streaming.job import StreamJob
from orderloom.streaming.sinks import UpsertTable
from orderloom.tables import (
    DATE,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    LONG,
    MONEY_TOTAL,
    ORDER_FEED,
    PURCHASED_AT,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from orderloom.warehouse import feed
from orderloom.workspace import cached, materialize

UNMATCHED_MESSAGES = Table(
    feed.QUARANTINE_TABLE,
    StructType([field for field in ORDER_FEED.schema if field.name != "landed_at"]),
    ORDER_FEED.key,
)
DELIVERY_COUNTS = Table(
    "delivery_counts",
    schema_of(
        month_start=DATE, customer_state=TEXT, delivered_orders=LONG, late_orders=LONG
    ),
    key=("month_start", "customer_state"),
)
CUSTOMER_PURCHASES = Table(
    "customer_purchases",
    schema_of(
        customer_unique_id=TEXT,
        frequency=LONG,
        last_purchase=TIMESTAMP,
        monetary=MONEY_TOTAL,
    ),
    key=(CUSTOMER_KEY,),
)


class OrderUpserter(StreamJob):
    """Upserts the latest version of each order; an older message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = UpsertTable(self.store, feed.ORDER_VERSION)
        self.quarantine = UpsertTable(self.store, UNMATCHED_MESSAGES)

    def changes(self, messages: DataFrame) -> DataFrame:
        return feed.get_latest_messages(messages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as latest_messages:
            self.orders.write(feed.parse_messages(latest_messages), batch_id)
            self.quarantine.write(latest_messages.filter("order_id IS NULL"), batch_id)

    def result(self) -> DataFrame:
        """Return one row per order, with its source message."""
        return self.orders.read()


class LateDeliveryCounter(StreamJob):
    """Counts delivered and late orders per month and customer state."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        super().__init__(spark, root)
        self.states = customers.select("customer_id", "customer_state")
        aggregations = {"delivered_orders": F.sum, "late_orders": F.sum}
        self.counts = UpsertTable(
            self.store, DELIVERY_COUNTS, aggregations, full_every=1
        )

    def changes(self, orders: DataFrame) -> DataFrame:
        return orders.filter(
            f"order_status = 'delivered' AND {DELIVERED_AT} IS NOT NULL"
        ).select(
            "order_id",
            "customer_id",
            month_start(DELIVERED_AT).alias("month_start"),
            is_after(DELIVERED_AT, ESTIMATED_DELIVERY_AT).alias("is_late"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_orders = materialize(batch)
        states = filter_by_batch_keys(self.states, batch_orders, ["customer_id"])
        enriched = lookup_join(
            batch_orders, states, "customer_id", "left", spread_by=["order_id"]
        )
        counts = F.count("*").alias("delivered_orders"), F.count_if("is_late").alias(
            "late_orders"
        )
        self.counts.write(enriched.groupBy(*DELIVERY_COUNTS.key).agg(*counts), batch_id)

    def result(self) -> DataFrame:
        """Return delivered and late order counts and the late ratio per month and state."""
        return self.counts.read().withColumn(
            "late_ratio", safe_divide("late_orders", "delivered_orders")
        )


class CustomerPurchaseAggregator(StreamJob):
    """Tracks each customer's order count, last purchase and spend, upserting only changed rows."""

    def __init__(
        self, spark: SparkSession, root: str, customers: DataFrame, payments: DataFrame
    ):
        super().__init__(spark, root)
        self.customers = customers
        self.paid = materialize(aggregate_payments(payments).select("order_id", "paid"))
        aggregations = {"frequency": F.sum, "last_purchase": F.max, "monetary": F.sum}
        self.people = UpsertTable(self.store, CUSTOMER_PURCHASES, aggregations)

    def changes(self, orders: DataFrame) -> DataFrame:
        return orders.select("order_id", "customer_id", "order_status", PURCHASED_AT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_orders = materialize(batch)
        customers = filter_by_batch_keys(self.customers, batch_orders, ["customer_id"])
        payment_totals = filter_by_batch_keys(self.paid, batch_orders, ["order_id"])
        orders = get_delivered_orders(batch_orders, customers).filter(
            F.isnotnull(CUSTOMER_KEY)
        )
        enriched = orders.join(payment_totals, "order_id", "left")
        self.people.write(
            enriched.groupBy(CUSTOMER_KEY).agg(*rfm_aggregates()), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per unique customer with at least one delivered order."""
        return self.people.read()
