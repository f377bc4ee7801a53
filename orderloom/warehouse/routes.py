"""Late deliveries by route, with subtotals that count each order once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import is_after
from orderloom.operators.sketches import distinct_sketch
from orderloom.operators.skew import HotKeys, lookup_join
from orderloom.tables import (
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ITEMS,
    ORDERS,
    SELLERS,
    Frames,
)
from orderloom.workspace import materialize

_ROUTE_COLUMNS = ("seller_state", "customer_state")


def get_late_items(sources: Frames) -> DataFrame:
    """Return the items of late orders joined to seller and customer, given complete source rows.

    Few orders are late, so the large tables are filtered before they are deduplicated.
    """
    late_orders = (
        sources[ORDERS.name]
        .filter(is_after(DELIVERED_AT, ESTIMATED_DELIVERY_AT))
        .distinct()
    )
    late_orders = materialize(late_orders.select("order_id", "customer_id"))
    customer_ids = late_orders.select("customer_id").distinct()
    customers = (
        sources[CUSTOMERS.name]
        .join(customer_ids, "customer_id", "left_semi")
        .distinct()
    )
    orders = lookup_join(
        late_orders, customers, "customer_id", "left", spread_by=ORDERS.key
    )

    items = sources[ITEMS.name]
    sellers = sources[SELLERS.name].distinct()
    hot_keys = HotKeys(items, "order_id", "seller_id")
    items = hot_keys.join(
        items, late_orders, "order_id", "left_semi", spread_by=ITEMS.key
    ).distinct()
    items = hot_keys.join(items, orders, "order_id", "inner", spread_by=ITEMS.key)
    return hot_keys.join(items, sellers, "seller_id", "left", spread_by=ITEMS.key)


def estimate_late_orders_by_route(late_items: DataFrame) -> DataFrame:
    """Count late items and estimate distinct late orders per route, per seller state and overall.

    Builds one HyperLogLog sketch of order IDs per route and merges the sketches for subtotals.
    """
    route_stats = late_items.groupBy(*_ROUTE_COLUMNS).agg(
        F.count("*").alias("items"), distinct_sketch("order_id").alias("orders")
    )
    scope = (
        F.when(F.grouping("seller_state") == 1, "all")
        .when(F.grouping("customer_state") == 1, "origin")
        .otherwise("route")
    )
    totals = route_stats.rollup(*_ROUTE_COLUMNS).agg(
        scope.alias("scope"),
        F.sum("items").alias("late_items"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("late_orders"),
    )
    return totals.select("scope", *_ROUTE_COLUMNS, "late_items", "late_orders")
