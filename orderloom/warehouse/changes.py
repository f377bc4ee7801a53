"""Apply updated and late-arriving orders from the order feed to a loaded warehouse."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import clean_text
from orderloom.functions.times import date_key
from orderloom.operators.iceberg import PruningConfig
from orderloom.operators.joins import null_safe_join, filter_by_batch_keys
from orderloom.operators.skew import lookup_join
from orderloom.operators.staging import get_complete_rows
from orderloom.sources.lake import Lake
from orderloom.tables import ORDERS, PAYMENTS
from orderloom.warehouse import star
from orderloom.warehouse.etl import store_cubes
from orderloom.warehouse.feed import merge_feed
from orderloom.warehouse.load import add_members
from orderloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_INFO,
    FACT_SALES,
)
from orderloom.warehouse.store import Warehouse
from orderloom.workspace import (
    HIGH_COMPRESSION_CODEC,
    run_in_parallel,
    materialize,
    temporary_steps,
)

log = logging.getLogger(__name__)

# Merge target for the feed: the unstaged orders table in the lake's raw layer.
MERGED_ORDERS = "fed_orders"
_ORDER_KEYS = ("date_key", "customer_key", "order_info_key")


def apply_feed(
    messages: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    *pruning_configs: PruningConfig,
) -> int:
    """Merge the feed into the lake's raw orders, then update the warehouse and both cubes.

    Returns the number of orders whose facts changed. Changes are detected by comparing against
    the stored facts, so a run interrupted at any point can be completed by rerunning it.
    """
    with temporary_steps(warehouse.spark):
        merged_orders = merge_feed(messages, lake.raw, MERGED_ORDERS).drop("outcome")
        feed_order_ids = messages.select(clean_text("order_id").alias("order_id"))
        feed_order_ids = materialize(feed_order_ids.distinct(), HIGH_COMPRESSION_CODEC)
        orders, payments, stored_facts = (
            filter_by_batch_keys(df, feed_order_ids, ["order_id"])
            for df in (
                get_complete_rows(merged_orders, ORDERS),
                lake.staged.read_latest(PAYMENTS.name, PAYMENTS.schema),
                warehouse.read(FACT_SALES.name),
            )
        )
        order_attrs = materialize(
            star.with_payments(star.select_order_attributes(orders), payments),
            HIGH_COMPRESSION_CODEC,
        )
        dimension_loads = {
            "dates": partial(
                add_members, star.date_dimension(order_attrs), warehouse, DIM_DATE
            ),
            "order info": lambda: add_members(
                star.order_info_dimension(order_attrs), warehouse, DIM_ORDER_INFO
            ),
        }
        run_in_parallel(warehouse.spark, dimension_loads)

        stored_facts = materialize(stored_facts, HIGH_COMPRESSION_CODEC)
        rebuilt_facts = materialize(
            _rebuild_facts(stored_facts, order_attrs, warehouse), HIGH_COMPRESSION_CODEC
        )
        changed_order_ids = materialize(
            _find_changed_orders(stored_facts, rebuilt_facts), HIGH_COMPRESSION_CODEC
        )
        if changed_count := changed_order_ids.count():
            warehouse.replace_orders(
                filter_by_batch_keys(rebuilt_facts, changed_order_ids, ["order_id"])
            )
    log.info("Corrected the facts of %d orders", changed_count)
    store_cubes(warehouse, *pruning_configs)
    return changed_count


def _rebuild_facts(
    stored_facts: DataFrame, order_attrs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recompute the order-level foreign keys of stored facts from the current order attributes."""
    order_info = warehouse.read(DIM_ORDER_INFO.name)
    customers = filter_by_batch_keys(
        warehouse.read(DIM_CUSTOMER.name), order_attrs, ["customer_id"]
    )
    orders_with_info = null_safe_join(
        order_attrs, order_info, DIM_ORDER_INFO.key, "left"
    )
    orders = star.resolve_order_keys(
        orders_with_info, customers, [DIM_ORDER_INFO.surrogate]
    )
    items = stored_facts.drop(*_ORDER_KEYS).distinct()
    facts = lookup_join(items, orders, "order_id", "left", spread_by=FACT_SALES.key)
    return facts.withColumn("date_key", date_key("full_date")).select(
        *FACT_SALES.columns
    )


def _find_changed_orders(
    stored_facts: DataFrame, rebuilt_facts: DataFrame
) -> DataFrame:
    signed_facts = stored_facts.withColumn("sign", F.lit(-1)).union(
        rebuilt_facts.withColumn("sign", F.lit(1))
    )
    net_counts = signed_facts.groupBy(*FACT_SALES.columns).agg(
        F.sum("sign").alias("balance")
    )
    return net_counts.filter("balance != 0").select("order_id").distinct()
