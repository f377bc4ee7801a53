"""Ingest the order feed, whose text-encoded order versions can be late, duplicated or out of order."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.text import clean_text
from orderloom.functions.times import FEED_TIMESTAMP_PATTERN
from orderloom.operators.key_filter import BloomFilter, key_hash
from orderloom.operators.reshape import union_all
from orderloom.operators.staging import conform_to_schema, write_staged
from orderloom.sources.snapshots import SnapshotStore, current_stamp
from orderloom.tables import ORDER_FEED, ORDERS, Table
from orderloom.workspace import run_in_parallel, is_broadcastable

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "order_feed_quarantine"
_ENVELOPE_COLUMNS = ("message_id", "exported_at", "landed_at")

# An order plus the ID and export time of its source message.
ORDER_VERSION = Table(
    "order_versions",
    StructType(
        [
            *ORDERS.schema,
            ORDER_FEED.schema["message_id"],
            ORDER_FEED.schema["exported_at"],
        ]
    ),
    key=ORDERS.key,
)


def stage_feed(feed: DataFrame, staged_store: SnapshotStore) -> DataFrame:
    """Snapshot the deduplicated, complete order versions, with occurrence counts in ``copies``."""
    versions = conform_to_schema(
        feed.drop(*_ENVELOPE_COLUMNS), ORDERS, FEED_TIMESTAMP_PATTERN
    )
    staged_versions, counts = write_staged(
        versions, partial(staged_store.write, ORDER_FEED.name), "copies"
    )
    rows_removed = counts.rows_read - counts.rows_kept
    log.info(
        "%s: kept %d rows, removed %d", ORDER_FEED.name, counts.rows_kept, rows_removed
    )
    return staged_versions


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest unparsed message for each order from a batch or streaming DataFrame.

    Messages without an order ID are deduplicated by message ID and keep a null ``order_id``.
    """
    payload_cols = [name for name in ORDERS.columns if name != "order_id"]
    fallback_key = F.when(F.isnull("order_id"), F.col("message_id")).alias("unmatched")
    return (
        feed.withColumn("order_id", clean_text("order_id"))
        .groupBy("order_id", fallback_key)
        .agg(
            F.max(F.struct("exported_at", "message_id", *payload_cols)).alias("newest")
        )
        .select("order_id", "newest.*")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed order versions, dropping those without an order ID."""
    valid_messages = messages.filter("order_id IS NOT NULL").select(
        *ORDER_VERSION.columns
    )
    return conform_to_schema(valid_messages, ORDER_VERSION, FEED_TIMESTAMP_PATTERN)


def merge_feed(
    feed: DataFrame, store: SnapshotStore, table_name: str = ORDERS.name
) -> DataFrame:
    """Upsert the latest version of each order into the orders table ``table_name`` in ``store``.

    The result is a new snapshot whose ``outcome`` column marks each order as inserted, updated
    or unchanged. Messages without an order ID go to the quarantine table.
    """
    run_stamp = current_stamp()
    order_struct = F.struct(*ORDERS.columns)
    stored_orders = store.read_latest(table_name, ORDERS.schema)
    output_dfs = []
    latest_versions = parse_messages(get_latest_messages(feed)).select(
        "order_id", order_struct.alias("new")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new") | F.equal_null("old", "new"), "unchanged")
        .otherwise("updated")
    )
    if not is_broadcastable(stored_orders):
        key_hashes = feed.select(clean_text("order_id").alias("order_id")).select(
            key_hash(ORDERS.key)
        )
        stored_orders, unmatched_orders = BloomFilter(key_hashes, feed.count()).split(
            stored_orders, ORDERS.key
        )
        output_dfs.append(unmatched_orders.withColumn("outcome", F.lit("unchanged")))
    output_dfs.append(
        stored_orders.select("order_id", order_struct.alias("old"))
        .join(latest_versions, "order_id", "full")
        .select(F.coalesce("new", "old").alias("row"), outcome.alias("outcome"))
        .select("row.*", "outcome")
    )
    tables = {
        table_name: union_all(output_dfs),
        QUARANTINE_TABLE: feed.filter(F.isnull(clean_text("order_id"))),
    }
    writes = {
        name: partial(store.write, name, df, run_stamp) for name, df in tables.items()
    }
    return run_in_parallel(store.spark, writes)[table_name]
