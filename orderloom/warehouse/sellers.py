"""Maintain insert-only and SCD Type 2 seller dimensions from successive full extracts."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.ordering import add_row_numbers
from orderloom.operators.staging import get_complete_rows
from orderloom.sources.snapshots import SnapshotStore, format_stamp
from orderloom.tables import (
    BOOLEAN,
    INT,
    LONG,
    SELLER_EXTRACTS,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from orderloom.workspace import RowCounter, run_in_parallel

log = logging.getLogger(__name__)

_TIMESTAMP_PAGE_SIZE = 10_000

_ADDRESS_COLUMNS = ("seller_city", "seller_state")
KNOWN_SELLERS = Table(
    "known_sellers",
    schema_of(
        seller_key=LONG,
        seller_id=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
        first_seen=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    key=("seller_id",),
)
SELLER_HISTORY = Table(
    "seller_history",
    schema_of(
        seller_id=TEXT,
        version_no=INT,
        seller_city=TEXT,
        seller_state=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
        last_seen=TIMESTAMP,
    ),
    key=("seller_id", "version_no"),
)


def iter_extract_times(extracts: DataFrame) -> Iterator[datetime]:
    """Yield the distinct extract timestamps in ascending order, fetching one page at a time."""
    while True:
        timestamps = extracts.select("extracted_at").distinct().orderBy("extracted_at")
        page = [timestamp for (timestamp,) in timestamps.take(_TIMESTAMP_PAGE_SIZE)]
        yield from page
        if len(page) < _TIMESTAMP_PAGE_SIZE:
            return
        extracts = taken(extracts, ">", page[-1])


def taken(extracts: DataFrame, operator: str, timestamp: datetime) -> DataFrame:
    """Filter to rows extracted at (``=``), before or after ``timestamp``, with predicate pushdown."""
    return extracts.filter(
        f"extracted_at {operator} TIMESTAMP_NTZ '{timestamp.isoformat()}'"
    )


def archive_extracts(extracts: DataFrame, store: SnapshotStore) -> list[datetime]:
    """Write each extract unchanged as a snapshot under its timestamp, and return the timestamps."""
    write_snapshot = partial(store.write, SELLER_EXTRACTS.name)
    writes = {
        timestamp: partial(
            write_snapshot, taken(extracts, "=", timestamp), format_stamp(timestamp)
        )
        for timestamp in iter_extract_times(extracts)
    }
    return list(run_in_parallel(store.spark, writes))


def _deduplicate_addresses(extracts: DataFrame) -> DataFrame:
    """Return one staged address per seller and extract, taking the minimum if there are several."""
    return (
        get_complete_rows(extracts, SELLER_EXTRACTS)
        .groupBy(*SELLER_EXTRACTS.key)
        .agg(F.min(F.struct(*_ADDRESS_COLUMNS)).alias("address"))
    )


def read_known_sellers(store: SnapshotStore) -> DataFrame:
    """Read the insert-only dimension, which holds each seller's first-seen attributes."""
    paths = list(store.finished(KNOWN_SELLERS.name).values())
    return store.read_paths(paths, KNOWN_SELLERS.schema)


def add_new_sellers(extract: DataFrame, store: SnapshotStore) -> int:
    """Append new sellers to the insert-only dimension and return the number inserted.

    Surrogate keys continue from the stored maximum, so existing keys never change.
    """
    stored_sellers = read_known_sellers(store)
    new_sellers = (
        get_complete_rows(extract, SELLER_EXTRACTS)
        .groupBy("seller_id")
        .agg(
            F.min(
                F.struct(F.col("extracted_at").alias("first_seen"), *_ADDRESS_COLUMNS)
            ).alias("first")
        )
        .join(stored_sellers, "seller_id", "left_anti")
        .select("seller_id", "first.*", F.lit(True).alias("is_current"))
    )
    max_key = stored_sellers.agg(F.max("seller_key")).first()[0] or 0
    keyed_sellers = add_row_numbers(
        new_sellers, ["first_seen", "seller_id"], "seller_key", start=max_key + 1
    )
    counter = RowCounter()
    store.write(
        KNOWN_SELLERS.name, counter.watch(keyed_sellers.select(*KNOWN_SELLERS.columns))
    )
    log.info("%s: inserted %d rows", KNOWN_SELLERS.name, counter.total)
    return counter.total


def merge_seller_history(extracts: DataFrame, store: SnapshotStore) -> DataFrame:
    """Merge extracts into the SCD Type 2 address history and return the updated history.

    A new version starts whenever a seller's city or state changes. The stored table also tracks
    ``last_seen`` per seller. Rows at or before that time are ignored, so replayed or late-arriving
    extracts do not change an existing seller. Each window partition has at most one row per extract.
    """
    latest_path = store.latest_path(SELLER_HISTORY.name)
    history = store.read_paths(
        [latest_path] if latest_path else [], SELLER_HISTORY.schema
    )
    stored_addresses = history.select(
        "seller_id",
        "valid_from",
        F.struct(*_ADDRESS_COLUMNS).alias("address"),
        F.coalesce("last_seen", "valid_from").alias("stored_at"),
    )
    incoming_addresses = _deduplicate_addresses(extracts).withColumnRenamed(
        "extracted_at", "valid_from"
    )

    seller_window = Window.partitionBy("seller_id")
    version_window = seller_window.orderBy("valid_from")
    changes = (
        stored_addresses.unionByName(incoming_addresses, allowMissingColumns=True)
        .withColumn("known_until", F.max("stored_at").over(seller_window))
        .withColumn(
            "last_seen",
            F.greatest("known_until", F.max("valid_from").over(seller_window)),
        )
        .filter(
            "stored_at IS NOT NULL OR known_until IS NULL OR valid_from > known_until"
        )
        .withColumn("previous", F.lag("address").over(version_window))
        .filter(~F.equal_null("address", "previous"))
    )
    versions = changes.select(
        "seller_id",
        F.row_number().over(version_window).alias("version_no"),
        "address.*",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        F.isnull(F.lead("valid_from").over(version_window)).alias("is_current"),
        "last_seen",
    )
    return store.write(SELLER_HISTORY.name, versions).drop("last_seen")
