"""Null-safe joins and size-checked broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.key_filter import BloomFilter, key_hash

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise let Spark decide."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``."""
    return null_safe_join(incoming_df, existing_df.select(*keys), keys, "left_anti")


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table_df`` whose key occurs in a materialized ``batch_df``.

    Triggers a count of the batch. A small batch's keys are broadcast to avoid shuffling the table.
    Otherwise a Bloom filter on the batch keys prunes the table before the shuffle.
    """
    keys_df = batch_df.select(*keys)
    batch_count = batch_df.count()
    if batch_count > MAX_BROADCAST_ROWS:
        table_df, _ = BloomFilter(keys_df.select(key_hash(keys)), batch_count).split(
            table_df, keys
        )
    return null_safe_join(
        table_df, broadcast_if_small(keys_df, batch_count), keys, "left_semi"
    )
