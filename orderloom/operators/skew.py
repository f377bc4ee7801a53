"""Skew-aware joins and repartitioning.

Adaptive query execution (AQE) splits a hot join key only if its partition is large in compressed
bytes and no downstream step relies on the join's partitioning. Rows with the same key compress
very well, and an aggregation often follows. Large tables are therefore sampled first: hot keys
are salted in joins, and only unskewed keys are used to repartition once for several steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordering import top_k_per_group
from orderloom.operators.reshape import to_long_format
from orderloom.workspace import estimate_size_bytes, is_broadcastable

# Approximate row count at which a key value is hot; about 100 of its rows land in the sample.
HOT_KEY_ROWS = 20_000
SAMPLED_SHARE = 0.005
# Maximum number of salted values per key. Any other value accounts for less than 0.1% of the
# table and is left to AQE.
MAX_SALTED_VALUES = 1000
# Tables up to this size fit easily in one task, so sampling is skipped.
SMALL_TABLE_BYTES = 4 << 20

_SALTS_PER_PARTITION = 4
_MAX_SALTS = 4096


class HotKeys:
    """Detect hot values, including null, in the ``keys`` of a table that is cheap to scan.

    The methods accept that table or any DataFrame derived from it. They only affect how rows
    are distributed across tasks, never which rows are returned.
    """

    def __init__(self, table_df: DataFrame, *keys: str):
        self._hashes: dict[str, list[int]] = {key: [] for key in keys}
        if not keys or estimate_size_bytes(table_df) <= SMALL_TABLE_BYTES:
            return
        sample_df = table_df.select(*keys).sample(fraction=SAMPLED_SHARE, seed=0)
        hashed_df = to_long_format(sample_df, {key: F.xxhash64(key) for key in keys})
        counts_df = hashed_df.groupBy("measure", "value").count()
        hot_keys_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
        for row in top_k_per_group(
            hot_keys_df, "measure", [F.desc("count")], MAX_SALTED_VALUES
        ).collect():
            self._hashes[row.measure].append(row.value)

    def is_skewed(self, key: str) -> bool:
        """Return whether ``key`` has any hot values."""
        return bool(self._hashes[key])

    def partition(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key`` once for downstream aggregations and joins, unless it is skewed.

        For a skewed key, ``rows`` is returned unchanged and each aggregation shuffles its own
        partial results instead.
        """
        return rows if self.is_skewed(key) else rows.repartition(key)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Run an inner, left or semi join with a lookup table that has few rows per key.

        Rows with a hot key are salted, and the matching lookup rows are replicated for each salt.
        The salt is a hash of ``spread_by`` and the partition ID, which spreads out duplicate
        rows. Unlike a random salt, both are deterministic across task retries.
        """
        if is_broadcastable(lookup_df) or not self.is_skewed(key):
            return rows.join(lookup_df, key, how)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS)
        salts_per_key = F.when(
            F.xxhash64(key).isin(self._hashes[key]), num_salts
        ).otherwise(1)
        salt_hash = F.hash(F.spark_partition_id(), *spread_by)
        salted_df = rows.withColumn("_salt", F.pmod(salt_hash, salts_per_key))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Apply ``HotKeys.join`` to a table that is joined only once."""
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, key, how)
    return HotKeys(rows, key).join(rows, lookup_df, key, how, spread_by)


def partition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Apply ``HotKeys.partition`` to a table that is repartitioned only once."""
    return HotKeys(rows, key).partition(rows, key)
