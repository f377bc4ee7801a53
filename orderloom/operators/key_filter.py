"""A DataFrame-backed Bloom filter for pruning non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted

# The filter is broadcast as 64-bit words. At this size cap, more keys raise the false positive rate.
MAX_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns for the Bloom filter, treating null as a valid key value."""
    return F.xxhash64(*map(quoted, keys))


class BloomFilter:
    """A Bloom filter sized for about ``count`` keys, built from a column of ``key_hash`` values."""

    def __init__(self, hashes_df: DataFrame, count: int):
        self._word = F.pmod("_hash", F.lit(min(count // _KEYS_PER_WORD + 1, MAX_WORDS)))
        by_word = hashes_df.toDF("_hash").groupBy(self._word.alias("_word"))
        self._bits = by_word.agg(F.expr(f"bit_or({_MASK}) AS _bits"))

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        The possible matches can include false positives, so an exact check must follow.
        """
        hashed_df = rows.withColumn("_hash", key_hash(keys))
        joined_df = hashed_df.join(
            F.broadcast(self._bits), self._word == F.col("_word"), "left"
        )
        may_match = F.expr(f"(~nvl(_bits, 0L) & ({_MASK})) = 0")
        temp_cols = "_hash", "_word", "_bits"
        return joined_df.filter(may_match).drop(*temp_cols), joined_df.filter(
            ~may_match
        ).drop(*temp_cols)
