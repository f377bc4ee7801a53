"""Lookup tables with dense integer keys, bit-packed to be small enough to broadcast.

Millions of keys often share a few values, such as states or categories. The values are
dictionary-encoded, and every 64 consecutive keys share a row with one word per bit plane.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.bits import word_and_bit
from orderloom.operators.joins import null_safe_join
from orderloom.workspace import materialize

MAX_VALUES = 1024
MAX_WORDS = 1 << 19


@dataclass(frozen=True)
class PackedLookup:
    """A dictionary of ``values`` with 1-based codes, and the ``words`` packing each key's code."""

    key: str
    values: DataFrame
    words: DataFrame

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the lookup attributes to ``df``, equivalent to a left join but without a shuffle."""
        word, bit = word_and_bit(self.key)
        bit_planes = enumerate(self.words.columns[1:])
        code = sum(
            (F.col(name).bitwiseAND(bit) != 0).cast("long") * 2**i
            for i, name in bit_planes
        )
        return (
            df.select(self.key, *df.drop(self.key).columns)
            .join(F.broadcast(self.words), word == F.col("_word"), "left")
            .join(F.broadcast(self.values), code == F.col("_code"), "left")
            .drop("_code", *self.words.columns)
        )


def build_packed_lookup(lookup_df: DataFrame, key: str) -> PackedLookup | None:
    """Bit-pack a lookup table.

    Returns None if it is empty, has too many distinct values, or its keys are duplicated or
    too sparse.
    """
    attributes, (word, bit) = lookup_df.drop(key).columns, word_and_bit(key)
    cardinalities = lookup_df.agg(
        *map(F.approx_count_distinct, (F.xxhash64(*attributes), word))
    ).first()
    if not 0 < cardinalities[0] <= MAX_VALUES or cardinalities[1] > MAX_WORDS:
        return None
    distinct_df = lookup_df.select(*attributes).distinct().coalesce(1)
    values_df = materialize(
        distinct_df.withColumn("_code", F.monotonically_increasing_id() + 1)
    )
    bit_planes = (
        F.bit_or(bit * F.getbit("_code", F.lit(i))).alias(f"_plane_{i}")
        for i in range(values_df.count().bit_length())
    )
    has_duplicates = (F.count("*") > F.bit_count(F.bit_or(bit))).alias("_repeats")
    encoded_df = null_safe_join(
        lookup_df.dropna(subset=key), F.broadcast(values_df), attributes, "inner"
    )
    words_df = materialize(
        encoded_df.groupBy(word.alias("_word")).agg(*bit_planes, has_duplicates)
    )
    if not words_df.filter("_repeats").isEmpty():
        return None
    return PackedLookup(key, values_df, words_df.drop("_repeats"))
