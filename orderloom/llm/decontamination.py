"""Detect and remove benchmark contamination in a corpus using only built-in Spark functions."""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    join_doc_results,
    stored,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from orderloom.workspace import materialize

# Benchmark n-grams above this total size are broadcast in chunks, with one corpus scan per chunk.
MAX_BROADCAST_BYTES = 128 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ENTRY_BYTES = 64


@stored
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the entire item if it
    is shorter, with ASCII letters lowercased. Returns one row per document: ``doc_id``,
    ``text_hash``, ``n_words``, ``hit_words`` (sorted 1-based positions) and ``item_ids`` (sorted
    strings).

    Null and empty texts in either input have no words, and long texts are not truncated. Items
    with a null ID still match but are omitted from ``item_ids``. Rows are deduplicated by
    ``doc_id`` and text, with a null ``doc_id`` treated as a regular value. Other columns are
    ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    ngrams = materialize(_build_benchmark_ngrams(benchmark, window_words))
    payload_bytes = F.octet_length("phrase") + F.octet_length(
        F.array_join("items", ",")
    )
    total_bytes, min_length = ngrams.agg(
        F.sum(payload_bytes + _ENTRY_BYTES * (1 + F.size("items"))), F.min("length")
    ).first()
    num_chunks = math.ceil((total_bytes or 1) / max_broadcast_bytes)
    if num_chunks == 1:
        return _aggregate_hits_by_document(
            _match_ngrams(docs, ngrams, min_length or window_words)
        )
    chunk_id = F.pmod(F.xxhash64("phrase"), num_chunks)
    chunk_hits = [
        materialize(
            _aggregate_hits_by_document(
                _match_ngrams(docs, ngrams.filter(chunk_id == i), min_length)
            )
        )
        for i in range(num_chunks)
    ]
    return _aggregate_hits_by_document(reduce(DataFrame.union, chunk_hits))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_overlaps`` finds no match, unchanged."""
    return exclude_documents(docs, _find_contaminated(docs, benchmark, window_words))


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove contaminated words and their trailing separators from each text.

    All rows are kept. Other columns and uncontaminated texts are unchanged.
    """
    contaminated = _find_contaminated(docs, benchmark, window_words).drop("item_ids")
    is_contaminated = F.col("hit_words").isNotNull()
    token_pattern = F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    raw_tokens = F.when(
        is_contaminated, F.regexp_extract_all("row.text", token_pattern, 0)
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(1), F.col("n_words").cast("int")), "hit_words"
    )
    remaining_text = F.array_join(
        F.transform(clean_positions, lambda pos: F.element_at("spelled", pos)), ""
    )
    cleaned_text = F.concat(
        F.regexp_extract("row.text", f"^[{_SEPARATORS}]*", 0), remaining_text
    )
    text = F.when(F.col("spelled").isNotNull(), cleaned_text).otherwise(
        F.col("row.text")
    )
    return (
        join_doc_results(docs, contaminated, "left")
        .withColumn("spelled", raw_tokens)
        .select(F.inline(F.array(F.col("row").withField("text", text))))
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    return find_overlaps(docs, benchmark, window_words).filter(F.size("hit_words") > 0)


def _words() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _explode_ngram_starts(length: int) -> Column:
    """Explode to one row per n-gram start position, always including position 1."""
    last_start = F.greatest(F.size("words") - length + 1, F.lit(1))
    return F.explode(F.sequence(F.lit(1), last_start)).alias("start")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    ngram = F.slice("words", F.col("start"), window_words)
    return (
        benchmark.select(F.col("item_id").cast("string"), _words())
        .select("*", _explode_ngram_starts(window_words))
        .groupBy(
            F.array_join(ngram, " ").alias("phrase"), F.size(ngram).alias("length")
        )
        .agg(F.collect_set("item_id").alias("items"))
        .filter(F.col("length") > 0)
    )


def _match_ngrams(docs: DataFrame, ngrams: DataFrame, min_length: int) -> DataFrame:
    """Return one row per verified match, and at least one per document, without shuffling ``docs``.

    Each position costs one hash lookup regardless of n-gram length, because n-grams are indexed by
    the hash of their first ``min_length`` words. Candidates are then verified on the full phrase.
    """
    prefixes = ngrams.groupBy(
        F.xxhash64(F.slice(F.split("phrase", " "), 1, min_length)).alias("opening")
    ).agg(F.collect_set("length").alias("lengths"))
    prefix_hash = F.xxhash64(F.slice("words", F.col("start"), min_length))
    phrase = F.array_join(F.slice("words", F.col("start"), F.col("tried")), " ")
    return (
        docs.select(F.col("doc_id").cast("long"), text_hash(), _words())
        .select("*", _explode_ngram_starts(min_length))
        .join(F.broadcast(prefixes), prefix_hash == F.col("opening"), "left")
        .filter(F.col("lengths").isNotNull() | (F.col("start") == 1))
        .withColumn("tried", F.explode_outer("lengths"))
        .join(F.broadcast(ngrams), phrase == F.col("phrase"), "left")
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.sequence("start", F.col("start") + F.col("length") - 1).alias(
                "hit_words"
            ),
            F.col("items").alias("item_ids"),
        )
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    return hits.groupBy("doc_id", "text_hash", "n_words").agg(
        *(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in ("hit_words", "item_ids")
        )
    )
