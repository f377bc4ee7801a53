"""Naive Bayes language classifier over hashed byte 4-grams of a text's words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import extract_words, sliding_int_view
from orderloom.llm.corpus import STEP_SETTINGS, text_or_empty
from orderloom.session import session_settings

# The ISO 639 code for an undetermined language.
UNKNOWN_LANGUAGE = "und"

_NGRAM_BYTES = 4
_HASH_BITS = 17
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.05
_NGRAM_BATCH_SIZE = 1 << 15


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag like ``en-GB``; null if invalid or ``und``."""
    code = F.regexp_extract(
        F.lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    return F.when(~code.isin("", UNKNOWN_LANGUAGE), code)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities per language. The last one, ``und``, has a uniform distribution."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return the full text's log-likelihood per language, or null if it has no letters."""
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_chances)

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = [
                _score_languages(broadcast_log_probs.value, words) if words else None
                for words in extract_words(texts)
            ]
            return pa.array(scores, pa.list_(pa.float64()))

        return F.arrow_udf(score_batch, "array<double>")(text)


def fit_language_model(
    labelled_docs: DataFrame, max_languages: int = 200
) -> LanguageModel:
    """Fit a model for the most frequent languages by counting ``text`` n-grams per ``lang``.

    Rows with no language or no letters contribute no n-grams. Rows are not deduplicated.
    """
    samples = labelled_docs.select(
        language_code(F.col("lang")).alias("lang"), text_or_empty().alias("text")
    )
    lang_counts = (
        samples.groupBy("lang").count().dropna().orderBy(F.desc("count"), "lang")
    )
    languages = sorted(row.lang for row in lang_counts.limit(max_languages).collect())
    counts = np.zeros((len(languages) + 1, 1 << _HASH_BITS), np.float32)
    if languages:
        lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        indexed_samples = samples.filter(F.col("lang").isin(languages)).select(
            lang_idx.alias("number"), "text"
        )
        partial_counts = indexed_samples.mapInArrow(
            _count_ngrams, "number long, gram long, n long"
        )
        with session_settings(labelled_docs.sparkSession, STEP_SETTINGS):
            totals = partial_counts.groupBy("number", "gram").sum("n").toArrow()
        lang_indices, ngram_ids, ngram_counts = (
            column.to_numpy() for column in totals.columns
        )
        counts[lang_indices, ngram_ids] = ngram_counts
    counts[~counts.any(axis=1)] = 1
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING / probs.shape[1]
    return LanguageModel((*languages, UNKNOWN_LANGUAGE), np.log(smoothed))


def _hash_ngrams(words: list[bytes]) -> np.ndarray:
    ngrams = sliding_int_view(b" ".join([b"", *words, b""]), _NGRAM_BYTES)
    return ((ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS)).astype(
        np.intp
    )


def _score_languages(log_probs: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Sum log-probabilities per language, dividing by four since each byte is in four n-grams."""
    ngram_ids = _hash_ngrams(words)
    scores = np.zeros(len(log_probs))
    for start in range(0, len(ngram_ids), _NGRAM_BATCH_SIZE):
        scores += log_probs.take(
            ngram_ids[start : start + _NGRAM_BATCH_SIZE], axis=1
        ).sum(axis=1)
    return scores / _NGRAM_BYTES


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_indices = batch["number"].to_numpy()
        for lang_idx in np.unique(lang_indices):
            counts = np.zeros(1 << _HASH_BITS, np.int64)
            for words in extract_words(batch["text"].filter(lang_indices == lang_idx)):
                np.add.at(counts, _hash_ngrams(words), 1)
            ngram_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "number": np.full(len(ngram_ids), lang_idx),
                    "gram": ngram_ids,
                    "n": counts[ngram_ids],
                }
            )
