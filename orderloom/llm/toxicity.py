"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No labelled negatives (non-toxic texts) are required. The loss on negatives is estimated as the
loss on unlabelled texts minus the contribution of the positives among them, and is clipped at
zero to prevent overfitting (Kiryo et al., 2017).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import extract_words
from orderloom.llm.corpus import STEP_SETTINGS, materialize_and_count, text_or_empty
from orderloom.session import session_settings
from orderloom.workspace import temporary_steps


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for ``fit_toxicity``.

    Positives are downsampled to about ``max_positives`` if there are more; all unlabelled texts
    are used. The vocabulary is the top ``max_words`` words most over-represented in the
    positives, restricted to those with a log-likelihood ratio of at least ``min_evidence``.
    One classifier is fitted per ``bag_size`` unlabelled texts, and their weights are averaged.
    Each step masks a ``dropout`` fraction of the words to prevent feature co-adaptation.
    """

    max_positives: int = 20_000
    max_words: int = 2_000
    min_evidence: float = 4.0
    bag_size: int = 50_000
    steps: int = 300
    step_size: float = 0.3
    weight_decay: float = 0.05
    dropout: float = 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on lowercased, binary bag-of-words features."""

    words: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        weight_by_word = {
            word.encode(): weight for word, weight in zip(self.words, self.weights)
        }
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            vocabulary = set(weight_by_word)
            matched_words = (
                vocabulary.intersection(words) for words in extract_words(texts)
            )
            margins = [
                math.fsum(map(weight_by_word.get, words)) for words in matched_words
            ]
            return pa.array(_sigmoid(bias + np.array(margins, float)))

        return F.arrow_udf(predict_proba, "double")(text.cast("string"))


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``text`` column of known toxic rows and an unlabelled corpus.

    ``prior`` is the fraction of the corpus that is toxic. Null and empty texts have no words,
    long texts are not truncated, rows are not deduplicated, and other columns are ignored. If
    either input is empty or no word passes feature selection, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    spark = unlabelled.sparkSession
    prior = min(max(prior, 1e-9), 1 - 1e-9)
    corpus = unlabelled.select(text_or_empty().alias("text"))
    with session_settings(spark, STEP_SETTINGS), temporary_steps(spark):
        positive_texts, n_positives = materialize_and_count(
            positives.select(text_or_empty().alias("text"))
        )
        if n_positives > config.max_positives:
            fraction = config.max_positives / n_positives
            positive_texts, n_positives = materialize_and_count(
                positive_texts.sample(fraction=fraction, seed=0)
            )
        n_corpus = corpus.count()
        words = []
        if n_positives and n_corpus:
            words = _select_vocabulary(
                positive_texts, corpus, n_positives / n_corpus, config
            )
        if not words:
            return ToxicityModel((), (), math.log(prior / (1 - prior)))
        n_bags = math.ceil(n_corpus / config.bag_size)
        *weights, bias = _fit_bagged_classifiers(
            positive_texts, corpus, words, n_bags, prior, config
        )
    features = [
        (word.decode(), weight) for word, weight in zip(words, weights) if weight > 0
    ]
    return ToxicityModel(
        tuple(w for w, _ in features), tuple(weight for _, weight in features), bias
    )


def _compute_document_frequencies(texts: DataFrame, output_column: str) -> DataFrame:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for words in extract_words(batch["text"]):
                counts.update(set(words))
            totals = np.fromiter(counts.values(), np.int64)
            yield pa.record_batch(
                {"word": pa.array(list(counts), pa.binary()), "n": totals}
            )

    partial_counts = texts.mapInArrow(count_documents, "word binary, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias(output_column))


def _select_vocabulary(
    positives: DataFrame,
    corpus: DataFrame,
    positive_ratio: float,
    config: TrainingConfig,
) -> list[bytes]:
    """Select the words that occur in more positives than their corpus frequency predicts."""
    observed = F.col("seen")
    expected = F.greatest("overall", observed) * min(positive_ratio, 0.5)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    ranked = (
        _compute_document_frequencies(positives, "seen")
        .filter(observed > 1)
        .join(_compute_document_frequencies(corpus, "overall"), "word", "left")
        .filter((observed > expected) & (log_likelihood_ratio >= config.min_evidence))
        .orderBy(log_likelihood_ratio.desc(), "word")
        .limit(config.max_words)
    )
    return [bytes(row.word) for row in ranked.collect()]


def _word_indices(words: Sequence[bytes]) -> Column:
    """Return the sorted indices of the ``words`` present in each text."""
    index_by_word = {word: index for index, word in enumerate(words)}

    def to_indices(texts: pa.Array) -> pa.Array:
        vocabulary = set(index_by_word)
        rows = [
            sorted(map(index_by_word.get, vocabulary.intersection(doc_words)))
            for doc_words in extract_words(texts)
        ]
        return pa.array(rows, pa.list_(pa.int32()))

    return F.arrow_udf(to_indices, "array<int>")("text").alias("present")


def _fit_bagged_classifiers(
    positives: DataFrame,
    corpus: DataFrame,
    words: Sequence[bytes],
    n_bags: int,
    prior: float,
    config: TrainingConfig,
) -> list[float]:
    """Fit one classifier per corpus bag and return the mean weights followed by the mean bias."""
    patterns = (
        positives.select(_word_indices(words)).groupBy("present").count().toArrow()
    )
    broadcast_positives = positives.sparkSession.sparkContext.broadcast(patterns)
    n_words = len(words)

    def fit_bag(bag_patterns: pa.Table) -> pa.Table:
        datasets = _SparseExamples(broadcast_positives.value, n_words), _SparseExamples(
            bag_patterns, n_words
        )
        weights = _minimise_risk(*datasets, prior, config)
        return pa.table({"number": np.arange(len(weights)), "weight": weights})

    # Hash the row position rather than the content so that duplicates are spread across all bags.
    bag = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_bags).alias("bag")
    mean_weights = (
        corpus.select(_word_indices(words))
        .select(bag, "present")
        .groupBy("bag", "present")
        .count()
        .groupBy("bag")
        .applyInArrow(fit_bag, "number long, weight double")
        .groupBy("number")
        .agg(F.avg(F.col("weight").cast("decimal(18,9)")))
    )
    return [float(weight) for _, weight in sorted(mean_weights.collect())]


class _SparseExamples:
    """A sparse matrix of count-weighted word patterns, with a final all-ones bias column."""

    def __init__(self, patterns: pa.Table, n_words: int):
        # Sort the rows so that floating-point sums, and therefore the fit, are deterministic.
        index_lists = patterns["present"].to_pylist()
        patterns = patterns.take(
            sorted(range(len(index_lists)), key=index_lists.__getitem__)
        )
        word_indices = patterns["present"].combine_chunks()
        counts = patterns["count"].to_numpy()
        self.size, self.n_words = counts.sum(), n_words
        self.shares = counts / self.size
        self._rows = np.repeat(
            np.arange(len(word_indices)), word_indices.value_lengths().to_numpy()
        )
        self._words = word_indices.flatten().to_numpy().astype(np.intp)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self._rows, weights[self._words], len(self.shares))
            + weights[-1]
        )

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each margin."""
        weighted = self.shares * margin_grads
        return np.append(
            np.bincount(self._words, weighted[self._rows], self.n_words), weighted.sum()
        )


def _minimise_risk(
    positives: _SparseExamples,
    unlabelled: _SparseExamples,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam, constraining word weights to be non-negative.

    Uses the sigmoid loss, the probability assigned to the wrong class. Because it is bounded, a
    word over-represented by chance cannot drive the risk arbitrarily negative with a huge weight.
    """
    weights = np.append(np.zeros(positives.n_words), math.log(prior / (1 - prior)))
    l2_penalty = np.append(
        np.full(positives.n_words, config.weight_decay * prior / positives.size), 0
    )
    # At the full learning rate, the bias would predict all negatives before the words are learnt.
    learning_rates = config.step_size * np.append(np.ones(positives.n_words), 0.05)
    first_moment, second_moment = np.zeros((2, len(weights)))
    rng = np.random.default_rng(0)
    for step in range(1, config.steps + 1):
        keep_mask = np.append(rng.random(positives.n_words) >= config.dropout, True)
        positive_probs = _sigmoid(positives.margins(weights * keep_mask))
        unlabelled_probs = _sigmoid(unlabelled.margins(weights * keep_mask))
        negative_risk = (
            unlabelled.shares @ unlabelled_probs
            - prior * positives.shares @ positive_probs
        )
        positive_grad = -prior * positives.gradient(
            positive_probs * (1 - positive_probs)
        )
        negative_grad = (
            unlabelled.gradient(unlabelled_probs * (1 - unlabelled_probs))
            + positive_grad
        )
        grad = keep_mask * (
            l2_penalty * weights + positive_grad + (negative_risk > 0) * negative_grad
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= learning_rates * (1 - step / config.steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
