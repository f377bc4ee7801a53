"""Bayesian language identification from a text, its declared language and its host.

    posterior  ~  P(text | language) * P(declared language | language) * P(language | host)

Priors use hierarchical smoothing: a host is smoothed towards the other hosts in its domain, those
towards the other domains with the same suffix, and those towards the corpus. The priors and the
accuracy of declared languages are both estimated from text-only predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import stored, text_hash, text_or_empty, exclude_documents
from orderloom.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel, language_code
from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize

_SITE_LEVELS = ("suffix", "domain", "host")
_MAX_DECLARED_ACCURACY = 0.99

_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*>)|&#?\w+;"
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
# Matches a top-level domain or a common country-code second-level domain, such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


@dataclass(frozen=True)
class LanguageRules:
    """Acceptance criteria and prior smoothing for language identification.

    ``smoothing`` is the weight of the parent level's prior, as a pseudo-count of texts.
    If ``languages`` is not set, every language known to the model is accepted.
    """

    languages: Sequence[str] | None = None
    min_probability: float = 0.65
    smoothing: float = 10.0


def identify_pages(
    pages: DataFrame, model: LanguageModel, rules: LanguageRules = LanguageRules()
) -> DataFrame:
    """Run ``identify_languages`` on raw pages with ``page_id``, ``url`` and ``html`` columns.

    Scripts, styles, comments, navigation menus and footers are stripped before scoring.
    """
    html = F.col("html").cast("string")
    url = F.lower(F.col("url").cast("string"))
    tags = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARED_LANG_PATTERNS
    ]
    texts = pages.select(
        "page_id",
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        F.coalesce(*tags).alias("declared"),
        F.regexp_extract(url, _HOST_PATTERN, 1).alias("host"),
    )
    return identify_languages(texts, ["page_id"], model, rules)


def identify_documents(
    docs: DataFrame, model: LanguageModel, rules: LanguageRules = LanguageRules()
) -> DataFrame:
    """Run ``identify_languages`` with ``lang`` as the declared language and ``source`` as host."""
    metadata_cols = F.col("lang").alias("declared"), F.col("source").alias("host")
    texts = docs.select("doc_id", text_hash(), "text", *metadata_cols)
    return identify_languages(texts, ["doc_id", "text_hash"], model, rules)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, rules: LanguageRules = LanguageRules()
) -> DataFrame:
    """Return the rows of ``docs`` accepted by ``identify_documents``, unchanged.

    Rows with the same ``doc_id`` and text are all dropped if any of them is rejected.
    """
    return exclude_documents(
        docs, identify_documents(docs, model, rules).filter(~F.col("accepted"))
    )


@stored
def identify_languages(
    texts: DataFrame,
    keys: Sequence[str],
    model: LanguageModel,
    rules: LanguageRules = LanguageRules(),
) -> DataFrame:
    """Predict the language of each full ``text``, given its ``declared`` language and ``host``.

    Returns one row per input row, including duplicates: the ``keys``, ``language``, its posterior
    ``probability``, ``accepted``, and the signals ``text_language``, ``declared`` and ``host``.

    Texts that match no known language are labelled ``und``. Texts that are null, empty or have no
    letters are labelled ``und`` with probability 0. ``und`` is never accepted. A null or unknown
    declared language is ignored, and a null host falls back to the corpus prior. Ties are broken
    alphabetically. Other columns are ignored, and empty input produces no rows.
    """
    host = F.coalesce(F.lower(F.col("host").cast("string")), F.lit(""))
    scored = texts.select(
        F.struct(*keys).alias("key"),
        F.col("declared"),
        host.alias("host"),
        model.log_likelihoods(texts.sparkSession, text_or_empty()).alias("fit"),
    )
    predictions = materialize(
        scored.withColumns(
            {"declared": language_code(F.col("declared")), "vote": _argmax("fit")}
        )
    )
    lang_codes = F.lit(list(model.languages))
    corpus_priors, declared_accuracy = _estimate_corpus_priors(
        predictions, model.languages
    )
    with_site_counts = lookup_join(
        predictions,
        materialize(_count_site_languages(predictions)),
        "host",
        "left",
        ["key"],
    )

    def log_posterior(log_likelihood: Column, lang_idx: Column) -> Column:
        prior = _site_prior(F.lit(corpus_priors)[lang_idx], lang_idx, rules.smoothing)
        declared_log_ratio = math.log(
            declared_accuracy / (1 - declared_accuracy) * max(len(corpus_priors) - 1, 1)
        )
        declared_boost = F.when(
            lang_codes[lang_idx] == F.col("declared"), declared_log_ratio
        ).otherwise(0.0)
        return log_likelihood + declared_boost + F.log(prior)

    normalizer = F.aggregate(
        "joint", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top"))
    )
    allowed_languages = [
        code for code in rules.languages or model.languages if code != UNKNOWN_LANGUAGE
    ]
    is_accepted = F.col("language").isin(allowed_languages) & (
        F.col("probability") >= rules.min_probability
    )
    return (
        with_site_counts.withColumn("joint", F.transform("fit", log_posterior))
        .withColumn("top", F.array_max("joint"))
        .withColumn(
            "language",
            F.coalesce(F.get(lang_codes, _argmax("joint")), F.lit(UNKNOWN_LANGUAGE)),
        )
        .withColumn("probability", F.coalesce(1 / normalizer, F.lit(0.0)))
        .select(
            "key.*",
            "language",
            "probability",
            is_accepted.alias("accepted"),
            F.coalesce(F.get(lang_codes, "vote"), F.lit(UNKNOWN_LANGUAGE)).alias(
                "text_language"
            ),
            "declared",
            F.nullif("host", F.lit("")).alias("host"),
        )
    )


def _argmax(scores_col: str) -> Column:
    return (F.array_position(scores_col, F.array_max(scores_col)) - 1).cast("int")


def _estimate_corpus_priors(
    predictions: DataFrame, languages: Sequence[str]
) -> tuple[list[float], float]:
    """Estimate language priors and how often declared languages match text-only predictions."""
    stats = (
        predictions.filter(F.col("vote").isNotNull())
        .groupBy("vote")
        .agg(
            F.count("*").alias("texts"),
            F.count_if(F.col("declared").isin(*languages)).alias("declaring"),
            F.count_if(
                F.col("declared") == F.lit(list(languages))[F.col("vote")]
            ).alias("true"),
        )
        .collect()
    )
    text_counts = {row.vote: row.texts for row in stats}
    total = sum(text_counts.values()) + len(languages)
    priors = [
        (text_counts.get(lang_idx, 0) + 1) / total for lang_idx in range(len(languages))
    ]
    declared_accuracy = (sum(row.true for row in stats) + 1) / (
        sum(row.declaring for row in stats) + 2
    )
    return priors, min(declared_accuracy, _MAX_DECLARED_ACCURACY)


def _count_site_languages(predictions: DataFrame) -> DataFrame:
    """Return each host's per-language and total text counts at host, domain and suffix level."""
    domain = F.regexp_extract("host", rf"([^.]+\.{_SUFFIX_PATTERN})", 1)
    host_counts = materialize(
        predictions.filter("vote IS NOT NULL AND host != ''")
        .groupBy("host", "vote")
        .count()
        .withColumn("domain", F.coalesce(F.nullif(domain, F.lit("")), "host"))
        .withColumn("suffix", F.regexp_extract("domain", rf"\.({_SUFFIX_PATTERN})", 1))
    )
    sites = materialize(host_counts.select(*_SITE_LEVELS).distinct())
    for level in _SITE_LEVELS:
        level_counts = (
            host_counts.groupBy(level, "vote")
            .agg(F.sum("count").alias("n"))
            .groupBy(level)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("vote", "n"))).alias(
                    f"{level}_votes"
                ),
                F.sum("n").alias(f"{level}_total"),
            )
        )
        sites = lookup_join(sites, level_counts, level, "inner", ["host"])
    return sites


def _site_prior(prior: Column, lang_idx: Column, smoothing: float) -> Column:
    """Update the corpus prior with the suffix, domain and host counts, in that order.

    To avoid double counting, each level excludes the texts of the next level, and the host level
    excludes the text being scored.
    """
    counts = [
        F.coalesce(F.try_element_at(f"{level}_votes", lang_idx), F.lit(0))
        for level in _SITE_LEVELS
    ]
    totals = [F.coalesce(f"{level}_total", F.lit(0)) for level in _SITE_LEVELS]
    has_host = F.col("host_total").isNotNull()
    counts.append((has_host & (F.col("vote") == lang_idx)).cast("long"))
    totals.append(has_host.cast("long"))
    for level in range(len(_SITE_LEVELS)):
        sibling_total = totals[level] - totals[level + 1]
        prior = (counts[level] - counts[level + 1] + smoothing * prior) / (
            sibling_total + smoothing
        )
    return prior
