"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the input columns, including extra ones, and returns no rows for an empty
input. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.corpus import read_corpus
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.language import filter_by_language
from orderloom.llm.language_model import fit_language_model
from orderloom.llm.mixing import mix_sources
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.queries import MIXTURE, export_and_verify
from orderloom.workspace import materialize, materialize_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. A null ``lang``, ``source`` or
    ``doc_id`` does not exclude a row, and duplicate rows are all kept or all dropped. If no row
    has a language label, no language can be identified.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group, and one row per duplicate ID.

    Texts with no words and rows with a null ID are not treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item.

    Only the text is checked, so null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the source weights.

    Null is treated as a separate source. Texts with no words are dropped, and identical rows are
    sampled the same number of times.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the position, length and checksum of each row read back.

    Every copy of a document is written. Null IDs sort last, and a null text is encoded as just
    the end-of-document token.
    """
    return export_and_verify(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_export", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output as Parquet for the next stage.

    Only the token files and the final result remain in the shared directory afterwards.
    """

    def apply_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    return materialize_result(spark, apply_stages)
