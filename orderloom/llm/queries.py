"""Predefined corpus jobs. Each takes a SparkSession and the directory of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.corpus import read_corpus
from orderloom.llm.decontamination import find_overlaps
from orderloom.llm.language import identify_documents, identify_pages
from orderloom.llm.language_model import fit_language_model
from orderloom.llm.mixing import Mixture, allocate_copies
from orderloom.llm.near_duplicates import near_duplicate_groups
from orderloom.llm.neighbours import nearest_neighbours
from orderloom.llm.repeats import remove_duplicate_substrings
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.toxicity import fit_toxicity
from orderloom.operators.joins import broadcast_if_small
from orderloom.workspace import new_scratch_path

MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_copies=3)
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents to token files, then read them back and summarize each document."""
    return export_and_verify(read_corpus(spark, data_dir, "documents"))


def export_and_verify(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and return each stored document's offset, token count and checksum.

    By default, files are written to a new directory in the shared scratch space, and the tokenizer
    is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, folder, tokenizer_file, EOS_TOKEN_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a third of the labels out of training.

    Training documents labelled toxic are the positive examples, and their fraction of the training
    labels is the class prior.
    """
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    toxic_ids = broadcast_if_small(labels.filter("toxic = 1").select("doc_id"), n_toxic)
    positives = docs.join(toxic_ids, "doc_id", "left_semi")
    model = fit_toxicity(positives, docs, prior=n_toxic / max(n_labelled, 1))
    return docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, and flag those that pass the filter.

    The text model is trained on the documents. Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs, pages = (
        read_corpus(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = fit_language_model(docs)
    results = identify_documents(docs, model).unionByName(
        identify_pages(pages, model), allowMissingColumns=True
    )
    result_cols = "language", "probability", F.col("accepted").alias("kept")
    return results.select(
        "doc_id", "page_id", *result_cols, "text_language", "declared", "host"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document when sources are weighted 5:2:1."""
    return allocate_copies(read_corpus(spark, data_dir, "documents"), MIXTURE).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 5-gram Jaccard similarity >= 0.75 and flag one per cluster to keep."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.equal_null("doc_id", "component_id"))


def _is_held_out() -> Column:
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3, F.lit(1)
    )
