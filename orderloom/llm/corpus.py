"""Helpers for reading corpus tables, keying their rows and materializing operator results."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from orderloom.operators.skew import lookup_join
from orderloom.session import session_settings
from orderloom.workspace import RowCounter, materialize, materialize_result

STEP_SETTINGS = {
    # Each step is materialized, so its shuffle files can be deleted once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is copied several times off-heap during transfer to and from Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Text rows are wide, and a task holds an entire batch or row group in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "parquet.block.size": str(32 << 20),
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator eagerly write its result to shared storage and delete its intermediates."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with session_settings(df.sparkSession, STEP_SETTINGS):
            return materialize_result(
                df.sparkSession, lambda: operator(df, *args, **kwargs)
            )

    return wrapper


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, in a single pass."""
    counter = RowCounter()
    return materialize(counter.watch(df)), counter.total


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if small, otherwise salt hot keys."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how, [spread_by])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def as_row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(docs["*"]).alias("row")


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs``, as ``row`` structs, to materialized results on ``doc_id`` and ``text_hash``.

    The results are counted first and broadcast if small, to avoid shuffling the document text.
    """
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), "text_hash"
    ).alias("key")
    left = docs.select("doc_id", text_hash(), as_row_struct(docs)).select(
        join_key, "row"
    )
    right = results.select(join_key, "*").drop("doc_id", "text_hash")
    return left.join(broadcast_if_small(right, results.count()), "key", how)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``text_hash``."""
    return join_doc_results(
        docs, exclusions.select("doc_id", "text_hash"), "left_anti"
    ).select("row.*")
