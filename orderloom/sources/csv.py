"""Read and write CSV files with headers so that values round-trip exactly.

Whitespace, line breaks, quotes and backslashes are preserved. Nulls and empty strings stay
distinct: null is written as an empty field, and an empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.staging import with_declared_types
from orderloom.sources.snapshots import writer_with_success_marker
from orderloom.tables import Table

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder of UTF-8 CSV part files, each with a header."""
    writer_with_success_marker(rows).options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file or folder, casting columns to their declared types by name.

    Strings are left unchanged. Unparseable values and values in ``null_tokens``, such as ``NA``,
    become null. A missing key column raises an error.

    Files are read in splits unless they contain multiline quoted values.
    """

    def build_reader(multiline: bool) -> DataFrameReader:
        # Spark reads "" as null unless nullValue is a sentinel that never occurs in the data.
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=multiline, nullValue=uuid.uuid4().hex
        )

    multiline_df = build_reader(multiline=True).csv(path)
    raw_df = build_reader(multiline=False).schema(multiline_df.schema).csv(path)
    if multiline_files := _find_multiline_files(spark, path):
        is_multiline = F.col("_metadata.file_path").isin(multiline_files)
        raw_df = raw_df.filter(~is_multiline).union(multiline_df.filter(is_multiline))
    if null_tokens:
        raw_df = raw_df.replace(list(null_tokens), None)
    return with_declared_types(raw_df, table)


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Collect paths of files with multiline quoted values, bounded by Spark's own file listing."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_df = spark.read.text(path).filter(quote_count % 2 == 1)
    return [
        name
        for (name,) in unbalanced_df.select("_metadata.file_path").distinct().collect()
    ]
