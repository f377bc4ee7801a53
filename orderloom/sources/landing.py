"""Ingest delimited text files with varying headers from landing folders.

An input is either a single file or a ``file_name=<name>`` folder of ordered part files, which is
how Spark writes a file that is too large for one task. Both are read in splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderloom.functions.numbers import DECIMAL_PATTERN
from orderloom.functions.records import get_field_by_name, split_fields
from orderloom.functions.times import EXPORT_TIMESTAMP_PATTERN
from orderloom.operators.reshape import with_column_evaluated_once
from orderloom.operators.skew import lookup_join
from orderloom.operators.staging import parse
from orderloom.sources.filesystem import FileSystem
from orderloom.tables import Table
from orderloom.workspace import materialize

FILE_PARTITION_PREFIX = "file_name="


class DelimitedFiles(NamedTuple):
    """Parsed files. ``headers`` holds each file's column ``names``. ``records`` holds each
    non-empty data ``line`` with those ``names`` and its ``fields`` (null for malformed quoting).
    """

    headers: DataFrame
    records: DataFrame


class IngestionResult(NamedTuple):
    """The result of validating a set of files against a table schema."""

    accepted: DataFrame
    quarantined: DataFrame
    rejected_files: DataFrame
    unexpected_columns: DataFrame


def unpack_lines(lines: DataFrame, folder: str, subfolders: Sequence[str] = ()) -> None:
    """Restore files from an archive table of ``file_name``, ``line_no`` and ``line_text``."""
    partition_cols = [*subfolders, "file_name"]
    sorted_df = lines.repartitionByRange(
        *partition_cols, "line_no"
    ).sortWithinPartitions(*partition_cols, "line_no")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(folder)


def get_file_arrival_times(lines: DataFrame) -> DataFrame:
    """Return the latest ``landed_at`` for each file in an archive table."""
    return lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _source_entry() -> Column:
    """Return the path of a row's source file, or of the parent folder for a part file."""
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    is_part = F.substring_index(path, "/", -2).startswith(FILE_PARTITION_PREFIX)
    folder = F.left(path, F.length(path) - F.length(name) - 1)
    return F.when(is_part, folder).otherwise(path).alias("entry")


def parse_file_name(relative_path: Column) -> Column:
    """Extract the logical file name, including subfolders, from a file or part file path.

    Other ``key=value`` partition folders only group files and are omitted from the name.
    """
    partition_value = F.regexp_extract(
        relative_path, f"(?:^|/){FILE_PARTITION_PREFIX}([^/]+)", 1
    )
    prefix = F.regexp_replace(relative_path, f"(?<=^|/){FILE_PARTITION_PREFIX}.+", "")
    unpartitioned_path = F.regexp_replace(prefix, "(?<=^|/)[^/=]+=[^/]*/", "")
    return F.concat(unpartitioned_path, _unescape(partition_value)).alias("file_name")


def decode_entry_file_name() -> Column:
    """Decode the file name from ``entry``. Decoding is slow, so do it once per file."""
    segments = F.split(F.regexp_replace("entry", "^[^/]*(//[^/]*)?/", ""), "/")
    start = F.least(F.col("root_depth") + 1, F.size(segments))
    return parse_file_name(
        _unescape(F.array_join(F.slice(segments, start, F.size(segments)), "/"))
    )


def has_suffix(*suffixes: str) -> Column:
    """Check whether the file extension of ``entry`` is in ``suffixes``, ignoring its case."""
    suffix = F.lower(F.substring_index("entry", ".", -1))
    return F.col("entry").contains(".") & suffix.isin(*suffixes)


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    suffixes: Sequence[str] = ("csv",),
) -> DataFrame:
    """Read lines from files matching ``suffixes`` as a batch or streaming DataFrame."""
    lines = reader.option("recursiveFileLookup", True).text(folder)
    return lines.select(
        _source_entry(),
        F.lit(FileSystem(lines.sparkSession, folder).depth(folder)).alias("root_depth"),
        F.col("_metadata.file_name").alias("part"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.col("value").alias("line"),
    ).filter(has_suffix(*suffixes))


def _split_line(line: Column) -> Column:
    return F.when(has_suffix("tsv"), split_fields(line, "\t")).otherwise(
        split_fields(line)
    )


def split_headers_and_records(lines: DataFrame) -> DelimitedFiles:
    """Separate each file's header from its records; ``lines`` is the output of ``scan_lines``."""
    # Only a file's first split can contain a header. Line IDs increase in read order; materialize
    # them so that both consumers below see the same IDs.
    first_splits = lines.filter("in_first_split")
    numbered = materialize(
        first_splits.withColumn("line_id", F.monotonically_increasing_id())
    )
    first_line = F.min(F.struct(F.length("part"), "part", "line_id", "line"))
    headers = materialize(
        numbered.groupBy("entry", "root_depth")
        .agg(first_line.alias("first"))
        .select(
            "entry",
            decode_entry_file_name(),
            F.col("first.line_id").alias("header_id"),
            F.coalesce(_split_line(F.col("first.line")), F.array()).alias("names"),
        )
    )
    other_splits = lines.filter("NOT in_first_split").withColumn("line_id", F.lit(-1))
    non_empty = (
        numbered.union(other_splits)
        .filter("line != ''")
        .select("entry", "line_id", "line")
    )
    data_lines = (
        lookup_join(non_empty, headers, "entry", "inner", spread_by=["line"])
        .filter("line_id != header_id")
        .select("entry", "file_name", "line", "names")
    )
    records = with_column_evaluated_once(
        data_lines, "fields", _split_line(F.col("line"))
    )
    return DelimitedFiles(headers.select("file_name", "names"), records)


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records whose field count matches their header."""
    return records.filter(F.array_size("fields") == F.array_size("names"))


def _header_rejection_reason(table: Table) -> Column:
    missing = F.array_except(F.lit(list(table.key)), "names")
    return F.when(
        F.array_size(missing) > 0,
        F.concat(F.lit("missing "), F.array_join(missing, ", ")),
    ).when(
        F.array_size(F.array_distinct("names")) < F.array_size("names"),
        "repeated column name",
    )


def validate_delimited_files(files: DelimitedFiles, table: Table) -> IngestionResult:
    """Validate files and their records against the schema of ``table``.

    A file is rejected if its header lacks a key column or has duplicate column names. A record is
    quarantined if it has malformed quoting, the wrong field count or no valid key. In accepted
    records, missing columns and unparseable values are null.
    """
    values = {
        field.name: parse(
            get_field_by_name("fields", "names", field.name),
            field.dataType,
            EXPORT_TIMESTAMP_PATTERN,
        )
        for field in table.schema
    }
    record_error = F.when(F.isnull("fields"), "broken quoting").when(
        F.array_size("fields") != F.array_size("names"), "wrong field count"
    )
    for name in table.key:
        record_error = record_error.when(values[name].isNull(), f"no valid {name}")

    header_error = _header_rejection_reason(table)
    records = materialize(
        files.records.filter(header_error.isNull())
        .withColumn("reason", record_error)
        .select(
            "file_name",
            F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
            "reason",
            *(value.alias(name) for name, value in values.items()),
        )
    )
    unexpected = F.explode(F.array_except("names", F.lit(table.columns)))
    return IngestionResult(
        accepted=records.filter("reason IS NULL").select("file_name", *values),
        quarantined=records.filter("reason IS NOT NULL").select(
            "file_name", "line", "reason"
        ),
        rejected_files=files.headers.select(
            "file_name", header_error.alias("reason")
        ).dropna(),
        unexpected_columns=files.headers.select(
            "file_name", unexpected.alias("column_name")
        ),
    )


def infer_schemas(files: DelimitedFiles, table: Table) -> DataFrame:
    """Compare each file's columns with ``table`` and infer their types from all their values."""
    cells = filter_well_formed(files.records).select(
        "file_name", F.posexplode("fields").alias("position", "value")
    )
    value = F.col("value")
    column_stats = (
        cells.filter(value != "")
        .groupBy("file_name", "position")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(value.rlike(DECIMAL_PATTERN)).alias("numbers"),
            F.bool_or(value.contains(".")).alias("has_point"),
        )
    )
    name = F.col("column_name")
    columns = files.headers.withColumn(
        "column_name", F.explode(F.array_union("names", F.lit(table.columns)))
    ).withColumn("position", F.array_position("names", name) - 1)
    role = F.when(name.isin(*table.key), "required").when(
        name.isin(table.columns), "optional"
    )
    inferred_type = (
        F.when(F.col("numbers") < F.col("filled"), "string")
        .when(F.col("has_point"), "float")
        .when(F.col("filled") > 0, "integer")
    )
    return columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        "column_name",
        role.otherwise("unexpected").alias("role"),
        (F.col("position") >= 0).alias("in_header"),
        F.zeroifnull("filled").alias("filled"),
        F.zeroifnull("numbers").alias("numbers"),
        inferred_type.alias("inferred_type"),
    )
