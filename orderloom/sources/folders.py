"""Read and profile mixed-format folders, detecting each file's format from its suffix."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.records import (
    get_json_member,
    parse_json_object,
    get_field_by_name,
)
from orderloom.functions.text import clean_text, empty_as_null
from orderloom.operators.reshape import union_all, with_column_evaluated_once
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.landing import (
    FILE_PARTITION_PREFIX,
    decode_entry_file_name,
    has_suffix,
    parse_file_name,
    scan_lines,
    split_headers_and_records,
    filter_well_formed,
)
from orderloom.sources.listing import list_files, file_suffix
from orderloom.sources.verification import read_parquet_column, read_text_lines

_SEPARATORS = {"csv": ",", "tsv": "\t"}
_TABULAR_FORMATS = ("csv", "tsv", "json_lines", "parquet")
# Success markers and checksum files that Spark writes alongside its output.
_METADATA_FILE_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc)$"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_file(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read a CSV, TSV, Parquet, JSON Lines, JSON document, text or binary file as a DataFrame."""
    path = _resolve_file_path(spark, folder, file_name)
    suffix = file_name.rpartition(".")[2].lower() if "." in file_name else ""
    if suffix in _SEPARATORS:
        return _read_delimited(spark, path, suffix)
    if suffix == "parquet":
        return spark.read.parquet(path)
    if suffix == "json":
        parsed_df = _parse_json_lines(scan_lines(spark.read, path, [suffix]))
        return spark.read.json(
            path, multiLine=not parsed_df.filter("members IS NULL").isEmpty()
        )
    if suffix == "txt":
        return spark.read.text(path)
    return spark.read.format("binaryFile").load(path)


def preview_file(
    spark: SparkSession, folder: str, file_name: str, num_rows: int = 20
) -> DataFrame:
    """Return up to ``num_rows`` rows from a file."""
    return read_file(spark, folder, file_name).limit(num_rows)


def describe_folder(
    spark: SparkSession,
    folder: str,
    id_column: str,
    arrival_times: DataFrame | None = None,
) -> DataFrame:
    """Return each file's format, size, arrival time, record count and distinct ID count.

    Uses one scan per format. ``arrival_times`` maps ``file_name`` to ``landed_at``; if omitted,
    file modification times are used. A non-tabular file counts as one record. A corrupt Parquet
    file raises an error.
    """
    FileSystem(spark, folder).require(folder)
    listing = list_files(spark, folder).filter(
        ~F.col("file_path").rlike(_METADATA_FILE_PATTERN)
    )
    files = listing.groupBy(parse_file_name(F.col("file_path"))).agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("landed_at"),
        F.bool_or(file_suffix("file_path") == "parquet").alias("is_parquet"),
    )
    if arrival_times is not None:
        files = files.drop("landed_at").join(arrival_times, "file_name", "left")
    suffix = file_suffix("file_name")
    file_format = (
        F.when(suffix.isin(*_SEPARATORS) | F.col("is_parquet"), suffix)
        .when(
            suffix == "json",
            F.when(F.col("unreadable"), "json").otherwise("json_lines"),
        )
        .when(suffix == "txt", "text")
        .otherwise("bytes")
    )
    is_tabular = F.col("file_format").isin(*_TABULAR_FORMATS)
    return (
        files.join(
            _count_records_and_ids(listing, folder, id_column), "file_name", "left"
        )
        .withColumn("file_format", file_format)
        .select(
            "file_name",
            "file_format",
            "size_bytes",
            "landed_at",
            F.when(is_tabular, F.zeroifnull("records")).otherwise(1).alias("records"),
            F.when(is_tabular, F.zeroifnull("ids")).otherwise(0).alias("distinct_ids"),
        )
    )


def _count_records_and_ids(
    listing: DataFrame, folder: str, id_column: str
) -> DataFrame:
    """Count records and distinct IDs per file; a non-object JSON line sets ``unreadable``."""
    lines = _scan_lines_including_hidden(listing, folder, [*_SEPARATORS, "json"])
    delimited = filter_well_formed(
        split_headers_and_records(lines.filter(has_suffix(*_SEPARATORS))).records
    )
    parquet = read_parquet_column(listing, folder, id_column)
    members = F.col("members")

    def count_per_file(
        files: GroupedData, name: Column, record_id: Column, unreadable: Column
    ) -> DataFrame:
        counts = files.agg(
            F.count("*").alias("records"),
            F.count_distinct(record_id).alias("ids"),
            F.bool_or(unreadable).alias("unreadable"),
        )
        return counts.select(name, "records", "ids", "unreadable")

    id_field = get_field_by_name("fields", "names", id_column)
    false_lit = F.lit(False)
    json_by_entry = _parse_json_lines(lines).groupBy("entry", "root_depth")
    format_specs = [
        (delimited.groupBy("file_name"), F.col("file_name"), id_field, false_lit),
        (
            json_by_entry,
            decode_entry_file_name(),
            get_json_member(members, id_column),
            members.isNull(),
        ),
        (
            parquet.groupBy("file_path"),
            parse_file_name(F.col("file_path")),
            clean_text("value"),
            false_lit,
        ),
    ]
    return union_all(count_per_file(*spec) for spec in format_specs)


def _scan_lines_including_hidden(
    listing: DataFrame, folder: str, suffixes: list[str]
) -> DataFrame:
    """Read lines like ``scan_lines``, including hidden files (leading dot or underscore)."""
    lines = scan_lines(listing.sparkSession.read, folder, suffixes)
    hidden_files = listing.filter(F.col("file_path").rlike(_HIDDEN_PATH_PATTERN))
    if hidden_files.isEmpty():
        return lines
    hidden_lines = union_all(
        read_text_lines(hidden_files, folder, suffix) for suffix in suffixes
    )
    entry_sql = "concat('/', replace(file_path, '%', '%25'))"
    return lines.union(
        hidden_lines.selectExpr(entry_sql, "0", "file_path", "true", "line")
    )


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    non_blank_lines = lines.filter(has_suffix("json")).filter(
        clean_text("line").isNotNull()
    )
    return with_column_evaluated_once(
        non_blank_lines, "members", parse_json_object(F.col("line"))
    )


def _read_delimited(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    parsed_file = split_headers_and_records(scan_lines(spark.read, path, [suffix]))
    header = parsed_file.headers.first()
    names = header.names if header else []
    columns = (
        empty_as_null(F.get("fields", i)).alias(name) for i, name in enumerate(names)
    )
    return filter_well_formed(parsed_file.records).select(*columns)


def _resolve_file_path(spark: SparkSession, folder: str, file_name: str) -> str:
    """Return the path of a single or multipart file, escaped to prevent Spark's glob expansion."""
    fs = FileSystem(spark, folder)
    entry = (
        file_name
        if fs.exists(f"{folder}/{file_name}")
        else FILE_PARTITION_PREFIX + file_name
    )
    fs.require(f"{folder}/{entry}")
    return f"{folder}/" + _GLOB_CHARACTER.sub(r"\\\g<0>", entry)
