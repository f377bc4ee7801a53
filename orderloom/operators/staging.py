"""Staging: cast raw rows to their declared types, drop incomplete rows and deduplicate."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from orderloom.functions.missing import any_null
from orderloom.functions.numbers import parse_decimal, parse_integer
from orderloom.functions.text import WHITE_SPACE, clean_text_sql, quoted
from orderloom.functions.times import ISO_TIMESTAMP_PATTERN, to_utc_ntz, parse_timestamp
from orderloom.operators.key_filter import BloomFilter, key_hash
from orderloom.tables import SOURCES, TEXT, TIMESTAMP, Frames, Table, type_family
from orderloom.workspace import RowCounter, estimate_size_bytes, materialize

log = logging.getLogger(__name__)

# Up to this size, a full shuffle is cheaper than first finding candidate duplicates.
FULL_SHUFFLE_MAX_BYTES = 4 << 20

_FLOAT_TYPES = (FloatType, DoubleType)
_TIME_COLUMN_PATTERN = re.compile("date|time", re.IGNORECASE)


class SchemaError(ValueError):
    """Raised when missing or duplicate columns prevent a table from being staged."""


class StagingCounts(NamedTuple):
    """Row counts from staging a table; the last three fields sum to ``rows_read``."""

    rows_read: int
    rows_incomplete: int
    rows_repeated: int
    rows_kept: int


def validate_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Trim column names, reject missing key columns and duplicates, and warn about extras."""
    names = [name.strip(WHITE_SPACE) for name in raw_df.columns]
    if missing := [name for name in table.key if name not in names]:
        raise SchemaError(f"{table.name} lacks required columns: {', '.join(missing)}")
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaError(f"{table.name} repeats columns: {', '.join(duplicates)}")
    if unexpected := [name for name in names if name not in table.columns]:
        log.warning(
            "%s: keeping unexpected columns %s", table.name, ", ".join(unexpected)
        )
    return raw_df if names == raw_df.columns else raw_df.toDF(*names)


def cast_column(
    name: str,
    source_type: DataType,
    target_type: DataType,
    timestamp_pattern: str = ISO_TIMESTAMP_PATTERN,
) -> Column:
    """Cast a column to ``target_type``; NaN and invalid values become null.

    String columns must already be trimmed.
    """
    value = F.col(quoted(name))
    if source_type == TEXT:
        return parse(value, target_type, timestamp_pattern)
    if isinstance(source_type, _FLOAT_TYPES):
        value = _nan_to_null(value)
    if source_type == target_type:
        return value
    if isinstance(source_type, TimestampType) and target_type == TIMESTAMP:
        return to_utc_ntz(value)
    if (type_family(source_type), type_family(target_type)) == ("float", "integer"):
        value = F.when(value % 1 == 0, value)
    return value.try_cast(target_type)


def _nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def parse(
    text: Column, target_type: DataType, timestamp_pattern: str = ISO_TIMESTAMP_PATTERN
) -> Column:
    """Parse already trimmed ``text`` as ``target_type``, returning null for invalid values."""
    if target_type == TEXT:
        return text
    if target_type == TIMESTAMP:
        return parse_timestamp(text, timestamp_pattern)
    if isinstance(target_type, IntegralType):
        return parse_integer(text).try_cast(target_type)
    if isinstance(target_type, DecimalType):
        return parse_decimal(text, target_type)
    value = text.try_cast(target_type)
    return _nan_to_null(value) if isinstance(target_type, _FLOAT_TYPES) else value


def _trim_and_cast(
    df: DataFrame, target_types: Mapping[str, DataType], timestamp_pattern: str
) -> DataFrame:
    """Trim and cast the columns in ``target_types``, leaving the others unchanged.

    Trimming is a separate projection so the parsers, which read a value several times, reuse it.
    """

    def trim_field(field: StructField) -> str:
        is_text = field.name in target_types and field.dataType == TEXT
        name = quoted(field.name)
        return f"{clean_text_sql(field.name)} AS {name}" if is_text else name

    def cast_field(field: StructField) -> Column | str:
        target_type = target_types.get(field.name)
        if target_type is None or (
            target_type == field.dataType and not isinstance(target_type, _FLOAT_TYPES)
        ):
            return quoted(field.name)
        return cast_column(
            field.name, field.dataType, target_type, timestamp_pattern
        ).alias(field.name)

    return df.selectExpr(*map(trim_field, df.schema)).select(
        *map(cast_field, df.schema)
    )


def with_declared_types(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types, leaving those declared as strings unchanged."""
    declared_types = {
        field.name: field.dataType for field in table.schema if field.dataType != TEXT
    }
    return _trim_and_cast(
        validate_columns(raw_df, table), declared_types, ISO_TIMESTAMP_PATTERN
    )


def conform_to_schema(
    raw_df: DataFrame, table: Table, timestamp_pattern: str = ISO_TIMESTAMP_PATTERN
) -> DataFrame:
    """Trim strings and cast columns to their declared types without dropping any rows.

    Unexpected columns keep their type, except that string columns with "date" or "time" in their
    name are parsed as timestamps.
    """

    def get_target_type(field: StructField) -> DataType:
        if field.name in table.columns:
            return table.schema[field.name].dataType
        is_timestamp = field.dataType == TEXT and _TIME_COLUMN_PATTERN.search(
            field.name
        )
        return TIMESTAMP if is_timestamp else field.dataType

    df = validate_columns(raw_df, table)
    return _trim_and_cast(
        df,
        {field.name: get_target_type(field) for field in df.schema},
        timestamp_pattern,
    )


def get_complete_rows(
    raw_df: DataFrame, table: Table, required: Sequence[str] | None = None
) -> DataFrame:
    """Return the conformed rows with no nulls in the ``required`` columns (all by default)."""
    df = conform_to_schema(raw_df, table)
    return df.dropna(subset=[quoted(name) for name in required or df.columns])


def stage(
    raw_df: DataFrame, table: Table, required: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct complete rows. Rows that share a key but differ elsewhere are kept."""
    return get_complete_rows(raw_df, table, required).distinct()


def stage_without_deduplication(
    raw_dfs: Frames, tables: Iterable[Table] = SOURCES
) -> dict[str, DataFrame]:
    """Stage tables without a shuffle, for jobs that deduplicate later on fewer columns."""
    return {
        table.name: get_complete_rows(raw_dfs[table.name], table) for table in tables
    }


def _deduplicate_with_counts(conformed_df: DataFrame, can_rescan: bool) -> DataFrame:
    """Return each distinct complete ``row`` with its ``count``; incomplete rows group as null."""
    columns = conformed_df.columns
    row = F.when(~any_null(columns), F.struct("*")).alias("row")
    if not can_rescan or estimate_size_bytes(conformed_df) <= FULL_SHUFFLE_MAX_BYTES:
        return conformed_df.select(row).groupBy("row").count()
    counter = RowCounter()
    hash_counts_df = conformed_df.groupBy(key_hash(columns).alias("hash")).count()
    duplicate_hashes_df = materialize(
        counter.watch(hash_counts_df.filter("count > 1").select("hash"))
    )
    candidates_df, unique_df = BloomFilter(duplicate_hashes_df, counter.total).split(
        conformed_df, columns
    )
    # Grouping normalizes -0.0 to 0.0; adding zero does the same for rows that skip the grouping.
    float_columns = [
        field.name
        for field in conformed_df.schema
        if isinstance(field.dataType, _FLOAT_TYPES)
    ]
    unique_df = unique_df.withColumns(
        {name: F.col(quoted(name)) + 0 for name in float_columns}
    )
    return (
        candidates_df.select(row)
        .groupBy("row")
        .count()
        .union(unique_df.select(row, F.lit(1)))
    )


def write_staged(
    conformed_df: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    count_column: str | None = None,
    can_rescan: bool = False,
) -> tuple[DataFrame, StagingCounts]:
    """Pass the distinct complete rows to ``write`` and return its result with the row counts.

    The input is scanned once unless ``can_rescan`` is set, which allows comparing row hashes first
    so that only candidate duplicates are shuffled and compared in full.

    Incomplete rows collapse into one null group before the shuffle. Counting after the shuffle,
    in the write stage, keeps the metrics exact when tasks are retried. If ``count_column`` is set,
    a column of that name holds the number of input rows merged into each staged row.
    """
    is_complete = F.isnotnull("row")
    observation = Observation()
    grouped_df = _deduplicate_with_counts(conformed_df, can_rescan)
    grouped_df = grouped_df.observe(
        observation,
        F.sum("count").alias("read"),
        F.sum(F.when(is_complete, F.col("count"))).alias("complete"),
        F.count("row").alias("kept"),
    )
    extra_columns = [F.col("count").alias(count_column)] if count_column else []
    staged_df = write(grouped_df.filter(is_complete).select("row.*", *extra_columns))
    n_read, n_complete, n_kept = (
        observation.get.get(name) or 0 for name in ("read", "complete", "kept")
    )
    return staged_df, StagingCounts(
        n_read, n_read - n_complete, n_complete - n_kept, n_kept
    )
