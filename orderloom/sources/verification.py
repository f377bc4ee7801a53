"""Detect corrupt files by reading each one in full with its own schema.

Spark's readers apply one schema to many files and can only fail on or silently skip corrupt ones.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.text import WHITE_SPACE
from orderloom.sources.listing import resolve_filesystem, file_suffix

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger Parquet files are split by row group across multiple tasks.
SPLIT_BYTES = 128 << 20
# Longer CSV fields are treated as unclosed quotes, which could otherwise exhaust a task's memory.
MAX_FIELD_CHARS = 64 << 20

_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError, csv.Error)
_VERIFICATION_SCHEMA = pa.schema(
    {"row_count": pa.int64(), "column_count": pa.int32(), "reason": pa.string()}
)

# Reads one split of an open file, given the split index and the number of splits.
SplitReader = Callable[[pa.NativeFile, int, int], Iterator[pa.RecordBatch]]


def verify_files(files: DataFrame, root: str) -> DataFrame:
    """Return ``row_count`` and ``column_count``, or a failure ``reason``, per CSV or Parquet file.

    A Parquet file is valid if every value decodes. A CSV file needs valid UTF-8, closed quotes, a
    header and no record with more fields than the header. Quoting makes CSV files unsplittable,
    so each is streamed by a single task.
    """
    csv_results, parquet_results = (
        _read_splits(
            files,
            root,
            suffix,
            partial(_verify_split, measure=measure),
            _VERIFICATION_SCHEMA,
        )
        for suffix, measure in (("csv", _measure_csv), ("parquet", _measure_parquet))
    )
    is_valid = F.min("reason").isNull()
    return (
        csv_results.union(parquet_results)
        .groupBy("file_path")
        .agg(
            F.when(is_valid, F.sum("row_count")).alias("row_count"),
            F.when(is_valid, F.max("column_count")).alias("column_count"),
            F.min("reason").alias("reason"),
        )
    )


def read_parquet_column(files: DataFrame, root: str, column: str) -> DataFrame:
    """Read one column of the listed Parquet files as a string ``value``; fail on corrupt files.

    The column is matched by trimmed name, regardless of type. Files without it yield nulls.
    """
    schema = pa.schema({"value": pa.string()})

    def read_split(
        file: pa.NativeFile, split: int, splits: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in _decode_row_groups(pq.ParquetFile(file), split, splits):
            names = [name.strip(WHITE_SPACE) for name in batch.schema.names]
            values = (
                batch[names.index(column)] if column in names else pa.nulls(len(batch))
            )
            yield pa.record_batch([values.cast(pa.string())], schema)

    return _read_splits(files, root, "parquet", read_split, schema)


def read_text_lines(files: DataFrame, root: str, suffix: str) -> DataFrame:
    """Read each ``line``, in order, from the listed files that have the given suffix.

    Use this for hidden files, which Spark's readers skip.
    """
    schema = pa.schema({"line": pa.string()})

    def read_split(
        file: pa.NativeFile, split: int, splits: int
    ) -> Iterator[pa.RecordBatch]:
        for lines in batched(
            io.TextIOWrapper(file, "utf-8-sig", errors="replace"), 8192
        ):
            yield pa.record_batch([[line.removesuffix("\n") for line in lines]], schema)

    return _read_splits(files, root, suffix, read_split, schema)


def _read_splits(
    files: DataFrame, root: str, suffix: str, read: SplitReader, schema: pa.Schema
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        for batch in batches:
            for path, split, splits in zip(*batch.to_pydict().values()):
                try:
                    with fs.open_input_file(f"{base_path}/{path}") as file:
                        for rows in read(file, split, splits):
                            yield rows.append_column(
                                "file_path", pa.repeat(path, len(rows))
                            )
                except _CORRUPT_FILE_ERRORS as error:
                    raise OSError(f"Cannot read {path}: {error}") from error

    splits = (
        F.floor(F.col("size_bytes") / SPLIT_BYTES) + 1
        if suffix == "parquet"
        else F.lit(1)
    )
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        files.where(file_suffix("file_path") == suffix)
        .select(
            "file_path",
            F.explode(F.sequence(F.lit(0), splits - 1)),
            splits.alias("splits"),
        )
        .repartition(num_partitions)
        .mapInArrow(
            read_partition, from_arrow_schema(schema).add("file_path", "string")
        )
    )


def _verify_split(
    file: pa.NativeFile,
    split: int,
    splits: int,
    measure: Callable[..., tuple[int, int]],
) -> Iterator[pa.RecordBatch]:
    try:
        result = dict(zip(_VERIFICATION_SCHEMA.names, measure(file, split, splits)))
    except _CORRUPT_FILE_ERRORS as error:
        result = {"reason": f"{type(error).__name__}: {error}"}
    yield pa.RecordBatch.from_pylist([result], _VERIFICATION_SCHEMA)


def _decode_row_groups(
    parquet: pq.ParquetFile, split: int, splits: int
) -> Iterator[pa.RecordBatch]:
    for group in range(split, parquet.num_row_groups, splits):
        remaining_rows = parquet.metadata.row_group(group).num_rows
        for batch in parquet.iter_batches(8192, [group], use_threads=False):
            batch.validate(full=True)
            remaining_rows -= len(batch)
            yield batch
        if remaining_rows:
            raise pa.ArrowInvalid(f"Row group {group} lacks {remaining_rows} rows")


def _measure_parquet(file: pa.NativeFile, split: int, splits: int) -> tuple[int, int]:
    parquet = pq.ParquetFile(file, page_checksum_verification=True)
    return sum(map(len, _decode_row_groups(parquet, split, splits))), len(
        parquet.schema_arrow
    )


def _measure_csv(file: pa.NativeFile, split: int, splits: int) -> tuple[int, int]:
    csv.field_size_limit(MAX_FIELD_CHARS)
    lines = io.TextIOWrapper(file, "utf-8-sig", newline="\n")
    records = filter(None, csv.reader(lines, strict=True))
    row_count = 0
    if not (header := next(records, None)):
        raise csv.Error("no header")
    for row_count, fields in enumerate(records, start=1):
        if len(fields) > len(header):
            raise csv.Error(f"record {row_count} has more fields than the header")
    return row_count, len(header)
