"""List and restore files on executors, using any filesystem that PyArrow supports.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, but
inventories and audits must include them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.tables import TEXT, schema_of
from orderloom.workspace import materialize, create_small_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders are repartitioned across tasks down to this depth; below it, a task lists a whole subtree.
_FAN_OUT_LEVELS = 2
_LISTING_SCHEMA = "file_path string, size_bytes long, modified_at timestamp_ntz"


def resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a path or URI to a PyArrow filesystem and a path within it."""
    if ":" not in folder.split("/")[0]:
        return pyarrow.fs.LocalFileSystem(), folder.rstrip("/")
    fs, path = pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs, path.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` with relative ``file_path``, ``size_bytes`` and ``modified_at``."""
    entries = create_small_dataframe(spark, [("",)], schema_of(file_path=TEXT))
    for depth in range(_FAN_OUT_LEVELS + 1):
        entries = entries.repartition("file_path") if depth else entries
        expand = partial(_expand_folders, root=root, recursive=depth == _FAN_OUT_LEVELS)
        entries = entries.mapInArrow(expand, _LISTING_SCHEMA)
    return materialize(entries)


def file_suffix(path_column: str) -> Column:
    """Extract the lowercase file extension, without the dot, from a column of paths."""
    return F.lower(F.regexp_extract(path_column, r"\.([^./]*)$", 1))


def unpack_files(archive: DataFrame, root: str) -> int:
    """Restore files under ``root`` from an archive table of ``file_path`` and ``content``.

    Returns the number of files. Writes are idempotent, so task retries are safe.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a plain relative path")
                fs.create_dir(f"{base_path}/{path}".rpartition("/")[0])
                with fs.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_path"])

    return (
        archive.select("file_path", "content")
        .mapInArrow(write, "file_path string")
        .count()
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder (an entry with no size) with its contents, passing files through."""
    fs, base_path = resolve_filesystem(root)
    fields = {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
    for batch in batches:
        entries = batch.to_pylist()
        files = [entry for entry in entries if entry.get("size_bytes") is not None]
        yield pa.RecordBatch.from_pylist(files, pa.schema(fields))
        for folder in (
            entry["file_path"] for entry in entries if entry.get("size_bytes") is None
        ):
            selector = pyarrow.fs.FileSelector(
                f"{base_path}/{folder}".rstrip("/"), True, recursive
            )
            children = [
                dict(
                    zip(
                        fields,
                        (entry.path[len(base_path) + 1 :], entry.size, entry.mtime),
                    )
                )
                for entry in fs.get_file_info(selector)
                if entry.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(children, pa.schema(fields))
