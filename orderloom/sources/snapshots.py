"""Versioned, immutable snapshots used to pass tables between jobs.

A snapshot is stored in ``<root>/<table>/<stamp>@<attempt>`` and is committed once Spark writes
its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a job that fails partway
leaves earlier snapshots readable and is safe to rerun.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.filesystem import FileSystem
from orderloom.tables import Table

_FOLDER_NAME = re.compile(r"(?P<stamp>[0-9T]+)@(?P<attempt>[0-9T]+)")


class Snapshot(NamedTuple):
    """Snapshot metadata: ``stamp`` identifies the run and ``attempt`` is the write timestamp."""

    stamp: str
    attempt: str
    path: str


class MissingSnapshotError(FileNotFoundError):
    """Raised when one or more tables have no committed snapshot."""

    def __init__(self, root: str, tables: Sequence[str]):
        super().__init__(f"No finished snapshot of {', '.join(tables)} in {root}")


def format_stamp(timestamp: datetime) -> str:
    """Format a timestamp as a string that sorts chronologically."""
    return f"{timestamp.year:04d}{timestamp:%m%dT%H%M%S%f}"


def current_stamp() -> str:
    """Return the stamp for the current UTC time."""
    return format_stamp(datetime.now(timezone.utc))


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` even on clusters that disable the marker."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class SnapshotStore:
    """Reads and writes table snapshots under a root directory."""

    def __init__(self, spark: SparkSession, root: str, codec: str = "snappy"):
        self.spark = spark
        self.root = root
        self.codec = codec

    @cached_property
    def files(self) -> FileSystem:
        """The file system that stores the snapshots."""
        return FileSystem(self.spark, self.root)

    def new_path(self, table: str, stamp: str | None = None) -> str:
        """Return the path for a new snapshot. Reusing a stamp supersedes its earlier snapshot."""
        attempt = current_stamp()
        return f"{self.root}/{table}/{stamp or attempt}@{attempt}"

    def write(self, table: str, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Write a Parquet snapshot and return a DataFrame that reads it back."""
        path = self.new_path(table, stamp)
        writer_with_success_marker(df).parquet(path, compression=self.codec)
        return self.read_paths([path], df.schema)

    def newest_first(
        self, table: str, stamp_filter: Callable[[str], bool] = lambda stamp: True
    ) -> Iterator[Snapshot]:
        """Yield the latest committed snapshot per stamp matching ``stamp_filter``, newest first.

        Directories are checked for ``_SUCCESS`` lazily, as the iterator advances.
        """
        table_dir = f"{self.root}/{table}"
        last_stamp = None
        for name in reversed(self.files.subfolders(table_dir)):
            match = _FOLDER_NAME.fullmatch(name)
            if (
                not match
                or match["stamp"] == last_stamp
                or not stamp_filter(match["stamp"])
            ):
                continue
            if self.files.exists(f"{table_dir}/{name}/_SUCCESS"):
                last_stamp = match["stamp"]
                yield Snapshot(**match.groupdict(), path=f"{table_dir}/{name}")

    def finished(self, table: str) -> dict[str, str]:
        """Return committed snapshot paths keyed by stamp, oldest first."""
        return {
            snapshot.stamp: snapshot.path
            for snapshot in sorted(self.newest_first(table))
        }

    def latest(self, tables: Sequence[str]) -> dict[str, Snapshot]:
        """Return the latest committed snapshot of each table.

        Raises ``MissingSnapshotError`` listing every table that has none.
        """
        snapshots = {table: next(self.newest_first(table), None) for table in tables}
        if missing := [
            table for table, snapshot in snapshots.items() if snapshot is None
        ]:
            raise MissingSnapshotError(self.root, missing)
        return snapshots

    def latest_path(self, table: str) -> str | None:
        """Return the path of the latest committed snapshot, if there is one."""
        return next((snapshot.path for snapshot in self.newest_first(table)), None)

    def read_latest(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed snapshot, located by directory name without scanning data."""
        return self.read_paths([self.latest([table])[table].path], schema)

    def read_run(
        self, table: str, stamp: str | None, schema: StructType | None
    ) -> DataFrame:
        """Read the committed snapshot for ``stamp``, or the latest one if ``stamp`` is None."""
        for snapshot in self.newest_first(
            table, lambda candidate: stamp in (candidate, None)
        ):
            return self.read_paths([snapshot.path], schema)
        raise MissingSnapshotError(self.root, [table])

    def read_all_latest(self, tables: Sequence[Table]) -> dict[str, DataFrame]:
        """Read the latest committed snapshot of each table using its declared schema."""
        snapshots = self.latest([table.name for table in tables])
        return {
            t.name: self.read_paths([snapshots[t.name].path], t.schema) for t in tables
        }

    def read_paths(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        """Read the given snapshots into one DataFrame, which is empty if there are no paths."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)
