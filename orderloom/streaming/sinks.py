"""Parquet sinks with exactly-once semantics for micro-batch writes.

Each batch writes one snapshot stamped with its batch ID and reads only earlier batches. Writes
are idempotent: if Spark retries a batch after a restart, the new snapshot supersedes the old one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderloom.sources.snapshots import SnapshotStore
from orderloom.tables import LONG, Table
from orderloom.workspace import run_in_parallel

# An aggregate function, such as F.sum or F.max, that merges a column's values across batches.
Combiner = Callable[[str], Column]


def _batch_stamp(batch_id: int) -> str:
    return f"{batch_id:020d}"


def _latest_value(column: str) -> Column:
    return F.max_by(column, "batch_id")


class AppendTable:
    """An append-only table with tiered compaction.

    Every ``fan_in``-th batch compacts the preceding batches into its own snapshot, and likewise
    for each power of ``fan_in``. Readers therefore open a logarithmic number of snapshots.
    """

    def __init__(self, store: SnapshotStore, table: Table, fan_in: int = 16):
        self.store = store
        self.table = table
        self.fan_in = fan_in

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch, compacting earlier snapshots when due."""
        df = df.to(self.table.schema)
        if paths_to_compact := self._live_paths(
            batch_id, since=self._first_covered(batch_id)
        ):
            df = df.union(self.store.read_paths(paths_to_compact, self.table.schema))
        self.store.write(self.table.name, df, _batch_stamp(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self.store.read_paths(self._live_paths(before), self.table.schema)

    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the earliest batch included in the snapshot for ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span

    def _live_paths(self, before: int | None, since: int = 0) -> list[str]:
        """Return snapshot paths covering each batch in ``[since, before)`` once, newest first."""
        paths, end = [], math.inf if before is None else before
        for snapshot in self.store.newest_first(
            self.table.name, lambda n: since <= int(n) < end
        ):
            paths.append(snapshot.path)
            end = self._first_covered(int(snapshot.stamp))
        return paths


class UpsertTable(AppendTable):
    """A keyed, merge-on-read table whose write cost scales with the number of changed rows.

    A batch writes one row per affected key. New keys are inserted; for existing keys, each column
    takes its latest value unless ``combiners`` specifies an aggregate function for it.
    The table is fully compacted every ``full_every`` batches, which bounds read amplification.
    """

    def __init__(
        self,
        store: SnapshotStore,
        table: Table,
        combiners: Mapping[str, Combiner] | None = None,
        full_every: int = 16,
    ):
        super().__init__(store, table)
        self.combine = combiners or {}
        self.full_every = full_every
        self._stored_schema = StructType([*table.schema, StructField("batch_id", LONG)])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must not contain duplicate keys."""
        versions = df.withColumn("batch_id", F.lit(batch_id)).to(self._stored_schema)
        if batch_id and batch_id % self.full_every == 0:
            versions = self._merged(
                versions.union(self._versions(self._live_paths(batch_id)))
            )
        self.store.write(self.table.name, versions, _batch_stamp(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read one row per key from the current table, or its state before the given batch ID."""
        paths = self._live_paths(before)
        versions = self._versions(paths)
        return (self._merged(versions) if len(paths) > 1 else versions).drop("batch_id")

    def _first_covered(self, batch_id: int) -> int:
        return batch_id if batch_id % self.full_every else 0

    def _versions(self, paths: list[str]) -> DataFrame:
        return self.store.read_paths(paths, self._stored_schema)

    def _merged(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versions.columns if name not in self.table.key
        ]
        aggs = (
            self.combine.get(name, _latest_value)(name).alias(name)
            for name in value_columns
        )
        return versions.groupBy(*self.table.key).agg(*aggs).to(self._stored_schema)


def write_all(outputs: Mapping[AppendTable, DataFrame], batch_id: int) -> None:
    """Write one batch to multiple tables in parallel."""
    writes = {
        table: partial(table.write, df, batch_id) for table, df in outputs.items()
    }
    run_in_parallel(next(iter(outputs)).store.spark, writes)
