"""Cleaning job that repairs the raw tables and reports what changed."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.drift import compare_values
from orderloom.operators.reshape import union_all
from orderloom.quality.repair import repair_orders, repair_products
from orderloom.quality.structure import count_duplicate_rows
from orderloom.sources.csv import read_csv, write_csv
from orderloom.sources.lake import Lake
from orderloom.sources.snapshots import SnapshotStore, current_stamp
from orderloom.tables import ORDERS, PRODUCTS, SOURCES, Frames, Table
from orderloom.workspace import run_in_parallel, materialize

log = logging.getLogger(__name__)

REPAIR_FUNCTIONS = {PRODUCTS.name: repair_products, ORDERS.name: repair_orders}


def clean_tables(raw: Frames, cleaned_store: SnapshotStore) -> dict[str, DataFrame]:
    """Repair and store products and orders, and return ``raw`` with those tables replaced."""
    run_timestamp = current_stamp()

    def clean_table(name: str) -> DataFrame:
        return cleaned_store.write(
            name, REPAIR_FUNCTIONS[name](raw[name]), run_timestamp
        )

    tasks = {
        name: partial(clean_table, name) for name in REPAIR_FUNCTIONS if name in raw
    }
    return {**raw, **run_in_parallel(cleaned_store.spark, tasks)}


def read_csv_tables(store: SnapshotStore) -> dict[str, DataFrame]:
    """Read the latest CSV snapshot of each of the six source tables; fail if any is missing."""
    snapshots = store.latest([table.name for table in SOURCES])

    def read_snapshot(table: Table) -> DataFrame:
        return read_csv(store.spark, snapshots[table.name].path, table)

    return run_in_parallel(
        store.spark, {table.name: partial(read_snapshot, table) for table in SOURCES}
    )


def clean_files(lake: Lake) -> dict[str, DataFrame]:
    """Write cleaned copies of the six raw CSV exports, then read them back and return them.

    No rows are dropped; duplicates are only logged. The new snapshots supersede earlier ones.
    """
    raw, run_timestamp = read_csv_tables(lake.raw), current_stamp()
    # A repair scans its table several times, which is far cheaper on Parquet than on CSV.
    raw |= run_in_parallel(
        lake.spark, {name: partial(materialize, raw[name]) for name in REPAIR_FUNCTIONS}
    )

    def clean_table(name: str) -> None:
        df = (
            REPAIR_FUNCTIONS[name](raw[name]) if name in REPAIR_FUNCTIONS else raw[name]
        )
        write_csv(df, lake.cleaned.new_path(name, run_timestamp))

    def log_duplicates() -> None:
        for row in count_duplicate_rows(raw).collect():
            log.info("%s: %d rows, %d of them repeats", *row)

    run_in_parallel(
        lake.spark,
        {"repeats": log_duplicates} | {n: partial(clean_table, n) for n in raw},
    )
    return read_csv_tables(lake.cleaned)


def build_change_report(before: Frames, after: Frames) -> DataFrame:
    """Report row counts, nulls before and after, and changed values per table and column."""

    def compare_table(table: Table) -> DataFrame:
        changes = compare_values(before[table.name], after[table.name], table.key)
        return changes.select(F.lit(table.name).alias("table_name"), "*")

    spark = before[ORDERS.name].sparkSession
    reports = run_in_parallel(
        spark, {table.name: partial(compare_table, table) for table in SOURCES}
    )
    return union_all(reports.values())
