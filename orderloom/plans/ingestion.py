"""Ingestion jobs for source tables, landing files, the order feed and seller extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import folders, landing
from orderloom.sources.lake import Lake
from orderloom.sources.listing import unpack_files
from orderloom.sources.parquet import read_as_found, read_table
from orderloom.sources.snapshots import current_stamp
from orderloom.tables import (
    ITEMS,
    LAKE_FILES,
    LANDING_LINES,
    ORDER_FEED,
    ORDERS,
    SELLER_EXTRACTS,
)
from orderloom.warehouse import feed, sellers
from orderloom.warehouse.extract import extract
from orderloom.workspace import run_in_parallel, new_scratch_path, without_leftovers


def extract_and_stage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write staged snapshots of the six source tables and report how many rows were dropped."""
    return extract(
        partial(read_as_found, spark, data_dir), Lake.at(spark, lake_dir).staged
    )


def _prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    landing.unpack_lines(read_table(spark, data_dir, LANDING_LINES), landing_dir)
    return landing_dir


def _read_csv_files(spark: SparkSession, data_dir: str) -> landing.DelimitedFiles:
    return landing.split_headers_and_records(
        landing.scan_lines(spark.read, _prepare_landing_folder(spark, data_dir))
    )


@without_leftovers
def ingest_item_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load CSV item exports into one typed table and write the rejected data alongside it."""
    validation_result = landing.validate_delimited_files(
        _read_csv_files(spark, data_dir), ITEMS
    )
    store = Lake.at(spark, lake_dir).staged
    timestamp = current_stamp()
    write_tasks = {
        outcome: partial(store.write, f"item_files_{outcome}", df, timestamp)
        for outcome, df in validation_result._asdict().items()
    }
    return run_in_parallel(spark, write_tasks)["accepted"]


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's schema and compare it with the declared item schema."""
    return landing.infer_schemas(_read_csv_files(spark, data_dir), ITEMS)


def read_mixed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the format, size, record count and distinct order count of each landing file."""
    arrival_times = landing.get_file_arrival_times(
        read_table(spark, data_dir, LANDING_LINES)
    )
    report_df = folders.describe_folder(
        spark, _prepare_landing_folder(spark, data_dir), "order_id", arrival_times
    )
    return report_df.withColumnRenamed("distinct_ids", "distinct_orders")


@without_leftovers
def audit_lake_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    audited: str | None = None,
) -> DataFrame:
    """Check that every data file in a lake is fully readable and record any failure reasons.

    The ``audited`` lake is never modified; by default it is restored from the archived lake files.
    The full report, with failure reasons, is written to the ``lake_audit`` result in ``lake_dir``.
    """
    if audited is None:
        audited = new_scratch_path(spark, "lake")
        unpack_files(read_table(spark, data_dir, LAKE_FILES), audited)
    report_df = Lake.at(spark, lake_dir).results.write(
        "lake_audit", Lake(spark, audited).audit()
    )
    return report_df.drop("reason")


def stage_order_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse the text order feed and snapshot its distinct complete rows."""
    messages_df = read_as_found(spark, data_dir, ORDER_FEED)
    return feed.stage_feed(messages_df, Lake.at(spark, lake_dir).staged)


def merge_order_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the order feed into a snapshot of the orders table."""
    store = Lake.at(spark, lake_dir).staged
    store.write(ORDERS.name, read_table(spark, data_dir, ORDERS))
    return feed.merge_feed(read_table(spark, data_dir, ORDER_FEED), store)


@without_leftovers
def load_new_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the seller extracts, oldest first, into a dimension with stable surrogate keys."""
    store = Lake.at(spark, lake_dir).transformed
    extracts_df = read_table(spark, data_dir, SELLER_EXTRACTS)
    for extract_time in sellers.iter_extract_times(extracts_df):
        sellers.add_new_sellers(sellers.taken(extracts_df, "=", extract_time), store)
    return sellers.read_known_sellers(store)


def seller_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 address history from earlier seller extracts, then merge in the latest."""
    store = Lake.at(spark, lake_dir).transformed
    extracts_df = read_table(spark, data_dir, SELLER_EXTRACTS)
    latest_extract_time = extracts_df.selectExpr("max(extracted_at)").first()[0]
    if latest_extract_time is None:
        return sellers.merge_seller_history(extracts_df, store)
    sellers.merge_seller_history(
        sellers.taken(extracts_df, "<", latest_extract_time), store
    )
    return sellers.merge_seller_history(
        sellers.taken(extracts_df, "=", latest_extract_time), store
    )
