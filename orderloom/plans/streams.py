"""Backfills that replay full tables through a streaming job and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.staging import stage_without_deduplication
from orderloom.segmentation.centres import read_models
from orderloom.segmentation.scaler import Scaler
from orderloom.sources.landing import get_file_arrival_times
from orderloom.sources.parquet import read_table, read_tables
from orderloom.streaming.items import (
    ItemFileLoader,
    ItemStager,
    IncrementalSalesCube,
    PaymentReconciler,
)
from orderloom.streaming.orders import (
    CustomerPurchaseAggregator,
    LateDeliveryCounter,
    OrderUpserter,
)
from orderloom.streaming.replay import replay, replay_files
from orderloom.streaming.requests import SegmentRequestScorer
from orderloom.tables import (
    CUSTOMERS,
    ITEMS,
    LANDING_LINES,
    ORDER_FEED,
    ORDERS,
    PAYMENTS,
    PROFILES,
    SCORE_REQUESTS,
    SEGMENT_CENTRES,
)
from orderloom.workspace import materialize, new_scratch_path


def stream_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing CSV file once, inserting only the items that are not stored yet."""
    lines = read_table(spark, data_dir, LANDING_LINES)
    arrival_times = materialize(get_file_arrival_times(lines))
    job = ItemFileLoader(spark, new_scratch_path(spark, "stream"), arrival_times)
    return replay_files(job, lines, arrival_times)


def stream_stage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage item rows as they arrive and append each exactly once."""
    job = ItemStager(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, ITEMS))


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each order from a feed with late and duplicate messages."""
    job = OrderUpserter(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, ORDER_FEED))


def stream_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the sales cube as items arrive."""
    sources = read_tables(spark, data_dir)
    job = IncrementalSalesCube(
        spark, new_scratch_path(spark, "stream"), stage_without_deduplication(sources)
    )
    return replay(job, sources[ITEMS.name])


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the monthly late-delivery rate per customer state."""
    orders, customers = read_tables(spark, data_dir, (ORDERS, CUSTOMERS)).values()
    return replay(
        LateDeliveryCounter(spark, new_scratch_path(spark, "stream"), customers), orders
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each unique customer's order count, last purchase and spend."""
    customers, payments = read_tables(spark, data_dir, (CUSTOMERS, PAYMENTS)).values()
    job = CustomerPurchaseAggregator(
        spark, new_scratch_path(spark, "stream"), customers, payments
    )
    return replay(job, read_table(spark, data_dir, ORDERS))


def stream_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the item and payment streams and return orders with a non-zero balance."""
    items, payments = read_tables(spark, data_dir, (ITEMS, PAYMENTS)).values()
    return replay(
        PaymentReconciler(spark, new_scratch_path(spark, "stream")), items, payments
    )


def stream_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive and track each model's monthly segment distribution."""
    scaler = Scaler.fit(read_table(spark, data_dir, PROFILES))
    models = read_models(read_table(spark, data_dir, SEGMENT_CENTRES))
    job = SegmentRequestScorer(spark, new_scratch_path(spark, "stream"), scaler, models)
    return replay(job, read_table(spark, data_dir, SCORE_REQUESTS))
