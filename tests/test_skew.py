"""Tests that skew handling rebalances partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators import ordering, ranks, skew
from orderloom.operators.skew import HotKeys
from orderloom.plans import (
    customers,
    ingestion,
    quality,
    statistics,
    streams,
    warehouse,
)
from orderloom.session import session_settings
from tests.support import assert_same_rows, run_sql
from tests.test_jobs_against_sql import COLUMN_SUBSET_QUERIES, FULL_RESULT_QUERIES

ROWS = 600_000


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and adaptive execution so joins shuffle as on large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_dataframe(spark, hot_key):
    return spark.range(ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def fingerprint(df):
    return df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


@pytest.mark.parametrize(
    ("hot_key", "how"),
    [("7", "inner"), ("7", "left_semi"), ("-1", "left"), ("null", "left")],
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, shuffled_joins, hot_key, how
):
    df = make_skewed_dataframe(spark, hot_key)
    lookup = spark.range(1000).selectExpr("id % 900 AS key", "id AS payload")
    unsalted = df.join(lookup, "key", how)
    salted = skew.lookup_join(df, lookup, "key", how, spread_by=["id"])
    assert fingerprint(salted) == fingerprint(unsalted)
    assert largest_task_share(salted) < 0.2 < 1 / 3 < largest_task_share(unsalted)


def test_salted_join_distributes_duplicate_rows(spark, shuffled_joins):
    df = spark.range(0, 2 * ROWS, 1, 64).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key"
    )
    lookup = spark.range(1000).toDF("key")
    salted = skew.lookup_join(df, lookup, "key", "inner", spread_by=["key"])
    assert fingerprint(salted) == fingerprint(df)
    assert largest_task_share(salted) < 0.2


def test_repartitions_only_by_non_skewed_keys(spark):
    df = make_skewed_dataframe(spark, "7")
    hot_keys = HotKeys(df, "key", "id")
    assert hot_keys.is_skewed("key") and hot_keys.partition(df, "key") is df
    assert not hot_keys.is_skewed("id") and hot_keys.partition(df, "id") is not df


@pytest.mark.parametrize(
    "job",
    [
        warehouse.logistics_cube,
        warehouse.sales_cube_rollups,
        warehouse.logistics_cube_axis_totals,
        customers.customer_features,
        quality.items_of_suspect_products,
        quality.reconcile_payments,
        quality.staging_revenue_loss,
        statistics.spearman_matrix,
        statistics.nominal_associations,
        ingestion.ingest_item_files,
        streams.stream_late_deliveries,
    ],
)
def test_skew_optimized_plans_match_reference_sql(
    spark, data_dir, monkeypatch, shuffled_joins, executed_plans, job
):
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(ordering, "ONE_RANGE_BYTES", 0)
    monkeypatch.setattr(ranks, "MAX_BROADCAST_ROWS", 100)
    columns, expected = run_sql(
        data_dir, (FULL_RESULT_QUERIES | COLUMN_SUBSET_QUERIES)[job]
    )
    assert_same_rows(job(spark, data_dir).select(*columns), expected)
    # These two jobs have no join to salt; they must aggregate before the shuffle.
    if job in (quality.reconcile_payments, quality.staging_revenue_loss):
        assert not any("REPARTITION_BY_COL" in plan for plan in executed_plans)
    else:
        assert any("_salt" in plan for plan in executed_plans)
