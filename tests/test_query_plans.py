"""Test predicate pushdown, scan pruning and shuffle reuse across operations on the same key."""

import re

from orderloom.operators.staging import stage_without_deduplication
from orderloom.plans import customers, quality
from orderloom.sources.parquet import read_tables
from orderloom.warehouse.sales import build_order_side
from tests.support import physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", physical_plan(df), re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = physical_plan(customers.customer_delivery(spark, data_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<customer_id:string,customer_unique_id:string>" in plan
    assert "payment_value" not in plan


def test_payments_are_scanned_only_for_payment_attributes(spark, data_dir):
    tables = stage_without_deduplication(read_tables(spark, data_dir))
    assert "order_payments" in physical_plan(build_order_side(tables, ["payment_type"]))
    assert "order_payments" not in physical_plan(
        build_order_side(tables, ["year", "customer_state"])
    )


def test_two_aggregations_on_unskewed_key_share_one_shuffle(spark, data_dir):
    assert count_shuffles(quality.reconcile_payments(spark, data_dir)) == 1
    assert count_shuffles(customers.customer_location(spark, data_dir)) == 1
