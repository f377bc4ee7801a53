"""Test that orders absent from the change feed are not shuffled."""

from orderloom.tables import ORDER_FEED, ORDERS
from orderloom.warehouse.feed import merge_feed
from orderloom.warehouse.schema import FACT_SALES
from orderloom.warehouse.store import Warehouse
from tests.records import message, order
from tests.shuffles import measure_shuffle
from tests.support import assert_same_rows, make_table

IDS = [None, *map(str, range(3000))]


def test_reading_facts_shuffles_only_corrected_orders(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(
        FACT_SALES.name, make_table(spark, FACT_SALES, *({"order_id": x} for x in IDS))
    )
    for day in (1, 2):
        warehouse.replace_orders(
            make_table(spark, FACT_SALES, {"order_id": "7", "date_key": day})
        )

    def read_and_verify():
        facts_df = warehouse.read(FACT_SALES.name).select("order_id", "date_key")
        assert_same_rows(
            facts_df, [(order_id, 2 if order_id == "7" else None) for order_id in IDS]
        )

    assert measure_shuffle(spark, read_and_verify).rows < len(IDS) / 10


def test_merge_shuffles_only_orders_in_feed(spark, store):
    store.write(ORDERS.name, make_table(spark, ORDERS, *map(order, IDS)))
    rows = message(1, " 7 ", status="canceled"), message(2, "new"), message(3, None)
    feed_df = make_table(spark, ORDER_FEED, *rows)
    assert (
        measure_shuffle(spark, lambda: merge_feed(feed_df, store)).rows < len(IDS) / 10
    )
    expected = dict.fromkeys(IDS, "unchanged") | {"7": "updated", "new": "inserted"}
    assert_same_rows(
        store.read_latest(ORDERS.name).select("order_id", "outcome"), expected.items()
    )
