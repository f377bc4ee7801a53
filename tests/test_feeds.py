from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.operators.staging import SchemaError
from orderloom.tables import ORDER_FEED, ORDERS, SELLER_EXTRACTS
from orderloom.warehouse import feed, sellers
from tests.records import message, order, seller
from tests.support import assert_same_rows, make_table


def make_seller_extract(spark, day, **cities):
    rows = [
        seller(seller_id, city, extracted_at=f"2024-01-0{day}")
        for seller_id, city in cities.items()
    ]
    return make_table(spark, SELLER_EXTRACTS, *rows)


def test_merge_is_idempotent_and_quarantines_blank_order_ids(spark, store):
    store.write(
        ORDERS.name,
        make_table(spark, ORDERS, order("same"), order("old"), order("quiet")),
    )
    rows = [
        message(1, "same"),
        message(2, "old", status=""),
        message(3, "new"),
        message(4, " "),
    ]
    feed_df = make_table(spark, ORDER_FEED, *rows)

    merged_df = feed.merge_feed(feed_df, store)
    assert dict(merged_df.select("order_id", "outcome").collect()) == {
        "same": "unchanged",
        "old": "updated",
        "new": "inserted",
        "quiet": "unchanged",
    }
    assert [
        row.message_id for row in store.read_latest(feed.QUARANTINE_TABLE).collect()
    ] == [4]
    unchanged_rows = merged_df.withColumn("outcome", F.lit("unchanged")).collect()
    assert_same_rows(feed.merge_feed(feed_df, store), unchanged_rows)


def test_failed_merge_leaves_table_unchanged(spark, store):
    original_df = store.write(ORDERS.name, make_table(spark, ORDERS, order("o")))
    feed_df = store.write("feed", make_table(spark, ORDER_FEED, message(1, "o")))
    with pytest.raises(Exception, match="stopped"):
        error_expr = F.raise_error("stopped").cast("string")
        feed.merge_feed(feed_df.withColumn("order_status", error_expr), store)
    assert_same_rows(store.read_latest(ORDERS.name), original_df.collect())


def test_stage_feed_requires_order_id_column(spark, store):
    with pytest.raises(SchemaError, match="order_id"):
        feed.stage_feed(make_table(spark, ORDER_FEED).drop("order_id"), store)


def test_extracts_are_archived_by_extraction_timestamp(spark, store):
    latest_df = make_seller_extract(spark, 2, a=" padded ")
    timestamps = sellers.archive_extracts(
        latest_df.union(make_seller_extract(spark, 1, b="x")), store
    )
    assert timestamps == [datetime(2024, 1, 1), datetime(2024, 1, 2)]
    assert_same_rows(store.read_latest(SELLER_EXTRACTS.name), latest_df.collect())


def test_seller_surrogate_keys_are_stable_across_loads(spark, store):
    second_extract_df = make_seller_extract(spark, 2, a="x", b="moved", c="x")
    extracts = [
        make_seller_extract(spark, 1, b="x", c="x"),
        second_extract_df,
        second_extract_df,
    ]
    assert [sellers.add_new_sellers(extract_df, store) for extract_df in extracts] == [
        2,
        1,
        0,
    ]
    sellers_df = sellers.read_known_sellers(store).select(
        "seller_key", "seller_id", "seller_city"
    )
    assert_same_rows(sellers_df, [(1, "b", "x"), (2, "c", "x"), (3, "a", "x")])


def test_seller_history_merge_is_idempotent(spark, store):
    extracts = [
        make_seller_extract(spark, day, a=city)
        for day, city in enumerate("xyx", start=1)
    ]
    for extract_df in extracts:
        history_df = sellers.merge_seller_history(extract_df, store)
    versions_df = history_df.select("version_no", "seller_city", "is_current")
    assert_same_rows(versions_df, [(1, "x", False), (2, "y", False), (3, "x", True)])
    for extract_df in extracts[1:]:
        assert_same_rows(
            sellers.merge_seller_history(extract_df, store), history_df.collect()
        )


def test_late_arriving_extract_does_not_change_current_address(spark, store):
    for day, city in ((1, "x"), (3, "x"), (2, "y")):
        history_df = sellers.merge_seller_history(
            make_seller_extract(spark, day, a=city), store
        )
    assert_same_rows(
        history_df.select("version_no", "seller_city", "is_current"), [(1, "x", True)]
    )
