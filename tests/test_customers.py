import logging
from decimal import Decimal
from math import nan

import pytest

from orderloom.customers import dashboard, features
from orderloom.customers.dashboard import SegmentFilter
from orderloom.tables import (
    CUSTOMERS,
    FEATURES,
    ITEMS,
    CATEGORICAL_FEATURES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROFILES,
)
from tests.records import customer, item, order, payment, product
from tests.support import assert_same_rows, make_table


def make_source_tables(spark, customer_ids, items, payments):
    """Build source tables with one order per customer, using the customer ID as the order ID."""
    return {
        CUSTOMERS.name: make_table(
            spark, CUSTOMERS, *(customer(cid, cid) for cid in customer_ids)
        ),
        ORDERS.name: make_table(
            spark, ORDERS, *(order(cid, cid) for cid in customer_ids)
        ),
        PRODUCTS.name: make_table(spark, PRODUCTS, product("p")),
        ITEMS.name: make_table(spark, ITEMS, *items),
        PAYMENTS.name: make_table(spark, PAYMENTS, *payments),
    }


@pytest.mark.parametrize(("paired", "total_item"), [(True, 6), (False, 3)])
def test_split_payments_multiply_item_count_but_not_spend(spark, paired, total_item):
    payments = [payment("a", 1, value=60), payment("a", 2, value=40)]
    tables = make_source_tables(
        spark, ["a"], [item("a", item_no) for item_no in (1, 2, 3)], payments
    )
    features_df = features.build_customer_features(tables, paired).select(
        "frequency", "monetary", "total_item"
    )
    assert_same_rows(features_df, [(1, Decimal(100), total_item)])


def test_large_order_is_weighted_to_avoid_join_explosion(spark):
    tables = make_source_tables(spark, ["a"], [item("a")], [payment("a")])
    for name in (ITEMS.name, PAYMENTS.name):
        tables[name] = (
            tables[name].selectExpr("*", "explode(sequence(1, 100000))").drop("col")
        )
    assert features.compute_basket_features(tables).first().total_item == 10**10


def test_identical_features_are_deduplicated_only_in_export(spark, store, caplog):
    caplog.set_level(logging.INFO, logger="orderloom")
    tables = make_source_tables(
        spark,
        ["a", "b", "unpaid"],
        [item("a"), item("b")],
        [payment("a"), payment("b")],
    )
    stored_df = features.write_features(tables, store)
    features.export_features(stored_df, store)

    exported_df = spark.read.csv(
        store.latest_path(features.FEATURE_EXPORT), header=True
    )
    assert (stored_df.count(), exported_df.count()) == (2, 1)
    assert exported_df.columns == [*FEATURES, *CATEGORICAL_FEATURES]
    assert "1 people have no dominant payment type" in caplog.text


def test_features_require_all_input_tables(spark):
    with pytest.raises(ValueError, match="products"):
        features.build_customer_features({ORDERS.name: make_table(spark, ORDERS)})


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (SegmentFilter(values={"customer_state": []}), [0, 1, 2, 3, 4]),
        (SegmentFilter(values={"customer_state": ["AA"]}), [0, 1]),
        (SegmentFilter(ranges={"monetary": (10, 30)}), [0, 1, 2]),
        (SegmentFilter(high_value=True), [1, 2]),
        (SegmentFilter(values={"customer_state": ["ZZ"]}, high_value=True), []),
    ],
)
def test_segment_filters(spark, wanted, ids):
    values = [("AA", 10), ("AA", 30), ("BB", 30), (None, nan), ("BB", None)]
    rows = [
        {"profile_id": i, "customer_state": state, "monetary": spend}
        for i, (state, spend) in enumerate(values)
    ]
    segment_df = dashboard.select_segment(make_table(spark, PROFILES, *rows), wanted)
    assert sorted(row.profile_id for row in segment_df.collect()) == ids


def test_overview_returns_summary_row_for_empty_segment(spark):
    overview_df = dashboard.overview(make_table(spark, PROFILES))
    assert_same_rows(overview_df, [("all", "all", 0, *[None] * 5)])
