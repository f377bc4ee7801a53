"""Tests that run jobs on small synthetic datasets with hand-calculated expected results."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.plans import customers, quality, segmentation, statistics, warehouse
from orderloom.tables import PROFILES, SCALED_FEATURES, SEGMENT_CENTRES, SOURCES
from tests.records import customer, item, order, payment, product, seller
from tests.support import assert_same_rows, coerce_value


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes rows to Parquet by table name; omitted tables are empty."""

    def write_tables(**rows_by_table) -> str:
        for table in (*SOURCES, PROFILES, SEGMENT_CENTRES):
            records = [
                {
                    field.name: coerce_value(row.get(field.name), field.dataType)
                    for field in table.schema
                }
                for row in rows_by_table.get(table.name, [])
            ]
            arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
            pq.write_table(arrow_table, tmp_path / f"{table.name}.parquet")
        return str(tmp_path)

    return write_tables


def test_key_violations_and_duplicate_counts(spark, shop):
    folder = shop(
        sellers=[seller("s"), seller(" s"), seller("S"), seller("\t")],
        shop_orders=[order("o", customer_id=None)],
        products=[product("p")],
        order_items=[
            item("o", seller_id="s "),
            item("o", seller_id="s "),
            item("x", 2),
        ],
    )
    key_violations = [
        ("sellers", "s", None, 2, "duplicate"),
        ("sellers", None, None, 1, "null_key"),
        ("order_items", "o", 1, 2, "duplicate"),
    ]
    orphans = [
        ("order_items", "seller_id", "s ", 2),
        ("order_items", "order_id", "x", 1),
    ]
    assert_same_rows(quality.check_primary_keys(spark, folder), key_violations)
    assert_same_rows(quality.check_foreign_keys(spark, folder), orphans)
    assert ("order_items", 3, 1) in quality.repeated_row_counts(spark, folder).collect()


def test_reconciles_payments_against_item_totals(spark, shop):
    folder = shop(
        order_items=[
            item("a"),
            item("a"),
            item("a", 2),
            item("b", price=None),
            item("c"),
        ],
        order_payments=[
            payment("a"),
            payment("a", 2),
            payment("b"),
            payment("d", value=None),
        ],
    )
    expected = [
        ("a", Decimal(24), Decimal(24), Decimal(0), "matched"),
        ("b", Decimal(2), Decimal(12), Decimal(10), "overpaid"),
        ("c", Decimal(12), None, Decimal(-12), "no_payments"),
        ("d", None, Decimal(0), Decimal(0), "no_items"),
    ]
    assert_same_rows(quality.reconcile_payments(spark, folder), expected)


def test_staging_revenue_loss_classifies_items_by_first_matching_rule(spark, shop):
    items = [
        item("a"),
        item(" a"),
        item("x", price=None),
        item("x", 2, price=5),
        item("b"),
    ]
    folder = shop(
        shop_orders=[order("a"), order("b", delivery=None)], order_items=items
    )
    expected = [
        ("complete", 1, Decimal(12)),
        ("item_repeated", 1, Decimal(12)),
        ("item_incomplete", 1, Decimal(2)),
        ("order_unknown", 1, Decimal(7)),
        ("order_incomplete", 1, Decimal(12)),
    ]
    assert_same_rows(quality.staging_revenue_loss(spark, folder), expected)


def test_classifies_cancellation_stages(spark, shop):
    null_fields = {
        "before_approval": ("approval", "handover", "delivery"),
        "approved": ("handover", "delivery"),
        "with_carrier": ("delivery",),
        "delivered": (),
        "other": ("approval",),
    }
    orders = [
        order(name, status="canceled", **dict.fromkeys(null_fields[name]))
        for name in null_fields
    ]
    folder = shop(shop_orders=[*orders, order("shouted", status="CANCELED")])
    assert_same_rows(
        quality.cancellation_stages(spark, folder), [(n, n, 1) for n in null_fields]
    )
    statuses = quality.order_status_counts(spark, folder).collect()
    assert sorted(row[:2] for row in statuses) == [("CANCELED", 1), ("canceled", 5)]


def test_customer_location_uses_most_frequent_city_or_latest_on_tie(spark, shop):
    city_history = {"clear": "aab", "tied": "aabbc", "unknown": ["a", "b", None]}
    rows = [
        (f"{uid}{n}", uid, city)
        for uid, cities in city_history.items()
        for n, city in enumerate(cities)
    ]
    folder = shop(
        order_customers=[customer(*row) for row in rows],
        shop_orders=[order(key, key) for key, _, _ in rows],
    )
    actual = customers.customer_location(spark, folder).select(
        "customer_unique_id", "customer_city"
    )
    assert_same_rows(actual, [("clear", "a"), ("tied", "c"), ("unknown", None)])


def test_delivery_averages_are_weighted_by_payment_count_times_item_count(spark, shop):
    # Order a takes 4 days (on time, weight 2); order b takes 11 days (2 days late, weight 1).
    folder = shop(
        order_customers=[customer("c")],
        shop_orders=[order("a"), order("b", delivery="2024-01-12 09:00:00")],
        order_items=[item("a", price=8, freight=2), item("b", price=5, freight=5)],
        order_payments=[payment("a"), payment("a", 2)],
    )
    expected = ("person", 19 / 3, -8 / 3, 1 / 3, 0.3, 3.0, 8.0)
    assert_same_rows(customers.customer_delivery(spark, folder), [expected])


def test_subtotals_include_revenue_from_pruned_cells(spark, shop):
    folder = shop(
        order_customers=[customer("c")],
        products=[product("p"), product("q", "pens")],
        shop_orders=[order("o")],
        order_items=[item("o", price=98), item("o", 2, "q", price=17)],
        order_payments=[payment("o")],
    )
    cells = warehouse.sales_cube_rollups(spark, folder).where(
        "rolled_up IN (0, 1, 14, 15)"
    )
    expected = [
        (0, 2024, "boleto", "AA", "toys", Decimal(100), 1, 100.0),
        (1, 2024, "boleto", "AA", None, Decimal(119), 2, 59.5),
        (14, None, None, None, "toys", Decimal(100), 1, 100.0),
        (15, None, None, None, None, Decimal(119), 2, 59.5),
    ]
    assert_same_rows(cells, expected)


def test_cluster_composition_and_nominal_crosstabs(spark, shop):
    columns = ("profile_id", "monetary", "dominant_payment_type", "customer_state")
    rows = [(1, 0, "card", "AA"), (2, 0, "card"), (3, 0, "cash"), (4, 9, "cash", "AA")]
    origin = {"model_name": "kmeans", **dict.fromkeys(SCALED_FEATURES, 0)}
    centroids = [
        origin | {"centre_id": n, "cluster_no": n, "z_monetary": 2 * n} for n in (0, 1)
    ]
    profiles = [dict(zip(columns, row)) for row in rows]
    folder = shop(shopper_profiles=profiles, segment_centres=centroids)
    expected = [
        (0, "dominant_payment_type", "card", 2, 2 / 3),
        (0, "dominant_payment_type", "cash", 1, 1 / 3),
        (1, "dominant_payment_type", "card", 0, 0.0),
        (1, "dominant_payment_type", "cash", 1, 1.0),
        (0, "customer_state", "AA", 1, 1.0),
        (1, "customer_state", "AA", 1, 1.0),
    ]
    assert_same_rows(segmentation.cluster_composition(spark, folder), expected)
    cells = statistics.nominal_crosstabs(spark, folder).select(
        "label_a", "label_b", "customers"
    )
    assert_same_rows(cells, [("AA", "card", 1), ("AA", "cash", 1)])
