import logging
from datetime import datetime

import pytest

from orderloom.operators.drift import compare_values
from orderloom.operators.imputation import fill_from_lookalikes
from orderloom.plans import quality_sql
from orderloom.quality import cleaning
from orderloom.quality.repair import repair_orders, repair_products
from orderloom.sources.csv import write_csv
from orderloom.sources.parquet import read_table
from orderloom.sources.snapshots import MissingSnapshotError
from orderloom.tables import DELIVERED_AT, SHIPPED_AT, ORDERS, PRODUCTS, SOURCES
from tests.records import customer, item, order, payment, product, seller
from tests.support import assert_same_rows, make_dataframe, run_sql, make_table


def test_median_imputation_uses_only_positive_delays(spark):
    deliveries = {
        "10 hours": datetime(2024, 1, 2, 19),
        "20 hours": datetime(2024, 1, 3, 5),
        "at once": datetime(2024, 1, 2, 9),
        "backwards": datetime(2024, 1, 2, 4),
    }
    orders = make_table(
        spark,
        ORDERS,
        *(
            order(order_id, delivery=timestamp)
            for order_id, timestamp in deliveries.items()
        ),
    )
    repaired = dict(repair_orders(orders).select("order_id", DELIVERED_AT).collect())
    assert repaired == deliveries | {"backwards": datetime(2024, 1, 3, 0)}


def test_invalid_timestamps_of_undelivered_orders_are_nulled_but_not_imputed(spark):
    rows = [
        order("fine", status="canceled"),
        order("odd", status="canceled", handover="2020-01-01"),
    ]
    repaired = repair_orders(make_table(spark, ORDERS, *rows)).select(
        "order_id", SHIPPED_AT
    )
    assert_same_rows(repaired, [("fine", datetime(2024, 1, 2, 9)), ("odd", None)])


def test_imputes_only_when_matching_rows_have_one_distinct_value(spark):
    unchanged_rows = [(1, "kites", 1), (1, "kites", 3), (None, "hats", 1)]
    unchanged_rows += [(None, None, None), (2, None, None)]
    df = make_dataframe(
        spark,
        "box int, category string, photos int",
        [*unchanged_rows, (1, None, None)],
    )
    imputed = fill_from_lookalikes(df, ["box"], ["category", "photos"])
    assert_same_rows(imputed, [*unchanged_rows, (1, "kites", None)])


def test_large_catalogue_repair_matches_reference_sql(spark, data_dir, monkeypatch):
    products = read_table(spark, data_dir, PRODUCTS)
    monkeypatch.setattr(products, "count", lambda: 10**9)
    _, expected = run_sql(data_dir, quality_sql.REPAIRED_PRODUCTS)
    assert_same_rows(repair_products(products), expected)


def test_swapped_values_count_as_changed(spark):
    before = make_dataframe(
        spark, "id int, v string", [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "")]
    )
    after = make_dataframe(
        spark, "id int, v string", [(1, "b"), (1, "b"), (2, "a"), (3, None), (4, None)]
    )
    assert_same_rows(
        compare_values(before, after, ["id"]), [("id", 5, 0, 0, 0), ("v", 5, 1, 2, 4)]
    )


def test_clean_files_preserves_all_rows(spark, lake, caplog):
    caplog.set_level(logging.INFO, logger="orderloom")
    source_rows = [
        [customer("c", city=' "a",\n')],
        [seller("s", city="")],
        [product("p"), product("heavy", box=(40_000, 1, 1, 1))],
        [order("o"), order("undelivered", delivery=None)],
        [item("o"), item("o")],
        [payment("o")],
    ]
    raw_tables = {
        table.name: make_table(spark, table, *table_rows)
        for table, table_rows in zip(SOURCES, source_rows)
    }
    with pytest.raises(MissingSnapshotError):
        cleaning.clean_files(lake)
    for name, table in raw_tables.items():
        write_csv(table, lake.raw.new_path(name))

    report = cleaning.build_change_report(raw_tables, cleaning.clean_files(lake))
    assert_same_rows(
        report.filter("values_changed > 0"),
        [
            ("products", "product_weight_g", 2, 0, 0, 1),
            ("shop_orders", DELIVERED_AT, 2, 1, 0, 1),
        ],
    )
    assert "order_items: 2 rows, 1 of them repeats" in caplog.text
