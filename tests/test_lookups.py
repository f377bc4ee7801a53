"""Test that facts are not shuffled for unchanged surrogate keys or low-cardinality lookups."""

import pytest

from orderloom.operators.packed import build_packed_lookup
from orderloom.warehouse.load import load
from orderloom.warehouse.sales import sales_from_star
from orderloom.warehouse.schema import DIM_SELLER, DIMENSIONS, FACT_SALES
from orderloom.warehouse.store import Warehouse
from tests.shuffles import measure_shuffle
from tests.support import assert_same_rows, make_table


def test_resumed_load_and_sales_query_do_not_shuffle_facts(spark, store, tmp_path):
    sellers = [
        {"seller_key": i, "seller_id": str(i), "seller_state": f"S{i}"}
        for i in range(9)
    ]
    facts = [
        {"order_id": "o", "order_id_item": i, "seller_key": i % 9} for i in range(5000)
    ]
    for dimension in DIMENSIONS:
        dimension_rows = sellers if dimension is DIM_SELLER else []
        store.write(dimension.name, make_table(spark, dimension, *dimension_rows), "1")
    store.write(FACT_SALES.name, make_table(spark, FACT_SALES, *facts), "1")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load(store, warehouse, [DIM_SELLER])

    def resume_and_verify():
        load(store, warehouse)
        sales_df = sales_from_star(warehouse.star(), ["seller_state"])
        expected = [(i, f"S{i % 9}") for i in range(len(facts))]
        assert_same_rows(sales_df.select("order_id_item", "seller_state"), expected)

    assert measure_shuffle(spark, resume_and_verify).rows < len(facts) / 5


def test_packed_lookup_matches_left_join(spark):
    columns = (
        "nullif(id, 5) AS key",
        "string(nullif(id % 7, 0)) AS state",
        "id % 2 = 0 AS even",
    )
    lookup_df = spark.range(-130, 300).filter("id % 11 != 0").selectExpr(*columns)
    df = spark.range(-300, 500).selectExpr("id", "nullif(id, 1) AS key")
    actual_df = build_packed_lookup(lookup_df, "key").describe(df)
    expected_df = df.join(lookup_df, "key", "left")
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize(("key", "value"), [("id div 2", "1"), ("id", "id")])
def test_lookup_with_duplicate_keys_or_high_cardinality_is_not_packed(
    spark, key, value
):
    assert (
        build_packed_lookup(
            spark.range(3000).selectExpr(f"{key} AS key", f"{value} AS value"), "key"
        )
        is None
    )
