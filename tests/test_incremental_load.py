"""Test that incremental loads match keys exactly without unnecessary shuffling."""

import pytest

from orderloom.operators import joins, key_filter
from orderloom.warehouse.load import load
from orderloom.warehouse.schema import DIMENSIONS, FACT_SALES
from orderloom.warehouse.store import Warehouse
from tests.shuffles import measure_shuffle
from tests.support import assert_same_rows, make_table


def test_load_compares_existing_item_keys_grouped_by_order(spark, store, tmp_path):
    def make_facts(keys):
        return make_table(
            spark, FACT_SALES, *(dict(zip(FACT_SALES.key, key)) for key in keys)
        )

    old_keys = [("o", item_no) for item_no in range(-70, 4000)] + [
        (None, 1),
        ("p", None),
        ("q", 0),
    ]
    new_keys = [
        ("o", 4000),
        ("o", -71),
        ("o", None),
        (None, 65),
        ("", 1),
        ("p", 0),
        ("q", None),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.write(FACT_SALES.name, make_facts(old_keys))
    for dimension in DIMENSIONS:
        store.write(dimension.name, make_table(spark, dimension), "1")
    store.write(FACT_SALES.name, make_facts(old_keys + new_keys), "1")
    assert measure_shuffle(spark, lambda: load(store, warehouse)).rows < 1.2 * len(
        old_keys
    )
    assert_same_rows(
        warehouse.read(FACT_SALES.name).select(*FACT_SALES.key), old_keys + new_keys
    )


@pytest.mark.parametrize(
    ("words", "most_rows"), [(key_filter.MAX_WORDS, 2000), (1, 21_000)]
)
def test_large_batch_prefilters_table_before_shuffle(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    table_df = spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "id")
    batch_df = spark.range(0, 20_000, 100).selectExpr("string(nullif(id, 0)) AS key")

    def filter_and_verify():
        matched_df = joins.filter_by_batch_keys(table_df, batch_df, ["key"])
        assert_same_rows(matched_df.select("id"), zip(range(0, 20_000, 100)))

    assert measure_shuffle(spark, filter_and_verify).rows < most_rows
