import logging
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.operators.iceberg import PruningConfig, prune
from orderloom.plans import warehouse as jobs
from orderloom.sources.snapshots import MissingSnapshotError
from orderloom.tables import (
    CUSTOMERS,
    ITEMS,
    ORDER_FEED,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from orderloom.warehouse import changes, etl, star
from orderloom.warehouse.load import IntegrityError, load
from orderloom.warehouse.schema import DIM_SELLER, FACT_SALES, STAR
from orderloom.warehouse.store import Warehouse
from orderloom.workspace import scratch_root
from tests.records import customer, item, message, order, payment, product, seller
from tests.support import assert_same_rows, make_dataframe, make_table


def make_source_tables(spark, sellers, items):
    return {
        CUSTOMERS.name: make_table(spark, CUSTOMERS, customer("c")),
        PRODUCTS.name: make_table(spark, PRODUCTS, product("p")),
        ORDERS.name: make_table(spark, ORDERS, order("o"), order("unpaid")),
        PAYMENTS.name: make_table(spark, PAYMENTS, payment("o")),
        SELLERS.name: make_table(spark, SELLERS, *sellers),
        ITEMS.name: make_table(spark, ITEMS, *items),
    }


def inserted_counts(report):
    return {
        row.table_name: row.rows_inserted
        for row in report.collect()
        if row.rows_inserted
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_new_warehouse_has_empty_tables_with_declared_schema(warehouse):
    assert warehouse.row_counts() == {table.name: 0 for table in STAR}
    assert warehouse.preview(FACT_SALES.name).schema == FACT_SALES.schema


def test_incremental_load_preserves_surrogate_keys_and_remaps_new_facts(
    spark, lake, warehouse
):
    initial_sources = make_source_tables(
        spark, [seller("b", "Old"), seller("c")], [item("o", 1, seller_id="c")]
    )
    star.transform(initial_sources, lake.transformed)
    load(lake.transformed, warehouse)

    # Seller a sorts first and has two rows; seller b now has two rows, neither in the warehouse.
    sellers = [
        seller("a"),
        seller("a", "Elm"),
        seller("b"),
        seller("b", "Elm"),
        seller("c"),
    ]
    items = [
        item("o", 1, price=99),
        item("o", 2, seller_id="a"),
        item("unpaid", seller_id="b"),
    ]
    star.transform(
        make_source_tables(spark, sellers, [*items, item("lost")]), lake.transformed
    )
    assert inserted_counts(load(lake.transformed, warehouse)) == {
        "dim_seller": 2,
        "fact_sales": 4,
    }
    assert inserted_counts(load(lake.transformed, warehouse)) == {}

    assert_same_rows(
        warehouse.read("dim_seller").select("seller_key", "seller_id", "seller_city"),
        [(1, "b", "Old"), (2, "c", "Birch"), (3, "a", "Birch"), (4, "a", "Elm")],
    )
    assert_same_rows(
        warehouse.read("fact_sales").select(
            *FACT_SALES.key, "seller_key", "order_info_key"
        ),
        [
            ("o", 1, 2, 1),
            ("o", 2, 3, 1),
            ("o", 2, 4, 1),
            ("unpaid", 1, 1, 2),
            ("lost", 1, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("keys", "complaint"),
    [([1, 1], "seller_key is repeated"), ([2], "seller_key has no dimension")],
)
def test_load_rejects_key_violations(spark, lake, warehouse, keys, complaint):
    sellers = [{"seller_key": key, "seller_id": str(i)} for i, key in enumerate(keys)]
    lake.transformed.write(
        DIM_SELLER.name, make_table(spark, DIM_SELLER, *sellers), "1"
    )
    lake.transformed.write(
        FACT_SALES.name, make_table(spark, FACT_SALES, {"seller_key": 1}), "1"
    )
    with pytest.raises(IntegrityError, match=complaint):
        load(lake.transformed, warehouse)
    assert not any(warehouse.row_counts().values())


def test_load_reads_single_run_and_skips_missing_tables(spark, lake, warehouse, caplog):
    for version in ("1", "2"):
        sellers = make_table(
            spark, DIM_SELLER, {"seller_key": 1, "seller_id": f"run {version}"}
        )
        lake.transformed.write(DIM_SELLER.name, sellers, version)
    lake.transformed.write(
        FACT_SALES.name, make_table(spark, FACT_SALES, {"seller_key": 1}), "1"
    )

    assert inserted_counts(load(lake.transformed, warehouse)) == {
        "dim_seller": 1,
        "fact_sales": 1,
    }
    assert warehouse.read(DIM_SELLER.name).first().seller_id == "run 1"
    assert "dim_product has no snapshot" in caplog.text


def test_missing_dimension_snapshot_defers_only_dependent_facts(
    spark, lake, store, warehouse
):
    def load_without(missing_table, version):
        for name in updated_tables.keys() - {missing_table}:
            lake.transformed.write(name, updated_tables[name], version)
        return inserted_counts(load(lake.transformed, warehouse))

    star.transform(
        make_source_tables(spark, [seller("s")], [item("o")]), lake.transformed, "1"
    )
    load(lake.transformed, warehouse)
    items = [
        item("o", 2, seller_id="t"),
        item("later"),
        item("later", 2, product_id="unknown"),
    ]
    orders = make_table(
        spark, ORDERS, order("o"), order("later", approval="2024-01-02")
    )
    sources = make_source_tables(spark, [seller("s"), seller("t")], items) | {
        ORDERS.name: orders
    }
    updated_tables = star.transform(sources, store)

    assert load_without("dim_date", "2") == {"dim_seller": 1, "fact_sales": 1}
    assert load_without("dim_product", "3") == {"dim_date": 1, "fact_sales": 1}
    assert load_without(None, "4") == {"fact_sales": 1}


def test_change_feed_updates_only_affected_facts_and_recovers_from_failure(
    spark, lake, warehouse
):
    class FailingFactUpdateWarehouse(Warehouse):
        def replace_orders(self, facts):
            raise RuntimeError("stopped")

    sources = make_source_tables(
        spark, [seller("s")], [item("o"), item("unpaid"), item("late")]
    )
    etl.run_etl(lambda table: sources[table.name], lake, warehouse)
    lake.raw.write(changes.MERGED_ORDERS, sources[ORDERS.name])
    rows = [message(1, "o"), message(2, "unpaid", status=None), message(4, None)]
    feed = make_table(
        spark, ORDER_FEED, *rows, message(3, "late", delivery="2024-02-01")
    )
    with pytest.raises(RuntimeError, match="stopped"):
        changes.apply_feed(
            feed, lake, FailingFactUpdateWarehouse(spark, warehouse.location)
        )

    assert changes.apply_feed(feed, lake, warehouse) == 2
    corrected_feed = feed.union(make_table(spark, ORDER_FEED, message(5, "unpaid")))
    facts = warehouse.read(FACT_SALES.name).select("order_id", "order_info_key")
    assert_same_rows(facts, [("o", 1), ("unpaid", None), ("late", 3)])
    assert warehouse.read("logistics_cube").first().late_orders == 1
    assert changes.apply_feed(corrected_feed, lake, warehouse) == 1
    facts = warehouse.read(FACT_SALES.name).select("order_id", "order_info_key")
    assert_same_rows(facts, [("o", 1), ("unpaid", 2), ("late", 3)])

    warehouse.compact()
    compacted = Warehouse(spark, warehouse.location).read(FACT_SALES.name)
    assert_same_rows(compacted.select(facts.columns), facts.collect())
    assert len({path.rpartition("/")[0] for path in compacted.inputFiles()}) == 1


def test_cubes_reuse_star_schema_and_clean_up_scratch_files(spark, data_dir, lake):
    initial_paths = set(Path(scratch_root(spark)).iterdir())
    jobs.sales_cube(spark, data_dir, lake.root)
    assert jobs.logistics_cube(spark, data_dir, lake.root).count() > 0
    assert len(lake.transformed.finished(FACT_SALES.name)) == 1
    assert set(Path(scratch_root(spark)).iterdir()) == initial_paths


class FailingFactWriteWarehouse(Warehouse):
    """A warehouse that fails during execution of the fact table write."""

    def write(self, name, df):
        if name == FACT_SALES.name:
            df = df.withColumn("order_id", F.raise_error("stopped").cast("string"))
        return super().write(name, df)


def test_failed_etl_resumes_and_rebuild_replaces_existing_data(
    spark, lake, warehouse, caplog
):
    caplog.set_level(logging.INFO, logger="orderloom")
    sources = make_source_tables(spark, [seller("s")], [item("o"), item("o", 2)])
    failing_warehouse = FailingFactWriteWarehouse(spark, warehouse.location)
    with pytest.raises(Exception, match="stopped"):
        etl.run_etl(lambda table: sources[table.name], lake, failing_warehouse)
    assert "load: failed" in caplog.text
    assert warehouse.row_counts()["fact_sales"] == 0

    etl.run_etl(None, lake, warehouse, skip=["extract", "transform"])
    assert "extract: skipped" in caplog.text
    assert [warehouse.row_counts()[name] for name in ("dim_seller", "fact_sales")] == [
        1,
        2,
    ]

    sources = make_source_tables(spark, [], [item("o", 3, price=5)]) | {
        SELLERS.name: sources[SELLERS.name]
    }
    table_stats = etl.rebuild(lambda table: sources[table.name], lake, warehouse)
    assert_same_rows(
        table_stats.filter("table_name NOT LIKE 'dim%'"),
        [
            ("fact_sales", 1, Decimal(7)),
            ("sales_cube", 1, Decimal(7)),
            ("logistics_cube", 0, None),
        ],
    )
    etl.store_cubes(
        Warehouse(spark, warehouse.location), sales=PruningConfig(0.2, top_k=0)
    )
    assert warehouse.row_counts()["sales_cube"] == 0


def test_tables_can_be_queried_in_sql(spark, tmp_path):
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.write(DIM_SELLER.name, make_table(session, DIM_SELLER, {"seller_key": 7}))
    warehouse.create_views()
    sellers_without_sales = session.sql(
        "SELECT seller_key FROM dim_seller ANTI JOIN fact_sales USING (seller_key)"
    )
    assert_same_rows(sellers_without_sales, [(7,)])


def test_transform_requires_all_staged_snapshots(lake, warehouse):
    with pytest.raises(MissingSnapshotError, match="order_customers, sellers"):
        etl.run_etl(None, lake, warehouse, skip=["extract"])


def test_summarize_payments_uses_first_non_null_payment_type(spark):
    rows = [
        payment("o", 1, None, 1),
        payment("o", 2, "voucher", 3),
        payment("o", 3, "boleto", 2),
    ]
    assert_same_rows(
        star.summarize_payments(make_table(spark, PAYMENTS, *rows)),
        [("o", "voucher", 3)],
    )


@pytest.mark.parametrize(
    ("pruning", "kept"),
    [
        (PruningConfig(0.2), ["a"]),
        (PruningConfig(0.1, top_k=2), ["b", "c"]),
        (PruningConfig(0.1, top_k=3), ["b", "c", None]),
        (PruningConfig(0.11, top_k=2), ["b"]),
    ],
)
def test_prune_computes_exact_support_over_top_k_cells(spark, pruning, kept):
    rows = [("a", 1000, 10), ("b", 30, 50), (None, 4, 30), ("c", 3, 30)]
    cells = make_dataframe(spark, "axis string, total long, average long", rows)
    pruned = prune(cells, ["axis"], "total", F.col("average"), pruning)
    assert_same_rows(pruned.select("axis"), zip(kept))


@pytest.mark.parametrize("support", [0.09, 0.91, float("nan")])
def test_support_out_of_range_is_rejected(support):
    with pytest.raises(ValueError, match="support"):
        PruningConfig(support)
