"""Jobs that build the star schema, the warehouse and its cubes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.iceberg import PruningConfig, compute_axis_totals
from orderloom.operators.staging import get_complete_rows, stage_without_deduplication
from orderloom.sources.csv import write_csv
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.lake import Lake
from orderloom.sources.parquet import read_as_found, read_table, read_tables, table_path
from orderloom.tables import (
    CATEGORY,
    CUSTOMERS,
    ITEMS,
    ORDER_FEED,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SOURCES,
    Frames,
    Table,
)
from orderloom.warehouse import changes, cubes, etl, routes, star
from orderloom.warehouse.extract import extract
from orderloom.warehouse.sales import sales_from_sources, sales_from_star
from orderloom.warehouse.schema import (
    DIMENSIONS,
    FACT_SALES,
    LOGISTICS_CUBE,
    SALES_CUBE,
    STAR,
)
from orderloom.warehouse.store import Warehouse
from orderloom.workspace import new_scratch_path, without_leftovers

_SALE_ATTRIBUTES = (
    "full_date",
    "customer_unique_id",
    "customer_state",
    "seller_state",
    CATEGORY,
    "order_status",
    "payment_type",
    "is_late_delivery",
)


def _complete(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return get_complete_rows(read_table(spark, data_dir, table), table)


def _complete_sources(spark: SparkSession, data_dir: str) -> Frames:
    return stage_without_deduplication(read_tables(spark, data_dir))


def _stored_star(spark: SparkSession, data_dir: str, lake: Lake) -> Frames:
    """Reuse the latest star schema snapshot if its input fingerprint matches, else rebuild it."""
    fs = FileSystem(spark, data_dir)
    store = lake.transformed
    fingerprint = fs.fingerprint([table_path(data_dir, table) for table in SOURCES])
    latest = next(store.newest_first(FACT_SALES.name), None)
    if latest and store.files.exists(f"{latest.path}/_INPUTS-{fingerprint}"):
        return {
            table.name: store.read_run(table.name, latest.stamp, table.schema)
            for table in STAR
        }
    star_tables = star.transform(_complete_sources(spark, data_dir), store)
    store.files.write_text(
        f"{store.latest_path(FACT_SALES.name)}/_INPUTS-{fingerprint}", data_dir
    )
    return star_tables


def _get_facts_with_attributes(warehouse: Warehouse) -> DataFrame:
    sales = sales_from_star(warehouse.star(), _SALE_ATTRIBUTES)
    return sales.select(*FACT_SALES.key, *_SALE_ATTRIBUTES, "total_item_value")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with gapless surrogate keys independent of row order."""
    return star.customer_dimension(_complete(spark, data_dir, CUSTOMERS))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension with gapless surrogate keys independent of row order."""
    return star.seller_dimension(_complete(spark, data_dir, SELLERS))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, including package volume."""
    return star.product_dimension(_complete(spark, data_dir, PRODUCTS))


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order's first payment type and maximum instalment count."""
    return star.summarize_payments(_complete(spark, data_dir, PAYMENTS))


def dim_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junk dimension of status, first payment type, maximum instalments and late flag."""
    orders, payments = (
        _complete(spark, data_dir, table) for table in (ORDERS, PAYMENTS)
    )
    return star.order_info_dimension(
        star.with_payments(star.select_order_attributes(orders), payments)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the approval dates of orders with no missing values."""
    return star.date_dimension(
        star.select_order_attributes(_complete(spark, data_dir, ORDERS))
    )


@without_leftovers
def transform_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extract to staged snapshots, build the star schema and return the written fact table."""
    lake = Lake.at(spark, lake_dir)
    extract(partial(read_table, spark, data_dir), lake.staged)
    return etl.transform_latest(lake)[FACT_SALES.name]


def run_etl_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop after loading the dimensions, then resume without re-extracting.

    Returns the stored facts joined with their dimension attributes.
    """
    read_source = partial(read_as_found, spark, data_dir)
    lake = Lake.scratch(spark)
    location = new_scratch_path(spark, "warehouse")
    etl.run_etl(read_source, lake, Warehouse(spark, location), tables=DIMENSIONS)

    warehouse = Warehouse(spark, location)
    etl.run_etl(read_source, lake, warehouse, skip=["extract"])
    return _get_facts_with_attributes(warehouse)


def apply_order_changes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load the warehouse, then apply the order change feed to its facts and cubes.

    Returns the stored facts joined with their dimension attributes.
    """
    lake = Lake.at(spark, lake_dir)
    warehouse = Warehouse(spark, location or f"{lake.root}/warehouse")
    etl.rebuild(partial(read_as_found, spark, data_dir), lake, warehouse)
    lake.raw.write(changes.MERGED_ORDERS, read_table(spark, data_dir, ORDERS))
    changes.apply_feed(read_table(spark, data_dir, ORDER_FEED), lake, warehouse)
    return _get_facts_with_attributes(warehouse)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    location: str | None = None,
    sales: PruningConfig = cubes.SALES_PRUNING,
    logistics: PruningConfig = cubes.LOGISTICS_PRUNING,
) -> DataFrame:
    """Rebuild the warehouse, including both cubes, and report the size of each table.

    ``location`` defaults to the ``warehouse`` directory under the lake root.
    """
    lake = Lake.at(spark, lake_dir)
    warehouse = Warehouse(spark, location or f"{lake.root}/warehouse")
    return etl.rebuild(
        partial(read_as_found, spark, data_dir), lake, warehouse, sales, logistics
    )


@without_leftovers
def sales_cube(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    pruning: PruningConfig = cubes.SALES_PRUNING,
) -> DataFrame:
    """Write the cube of high-value sales by year, payment type, state and category.

    Builds and stores the star schema first if no up-to-date snapshot exists.
    """
    lake = Lake.at(spark, lake_dir)
    star_tables = _stored_star(spark, data_dir, lake)
    sales = sales_from_star(star_tables, SALES_CUBE.key)
    return lake.results.write(SALES_CUBE.name, cubes.sales_cube(sales, pruning))


@without_leftovers
def logistics_cube(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    pruning: PruningConfig = cubes.LOGISTICS_PRUNING,
) -> DataFrame:
    """Write the cube of high-freight late deliveries by route, year and category.

    Builds and stores the star schema first if no up-to-date snapshot exists.
    """
    lake = Lake.at(spark, lake_dir)
    star_tables = _stored_star(spark, data_dir, lake)
    late_sales = sales_from_star(star_tables, LOGISTICS_CUBE.key, late_only=True)
    return lake.results.write(
        LOGISTICS_CUBE.name, cubes.logistics_cube(late_sales, pruning)
    )


def _publish_and_rank(
    lake: Lake, cube: Table, cells: DataFrame, measure: str
) -> DataFrame:
    stored_cells = lake.results.write(cube.name, cells)
    write_csv(stored_cells, lake.results.new_path(f"{cube.name}_csv"))
    return compute_axis_totals(stored_cells, cube.key, measure)


def sales_cube_axis_totals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    pruning: PruningConfig = cubes.DASHBOARD_PRUNING,
) -> DataFrame:
    """Store and export the dashboard's sales cube, and rank revenue totals per dimension."""
    sales = sales_from_sources(_complete_sources(spark, data_dir), SALES_CUBE.key)
    cells = cubes.sales_cube(sales, pruning)
    return _publish_and_rank(
        Lake.at(spark, lake_dir), SALES_CUBE, cells, "total_revenue"
    )


def logistics_cube_axis_totals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    pruning: PruningConfig = cubes.DASHBOARD_PRUNING,
) -> DataFrame:
    """Store and export the dashboard's logistics cube, and rank late-order totals per dimension."""
    sales = sales_from_sources(
        _complete_sources(spark, data_dir), LOGISTICS_CUBE.key, late_only=True
    )
    cells = cubes.logistics_cube(sales, pruning)
    return _publish_and_rank(
        Lake.at(spark, lake_dir), LOGISTICS_CUBE, cells, "late_orders"
    )


def sales_cube_rollups(
    spark: SparkSession, data_dir: str, support: float = cubes.DASHBOARD_PRUNING.support
) -> DataFrame:
    """Aggregate the sales cube at every grouping level so drill-downs show correct subtotals."""
    sales = sales_from_sources(_complete_sources(spark, data_dir), SALES_CUBE.key)
    return cubes.build_sales_rollups(sales, support)


def approx_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct late orders per route, per seller state and overall."""
    tables = (ORDERS, ITEMS, SELLERS, CUSTOMERS)
    staged = stage_without_deduplication(read_tables(spark, data_dir, tables), tables)
    return routes.estimate_late_orders_by_route(routes.get_late_items(staged))
