"""Order analytics for online marketplaces."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.customers import dashboard, features, reports
from orderloom.operators.iceberg import PruningConfig
from orderloom.operators.staging import with_declared_types
from orderloom.plans.catalog import JOBS, get_job_description, accepts_parameter
from orderloom.segmentation import scoring, training
from orderloom.session import build_session
from orderloom.sources.csv import read_csv
from orderloom.sources.jdbc import Database
from orderloom.sources.lake import Lake
from orderloom.sources.landing import scan_lines
from orderloom.sources.parquet import read_as_found
from orderloom.streaming.items import ItemFileLoader
from orderloom.tables import ORDER_FEED, ORDERS, SCORE_REQUESTS
from orderloom.warehouse import changes, cubes, etl
from orderloom.warehouse.extract import Source
from orderloom.warehouse.store import Warehouse
from orderloom.workspace import temporary_steps

_DEFAULT_PRUNING = {"sales": cubes.SALES_PRUNING, "logistics": cubes.LOGISTICS_PRUNING}


def run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job and show or write its result."""
    optional_args = {
        "lake_dir": (options.lake, "stores nothing in a lake"),
        "feature_file": (options.features, "reads no feature file"),
        "models_dir": (options.models, "uses no saved models"),
        "wanted": (_build_segment_filter(options), "takes no filters"),
    }
    job_kwargs = {
        parameter: value for parameter, (value, _) in optional_args.items() if value
    }
    for parameter in job_kwargs:
        if not accepts_parameter(options.name, parameter):
            raise SystemExit(f"{options.name} {optional_args[parameter][1]}")
    result = JOBS[options.name](spark, options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def run_etl(spark: SparkSession, options: Namespace) -> None:
    """Run an incremental ETL load."""
    warehouse = Warehouse(spark, options.warehouse)
    etl.run_etl(
        _make_source_reader(spark, options),
        Lake(spark, options.lake),
        warehouse,
        options.skip,
    )


def store_cubes(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the sales and logistics cubes in the warehouse."""
    pruning_configs = _build_pruning_configs(options)
    etl.store_cubes(Warehouse(spark, options.warehouse), *pruning_configs)


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Run a full refresh of the warehouse and write both cubes."""
    pruning_configs = _build_pruning_configs(options)
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    etl.rebuild(
        _make_source_reader(spark, options), lake, warehouse, *pruning_configs
    ).orderBy("table_name").show()


def apply_changes(spark: SparkSession, options: Namespace) -> None:
    """Apply the order change feed to a loaded warehouse and its cubes."""
    read_source = _make_source_reader(spark, options)
    lake = Lake(spark, options.lake)
    if lake.raw.latest_path(changes.MERGED_ORDERS) is None:
        lake.raw.write(
            changes.MERGED_ORDERS, with_declared_types(read_source(ORDERS), ORDERS)
        )
    messages = with_declared_types(read_source(ORDER_FEED), ORDER_FEED)
    changes.apply_feed(
        messages,
        lake,
        Warehouse(spark, options.warehouse),
        *_build_pruning_configs(options),
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the warehouse's loads and corrections into one snapshot per table."""
    Warehouse(spark, options.warehouse).compact()


def show_tables(spark: SparkSession, options: Namespace) -> None:
    """Show the size of each warehouse table, or preview a single table."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.preview:
        warehouse.preview(options.preview).show()
    else:
        warehouse.summary().orderBy("table_name").show()


def show_inventory(spark: SparkSession, options: Namespace) -> None:
    """List the data files in each layer of the lake."""
    Lake(spark, options.lake).inventory().show(truncate=False)


def audit_lake(spark: SparkSession, options: Namespace) -> None:
    """Read every data file in the lake, write the audit results and show unreadable files."""
    lake = Lake(spark, options.lake)
    unreadable_files = lake.results.write("lake_audit", lake.audit()).filter(
        "NOT readable"
    )
    unreadable_files.select("file_path", "reason").show(100, truncate=False)


def build_features(spark: SparkSession, options: Namespace) -> None:
    """Clean the source tables, then write and export the customer features."""
    read_source = _make_source_reader(spark, options)
    lake = Lake(spark, options.lake)
    raw = {
        table.name: with_declared_types(read_source(table), table)
        for table in features.FEATURE_INPUTS
    }
    features.export_features(features.repair_and_store(raw, lake), lake.results)


def show_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write and show the dashboard panels for a segment of the latest feature file."""
    lake = Lake(spark, options.lake)
    customers = _read_latest_feature_file(lake)
    segment_filter = _build_segment_filter(options)
    reports.refresh_panels(
        customers, lake.results, segment_filter, options.medians
    ).show(50)
    lake.results.read_latest(reports.KPI_TABLE).show()


def show_analysis(spark: SparkSession, options: Namespace) -> None:
    """Write and show the statistical report for the latest feature file."""
    lake = Lake(spark, options.lake)
    reports.analyse_features(_read_latest_feature_file(lake), lake.results).show(100)


def train_models(spark: SparkSession, options: Namespace) -> None:
    """Train, save and compare the segmentation models on the latest feature table."""
    lake = Lake(spark, options.lake)
    customers = lake.results.read_latest(features.FEATURE_TABLE)
    trained_models = training.train(customers, features.CUSTOMER_KEY, lake.models)
    training.label_and_evaluate(
        customers, features.CUSTOMER_KEY, trained_models, lake.results
    )
    lake.results.read_latest(training.COMPARISON_TABLE).show()


def label_customers(spark: SparkSession, options: Namespace) -> None:
    """Write each customer's segment and persona, as predicted by a saved model."""
    lake = Lake(spark, options.lake)
    customers = lake.results.read_latest(features.FEATURE_TABLE)
    labelled = training.store_segments(
        customers, features.CUSTOMER_KEY, lake, options.model
    )
    labelled.groupBy("cluster_no", "persona").count().orderBy("cluster_no").show()


def score_requests(spark: SparkSession, options: Namespace) -> None:
    """Score each manually entered customer with the requested saved model and write the results."""
    lake = Lake(spark, options.lake)
    requests = with_declared_types(
        _make_source_reader(spark, options)(SCORE_REQUESTS), SCORE_REQUESTS
    )
    lake.results.write(
        "request_segments", scoring.score_requests(requests, lake.models)
    ).show()


def map_personas(spark: SparkSession, options: Namespace) -> None:
    """Write clusters, personas and map coordinates for a segment and requests via saved models."""
    lake = Lake(spark, options.lake)
    all_customers = lake.results.read_latest(features.FEATURE_TABLE)
    customers = dashboard.select_segment(all_customers, _build_segment_filter(options))
    requests = with_declared_types(
        _make_source_reader(spark, options)(SCORE_REQUESTS), SCORE_REQUESTS
    )
    persona_map = scoring.map_and_name(
        customers, features.CUSTOMER_KEY, requests, lake.models, lake.results
    )
    lake.results.write("persona_map", persona_map)
    lake.results.read_latest(scoring.CLUSTER_TABLE).show()


def load_landed_files(spark: SparkSession, options: Namespace) -> None:
    """Ingest the CSV item files added to a landing directory since the last run."""
    loader = ItemFileLoader(spark, f"{options.lake}/landed")
    loader.catch_up(scan_lines(spark.readStream, options.folder))
    loader.rejected_files.read().show(truncate=False)


def _make_source_reader(spark: SparkSession, options: Namespace) -> Source:
    if options.source.startswith("jdbc:"):
        return Database(spark, options.source).read
    if options.format == "csv":
        return lambda table: read_csv(
            spark, f"{options.source}/{table.name}.csv", table
        )
    return partial(read_as_found, spark, options.source)


def _read_latest_feature_file(lake: Lake) -> DataFrame:
    (snapshot,) = lake.results.latest([features.FEATURE_EXPORT]).values()
    return features.read_feature_file(lake.spark, snapshot.path)


def _build_segment_filter(options: Namespace) -> dashboard.SegmentFilter | None:
    """Build a filter from the CLI options, or return None (dashboard default) if none are set."""
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    values = {
        name: provided[name] for name in dashboard.LIST_FILTERS if name in provided
    }
    ranges = {
        name: tuple(provided[name])
        for name in dashboard.RANGE_FILTERS
        if name in provided
    }
    if values or ranges or options.high_value:
        return dashboard.SegmentFilter(values, ranges, high_value=options.high_value)
    return None


def _build_pruning_configs(options: Namespace) -> tuple[PruningConfig, PruningConfig]:
    return (
        PruningConfig(options.sales_support, options.sales_top or None),
        PruningConfig(options.logistics_support, options.logistics_top or None),
    )


def _build_parser() -> ArgumentParser:
    source, lake, warehouse, pruning, filters = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--source", required=True, help="a folder of tables, or a JDBC URL"
    )
    source.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    lake.add_argument(
        "--lake", required=True, help="the folder for snapshots, models and results"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    for cube, default in _DEFAULT_PRUNING.items():
        pruning.add_argument(f"--{cube}-support", type=float, default=default.support)
        pruning.add_argument(
            f"--{cube}-top", type=int, default=default.top_k, help="0 keeps all"
        )
    for name in dashboard.LIST_FILTERS:
        filters.add_argument(f"--{name.replace('_', '-')}", nargs="*", metavar="VALUE")
    for name in dashboard.RANGE_FILTERS:
        filters.add_argument(f"--{name}", nargs=2, type=float, metavar=("LOW", "HIGH"))
    filters.add_argument(
        "--high-value", action="store_true", help="only the top quarter by spend"
    )

    parser = ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    job_parser = add_command("job", run_job, filters)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="a name from the jobs command"
    )
    job_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    job_parser.add_argument("--output", help="a new folder for the result as Parquet")
    job_parser.add_argument(
        "--lake", help="where to keep the snapshots, models and exports of the job"
    )
    job_parser.add_argument(
        "--features", help="a feature file to use in place of the stored profiles"
    )
    job_parser.add_argument(
        "--models", help="the folder of saved models, such as LAKE/models"
    )
    etl_parser = add_command("etl", run_etl, source, lake, warehouse)
    etl_parser.add_argument("--skip", nargs="+", choices=etl.STEPS, default=[])
    add_command("cubes", store_cubes, warehouse, pruning)
    add_command("rebuild", rebuild, source, lake, warehouse, pruning)
    add_command("changes", apply_changes, source, lake, warehouse, pruning)
    add_command("compact", compact, warehouse)
    add_command("tables", show_tables, warehouse).add_argument(
        "--preview", metavar="TABLE"
    )
    add_command("inventory", show_inventory, lake)
    add_command("audit", audit_lake, lake)
    add_command("features", build_features, source, lake)
    dashboard_parser = add_command("dashboard", show_dashboard, lake, filters)
    dashboard_parser.add_argument(
        "--medians", action="store_true", help="headline medians, not means"
    )
    add_command("analyse", show_analysis, lake)
    add_command("train", train_models, lake)
    add_command("segment", label_customers, lake).add_argument(
        "--model", default="kmeans"
    )
    add_command("score", score_requests, source, lake)
    add_command("personas", map_personas, source, lake, filters)
    add_command("land", load_landed_files, lake).add_argument("--folder", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its intermediate results on exit."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print("\n".join(f"{name:28}{get_job_description(name)}" for name in JOBS))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = build_session()
    with temporary_steps(spark):
        options.run(spark, options)
