"""End-to-end ETL jobs for the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.iceberg import PruningConfig
from orderloom.sources.lake import Lake
from orderloom.tables import SOURCES, Frames, Table
from orderloom.warehouse import cubes
from orderloom.warehouse.extract import Source, extract
from orderloom.warehouse.load import load
from orderloom.warehouse.sales import sales_from_star
from orderloom.warehouse.schema import FACT_SALES, LOGISTICS_CUBE, SALES_CUBE, STAR
from orderloom.warehouse.star import transform
from orderloom.warehouse.store import Warehouse
from orderloom.workspace import run_in_parallel, temporary_steps

log = logging.getLogger(__name__)

STEPS = ("extract", "transform", "load")


@contextmanager
def _etl_step(spark: SparkSession, name: str) -> Iterator[None]:
    """Log a step's start and any failure, and clean up its intermediate results on exit."""
    log.info("%s: started", name)
    try:
        with temporary_steps(spark):
            yield
    except Exception:
        log.error("%s: failed", name)
        raise


def transform_latest(lake: Lake) -> Frames:
    """Transform each source's latest completed snapshot, or raise listing the sources without one.

    The run is stamped with the write time of its latest input, so a restart detects a completed
    transform of the same input and skips it.
    """
    snapshots = lake.staged.latest([table.name for table in SOURCES])
    run_stamp = max(snapshot.attempt for snapshot in snapshots.values())
    last_run = next(lake.transformed.newest_first(FACT_SALES.name), None)
    if last_run and last_run.stamp == run_stamp:
        log.info("transform: run %s is up to date", run_stamp)
        return lake.transformed.read_all_latest(STAR)
    return transform(lake.staged.read_all_latest(SOURCES), lake.transformed, run_stamp)


def run_etl(
    source: Source,
    lake: Lake,
    warehouse: Warehouse,
    skip: Collection[str] = (),
    tables: Sequence[Table] = STAR,
) -> None:
    """Extract, transform and load ``tables``, omitting the steps listed in ``skip``.

    Steps exchange data only through completed snapshots, so a run can start at any step. A
    failing step aborts the run and propagates its exception.
    """
    if unknown_steps := set(skip) - set(STEPS):
        raise ValueError(f"Unknown steps: {', '.join(sorted(unknown_steps))}")
    actions: dict[str, Callable[[], object]] = {
        "extract": partial(extract, source, lake.staged),
        "transform": partial(transform_latest, lake),
        "load": partial(load, lake.transformed, warehouse, tables),
    }
    for name in STEPS:
        if name in skip:
            log.info("%s: skipped", name)
            continue
        with _etl_step(lake.spark, name):
            actions[name]()


def store_cubes(
    warehouse: Warehouse,
    sales: PruningConfig = cubes.SALES_PRUNING,
    logistics: PruningConfig = cubes.LOGISTICS_PRUNING,
) -> None:
    """Rebuild and overwrite both cubes from the stored fact and dimension tables."""
    star_tables = warehouse.star()

    def write_sales_cube() -> None:
        all_sales = sales_from_star(star_tables, SALES_CUBE.key)
        warehouse.write(SALES_CUBE.name, cubes.sales_cube(all_sales, sales))

    def write_logistics_cube() -> None:
        late_sales = sales_from_star(star_tables, LOGISTICS_CUBE.key, late_only=True)
        warehouse.write(
            LOGISTICS_CUBE.name, cubes.logistics_cube(late_sales, logistics)
        )

    with _etl_step(warehouse.spark, "cubes"):
        run_in_parallel(
            warehouse.spark,
            {"sales": write_sales_cube, "logistics": write_logistics_cube},
        )


def rebuild(
    source: Source,
    lake: Lake,
    warehouse: Warehouse,
    sales: PruningConfig = cubes.SALES_PRUNING,
    logistics: PruningConfig = cubes.LOGISTICS_PRUNING,
) -> DataFrame:
    """Run a full refresh of the warehouse and both cubes, and return the size of each table.

    The warehouse is reset only after the transform succeeds, so a bad source leaves it
    unchanged.
    """
    with _etl_step(lake.spark, "extract"):
        extract(source, lake.staged)
    with _etl_step(lake.spark, "transform"):
        transform_latest(lake)
    warehouse.reset()
    with _etl_step(lake.spark, "load"):
        load(lake.transformed, warehouse)
    store_cubes(warehouse, sales, logistics)
    return warehouse.summary()
