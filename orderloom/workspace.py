"""Utilities for materializing intermediate results and running independent steps in parallel."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.filesystem import FileSystem

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_PARALLEL_STEPS = 8
# Snappy compresses ids poorly; zstd does better at a slightly higher CPU cost.
HIGH_COMPRESSION_CODEC = "zstd"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="orderloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read it back.

    The result survives executor loss, supports column pruning, and has size statistics that
    Spark uses to decide on broadcast joins.
    """
    return _store(rows, _step_path(rows.sparkSession), codec)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate results."""
    path = _step_path(spark)
    with temporary_steps(spark):
        return _store(build(), path)


def _step_path(spark: SparkSession) -> str:
    return f"{_step_folder.get() or scratch_root(spark)}/step-{uuid.uuid4().hex}"


def _store(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote within this context.

    Wrap work that persists its own output, such as an ETL step or a micro-batch, so that
    long-running jobs do not fill the scratch directory.
    """
    root = scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as temp_dir:
        token = _step_folder.set(temp_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def without_leftovers(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job`` in ``temporary_steps``. Its result must be backed by permanent storage."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_steps(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class RowCounter:
    """Counts rows as they are written, avoiding a second pass."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach a row count observation to ``rows``; the first action populates it."""
        return rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def total(self) -> int:
        """The row count, available after the write. Spark reports no metric for an empty plan."""
        return self._observation.get.get("rows", 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, avoiding a job and a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_matrix(rows: DataFrame) -> np.ndarray:
    """Collect numeric rows into a matrix of doubles. The caller must limit the row count."""
    return np.column_stack(
        [column.to_numpy() for column in rows.toArrow().columns]
    ).astype(float)


def run_in_parallel(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
