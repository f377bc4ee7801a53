"""Registry of built-in jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.customers.population import Population
from orderloom.plans import (
    customers,
    ingestion,
    quality,
    segmentation,
    statistics,
    streams,
    warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        ingestion,
        warehouse,
        quality,
        customers,
        statistics,
        segmentation,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_description(job_name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[job_name]).splitlines()[0]


def accepts_parameter(job_name: str, parameter: str) -> bool:
    """Return whether a job accepts ``parameter``, either directly or through ``**who``.

    Jobs that accept ``lake_dir`` write snapshots, models or exports.
    """
    return parameter in inspect.signature(JOBS[job_name]).parameters or (
        parameter in Population.__annotations__ and accepts_parameter(job_name, "who")
    )
