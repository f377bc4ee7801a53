"""Read input tables from ``<data_dir>/<table>.parquet``, a file or a folder of part files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.tables import SOURCES, Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path for a table."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = SOURCES
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, preserving order. Defaults to the six sources."""
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def read_as_found(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate the schema."""
    return spark.read.parquet(table_path(data_dir, table))
