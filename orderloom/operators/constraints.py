"""Primary-key and foreign-key checks for storage that does not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.missing import any_null


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``row_count`` and ``problem``."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    violation = F.when(any_null(key), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return key_counts.withColumn("problem", violation).filter("problem IS NOT NULL")


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null values of ``column`` missing from ``parent``, with their ``row_count``.

    Rows are aggregated before the join, so a skewed key contributes only one row to it.
    """
    key_counts = (
        child.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent.select(column), column, "left_anti")
