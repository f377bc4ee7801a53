"""Structural audits of the source tables: missing values, duplicates and key constraints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import clean_text, quoted
from orderloom.operators import constraints, profiling, sketches
from orderloom.operators.reshape import union_all
from orderloom.tables import SOURCES, TEXT, Frames, Table


def _audit_sources(
    sources: Frames, audit: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return union_all(
        audit(sources[table.name], table).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in SOURCES
    )


def profile_source_nulls(sources: Frames) -> DataFrame:
    """Report each source column's data type, whether it is required, and its null statistics."""
    return _audit_sources(
        sources, lambda df, table: profiling.profile_nulls(df, table.key)
    )


def estimate_text_cardinality(sources: Frames) -> DataFrame:
    """Return the value count and approximate distinct count per table and text column."""

    def audit(df: DataFrame, table: Table) -> DataFrame:
        text_columns = [field.name for field in table.schema if field.dataType == TEXT]
        return sketches.estimate_distinct_counts(df, text_columns)

    return _audit_sources(sources, audit)


def count_duplicate_rows(sources: Frames) -> DataFrame:
    """Count total and duplicate rows per table; first occurrences do not count as duplicates."""

    def audit(df: DataFrame, _: Table) -> DataFrame:
        groups = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
        total = F.zeroifnull(F.sum("_copies"))
        return groups.agg(
            total.alias("row_count"), (total - F.count("*")).alias("repeated_rows")
        )

    return _audit_sources(sources, audit)


def find_primary_key_violations(sources: Frames) -> DataFrame:
    """Find primary key values that are null or duplicated after trimming whitespace."""

    def audit(df: DataFrame, table: Table) -> DataFrame:
        sequence_no = (
            F.col(table.key[1]) if len(table.key) > 1 else F.lit(None).cast("bigint")
        )
        keyed_df = df.withColumn("key_id", clean_text(table.key[0]))
        violations = constraints.find_key_violations(
            keyed_df, ["key_id", *table.key[1:]]
        )
        return violations.select(
            "key_id", sequence_no.alias("key_no"), "row_count", "problem"
        )

    return _audit_sources(sources, audit)


def find_foreign_key_violations(sources: Frames) -> DataFrame:
    """Find foreign key values with no parent row, comparing them exactly as stored."""
    return union_all(
        constraints.find_orphan_keys(
            sources[table.name], sources[parent], column
        ).select(
            F.lit(table.name).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
            "row_count",
        )
        for table in SOURCES
        for column, parent in table.parents.items()
    )
