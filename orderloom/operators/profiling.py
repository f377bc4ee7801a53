"""Data profiling: missing values, duplicate rows, value frequencies and monthly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderloom.functions.missing import any_null, nan_as_null
from orderloom.functions.numbers import percent
from orderloom.functions.text import clean_text_sql, quoted
from orderloom.functions.times import month_label, month_start
from orderloom.operators.ordering import top_k_per_group
from orderloom.operators.reshape import aggregate_per_column, unpivot_text
from orderloom.tables import TEXT, type_family


def profile_nulls(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return each column's type family, required flag, and null and blank counts."""

    def build_agg_sql(field: StructField) -> str:
        name = quoted(field.name)
        is_blank = f"{name} IS NOT NULL AND {clean_text_sql(field.name)} IS NULL"
        return f"""
            '{type_family(field.dataType)}' AS type_group, {field.name in required} AS is_required,
            count(*) AS row_count, count_if({name} IS NULL) AS null_count,
            count_if({is_blank if field.dataType == TEXT else False}) AS blank_count"""

    counts_df = aggregate_per_column(
        nan_as_null(df), {field.name: build_agg_sql(field) for field in df.schema}
    )
    return counts_df.withColumn("null_pct", percent("null_count", "row_count"))


def profile_nulls_by_group(
    df: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    """Return the null count and percentage of ``columns`` for each non-null ``group`` value."""
    aggregates = {
        name: f"count(*) AS row_count, count_if({quoted(name)} IS NULL) AS null_count"
        for name in columns
    }
    counts_df = aggregate_per_column(
        nan_as_null(df.filter(F.isnotnull(group))), aggregates, by=[group]
    )
    return counts_df.withColumn("null_pct", percent("null_count", "row_count"))


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows missing any of ``columns``, with a comma-separated ``missing_columns`` list."""
    missing_names = (F.when(F.isnull(quoted(name)), name) for name in columns)
    incomplete_df = nan_as_null(df).filter(any_null(columns))
    return incomplete_df.withColumn(
        "missing_columns", F.concat_ws(", ", *missing_names)
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its ``copies`` and ``extra_copies`` counts."""
    counts_df = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))
    return counts_df.filter("copies > 1").withColumn(
        "extra_copies", F.col("copies") - 1
    )


def _count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    labels_df = unpivot_text(df, columns).toDF("column_name", "label")
    return labels_df.groupBy("column_name", "label").agg(
        F.count("*").alias("row_count")
    )


def get_top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values; ties sort by ascending label."""
    counts_df = _count_labels(df, columns)
    totals_df = counts_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    top_df = top_k_per_group(
        counts_df, "column_name", [F.desc("row_count"), F.asc("label")], k
    )
    return top_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        "label",
        "row_count",
        percent("row_count", "total").alias("pct"),
        "place",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count and percentage of each value in a column, including null."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "pct", percent("row_count", counts_df.agg(F.sum("row_count")).scalar())
    )


def count_by_month(df: DataFrame, time_col: str) -> DataFrame:
    """Return ``value_counts`` by calendar month, omitting nulls and months with no rows."""
    months_df = df.filter(F.isnotnull(time_col)).select(
        month_start(time_col).alias("year_month")
    )
    return value_counts(months_df, "year_month").withColumn(
        "year_month", month_label("year_month")
    )
