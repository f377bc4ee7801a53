"""Reshaping helpers for processing many columns or column pairs in one scan and aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import finite_or_null, finite_sql
from orderloom.functions.text import quoted, sql_string_literal
from orderloom.tables import INT, TEXT, schema_of
from orderloom.workspace import create_small_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(value)))


def aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``column_name`` from a single aggregation of the wide table.

    ``aggregates`` maps each column to a SQL select list; all lists must use the same aliases.
    """
    structs_sql = ", ".join(
        f"struct({sql_string_literal(name)} AS column_name, {sql})"
        for name, sql in aggregates.items()
    )
    summary_df = df.groupBy(*by).agg(F.expr(f"array({structs_sql})").alias("columns"))
    return summary_df.select(*by, F.inline("columns"))


def to_long_format(
    df: DataFrame, values: Mapping[str, Column], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` into rows of ``ids``, ``measure`` and ``value``, dropping null values."""
    wide_df = df.select(*ids, *(value.alias(name) for name, value in values.items()))
    long_df = wide_df.unpivot(
        list(ids), [quoted(name) for name in values], "measure", "value"
    )
    return long_df.filter("value IS NOT NULL")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of ``columns`` to long format, as doubles."""
    return to_long_format(df, {name: finite_or_null(name) for name in columns}, ids)


def unpivot_numeric_by_position(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Like ``unpivot_numeric``, but identify columns by ``position``, which is cheaper to hash."""
    explode_sql = (
        f"posexplode(array({', '.join(map(finite_sql, columns))})) AS (position, value)"
    )
    return df.selectExpr(*ids, explode_sql).filter("value IS NOT NULL")


def unpivot_text(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values of ``columns`` to long format, as strings."""
    return to_long_format(
        df, {name: F.col(quoted(name)).cast("string") for name in columns}, ids
    )


def fill_missing_measures(summary_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one summary row per measure, with nulls for measures missing from ``summary_df``."""
    measures_df = create_small_dataframe(
        summary_df.sparkSession, zip(measures), schema_of(measure=TEXT)
    )
    return measures_df.join(F.broadcast(summary_df), "measure", "left")


def explode_column_pairs(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Emit a row of ``ids``, ``pair``, ``x`` and ``y`` for each pair of non-null, non-ID columns.

    ``x`` comes from the earlier column, and ``pair`` is the pair's index in column order.
    """
    columns = [quoted(name) for name in df.columns if name not in ids]
    pairs_sql = ", ".join(
        f"struct({pair_id} AS pair, {first} AS first, {second} AS second)"
        for pair_id, (first, second) in enumerate(combinations(range(len(columns)), 2))
    )
    return (
        df.selectExpr(*ids, f"array({', '.join(columns)}) AS cells")
        .selectExpr("*", f"inline(array({pairs_sql}))")
        .selectExpr(*ids, "pair", "cells[first] AS x", "cells[second] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )


def _build_pair_lookup(
    spark: SparkSession, columns: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(combinations(columns, 2))]
    return create_small_dataframe(
        spark, pairs, schema_of(**{"pair": INT, first_col: TEXT, second_col: TEXT})
    )


def resolve_pair_names(
    df: DataFrame, columns: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Replace the ``pair`` index with its two column names, in ``first_col`` and ``second_col``."""
    pairs_df = _build_pair_lookup(df.sparkSession, columns, first_col, second_col)
    return F.broadcast(pairs_df).join(df, "pair").drop("pair")


def fill_missing_pairs(
    summary_df: DataFrame, columns: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Resolve the column names in a per-pair summary and add missing pairs with ``n`` set to 0."""
    pairs_df = _build_pair_lookup(
        summary_df.sparkSession, columns, first_col, second_col
    )
    return (
        pairs_df.join(F.broadcast(summary_df), "pair", "left")
        .drop("pair")
        .fillna(0, ["n"])
    )
