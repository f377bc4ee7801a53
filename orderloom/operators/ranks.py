"""Spearman's rank correlation for all column pairs at once.

Each pair is ranked over its pairwise-complete rows, so a value has one rank per paired column.
Ranks are computed on distinct values, so ties add no cost. Only the rank products need another
pass over the rows, and a single aggregation sums them for all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import select_finite
from orderloom.operators.joins import MAX_BROADCAST_ROWS
from orderloom.operators.ordering import add_running_totals
from orderloom.operators.reshape import unpivot_numeric_by_position
from orderloom.operators.skew import lookup_join
from orderloom.tables import DOUBLE, LONG, TEXT, schema_of
from orderloom.workspace import materialize, create_small_dataframe

_CORRELATION_SCHEMA = schema_of(feature_a=TEXT, feature_b=TEXT, n=LONG, rho=DOUBLE)


class _RankStats(NamedTuple):
    """A column's distinct count, plus its row count and sum of squared ranks per paired column."""

    distinct: int
    n: Sequence[int]
    squares: Sequence[float]


def compute_spearman(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and Spearman's ``rho`` for each column pair.

    ``rho`` is null if either column is constant over the pairwise-complete rows.
    """
    values = select_finite(rows, columns).toDF(*(f"v{i}" for i in range(len(columns))))
    ranks_df = materialize(compute_average_ranks(values))
    rank_stats = _collect_rank_stats(ranks_df, len(columns))
    product_sums = _sum_rank_products(
        _with_ranks(values, ranks_df, rank_stats), len(columns)
    )

    correlations = []
    for a, b in combinations(range(len(columns)), 2):
        denominator = math.sqrt(rank_stats[a].squares[b] * rank_stats[b].squares[a])
        rho = (
            max(-1.0, min(1.0, product_sums[a][b] / denominator))
            if denominator
            else None
        )
        correlations.append((columns[a], columns[b], rank_stats[a].n[b], rho))
    return create_small_dataframe(rows.sparkSession, correlations, _CORRELATION_SCHEMA)


def compute_average_ranks(values: DataFrame) -> DataFrame:
    """Compute ``ties`` and ``ranks`` for each column ``position`` and distinct ``value``.

    Both are arrays with one entry per paired column, computed over the rows where that column is
    non-null. Tied values get their average rank, and ranks are centred on zero.
    """
    columns = values.columns
    counts_df = (
        unpivot_numeric_by_position(values, columns, ids=columns)
        .groupBy("position", "value")
        .agg(*(F.count(name).alias(name) for name in columns))
    )
    ranks_sql = ", ".join(
        f"{name}_so_far - ({name} + {name}_overall) / 2" for name in columns
    )
    return add_running_totals(counts_df, ["position"], "value", columns).selectExpr(
        "position",
        "value",
        f"array({', '.join(columns)}) AS ties",
        f"array({ranks_sql}) AS ranks",
    )


def _sum_array_sql(template: str, num_cols: int) -> str:
    """Build SQL for an array of sums of ``template``, substituting each column index for ``{0}``."""
    return f"array({', '.join(f'sum({template.format(i)})' for i in range(num_cols))})"


def _collect_rank_stats(ranks_df: DataFrame, num_cols: int) -> list[_RankStats]:
    n_sql = _sum_array_sql("ties[{0}]", num_cols)
    squares_sql = _sum_array_sql("ties[{0}] * ranks[{0}] * ranks[{0}]", num_cols)
    stats_df = ranks_df.groupBy("position").agg(
        F.count("*"), F.expr(n_sql), F.expr(squares_sql)
    )
    stats_by_position = {
        position: _RankStats(*stats) for position, *stats in stats_df.collect()
    }
    return [
        stats_by_position.get(i, _RankStats(0, [0] * num_cols, [0.0] * num_cols))
        for i in range(num_cols)
    ]


def _with_ranks(
    values: DataFrame, ranks_df: DataFrame, rank_stats: Sequence[_RankStats]
) -> DataFrame:
    """Join the ranks of each column ``v<i>`` onto ``values`` as ``ranks<i>``."""

    def get_column_ranks(i: int) -> DataFrame:
        return ranks_df.filter(f"position = {i}").selectExpr(
            f"value AS v{i}", f"ranks AS ranks{i}"
        )

    # High-cardinality columns need a shuffle, so join them first while the rows are still narrow.
    shuffle_positions = [
        i for i, stats in enumerate(rank_stats) if stats.distinct > MAX_BROADCAST_ROWS
    ]
    ranked_df = (
        _shuffle_join_ranks(values, ranks_df, shuffle_positions)
        if shuffle_positions
        else values
    )
    for i in range(len(rank_stats)):
        if i not in shuffle_positions:
            ranked_df = ranked_df.join(
                F.broadcast(get_column_ranks(i)), f"v{i}", "left"
            )
    return ranked_df


def _shuffle_join_ranks(
    values: DataFrame, ranks_df: DataFrame, positions: list[int]
) -> DataFrame:
    """Unpivot several columns, look up their ranks in a single join, then regroup by row ID."""
    indexed_df = materialize(values.withColumn("row", F.monotonically_increasing_id()))
    structs_sql = ", ".join(
        f"struct({i} AS position, v{i} AS value)" for i in positions
    )
    cells_df = indexed_df.selectExpr("row", f"explode(array({structs_sql})) AS cell")
    lookup_df = ranks_df.filter(F.col("position").isin(positions)).select(
        F.struct("position", "value").alias("cell"), "ranks"
    )
    joined_df = lookup_join(
        cells_df.filter("cell.value IS NOT NULL"), lookup_df, "cell", "inner", ["row"]
    )
    ranks_by_position = F.map_from_entries(
        F.collect_list(F.struct("cell.position", "ranks"))
    )
    row_ranks_df = joined_df.groupBy("row").agg(ranks_by_position.alias("found"))
    rank_cols = (
        F.try_element_at("found", F.lit(i)).alias(f"ranks{i}") for i in positions
    )
    return indexed_df.join(row_ranks_df, "row", "left").select(
        *values.columns, *rank_cols
    )


def _sum_rank_products(ranked_df: DataFrame, num_cols: int) -> dict[int, list[float]]:
    """Return each column's sums of rank products with every paired column, keyed by position."""
    ranks_sql = ", ".join(f"ranks{i}" for i in range(num_cols))
    exploded_df = ranked_df.selectExpr(
        "*", f"posexplode(array({ranks_sql})) AS (position, own)"
    )
    products_sql = _sum_array_sql("own[{0}] * ranks{0}[position]", num_cols)
    return dict(exploded_df.groupBy("position").agg(F.expr(products_sql)).collect())
