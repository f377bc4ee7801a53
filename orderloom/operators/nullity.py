"""Nullity correlation and hierarchical clustering of columns by missing values.

A single aggregation reduces the table to a matrix of pairwise null counts. The correlations
and the dendrogram are computed from that matrix alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product
from statistics import fmean

from pyspark.sql import DataFrame

from orderloom.functions.missing import nan_as_null
from orderloom.functions.text import quoted
from orderloom.tables import DOUBLE, INT, LONG, TEXT, schema_of
from orderloom.workspace import create_small_dataframe

_TIE_TOLERANCE = 1e-9
_CORRELATIONS_SCHEMA = schema_of(
    column_a=TEXT, column_b=TEXT, both_missing=LONG, correlation=DOUBLE
)
_MERGES_SCHEMA = schema_of(
    merge_no=INT, group_a=TEXT, group_b=TEXT, distance=DOUBLE, column_count=INT
)


def _count_pairwise_nulls(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[tuple[str, str], int]]:
    """Return the row count and, per column pair, the number of rows where both are missing."""
    pairs = list(combinations_with_replacement(columns, 2))
    count_exprs = (
        f"count_if({quoted(a)} IS NULL AND {quoted(b)} IS NULL)" for a, b in pairs
    )
    total, *counts = nan_as_null(df).selectExpr("count(*)", *count_exprs).first()
    null_counts = dict(zip(pairs, counts))
    return total, null_counts | {(b, a): count for (a, b), count in null_counts.items()}


def nullity_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation between null indicators of partially missing columns."""
    total, null_counts = _count_pairwise_nulls(df, columns)

    def covariance(a: str, b: str) -> int:
        return total * null_counts[a, b] - null_counts[a, a] * null_counts[b, b]

    partially_null_cols = [name for name in columns if covariance(name, name)]
    correlations = [
        (
            a,
            b,
            null_counts[a, b],
            covariance(a, b) / math.sqrt(covariance(a, a) * covariance(b, b)),
        )
        for a, b in combinations(partially_null_cols, 2)
    ]
    return create_small_dataframe(df.sparkSession, correlations, _CORRELATIONS_SCHEMA)


def nullity_dendrogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the average-linkage merge steps, using Euclidean distance between null indicators.

    Each cluster is labelled with the column name that sorts first. Ties are broken by label.
    """
    _, null_counts = _count_pairwise_nulls(df, columns)
    clusters = {name: [name] for name in sorted(columns)}

    def linkage_distance(a: str, b: str) -> float:
        pairs = product(clusters[a], clusters[b])
        return fmean(
            math.sqrt(null_counts[x, x] + null_counts[y, y] - 2 * null_counts[x, y])
            for x, y in pairs
        )

    merges = []
    while len(clusters) > 1:
        distances = {
            pair: linkage_distance(*pair) for pair in combinations(clusters, 2)
        }
        min_dist = min(distances.values())
        a, b = min(
            pair
            for pair, dist in distances.items()
            if dist <= min_dist + _TIE_TOLERANCE
        )
        clusters[a] += clusters.pop(b)
        merges.append((len(merges) + 1, a, b, distances[a, b], len(clusters[a])))
    return create_small_dataframe(df.sparkSession, merges, _MERGES_SCHEMA)
