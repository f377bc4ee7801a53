"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node id in their component.

    ``input_edges`` has two columns of node ids. The result has ``id`` and ``component`` for every
    node except the smallest in each component. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. Neighbours are aggregated with ``min`` and never collected, so
    high-degree nodes are safe.
    """
    endpoint_cols = input_edges.columns
    edges = materialize(
        input_edges.select(
            F.greatest(*endpoint_cols).alias("id"),
            F.least(*endpoint_cols).alias("parent"),
        )
        .filter("id > parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("id", "parent")
    joined_df = lookup_join(edges, min_neighbours, "parent", "left", ["id"])
    return joined_df.select("id", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = lookup_join(
        edges, _find_min_neighbours(edges), "id", "inner", ["parent"]
    )
    child_id = F.when(F.col("parent") == F.col("smallest"), F.col("id")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child_id.alias("id"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "id")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
