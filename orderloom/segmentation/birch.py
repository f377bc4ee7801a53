"""BIRCH (Zhang, Ramakrishnan and Livny, 1996), using sorted blocks instead of a CF tree.

A subcluster summary holds its point count (``members``), its centre and the sum of squared
distances to that centre (``scatter``). Its radius is ``sqrt(scatter / members)``. Summaries are
sorted along a Z-order curve and split into blocks of neighbours. Blocks are processed
independently: summaries are first merged up to the radius threshold, then by Ward's method.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.operators.ordering import add_row_numbers
from orderloom.operators.skew import lookup_join
from orderloom.segmentation.centre_tables import model_of
from orderloom.segmentation.centres import CentreModel, Model
from orderloom.segmentation.kmeans import CLUSTERS
from orderloom.segmentation.restarts import to_feature_matrix
from orderloom.segmentation.ward import ward_labels
from orderloom.tables import DOUBLE, LONG, SCALED_FEATURES, schema_of
from orderloom.workspace import RowCounter, materialize

MAX_RADIUS = 0.5
SUMMARIES_PER_BLOCK = 4096

# Radius merging repeats with new block boundaries while it removes at least this fraction of rows.
_MIN_REDUCTION_RATIO = 0.1
# Each level of Ward merging reduces the number of groups by this factor.
_MERGE_FACTOR = 8
# The Z-order grid has 32 cells per feature, each half a standard deviation wide.
_Z_ORDER_BITS = 5
_SUMMARY_SCHEMA = schema_of(
    id=LONG, members=LONG, **dict.fromkeys(("scatter", *SCALED_FEATURES), DOUBLE)
)
_PARENT_SCHEMA = schema_of(id=LONG, group=LONG)


def fit_birch(
    points: DataFrame,
    k: int = CLUSTERS,
    radius: float = MAX_RADIUS,
    block: int = SUMMARIES_PER_BLOCK,
) -> Model:
    """Build an unbounded number of subclusters within ``radius``, then merge into ``k`` clusters.

    The model labels a point with the cluster of its nearest subcluster.
    """
    summaries = build_subclusters(points, radius, block)
    if not (num_summaries := summaries.count()):
        return CentreModel.fitted("birch", np.zeros((1, len(SCALED_FEATURES))))
    centres = summaries.join(
        _cluster_summaries(summaries, num_summaries, k, block), "id"
    ).select(
        F.col("id").alias("centre_id"),
        F.lit("birch").alias("model_name"),
        F.col("group").cast("int").alias("cluster_no"),
        *SCALED_FEATURES,
    )
    return model_of("birch", materialize(centres))


def build_subclusters(
    points: DataFrame, radius: float = MAX_RADIUS, block: int = SUMMARIES_PER_BLOCK
) -> DataFrame:
    """Return materialised summaries, each within ``radius``, covering every point exactly once."""
    # A cell with half-diagonal ``radius`` cannot exceed the threshold; it also groups duplicates.
    cell_size = 2 * radius / math.sqrt(len(SCALED_FEATURES))
    indices = [F.floor(F.col(name) / cell_size + 0.5) for name in SCALED_FEATURES]
    cells = points.select(
        *SCALED_FEATURES, *(x.alias(f"cell_{i}") for i, x in enumerate(indices))
    )
    # Offsets from the cell centre keep the squares small, avoiding catastrophic cancellation.
    offsets = [
        F.col(x) - F.col(f"cell_{i}") * cell_size for i, x in enumerate(SCALED_FEATURES)
    ]
    sq_norm = sum(offset * offset for offset in offsets)
    moments = cells.groupBy(*cells.columns[len(SCALED_FEATURES) :]).agg(
        F.count("*").alias("members"),
        F.sum(sq_norm).alias("squares"),
        *((F.sum(name) / F.count("*")).alias(name) for name in SCALED_FEATURES),
    )
    scatter = F.greatest(F.col("squares") - F.col("members") * sq_norm, F.lit(0.0))
    means = (_round_mean(F.col(name)).alias(name) for name in SCALED_FEATURES)
    summaries = materialize(
        moments.select("members", F.round(scatter, 9).alias("scatter"), *means)
    )
    for iteration in count():
        blocks, input_count = _group_by_z_order(summaries, block, iteration)
        output_counter = RowCounter()
        merged = blocks.applyInArrow(
            lambda table: _merge_within_radius(table, radius), _SUMMARY_SCHEMA
        )
        summaries = materialize(output_counter.watch(merged))
        if (
            input_count <= block
            or output_counter.total > (1 - _MIN_REDUCTION_RATIO) * input_count
        ):
            return summaries


def _cluster_summaries(
    summaries: DataFrame, num_summaries: int, k: int, block: int
) -> DataFrame:
    """Merge summaries recursively and map each ``id`` to its final ``group``."""
    is_last = num_summaries <= block
    blocks, _ = _group_by_z_order(summaries, block, turn=0)
    parents = materialize(
        blocks.applyInArrow(
            lambda table: _merge_block(table, k if is_last else None), _PARENT_SCHEMA
        )
    )
    if is_last:
        return parents
    weight = F.col("members")
    means = (
        _round_mean(F.sum(weight * F.col(x)) / F.sum(weight)).alias(x)
        for x in SCALED_FEATURES
    )
    by_group = summaries.join(parents, "id").groupBy(F.col("group").alias("id"))
    merged = materialize(by_group.agg(F.sum(weight).alias("members"), *means))
    parent_labels = _cluster_summaries(merged, merged.count(), k, block).toDF(
        "group", "final"
    )
    labelled = lookup_join(parents, parent_labels, "group", "inner", ["id"])
    return labelled.select("id", F.col("final").alias("group"))


def _round_mean(mean: Column) -> Column:
    """Round a mean to remove floating-point differences caused by summation order."""
    return F.rint(mean * 2.0**30) / 2.0**30


def _group_by_z_order(
    summaries: DataFrame, block: int, turn: int
) -> tuple[GroupedData, int]:
    """Return Z-ordered groups of ``block`` rows and the row count; ``turn`` varies the curve."""
    features = np.roll(SCALED_FEATURES, 5 * turn)
    offset = 2 ** (_Z_ORDER_BITS - 1) + 0.7 * turn
    max_cell = 2**_Z_ORDER_BITS - 1
    cells = (
        f"int(least(greatest(2 * {x} + {offset}D, 0), {max_cell}))" for x in features
    )
    # Lookup table of cell indices with their bits spread out for interleaving across features.
    spread_bits = ", ".join(
        f"{sum((cell >> i & 1) << (i * len(features)) for i in range(_Z_ORDER_BITS))}L"
        for cell in range(max_cell + 1)
    )
    z_order_sql = " | ".join(
        f"shiftleft(array({spread_bits})[{cell}], {i})" for i, cell in enumerate(cells)
    )
    columns = (name for name in _SUMMARY_SCHEMA.names if name in summaries.columns)
    keyed = summaries.select(*columns, F.expr(z_order_sql).alias("curve"))
    numbered = add_row_numbers(keyed, ["curve", *SCALED_FEATURES], "place", start=0)
    blocks = numbered.withColumn("block", F.expr(f"place div {block}")).groupBy("block")
    return blocks, numbered.count()


def _merge_within_radius(block: pa.Table, radius: float) -> pa.Table:
    """Merge each summary into the nearest preceding one if the result is within ``radius``."""
    block = block.sort_by("place")
    centres = to_feature_matrix(block)
    counts, scatters = (
        block[name].to_numpy().tolist() for name in ("members", "scatter")
    )
    sq_norms = (centres**2).sum(axis=1)
    linear_coeffs = -2 * centres
    num_active = 1
    active = centres[:num_active]
    active_sq_norms = sq_norms[:num_active]
    for row in range(1, len(block)):
        scores = active.dot(linear_coeffs[row])
        scores += active_sq_norms
        target = int(scores.argmin())
        centre = centres[target]
        delta = centres[row] - centre
        total = counts[target] + counts[row]
        weight = counts[row] / total
        scatter = (
            scatters[target]
            + scatters[row]
            + counts[target] * weight * float(delta.dot(delta))
        )
        if scatter <= radius**2 * total:
            centre += weight * delta
        else:
            target, num_active = num_active, num_active + 1
            centre = centres[row]
            total = counts[row]
            scatter = scatters[row]
            centres[target], active, active_sq_norms = (
                centre,
                centres[:num_active],
                sq_norms[:num_active],
            )
        counts[target], scatters[target], sq_norms[target] = (
            total,
            scatter,
            centre.dot(centre),
        )
    return pa.table(
        [block["place"], counts, scatters, *centres.T], _SUMMARY_SCHEMA.names
    )[:num_active]


def _merge_block(block: pa.Table, num_groups: int | None) -> pa.Table:
    """Merge a block into ``num_groups`` groups with Ward's method.

    If ``num_groups`` is None, reduce the block by ``_MERGE_FACTOR``. Group ids start at the block's
    first row number.
    """
    block = block.sort_by("place")
    target_groups = num_groups or math.ceil(len(block) / _MERGE_FACTOR)
    labels = ward_labels(
        to_feature_matrix(block), block["members"].to_numpy(), target_groups
    )
    return pa.table({"id": block["id"], "group": labels + block["place"][0].as_py()})
