"""Executor-side pairwise comparison of each group's left and right rows, in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import run_bounds, rebatch_by_key
from orderloom.llm.corpus import materialize_and_count
from orderloom.operators.joins import broadcast_if_small

BlockPairs = Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]


def map_block_pairs(
    df: DataFrame,
    block_weight: int,
    process_pairs: Callable[[BlockPairs], Iterator[pa.RecordBatch]],
    schema: str,
    load: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Map over block pairs that cover every left/right row pair in a group exactly once.

    ``df`` must be cheap to scan and have the columns ``group``, ``id``, ``is_left`` and
    ``weight``. A side whose total weight exceeds ``block_weight`` is hashed into blocks by ``id``.
    Each left/right block pair gets its own ``cell`` partition key, which spreads a skewed group
    across tasks without dropping rows. ``load`` can join in large payload columns.
    ``process_pairs`` receives the block pairs of one partition; the cross join is never
    materialized.
    """
    left_blocks, right_blocks = (
        F.ceil(F.sum(F.when(side, F.col("weight"))) / block_weight)
        for side in (F.col("is_left"), ~F.col("is_left"))
    )
    skewed_groups, n_skewed = materialize_and_count(
        df.groupBy("group")
        .agg(left_blocks.alias("left_blocks"), right_blocks.alias("right_blocks"))
        .filter("left_blocks > 1 OR right_blocks > 1")
    )
    if n_skewed:
        assigned_df = load(
            df.join(broadcast_if_small(skewed_groups, n_skewed), "group", "left")
        )
        for is_own_side, block_col in (
            (F.col("is_left"), "left_blocks"),
            (~F.col("is_left"), "right_blocks"),
        ):
            n_blocks = F.coalesce(block_col, F.lit(1))
            own_block = F.array(F.pmod(F.xxhash64("id"), n_blocks))
            block_ids = F.when(is_own_side, own_block).otherwise(
                F.sequence(F.lit(0), n_blocks - 1)
            )
            assigned_df = assigned_df.withColumn(block_col, F.explode(block_ids))
        partition_key = F.xxhash64("group", "left_blocks", "right_blocks")
        assigned_df = assigned_df.withColumn("cell", partition_key).drop(
            "left_blocks", "right_blocks"
        )
    else:
        assigned_df = load(df).withColumn("cell", F.xxhash64("group"))
    sorted_df = assigned_df.repartition("cell").sortWithinPartitions(
        "cell", F.desc("is_left"), "id"
    )
    return sorted_df.mapInArrow(
        lambda batches: process_pairs(_iter_block_pairs(batches)), schema
    )


def _iter_block_pairs(batches: Iterator[pa.RecordBatch]) -> BlockPairs:
    for batch in rebatch_by_key(batches, "cell"):
        is_left = batch["is_left"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(batch["cell"].to_numpy()).tolist()):
            right_start = start + int(is_left[start:end].sum())
            if start < right_start < end:
                yield batch[start:right_start], batch[right_start:end]
