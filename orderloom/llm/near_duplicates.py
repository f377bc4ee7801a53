"""Near-duplicate clustering with MinHash LSH, without materializing all pairs in a bucket.

Texts with identical shingle sets are deduplicated first. The smallest id in each bucket is its
representative, and buckets with the same representative form a group. The first pass compares each
member with its representative, which connects most of a large duplicate cluster in linear time.
The second pass compares members outside a group's largest component with the whole group, so no
edge that could merge two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import to_object_array
from orderloom.llm.cells import BlockPairs, map_block_pairs
from orderloom.llm.components import connected_components
from orderloom.llm.corpus import (
    as_row_struct,
    materialize_and_count,
    stored,
    text_or_empty,
)
from orderloom.llm.minhash import MinHash
from orderloom.operators.joins import broadcast_if_small, filter_by_batch_keys
from orderloom.operators.ordering import top_k_per_group
from orderloom.operators.skew import HotKeys, lookup_join
from orderloom.workspace import materialize

# Approximate number of shingles per block; a short text counts as `_MIN_ROW_WEIGHT` shingles.
BLOCK_SHINGLES = 1 << 16
_MIN_ROW_WEIGHT = 512
# Each shared bucket is a row of two longs, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_BUCKETS = 1_000_000


@stored
def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Label each document with the smallest ``doc_id`` in its near-duplicate component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Returns one row per input
    row with ``doc_id``, ``n_shingles`` and ``component_id``. Every edge is verified against the
    full shingle sets.

    Null, empty or blank texts have no shingles and match nothing; long texts are not truncated.
    Rows that share a ``doc_id`` form one node, which can match through any of their texts. Rows
    with a null id are excluded from matching and get a null component. Other columns are ignored.
    Empty input returns an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        text_or_empty().cast("binary").alias("text"),
    )
    bucketed = _assign_lsh_buckets(texts, minhash)
    weight = F.greatest("n_shingles", F.lit(_MIN_ROW_WEIGHT)).alias("weight")
    members = bucketed.select(
        F.explode("groups").alias("group"), "id", weight
    ).distinct()
    near_edges = _find_near_duplicate_edges(
        texts, materialize(members), minhash, block_shingles
    )
    edges = bucketed.select("id", "original").union(near_edges)
    rows = bucketed.select("id", "n_shingles")
    return lookup_join(
        rows, connected_components(edges), "id", "left", ["n_shingles"]
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate cluster.

    If several rows share that id, the one with the longest text is kept. Rows with a null id and
    texts without words are also kept. Retained rows are returned unchanged.
    """
    groups = near_duplicate_groups(docs, minhash).filter(F.col("doc_id").isNotNull())
    duplicates, count = materialize_and_count(
        groups.groupBy(F.col("doc_id").alias("id"), "component_id")
        .count()
        .filter("id != component_id OR count > 1")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), as_row_struct(docs))
    deduped = rows.join(
        broadcast_if_small(duplicates.select("id"), count), "id", "left_anti"
    )
    repeated_ids = duplicates.filter("id = component_id").select("id")
    if n_repeated := repeated_ids.count():
        candidates = rows.join(
            broadcast_if_small(repeated_ids, n_repeated), "id", "left_semi"
        )
        order = [F.length("row.text").desc(), F.to_json("row")]
        deduped = deduped.union(
            top_k_per_group(candidates, "id", order, 1).drop("place")
        )
    return deduped.select("row.*")


@stored
def _assign_lsh_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's ``n_shingles``, ``original`` and LSH candidate ``groups``.

    ``original`` is the smallest id with the same shingle set. Signatures for the full corpus are
    only needed here and are cleaned up afterwards.
    """
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, minhash=minhash),
            "id long, n_shingles long, digest binary, signature binary",
        )
    )
    eligible = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    deduped = materialize(top_k_per_group(eligible, "digest", ["id"], 1))
    canonical_ids = deduped.select("digest", F.col("id").alias("original"))
    rows = lookup_join(
        signatures.drop("signature"), canonical_ids, "digest", "left", ["id"]
    )
    groups = _find_bucket_representatives(deduped, minhash)
    return HotKeys(signatures, "id").join(
        rows.drop("digest"), groups, "id", "left", ["n_shingles"]
    )


def _find_bucket_representatives(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """For each document, collect the smallest id of each shared bucket (at most one per band)."""
    band_bytes = 2 * minhash.band_size
    band = F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes))
    entries = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    ).select(F.xxhash64("band", band).alias("bucket"), "id")
    shared_buckets, n_buckets = materialize_and_count(
        entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    if n_buckets <= MAX_BROADCAST_BUCKETS:
        members = entries.join(F.broadcast(shared_buckets), "bucket")
    else:
        members = lookup_join(entries, shared_buckets, "bucket", "inner", ["id"])
    return members.groupBy("id").agg(F.collect_set("leader").alias("groups"))


def _find_near_duplicate_edges(
    texts: DataFrame, members: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Find enough verified edges to match the connectivity of all-pairs comparison per bucket."""
    ids, n_ids = materialize_and_count(members.select("id").distinct())
    candidate_texts = texts.join(
        broadcast_if_small(ids, n_ids), "id", "left_semi"
    ).distinct()
    sets = materialize(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_sets, minhash=minhash),
            "id long, signature binary, shingles binary",
        )
    )
    compare = partial(
        _find_verified_edges, sets=sets, minhash=minhash, block_weight=block_shingles
    )

    first_pass = members.withColumns(
        {"component": F.col("id"), "is_left": F.expr("id = group")}
    )
    components = connected_components(compare(first_pass))

    labelled = materialize(
        members.filter("id != group")
        .join(components, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    disconnected_groups = (
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
        .select("group", F.col("main.component").alias("main"))
    )
    is_outside_main = F.col("component") != F.col("main")
    sides = F.when(is_outside_main, F.lit([True, False])).otherwise(F.lit([False]))
    second_pass = materialize(
        lookup_join(labelled, disconnected_groups, "group", "inner", ["id"])
        .withColumn("is_left", F.explode(sides))
        .drop("main")
    )
    return components.union(compare(second_pass))


def _find_verified_edges(
    sides: DataFrame, sets: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Match each group's left and right rows by signature, then verify on full shingle sets."""
    candidates = map_block_pairs(
        sides,
        block_weight,
        partial(_filter_by_signature, minhash=minhash),
        "group long, id long, component long, weight long, is_left boolean",
        load=lambda df: df.join(sets.select("id", "signature"), "id"),
    )
    candidates = materialize(candidates.distinct())
    return map_block_pairs(
        candidates,
        block_weight,
        partial(_verify_candidates, minhash=minhash),
        "id long, component long",
        load=lambda df: df.join(filter_by_batch_keys(sets, candidates, ["id"]), "id"),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [minhash.shingles(text) for text in to_object_array(batch["text"])]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "signature": pa.array(minhash.signatures(sets), pa.binary()),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [minhash.shingles(text) for text in to_object_array(batch["text"])]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "signature": pa.array(minhash.signatures(sets), pa.binary()),
                "shingles": pa.array(map(np.ndarray.tobytes, sets), pa.binary()),
            }
        )


def _filter_by_signature(
    cells: BlockPairs, minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each block pair that have a similar signature in the opposite block."""
    columns = ["group", "id", "component", "weight", "is_left"]
    for left, right in cells:
        mask = np.zeros(len(left) + len(right), bool)
        for row, candidates in minhash.likely_partners(left, right):
            mask[row] = mask[len(left) + candidates] = True
        if mask.any():
            yield pa.concat_batches(
                [left.select(columns), right.select(columns)]
            ).filter(mask)


def _verify_candidates(cells: BlockPairs, minhash: MinHash) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the verified edges between components in each block pair."""
    for left, right in cells:
        left_sets, right_sets = (
            [
                np.frombuffer(packed, np.uint64)
                for packed in to_object_array(side["shingles"])
            ]
            for side in (left, right)
        )
        labels = np.concatenate(
            [right["component"].to_numpy(), left["component"].to_numpy()]
        )
        edges = []
        for row, candidates in minhash.likely_partners(left, right):
            label = labels[len(right) + row]
            unmerged = candidates[labels[candidates] != label]
            if len(unmerged):
                is_similar = minhash.are_similar(
                    left_sets[row], [right_sets[i] for i in unmerged]
                )
                matched_labels = np.unique(labels[unmerged[is_similar]])
                edges += [(label, other) for other in matched_labels]
                labels[np.isin(labels, matched_labels)] = label
        if edges:
            yield pa.record_batch(list(np.array(edges).T), ["id", "component"])
