"""Approximate Euclidean nearest neighbour search using LSH candidates and exact reranking."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import run_bounds
from orderloom.llm.cells import BlockPairs, map_block_pairs
from orderloom.llm.corpus import materialize_and_count, stored
from orderloom.llm.cross_polytope import CrossPolytopeLSH
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.ordering import top_k_per_group
from orderloom.workspace import materialize

log = logging.getLogger(__name__)

_HASH_BATCH_SIZE = 1024
_MAX_BUFFERED_RESULTS = 500_000


@dataclass(frozen=True)
class Index:
    """LSH index parameters and target recall.

    The bucket count scales with the data so that each bucket holds about ``bucket_rows`` rows.
    The number of probes per table is the smallest that achieves ``recall`` on a sample of
    ``tuning_queries`` queries, measured against brute-force ground truth. Buckets with more than
    ``block_rows`` rows or queries are split into blocks and still searched in full.
    """

    tables: int = 12
    bucket_rows: int = 128
    recall: float = 0.96
    tuning_queries: int = 200
    block_rows: int = 1024
    seed: int = 42


@stored
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, index: Index = Index()
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours in ``vectors``, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score`` (the exact distance in double precision). Ties are broken by smaller
    id. Queries with fewer than ``k`` candidates fall back to brute-force search.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a
    null or non-finite value. Shorter vectors are zero-padded. Duplicate rows count once, and an id
    with several vectors is scored by the nearest one. Other columns are ignored. The result is
    empty if either input is empty.
    """
    vector_df, n_vectors = materialize_and_count(_limit_duplicate_vectors(vectors, k))
    query_df, n_queries = materialize_and_count(_select_valid_vectors(queries))
    if not n_vectors or not n_queries:
        return _brute_force_search(vector_df, query_df, k, index.block_rows)
    lsh = _build_hash_family(vector_df, query_df, n_vectors, index)
    probes = _tune_probes(lsh, vector_df, query_df, k, index)
    bucketed_dfs = _assign_buckets(vector_df, lsh, 1), _assign_buckets(
        query_df, lsh, probes
    )
    results = materialize(_search_buckets(*bucketed_dfs, k, index.block_rows))

    complete_ids = results.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    fallback_df, n_fallback = materialize_and_count(
        query_df.join(complete_ids, "id", "left_anti")
    )
    if not n_fallback:
        return results
    complete_results = results.join(
        complete_ids, F.col("query_id") == F.col("id"), "left_semi"
    )
    return complete_results.union(
        _brute_force_search(vector_df, fallback_df, k, index.block_rows)
    )


@stored
def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute the ground truth for ``nearest_neighbours`` by blockwise brute-force search."""
    vector_df = materialize(_limit_duplicate_vectors(vectors, k))
    query_df = materialize(_select_valid_vectors(queries))
    return _brute_force_search(vector_df, query_df, k, Index.block_rows)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1.0 if ``ground_truth`` is empty."""
    keys = ["query_id", "vec_id"]
    hits = ground_truth.select(keys).join(
        results.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    hit_rate = hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_df = df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    )
    return valid_df.distinct()


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding, since larger ids always lose the tie-break."""
    return top_k_per_group(
        _select_valid_vectors(vectors), "embedding", ["id"], k + 1
    ).drop("place")


def _build_hash_family(
    vectors: DataFrame, queries: DataFrame, n_rows: int, index: Index
) -> CrossPolytopeLSH:
    value = F.col("col").cast("double")
    by_dim = vectors.select(F.posexplode("embedding")).groupBy("pos")
    moments = (
        np.array(sorted(by_dim.agg(F.sum(value), F.sum(value * value)).collect()))
        / n_rows
    )
    centroid = np.zeros(
        max(len(moments), queries.agg(F.max(F.size("embedding"))).first()[0])
    )
    centroid[: len(moments)] = moments[:, 1]
    radius = math.sqrt(max(moments[:, 2].sum() - centroid @ centroid, 0)) or 1.0
    bits = max(n_rows // index.bucket_rows, 1).bit_length() - 1
    return CrossPolytopeLSH(centroid, radius, bits, index.tables, index.seed)


def _tune_probes(
    lsh: CrossPolytopeLSH, vectors: DataFrame, query_df: DataFrame, k: int, index: Index
) -> int:
    id_hash = F.xxhash64(F.lit(index.seed), "id")
    sample, n_sampled = materialize_and_count(
        query_df.orderBy(id_hash).limit(index.tuning_queries)
    )
    exact_df = _brute_force_search(vectors, sample, k, index.block_rows).join(
        broadcast_if_small(sample.toDF("query_id", "query"), n_sampled), "query_id"
    )
    pairs = vectors.join(
        broadcast_if_small(exact_df, k * n_sampled), F.col("id") == F.col("vec_id")
    )
    pairs = pairs.select("query", "embedding").toArrow()
    if not len(pairs):
        return 1
    queries, neighbours = (
        _to_matrix(column.combine_chunks(), len(lsh.centre)) for column in pairs
    )
    queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    neighbour_keys = lsh.buckets(neighbours)
    probes = 1
    while True:
        probed = lsh.buckets(queries, probes)
        hit_rate = np.mean(
            [(probed[q] == keys).any() for q, keys in zip(query_idx, neighbour_keys)]
        )
        if hit_rate >= index.recall or probes >= 1 << lsh.bits:
            log.info("%d probes per table reach a recall of %.3f", probes, hit_rate)
            return probes
        probes = math.ceil(1.25 * probes)


def _assign_buckets(df: DataFrame, lsh: CrossPolytopeLSH, probes: int) -> DataFrame:
    """Explode each vector into one row per LSH bucket that it is indexed in or probes."""

    def compute_keys(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, len(lsh.centre))
        chunks = np.split(
            matrix, range(_HASH_BATCH_SIZE, len(matrix), _HASH_BATCH_SIZE)
        )
        keys = np.concatenate([lsh.buckets(chunk, probes) for chunk in chunks])
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
        )

    keyed = materialize(
        df.withColumn("group", F.arrow_udf(compute_keys, "array<long>")("embedding"))
    )
    return keyed.withColumn("group", F.explode("group"))


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    single_bucket_dfs = (df.withColumn("group", F.lit(0)) for df in (vectors, queries))
    return _search_buckets(*single_bucket_dfs, k, block_rows)


def _search_buckets(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    sides = queries.withColumn("is_left", F.lit(True)).union(
        vectors.withColumn("is_left", F.lit(False))
    )
    candidates = map_block_pairs(
        sides.withColumn("weight", F.lit(1)),
        block_rows,
        partial(_rerank, k=k),
        "query_id long, vec_id long, score double",
    )
    deduped = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_k_per_group(deduped, "query_id", ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _rerank(cells: BlockPairs, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours among the block pairs of one task."""
    buffer, n_buffered = [], 0
    for query_batch, vector_batch in cells:
        buffer.append(_find_nearest(query_batch, vector_batch, k))
        n_buffered += len(buffer[-1][0])
        if n_buffered > _MAX_BUFFERED_RESULTS:
            yield _merge_top_k(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield _merge_top_k(buffer, k)


def _find_nearest(
    query_batch: pa.RecordBatch, vector_batch: pa.RecordBatch, k: int
) -> tuple[np.ndarray, ...]:
    """Select candidates with one matrix product, allowing for rounding, then score them exactly."""
    dim = max(
        batch["embedding"].value_lengths().to_numpy().max()
        for batch in (query_batch, vector_batch)
    )
    queries = _to_matrix(query_batch["embedding"], dim)
    vectors = _to_matrix(vector_batch["embedding"], dim)
    query_ids = query_batch["id"].to_numpy()
    ids = vector_batch["id"].to_numpy()
    sq_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    is_not_self = query_ids[:, None] != ids
    approx_sq_dists = np.where(is_not_self, sq_norms - 2 * queries @ vectors.T, np.inf)
    kth = min(k + np.count_nonzero(ids[1:] == ids[:-1]), len(ids)) - 1
    bound = np.partition(approx_sq_dists + 1e-12 * sq_norms, kth, axis=1)[:, kth, None]
    query_idx, vec_idx = np.nonzero(
        is_not_self & (approx_sq_dists - 1e-12 * sq_norms <= bound)
    )
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _HASH_BATCH_SIZE):
        chunk = slice(start, start + _HASH_BATCH_SIZE)
        scores[chunk] = np.sqrt(
            ((queries[query_idx[chunk]] - vectors[vec_idx[chunk]]) ** 2).sum(axis=1)
        )
    return query_ids[query_idx], ids[vec_idx], scores


def _merge_top_k(
    partial_results: list[tuple[np.ndarray, ...]], k: int
) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*partial_results)]
    candidates = pa.table(columns, ["query_id", "vec_id", "score"])
    by_pair = candidates.group_by(["query_id", "vec_id"], use_threads=False)
    deduped = by_pair.aggregate([("score", "min")])
    query_ids, ids, scores = (
        deduped[c].to_numpy() for c in ("query_id", "vec_id", "score_min")
    )
    order = np.lexsort([ids, scores, query_ids])
    bounds = run_bounds(query_ids[order])
    top_k = order[np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds)) < k]
    return pa.record_batch(
        [query_ids[top_k], ids[top_k], scores[top_k]], candidates.column_names
    )
