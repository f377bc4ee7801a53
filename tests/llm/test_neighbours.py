from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from orderloom.llm import queries
from orderloom.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from orderloom.llm.neighbours import Index, exact_neighbours, nearest_neighbours, recall
from tests.llm.texts import make_documents
from tests.support import assert_same_rows


def make_embeddings(spark, rows):
    return make_documents(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(ids, vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        nearest = [row for row in np.lexsort([ids, distances]) if ids[row] != query_id][
            :k
        ]
        for rank, row in enumerate(nearest, start=1):
            yield int(query_id), rank, int(ids[row]), float(distances[row])


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron([[1, 1], [1, -1]], matrix)
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns / 4)


@pytest.mark.parametrize("bits", [0, 3, 9])
def test_multiprobe_starts_at_primary_bucket_and_visits_each_bucket_once(bits):
    vectors = np.random.default_rng(0).normal(size=(5, 20))
    lsh = CrossPolytopeLSH(np.zeros(20), 4.0, bits, tables=2, seed=1)
    probed = lsh.buckets(vectors, probes=2**bits)
    assert (probed[:, :, :1] == lsh.buckets(vectors)).all()
    assert all(
        sorted(buckets.ravel()) == list(range(2 * 2**bits)) for buckets in probed
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (9, [4.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    vectors = make_embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=20)]
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 20"))
    assert_same_rows(result, [(0, 1, 3, 2.0), (0, 2, 7, 2.0), (0, 3, 9, 3.0)])
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []


def test_handles_varying_norms_and_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    random_vectors = rng.normal(size=(1200, 12)) * rng.lognormal(size=(1200, 1)) + 3
    near_duplicates = (
        random_vectors[0]
        + rng.normal(size=(600, 12)) * 1e-9 * (np.arange(600) % 2)[:, None]
    )
    matrix = np.vstack([random_vectors, near_duplicates])
    ids = np.arange(1800)
    vectors = make_embeddings(spark, zip(ids.tolist(), matrix.tolist()))
    query_vectors = vectors.where("vec_id % 15 = 0")

    exact = exact_neighbours(vectors, query_vectors)
    assert_same_rows(exact, brute_force_neighbours(ids, matrix, ids[::15]))
    index_config = Index(tables=6, bucket_rows=16, tuning_queries=40, block_rows=64)
    assert (
        recall(nearest_neighbours(vectors, query_vectors, index=index_config), exact)
        >= 0.9
    )


def test_embedding_neighbours_job_meets_recall_target_with_exact_scores(
    spark, larger_dir
):
    embeddings = pd.read_parquet(f"{larger_dir}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    matrix = np.stack(embeddings.embedding).astype(float)
    expected = {
        (q, v): score
        for q, _, v, score in brute_force_neighbours(ids, matrix, ids[ids % 100 == 0])
    }
    result = queries.embedding_neighbours(spark, larger_dir).collect()
    hits = [(score, expected[q, v]) for q, _, v, score in result if (q, v) in expected]
    assert len(result) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert np.allclose(*zip(*hits), rtol=1e-12)
