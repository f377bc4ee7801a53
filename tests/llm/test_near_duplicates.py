import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderloom.llm import queries, queries_sql
from orderloom.llm.batches import rebatch_by_key
from orderloom.llm.cells import map_block_pairs
from orderloom.llm.components import connected_components
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import make_documents, random_text
from tests.support import assert_same_rows, make_dataframe, run_sql


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {
            ()
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    labels = connected_component_labels(shingles, edges)
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id, _ in rows]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_edge_case_documents_and_large_cluster_match_brute_force(spark):
    words = random_text(1, 400).split()
    base_text = random_text(2, 70)
    long_text = random_text(3, 40_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two Words",
        "two\x0bwords",
        "two words",
        "É",
        "é",
    ]
    # The shorter texts have exactly 75% and 74% of the longer ones' 100 shingles.
    texts += [
        random_text(4, 104),
        random_text(4, 79),
        random_text(5, 104),
        random_text(5, 78),
        long_text,
        apply_random_edits(long_text, 0, 50),
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 280, 10)]
    # The first variant represents its LSH buckets but is too dissimilar to connect the others.
    texts += [
        apply_random_edits(base_text, 0, 4),
        *(apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(1, 150)),
    ]
    rows = [*enumerate(texts, start=-5), (4, texts[9])]
    groups = near_duplicate_groups(make_documents(spark, rows), block_shingles=20_000)
    assert_same_rows(groups, brute_force_near_duplicates(rows))


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    text = random_text(1, 100)
    expected = [
        (1, text),
        (3, None),
        (4, None),
        (5, "longer text"),
        (None, text),
        (None, text),
    ]
    docs = make_documents(
        spark, [*expected, (1, text), (2, apply_random_edits(text, 0, 1)), (5, "short")]
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result, make_documents(spark, expected).collect())


def test_minhash_dedup_job_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    result = queries.minhash_dedup(spark, corpus_dir)
    assert result.columns == columns and not all(row[3] for row in expected)
    assert_same_rows(result, expected)


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash, match_rates = MinHash(), []
    for seed in range(60):
        shingles = [
            minhash.shingles(random_text(seed, num_words).encode())
            for num_words in (404, 304)
        ]
        first, second = (
            np.frombuffer(signature, "<u2")
            for signature in minhash.signatures(shingles)
        )
        match_rates.append((first == second).mean())
    assert abs(np.mean(match_rates) - 0.75) < 0.015 and np.std(match_rates) < 0.04


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (7, 7),
        (100, 999),
    ]
    labels = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        make_dataframe(spark, "a long, b long", [*edges, (None, 5)])
    )
    assert_same_rows(
        result, [(node, label) for node, label in labels.items() if node != label]
    )


def test_skewed_group_is_split_into_blocks_covering_each_pair_once(spark):
    def get_block_sizes(block_pairs):
        for left, right in block_pairs:
            yield pa.record_batch({"left": [len(left)], "right": [len(right)]})

    df = spark.range(3000).selectExpr(
        "id", "if(id < 2990, 0, 1) AS group", "id % 2 = 0 AS is_left", "1 AS weight"
    )
    block_sizes = map_block_pairs(df, 200, get_block_sizes, "left long, right long")
    num_pairs, max_block_size = block_sizes.agg(
        F.sum(block_sizes.left * block_sizes.right), F.max(block_sizes.left)
    ).first()
    assert num_pairs == 1495**2 + 5**2 and max_block_size < 260


def test_groups_never_span_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2], [3], [3, 4, 4])
    ]
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert regrouped == [[1, 1, 1, 1], [2], [3, 3], [4, 4]]
