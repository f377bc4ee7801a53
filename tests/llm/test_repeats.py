import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.repeats import remove_duplicate_substrings
from orderloom.llm.suffix_array import build_suffix_array
from tests.llm.texts import make_documents, random_text
from tests.support import assert_same_rows


def brute_force_remove_repeats(rows, length):
    """Return each document's ID, byte size, removed byte count, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = True
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            len(data),
            int(removed_mask.sum()),
            [(run[0], run[-1] + 1) for run in runs],
            remaining_bytes,
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def collect_tuples(df):
    return [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80),
    st.sampled_from([1, 3, 4, 10, 100]),
)
def test_suffix_array_is_sorted_up_to_depth(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols, np.uint8), depth)
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert prefixes == sorted(prefixes)


def test_large_alphabet_does_not_overflow():
    symbols = np.random.default_rng(1).choice([0, 2**30, 2**30 + 1], 200).tolist()
    expected = sorted(range(200), key=lambda start: symbols[start:])
    assert list(build_suffix_array(np.array(symbols), 200)) == expected


def test_edge_case_documents_match_brute_force(spark):
    base_text = random_text(1, 80)
    long_text = random_text(2, 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        base_text,
        base_text,
        base_text[:99],
        base_text[5:105],
        base_text[:200] + "#" + base_text[201:],
        "a" * 120,
        "ab" * 40_000,
        "é" * 49 + random_text(3, 5) + "è" + "é" * 49 + random_text(3, 5) + "ê",
        random_text(4, 12),
        random_text(5, 12),
        random_text(4, 12) + random_text(5, 12),
        long_text + long_text[70_000:70_150],
    ]
    rows = [*enumerate(texts, start=-3), (1, base_text), (None, "x" + base_text[30:])][
        ::-1
    ]
    assert_same_rows(
        collect_tuples(remove_duplicate_substrings(make_documents(spark, rows))),
        brute_force_remove_repeats(rows, 100),
    )


def test_skewed_anchors_are_sharded_without_missing_duplicates(spark):
    rng = np.random.default_rng(3)
    noise = ["".join(rng.choice(list("ab"), 60)) for _ in range(300)]
    rows = [(i, f"{noise[i]} one very common line {noise[i // 2]}") for i in range(300)]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), length=20, shard_bytes=200
    )
    assert_same_rows(collect_tuples(result), brute_force_remove_repeats(rows, 20))


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = random_text(6, 40)
    result = remove_duplicate_substrings(
        make_documents(spark, [(7, f"A{passage}"), (7, f"B{passage}")])
    )
    assert sorted(row.n_removed for row in result.collect()) == [0, len(passage)]


def test_empty_input_returns_no_rows_and_length_is_validated(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        remove_duplicate_substrings(make_documents(spark, []), length=7)


def test_suffix_array_dedup_job_matches_brute_force(spark, corpus_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, num_removed, spans, remaining_bytes in brute_force_remove_repeats(
            sample_texts, 100
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, corpus_dir), expected)
