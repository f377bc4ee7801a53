import pytest

from orderloom.llm import queries, queries_sql
from orderloom.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.texts import make_documents, random_text
from tests.support import assert_same_rows, run_sql

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (9, "Nine, TEN"),
    (3, None),
    (4, "?!"),
    (None, "Été 42"),
]


@pytest.fixture
def benchmark(spark):
    return make_documents(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 500])
def test_finds_overlaps_with_long_and_short_benchmark_items(
    spark, benchmark, max_broadcast_bytes
):
    rows = [
        (1, None),
        (2, ""),
        (3, f"Start: {BENCHMARK_TEXT.upper().replace(' ', '_')}; end"),
        (4, "one two three four five six seven eight nine"),
        (5, "nine ten x nine-ten"),
        (5, "nine ten x nine-ten"),
        (5, "ninety ten"),
        (6, random_text(1, 50_000) + " nine ten"),
        (None, "été 42, Été 42"),
    ]
    overlaps = find_overlaps(
        make_documents(spark, rows), benchmark, 10, max_broadcast_bytes
    )
    expected = [
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 14, list(range(2, 14)), ["10", "9"]),
        (4, 9, [], []),
        (5, 5, [1, 2, 4, 5], ["9"]),
        (5, 2, [], []),
        (6, 50_002, [50_001, 50_002], ["9"]),
        (None, 4, [3, 4], []),
    ]
    assert_same_rows(overlaps.drop("text_hash"), expected)


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    clean_rows = [(1, None), (2, "Left, as it is."), (2, "Left, as it is."), (None, "")]
    docs = make_documents(
        spark,
        [*clean_rows, (2, f"> Before, {BENCHMARK_TEXT}. After!"), (None, "nine ten")],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark), make_documents(spark, clean_rows).collect()
    )
    result = cut_contamination(docs, benchmark)
    assert result.columns == docs.columns
    assert_same_rows(
        result,
        make_documents(
            spark, [*clean_rows, (2, "> Before, After!"), (None, "")]
        ).collect(),
    )


def test_empty_benchmark_has_no_overlaps(spark, benchmark):
    overlaps = find_overlaps(
        make_documents(spark, [(1, BENCHMARK_TEXT)]), benchmark.limit(0)
    )
    assert_same_rows(overlaps.drop("text_hash"), [(1, 12, [], [])])


def test_job_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, executed_plans
):
    columns, expected = run_sql(corpus_dir, queries_sql.BENCHMARK_OVERLAP)
    result = queries.benchmark_overlap(spark, corpus_dir)
    assert result.columns == columns and any(row[-1] for row in expected)
    assert_same_rows(result, expected)
    plans = "".join(executed_plans)
    assert "BroadcastHashJoin" in plans
    assert not any(node in plans for node in ("Python", "Pandas", "InArrow"))
