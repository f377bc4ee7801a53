from collections import Counter

import corpus_pipeline
from orderloom.llm.corpus import read_corpus
from orderloom.workspace import materialize
from tests.llm.texts import with_clashing_columns
from tests.support import make_dataframe


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, sample_texts):
    sample = read_corpus(spark, corpus_dir, "documents")
    longest_text = max((text for _, text in sample_texts), key=len)
    reversed_text = " ".join(longest_text.split()[::-1])
    benchmark_text = read_corpus(spark, corpus_dir, "benchmark").first().text
    edge_cases = {
        901: None,
        902: "",
        903: "1 2 3",
        904: f"{longest_text} the",
        905: benchmark_text,
        None: reversed_text * 20,
    }
    rows = [
        (doc_id, doc_text, None, None, None) for doc_id, doc_text in edge_cases.items()
    ]
    docs = with_clashing_columns(
        sample.union(make_dataframe(spark, sample.schema, [*rows, sample.first()]))
    )

    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert [
        set(edge_cases) & set(stage_ids) for stage_ids in list(id_counts.values())[:3]
    ] == [
        {904, 905, None},
        {905, None},
        {None},
    ]
    assert len(id_counts["language_id"]) >= 0.99 * len(sample_texts) + 3
    assert set(id_counts["near_dedup"].values()) == {1}
    assert (
        set(id_counts["source_mix"])
        < set(id_counts["decontamination"])
        < set(id_counts["near_dedup"])
    )
    assert 1 < max(id_counts["source_mix"].values()) <= 3
    assert id_counts["token_export"] == id_counts["source_mix"]


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir, tmp_path):
    for table in ("documents", "benchmark"):
        read_corpus(spark, corpus_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
