import pandas as pd
import pytest

from orderloom.llm import queries
from orderloom.llm.mixing import Mixture, allocate_copies, mix_sources
from tests.llm.texts import make_documents
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes, weights):
    """Compute reference targets: allocate by weight, cap sources over their limit, and repeat."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if size_per_weight * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_follows_weights(allocation: pd.DataFrame):
    sources = dict(list(allocation.fillna({"source": "\U0010ffff"}).groupby("source")))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sources))
    }
    targets = expected_targets(
        {source: group["size"].sum() for source, group in sources.items()}, weights
    )
    for source, group in sources.items():
        non_empty = group[group["size"] > 0]
        assert set(group.source_size) == {group["size"].sum()}
        assert list(group.target) == pytest.approx([targets[source]] * len(group))
        assert (
            abs((group["size"] * group.copies).sum() - targets[source])
            <= group["size"].max() / 2
        )
        assert group.copies.between(0, 3).all() and non_empty.copies.nunique() <= 2


def test_edge_case_sources_reach_targets_regardless_of_partitioning(spark):
    rows = [(i, "hot", "w " * (1 + i % 40)) for i in range(900)]
    rows += [(1000 + i, None, "w\x0bw w\n" * (1 + i)) for i in range(40)]
    rows += [
        (2000, "", "tiny source"),
        (2001, "Zero", None),
        (2002, "Zero", " "),
        (None, "é", "x"),
    ]
    rows += [
        (3000, "long", "w " * 20_000),
        (3001, "long", "twice"),
        (3001, "long", "twice"),
    ]
    docs = make_documents(spark, rows, DOCUMENT_SCHEMA)
    allocation = allocate_copies(docs, queries.MIXTURE)
    assert allocation.count() == len(rows)
    assert_follows_weights(allocation.toPandas())

    copies = dict(allocation.select("doc_id", "copies").collect())
    mixed = mix_sources(docs.repartition(5), queries.MIXTURE)
    assert mixed.columns == docs.columns and (copies[2000], copies[2001]) == (3, 0)
    assert_same_rows(
        mixed, [row for row in docs.collect() for _ in range(copies[row.doc_id])]
    )


def test_sampling_is_size_weighted_and_excludes_unlisted_sources(spark):
    rows = [(i, "a", "w " * (1, 4)[i % 2]) for i in range(4000)] + [
        (-1, "b", "w " * 10_000)
    ]
    # A 3,400-word target samples one-word documents with probability 0.1 and four-word ones with 0.4.
    mixture = Mixture({"a": 1}, share=0.17, size_power=1)
    allocation = allocate_copies(make_documents(spark, rows, DOCUMENT_SCHEMA), mixture)
    sampling_rates = dict(allocation.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0.1, 4: 0.4, 10_000: 0}, abs=0.02)


def test_mixture_requires_weights():
    with pytest.raises(ValueError, match="weights"):
        Mixture([])


def test_source_mix_job_follows_weights_on_sample_corpus(
    spark, corpus_dir, sample_texts
):
    allocation = queries.source_mix(spark, corpus_dir).toPandas()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in sample_texts}
    assert dict(zip(allocation.doc_id, allocation["size"])) == sizes
    assert (allocation.taken == allocation["size"] * allocation.copies).all()
    assert_follows_weights(allocation)
