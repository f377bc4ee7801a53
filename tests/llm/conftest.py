import pyarrow.parquet as pq
import pytest

from orderloom.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use just enough shuffle partitions to split the small test tables."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs from the smallest sample corpus."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
