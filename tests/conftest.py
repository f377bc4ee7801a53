import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from orderloom.session import build_session
from orderloom.sources.lake import Lake
from orderloom.sources.snapshots import SnapshotStore
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import coerce_value


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_tables, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows added and return their directory."""
    output_dir = tmp_path_factory.mktemp("tables")
    for table, rows in EDGE_CASE_ROWS:
        sample = pq.read_table(sample_tables / "sf0.001" / f"{table.name}.parquet")
        edge_cases = [
            {f.name: coerce_value(row.get(f.name), f.dataType) for f in table.schema}
            for row in rows
        ]
        combined = pa.concat_tables(
            [pa.Table.from_pylist(edge_cases, sample.schema), sample]
        )
        pq.write_table(combined, output_dir / f"{table.name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def larger_dir(sample_tables) -> str:
    """Return a directory of tables large enough that sampling and sketches are approximate."""
    return str(sample_tables / "sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a test writes, counts or collects."""
    plans = []

    def capture_plan(action, get_df):
        def wrapper(self, *args, **kwargs):
            result = action(self, *args, **kwargs)
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return result

        return wrapper

    df_class = type(spark.range(0))
    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(
            df_class, name, capture_plan(getattr(df_class, name), lambda x: x)
        )
    for name in ("parquet", "csv", "text"):
        action = capture_plan(getattr(DataFrameWriter, name), lambda writer: writer._df)
        monkeypatch.setattr(DataFrameWriter, name, action)
    return plans
