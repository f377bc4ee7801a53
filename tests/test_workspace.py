from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderloom.workspace import (
    run_in_parallel,
    materialize,
    scratch_root,
    temporary_steps,
)


def fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given config."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        scratch_root(fake_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(fake_cluster_session({}))


def test_materialize_writes_to_scratch_root(spark):
    materialized_df = materialize(spark.range(3))
    root = scratch_root(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(root in path for path in materialized_df.inputFiles())


def test_run_in_parallel_propagates_step_exception(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_temporary_steps_deletes_only_files_written_inside_context(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    before_df = materialize(spark.range(1))
    with temporary_steps(spark):
        inside_df = run_in_parallel(
            spark, {"step": partial(materialize, spark.range(1))}
        )["step"]
        assert input_files_exist(inside_df)
    after_df = materialize(spark.range(1))
    assert [input_files_exist(df) for df in (before_df, inside_df, after_df)] == [
        True,
        False,
        True,
    ]
