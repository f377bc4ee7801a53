"""Backfills: replay stored tables through a streaming job in multiple batches.

The job stops after each batch and resumes from its checkpoint for the next, just as it does
when it runs on a schedule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import hours_between
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.landing import scan_lines, unpack_lines
from orderloom.streaming.job import StreamJob
from orderloom.workspace import run_in_parallel, new_scratch_path

DEFAULT_NUM_BATCHES = 3
_BYTES_PER_STATE_PARTITION = 2 << 20


def replay(
    job: StreamJob, *tables: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream all rows of ``tables`` through ``job`` in arbitrary order and return its result."""
    spark = job.spark
    folders = [new_scratch_path(spark, "replay") for _ in tables]
    batch_index = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(num_batches)
    )

    def stage_batches(df: DataFrame, folder: str) -> None:
        batched_df = df.withColumn("delivery", batch_index)
        batched_df.write.partitionBy("delivery").parquet(f"{folder}/held")

    run_in_parallel(
        spark,
        {path: partial(stage_batches, df, path) for df, path in zip(tables, folders)},
    )
    streams = [
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
        for df, input_dir in zip(tables, _create_input_folders(job, folders))
    ]
    return _replay_batches(job, folders, streams)


def replay_files(
    job: StreamJob,
    lines: DataFrame,
    arrivals: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay archived files through ``job``, ordered by their ``landed_at`` in ``arrivals``.

    Each batch covers a time interval of equal length.
    """
    with_bounds = arrivals.withColumns(
        {
            "earliest": arrivals.agg(F.min("landed_at")).scalar(),
            "latest": arrivals.agg(F.max("landed_at")).scalar(),
        }
    )
    elapsed_ratio = hours_between("earliest", "landed_at") / (
        hours_between("earliest", "latest") + 1
    )
    schedule = with_bounds.select(
        "file_name", F.floor(elapsed_ratio * num_batches).alias("delivery")
    )
    folder = new_scratch_path(job.spark, "replay")
    unpack_lines(
        lines.join(schedule, "file_name"), f"{folder}/held", subfolders=["delivery"]
    )
    (input_dir,) = _create_input_folders(job, [folder])
    return _replay_batches(job, [folder], [scan_lines(job.spark.readStream, input_dir)])


def _create_input_folders(job: StreamJob, folders: Sequence[str]) -> list[str]:
    input_dirs = [f"{folder}/inbox" for folder in folders]
    for input_dir in input_dirs:
        FileSystem(job.spark, input_dir).make_folder(input_dir)
    return input_dirs


def _replay_batches(
    job: StreamJob, folders: Sequence[str], streams: Sequence[DataFrame]
) -> DataFrame:
    """Move staged batches into the input directories one at a time, running the job after each."""
    fs = FileSystem(job.spark, folders[0])
    staged = {folder: fs.subfolders(f"{folder}/held") for folder in folders}
    estimated_partitions = 1 + sum(map(fs.size, folders)) // _BYTES_PER_STATE_PARTITION
    num_partitions = min(
        estimated_partitions, int(job.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    for name in sorted(
        set().union(*staged.values()), key=lambda name: int(name.split("=")[1])
    ):
        for folder in folders:
            if name in staged[folder]:
                fs.move(f"{folder}/held/{name}", f"{folder}/inbox/{name}")
        job.catch_up(*streams, state_partitions=num_partitions)
    return job.result()
