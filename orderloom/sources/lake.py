"""Data lake layout, with one snapshot store per pipeline stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.reshape import union_all
from orderloom.sources.listing import list_files, file_suffix
from orderloom.sources.snapshots import SnapshotStore
from orderloom.sources.verification import verify_files
from orderloom.workspace import HIGH_COMPRESSION_CODEC, new_scratch_path

# Data file suffixes (case-insensitive) for each stage that contains tables.
DATA_SUFFIXES = {
    "raw": ("csv", "parquet"),
    "staged": ("parquet",),
    "transformed": ("parquet",),
    "cleaned": ("csv", "parquet"),
}


class Lake:
    """The snapshot stores under ``root`` that the jobs read from and write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = SnapshotStore(spark, f"{root}/raw", HIGH_COMPRESSION_CODEC)
        self.staged = SnapshotStore(spark, f"{root}/staged")
        self.transformed = SnapshotStore(spark, f"{root}/transformed")
        self.cleaned = SnapshotStore(spark, f"{root}/cleaned")
        self.models = SnapshotStore(spark, f"{root}/models")
        self.results = SnapshotStore(spark, f"{root}/results")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch folder for a one-off run."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at ``root``, or a scratch lake if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def data_files(self) -> DataFrame:
        """List the data files with their ``stage`` and ``file_format``."""
        files = list_files(self.spark, self.root).withColumns(
            {
                "stage": F.substring_index("file_path", "/", 1),
                "file_format": file_suffix("file_path"),
            }
        )
        stage_formats = [
            f"{stage}/{ext}" for stage, exts in DATA_SUFFIXES.items() for ext in exts
        ]
        return files.filter(
            F.concat_ws("/", "stage", "file_format").isin(stage_formats)
        )

    def inventory(self, stages: Sequence[str] = tuple(DATA_SUFFIXES)) -> DataFrame:
        """Return file count, size and last modification time per stage, without opening files."""
        files = self.data_files()
        return union_all(
            files.filter(F.col("stage") == stage).agg(
                F.lit(stage).alias("stage"),
                F.count("*").alias("file_count"),
                F.zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
                F.max("modified_at").alias("latest_change"),
            )
            for stage in stages
        )

    def audit(self) -> DataFrame:
        """Read each data file in full and report its row and column counts or failure reason."""
        files = self.data_files()
        results = files.join(verify_files(files, self.root), "file_path")
        is_readable = F.isnull("reason").alias("readable")
        return results.select(
            "file_path",
            "stage",
            "file_format",
            is_readable,
            "row_count",
            "column_count",
            "reason",
        )
