"""Shared streaming logic: job startup, checkpoint recovery and stateful deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import session_settings
from orderloom.sources.snapshots import SnapshotStore
from orderloom.workspace import create_small_dataframe, temporary_steps

# State grows with the number of keys, so store it on disk with RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric would require an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first arrives.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a row
    repeated millions of times does not cause skew. Every batch has its own fixed timestamp, so
    a row is new if and only if its minimum and maximum batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint under ``root``.

    A job restarted with the same ``root`` resumes from its checkpoint. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change after the first run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = SnapshotStore(spark, f"{root}/tables")

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of new or changed rows used to update the output tables."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of ``changes``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start the job; ``trigger`` is passed on to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        settings = dict(_STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session's settings at startup, so they can be restored immediately.
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful queries. Rooting the plan in
        # the job's own session restores it, so the joins in apply can split skewed partitions.
        adaptive_batch = create_small_dataframe(self.spark, [], batch.schema).union(
            batch
        )
        with temporary_steps(self.spark):
            self.apply(adaptive_batch, batch_id)

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query
