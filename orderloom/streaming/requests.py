"""Streaming job that scores segmentation requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import safe_divide
from orderloom.functions.times import month_start
from orderloom.segmentation.centres import CentreModel, assign_by_model_name
from orderloom.segmentation.scaler import Scaler
from orderloom.streaming.job import StreamJob, deduplicate_stream
from orderloom.streaming.sinks import AppendTable
from orderloom.tables import (
    INT,
    LONG,
    SCORE_REQUESTS,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from orderloom.workspace import cached

REQUEST_LABELS = Table(
    "request_labels",
    schema_of(request_id=LONG, requested_at=TIMESTAMP, model_name=TEXT, cluster_no=INT),
    SCORE_REQUESTS.key,
)
UNSCORED_REQUESTS = Table(
    "unscored_requests", SCORE_REQUESTS.schema, SCORE_REQUESTS.key
)


class SegmentRequestScorer(StreamJob):
    """Scores each request once with its requested model, quarantining those with no known model."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scaler: Scaler,
        models: Sequence[CentreModel],
    ):
        super().__init__(spark, root)
        self.scaler = scaler
        self.models = models
        self.labels = AppendTable(self.store, REQUEST_LABELS)
        self.quarantine = AppendTable(self.store, UNSCORED_REQUESTS)

    def changes(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(requests)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        model_names = [model.name for model in self.models]
        is_known_model = F.coalesce(F.col("model_name").isin(model_names), F.lit(False))
        with cached(batch) as requests:
            scaled_requests = self.scaler.transform(requests.filter(is_known_model))
            self.labels.write(
                assign_by_model_name(scaled_requests, self.models), batch_id
            )
            self.quarantine.write(requests.filter(~is_known_model), batch_id)

    def result(self) -> DataFrame:
        """Return each cluster's request count and share of requests per month and model."""
        month_model_window = Window.partitionBy("month_start", "model_name")
        return (
            self.labels.read()
            .groupBy(
                month_start("requested_at").alias("month_start"),
                "model_name",
                "cluster_no",
            )
            .agg(F.count("*").alias("requests"))
            .withColumn(
                "share",
                safe_divide("requests", F.sum("requests").over(month_model_window)),
            )
        )
