"""Helpers for collecting Spark shuffle write metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from orderloom.session import session_settings


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def _stages_by_id(spark: SparkSession) -> dict:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).take(300)
    )
    stages = (recent_stages.apply(index) for index in range(recent_stages.size()))
    return {stage.stageId(): stage for stage in stages}


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Measure shuffle writes of ``action`` with auto-broadcast disabled to simulate large tables."""
    last_stage_id = max(_stages_by_id(spark), default=-1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    new_stages = [
        stage
        for stage_id, stage in _stages_by_id(spark).items()
        if stage_id > last_stage_id
    ]
    assert new_stages
    rows_written = sum(stage.shuffleWriteRecords() for stage in new_stages)
    return ShuffleMetrics(
        rows_written, sum(stage.shuffleWriteBytes() for stage in new_stages)
    )
