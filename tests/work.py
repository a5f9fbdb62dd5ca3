"""Collect per-stage input and shuffle metrics from Spark's status store for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with stage metrics for the jobs started inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(status_store.lastStageAttempt, stage_ids):
        stage_metrics.append(
            StageMetrics(
                stage.inputRecords(),
                stage.shuffleWriteRecords(),
                stage.shuffleWriteBytes(),
            )
        )
