"""Helpers for collecting Spark execution metrics in tests."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    n_jobs: int
    shuffled_bytes: int
    read_bytes: int
    n_tasks: int


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    attempts = [store.lastStageAttempt(stage) for stage in stage_ids]
    return ExecutionMetrics(
        len(job_ids),
        sum(attempt.shuffleWriteBytes() for attempt in attempts),
        sum(attempt.inputBytes() for attempt in attempts),
        sum(attempt.numCompleteTasks() for attempt in attempts),
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes shuffled during ``action``, measured application-wide since streams use their own job group."""

    def get_total_shuffle_bytes() -> int:
        jvm_sc = spark.sparkContext._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
