"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    In local mode, use one shuffle partition per core unless configured otherwise.
    """
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a ``spark.tillcast`` setting as an integer, or ``default`` if it is unset."""
    return int(spark.conf.get(key, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, or the default parallelism if the setting is not numeric."""
    configured = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
