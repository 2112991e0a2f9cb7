"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, allows column pruning in later passes, and survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillcast.errors import TillcastError
from tillcast.functions.values import alias_columns
from tillcast.sources.folders import resolve_hadoop_path
from tillcast.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_root: ContextVar[str | None] = ContextVar(
    "enclosing_scratch_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if not sc.master.startswith("local"):
            raise TillcastError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillcast-")
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application ends."""
    folder = (
        f"{_scratch_root.get() or get_checkpoint_folder(spark)}/tillcast-{uuid4().hex}"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if _scratch_root.get() is None:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that it does not accumulate in a long-running stream."""
    scoped_folder = create_scratch_folder(spark)
    token = _scratch_root.set(scoped_folder)
    try:
        yield
    finally:
        _scratch_root.reset(token)
        _remove_scratch_folder(spark, scoped_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def stage_and_measure(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute the named aggregates in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``create_scratch_folder`` in this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
