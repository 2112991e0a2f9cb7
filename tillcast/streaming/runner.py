"""Run a streaming query that commits each micro-batch to an output folder exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillcast.sources.folders import is_file
from tillcast.sources.outputs import Output
from tillcast.sources.scratch import short_lived_scratch
from tillcast.sources.tables import read_table, table_path

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Pace(NamedTuple):
    """Stream trigger settings. With ``poll_seconds`` 0 the stream stops once caught up; otherwise it keeps polling."""

    files_per_batch: int = 10_000
    poll_seconds: int = 0

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader that accepts files regardless of their age."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


CATCH_UP_TRIGGER = Pace()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read the named table as a stream of its existing and newly arriving Parquet files."""
    path = table_path(data_dir, name)
    reader = trigger_config.reader(spark).schema(
        read_table(spark, data_dir, name).schema
    )
    # A file source requires a folder or a glob pattern, so use a glob for a single-file table.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if is_file(spark, path) else path
    )


def run_stream(
    stream_df: DataFrame,
    store: Output,
    write_batch: Callable[[DataFrame, str], None],
    trigger_config: Pace,
) -> None:
    """Call ``write_batch(batch_df, folder)`` for every micro-batch, and commit that folder.

    Batch n becomes commit n + 1, which reserves commit 0 for a job's initial state. Spark replays the last batch after
    a restart; if its commit already exists, the replay writes nothing.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 <= store.last_number:
            # Stateful operators must still process a replayed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(store.spark), store.commit(batch_id + 1) as folder:
            write_batch(batch_df, folder)

    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    with _stream_defaults(store.spark):
        query = writer.start(checkpointLocation=f"{store.root}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for settings that the session has not configured.

    Late data is never dropped, so deduplication state never expires and is kept off-heap in RocksDB. File listing
    parallelism is capped because listing a batch would otherwise take one task per file.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
