"""Ingest CSV files as they arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.schema import TARGET
from tillcast.sources.csv_lines import (
    read_batch_lines,
    read_file_stream,
    read_exports,
    unpack_exports,
)
from tillcast.sources.outputs import AppendOnlyTable, Output
from tillcast.sources.sales_csv import load_sales
from tillcast.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

LOAD_LOG_SCHEMA = "file_id bigint, n_accepted bigint, n_rejected bigint, total_amount double, first_date date, last_date date"


def watch_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Load each CSV file that arrives in a folder exactly once, and return the load log with one row per file.

    Files must appear atomically, for example by being moved into the folder.
    """

    def load_files(files_df: DataFrame, folder: str) -> None:
        loaded = load_sales(read_batch_lines(files_df, csv_folder), f"{folder}/sales")
        all_lines_df = loaded.accepted.unionByName(
            loaded.rejected, allowMissingColumns=True
        )
        file_stats_df = all_lines_df.groupBy("file_id").agg(
            F.count_if(F.col("reason").isNull()).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.sum(TARGET).alias("total_amount"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        load_log.append(folder, file_stats_df)

    store = Output(spark, output)
    load_log = AppendOnlyTable(store, "load_log")
    run_stream(
        read_file_stream(spark, pace.reader(spark), csv_folder), store, load_files, pace
    )
    return load_log.read(LOAD_LOG_SCHEMA)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Unpack the archived shop exports into the output's ``inbox`` and load that folder as a stream."""
    root = Output(spark, output).root
    inbox = unpack_exports(read_exports(spark, data_dir), f"{root}/inbox")
    return watch_csv_folder(spark, inbox, root, pace)
