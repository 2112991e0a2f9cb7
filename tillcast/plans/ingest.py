"""Ingestion jobs for CSV exports and JSON request logs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillcast.schema import SALE_COLUMNS
from tillcast.sources.csv_lines import (
    read_archived_lines,
    read_folder_lines,
    read_exports,
    unpack_exports,
)
from tillcast.sources.outputs import Output
from tillcast.sources.requests import read_forecast_requests, read_predict_requests
from tillcast.sources.sales_csv import infer_types, load_sales, get_rejected_lines
from tillcast.sources.tables import create_small_df, write_table

log = logging.getLogger(__name__)


def report_counts(spark: SparkSession, folder: str, counts: Mapping[str, int]) -> None:
    """Log a job's row and column counts and store them with its output."""
    log.info(
        "%s: %s", folder, ", ".join(f"{value} {name}" for name, value in counts.items())
    )
    create_small_df(spark, counts.items(), "name string, value bigint").write.parquet(
        f"{folder}/counts"
    )


def ingest_csv_folder(
    spark: SparkSession, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder of CSV files with headers into one typed sales table, and quarantine malformed lines."""
    with Output(spark, output).commit() as folder:
        loaded = load_sales(read_folder_lines(spark, csv_folder), f"{folder}/sales")
        counts = {
            "accepted": loaded.n_accepted,
            "rejected": loaded.n_rejected,
            "columns": len(SALE_COLUMNS),
        }
        report_counts(spark, folder, counts)
    return loaded.accepted


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the archived shop exports into CSV files and load that folder."""
    return ingest_csv_folder(
        spark, unpack_exports(read_exports(spark, data_dir)), output
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each rejected shop export line with its rejection reason, so the sender can fix it."""
    rejected = get_rejected_lines(read_archived_lines(read_exports(spark, data_dir)))
    with Output(spark, output).commit() as folder:
        return write_table(rejected, f"{folder}/quarantine")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each shop export to identify files that deviate from the sales schema."""
    return infer_types(read_archived_lines(read_exports(spark, data_dir)))


def forecast_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate logged forecast requests, applying the default horizon and reporting validation errors."""
    return read_forecast_requests(spark, data_dir)


def predict_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate logged prediction requests, returning the values or validation error for each."""
    return read_predict_requests(spark, data_dir).drop("received_at")
