"""Score incoming sales and respond to forecast requests as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.values import alias_columns
from tillcast.models.registry import Registry
from tillcast.models.scoring import (
    history_from_features,
    source_columns,
    add_predictions,
)
from tillcast.operators.responses import (
    BaselineMeans,
    baseline_summary,
    write_baseline_responses,
)
from tillcast.operators.series import LagLookup
from tillcast.schema import PRODUCT_DAY, TARGET
from tillcast.sources.outputs import AppendOnlyTable, Output
from tillcast.sources.requests import REQUEST_KEY, parse_forecast_requests
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import DELIVERY_KEY, read_sales, cast_sales
from tillcast.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    run_stream,
    read_table_stream,
)

SCORE_SCHEMA = "delivery_id bigint, sale_id bigint, model_id bigint, actual double, prediction double"
ERROR_SUMS_SCHEMA = "window_start date, n_rows bigint, error double, absolute_error double, squared_error double"
RESPONSE_SUMMARY_SCHEMA = (
    "request_id bigint, success boolean, error string, days int, "
    "avg_prediction double, total_prediction double, growth_rate double"
)
MONITOR_DAYS = 7


def stream_score_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Score each delivery once with the latest saved model, using lags from the history before its sale date."""
    scores = AppendOnlyTable(Output(spark, output), "scores")
    _score_feed(scores.output, data_dir, pace, scores.append)
    return scores.read(SCORE_SCHEMA)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    window_days: int = MONITOR_DAYS,
) -> DataFrame:
    """Monitor the latest model's error on incoming sales over sliding ``received_at`` windows starting each midnight.

    Each micro-batch appends partial sums per window, so late deliveries are always counted.
    """
    error_sums = AppendOnlyTable(Output(spark, output), "error_sums")

    def append_error_sums(folder: str, scored_df: DataFrame) -> None:
        error = F.col("prediction") - F.col("actual")
        sliding_window = F.window(
            F.col("received_at").cast("timestamp_ntz"), f"{window_days} days", "1 day"
        )
        sums_df = (
            scored_df.filter("actual IS NOT NULL")
            .groupBy(sliding_window)
            .agg(
                F.count("*").alias("n_rows"),
                F.sum(error).alias("error"),
                F.sum(F.abs(error)).alias("absolute_error"),
                F.sum(error * error).alias("squared_error"),
            )
        )
        error_sums.append(
            folder,
            sums_df.withColumn("window_start", F.to_date("window.start")).drop(
                "window"
            ),
        )

    _score_feed(error_sums.output, data_dir, pace, append_error_sums)
    n_rows = F.sum("n_rows")
    return (
        error_sums.read(ERROR_SUMS_SCHEMA)
        .groupBy("window_start")
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("error") / n_rows).alias("bias"),
            (F.sum("absolute_error") / n_rows).alias("mae"),
            F.sqrt(F.sum("squared_error") / n_rows).alias("rmse"),
        )
    )


def stream_forecast_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append one JSON response per forecast request as it arrives, and return the summaries of all responses."""
    store = Output(spark, output)
    summaries = AppendOnlyTable(store, "summaries")
    baseline_means = BaselineMeans.fit(read_sales(spark, data_dir))

    def write_responses(requests_df: DataFrame, folder: str) -> None:
        resolved_df = baseline_means.resolve(materialize(requests_df))
        write_baseline_responses(resolved_df, f"{folder}/responses")
        success = F.col("error").isNull().alias("success")
        summaries.append(
            folder,
            resolved_df.select(
                *REQUEST_KEY,
                success,
                "error",
                "days",
                *alias_columns(baseline_summary()),
            ),
        )

    log_df = read_table_stream(spark, data_dir, "forecast_requests", pace)
    run_stream(
        parse_forecast_requests(log_df).dropDuplicates(list(REQUEST_KEY)),
        store,
        write_responses,
        pace,
    )
    return summaries.read(RESPONSE_SUMMARY_SCHEMA)


def _score_feed(
    store: Output,
    data_dir: str,
    pace: Pace,
    write_scores: Callable[[str, DataFrame], None],
) -> None:
    """Score deduplicated deliveries and pass them to ``write_scores``. The model and lag lookup are prepared once."""
    spark = store.spark
    model = Registry.read(spark, data_dir).load_newest()
    lag_lookup = LagLookup(
        read_sales(spark, data_dir), history_from_features(model.ensemble.features)
    )

    def score_batch(deliveries_df: DataFrame, folder: str) -> None:
        lagged_df = lag_lookup.attach(materialize(deliveries_df), ["delivery_id"])
        scored_df = add_predictions(lagged_df, model.ensemble).select(
            *DELIVERY_KEY,
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            F.col(TARGET).alias("actual"),
            "prediction",
        )
        write_scores(folder, scored_df)

    feed_df = cast_sales(
        read_table_stream(spark, data_dir, "sale_feed", pace), DELIVERY_KEY
    )
    input_columns = [
        name
        for name in source_columns(model.ensemble.features)
        if name in feed_df.columns
    ]
    input_df = feed_df.select(*DELIVERY_KEY, *PRODUCT_DAY, TARGET, *input_columns)
    run_stream(input_df.dropDuplicates(["delivery_id"]), store, score_batch, pace)
