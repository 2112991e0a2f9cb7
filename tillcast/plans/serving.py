"""Batch jobs that score sales and generate responses to logged requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.metrics import error_metrics
from tillcast.functions.projection import WEEKLY_BASELINE, forecast_bounds
from tillcast.functions.values import all_not_null, alias_columns
from tillcast.models.registry import Registry
from tillcast.models.scoring import (
    history_from_features,
    score_sales,
    build_registry_scorer,
    with_active_model_id,
)
from tillcast.operators.joins import Lookup, as_of_join
from tillcast.operators.responses import (
    CURRENCY,
    BaselineMeans,
    forecast_scope,
    write_baseline_responses,
)
from tillcast.operators.series import get_last_daily_sales
from tillcast.schema import DUMMY_COLUMNS, MEASURE_COLUMNS, SALE_KEY, TARGET
from tillcast.session import run_concurrently
from tillcast.sources.outputs import Output
from tillcast.sources.requests import (
    REQUEST_KEY,
    read_predict_requests,
    stage_forecast_requests,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_sales, write_json, write_table

# Bucket size in days for joining actuals to forecasts, so each request joins a few rows instead of one per day.
SPAN_DAYS = 16


def batch_score_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest saved model's predicted amount for every sale, including incomplete ones."""
    model = Registry.read(spark, data_dir).load_newest()
    scored = score_sales(read_sales(spark, data_dir), model.ensemble).select(
        "sale_id",
        "product_id",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "prediction",
    )
    with Output(spark, output).commit() as folder:
        return write_table(scored, f"{folder}/scores")


def predict_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON response per logged prediction request, using only the model and sales available at request time.

    A request supplies only a product, a region and a quantity. The remaining features come from an as-of join to the
    product's last sale before the request date.
    """
    registry = Registry.read(spark, data_dir)
    received_at = F.col("received_at").cast("timestamp_ntz")
    history = history_from_features(registry.features())
    requests, last_daily_sales, score = run_concurrently(
        spark,
        lambda: materialize(
            with_active_model_id(
                read_predict_requests(spark, data_dir),
                registry,
                received_at,
                REQUEST_KEY,
            )
        ),
        lambda: get_last_daily_sales(
            read_sales(spark, data_dir), history.columns, history.reach
        ),
        lambda: build_registry_scorer(registry),
    )
    inputs = requests.withColumnRenamed("quantity", "quantity_sold").withColumn(
        "on_day", F.to_date("received_at")
    )
    lookup_columns = [
        name
        for name in (*MEASURE_COLUMNS, *DUMMY_COLUMNS, *history.names)
        if name not in inputs.columns
    ]
    feature_lookup = last_daily_sales.select(
        "product_id",
        F.col("sale_date").alias("on_day"),
        "sale_id",
        "sale_date",
        *lookup_columns,
    )

    model_id = F.col("model_id")
    error = F.coalesce(
        "error",
        F.when(model_id.isNull(), "no_model").when(
            F.col("sale_id").isNull(), "no_history"
        ),
    )
    success = error.isNull()
    resolved = as_of_join(
        inputs,
        feature_lookup,
        ["product_id"],
        "on_day",
        REQUEST_KEY,
        tie_break=SALE_KEY,
    ).withColumns(
        {
            "success": success,
            "error": error,
            "model_id": F.when(success, model_id),
            "sale_id": F.when(success, F.col("sale_id")),
            "currency": F.when(success, CURRENCY),
            "timestamp": F.current_timestamp(),
        }
    )
    responses = score(resolved).select(
        *REQUEST_KEY,
        "success",
        "error",
        "model_id",
        "sale_id",
        "prediction",
        "currency",
        "timestamp",
    )
    with Output(spark, output).commit() as folder:
        return write_json(responses, f"{folder}/responses").drop("timestamp")


def forecast_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON response per logged forecast request, and return one row per request and forecast day.

    A failed request has a single row, with step 0 and its error.
    """
    baseline_means, requests = run_concurrently(
        spark,
        lambda: BaselineMeans.fit(read_sales(spark, data_dir)),
        lambda: stage_forecast_requests(spark, data_dir),
    )
    resolved = baseline_means.resolve(requests)
    with Output(spark, output).commit() as folder:
        write_baseline_responses(resolved, f"{folder}/responses")

    base = F.col("base")
    days = F.col("days")
    step = F.col("step")
    summary = WEEKLY_BASELINE.summary(base, days)
    predicted = WEEKLY_BASELINE.at(base, step)
    return (
        resolved.withColumns(summary)
        .withColumn("step", F.explode_outer(F.sequence(F.lit(1), days)))
        .select(
            *REQUEST_KEY,
            F.coalesce(step, F.lit(0)).alias("step"),
            "error",
            F.date_add("as_of", step).alias("forecast_date"),
            predicted.alias("predicted_sales"),
            *alias_columns(forecast_bounds(predicted)),
            *summary,
        )
    )


def requested_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each forecast request using sales up to its as-of date, and compare with subsequent actuals."""
    valid_requests = stage_forecast_requests(spark, data_dir).filter("error IS NULL")
    scoped_requests = valid_requests.withColumn("scope", forecast_scope())
    daily = _daily_means(
        read_sales(spark, data_dir),
        first_day=valid_requests.agg(F.min("as_of")).scalar(),
    )
    baselines = daily.select(
        "scope", F.col("sale_date").alias("as_of"), "base", "last_date"
    )
    bucketed_actuals = daily.groupBy(
        "scope", _span(F.col("sale_date")).alias("span")
    ).agg(F.collect_list(F.struct("sale_date", "actual")).alias("actuals"))
    requests_with_baseline, actuals_lookup = run_concurrently(
        spark,
        lambda: as_of_join(
            scoped_requests, baselines, ["scope"], "as_of", REQUEST_KEY, same_day=True
        ),
        lambda: Lookup.of(bucketed_actuals, ["scope", "span"]),
    )

    evaluation_end = F.greatest(
        "as_of", F.least(F.date_add("as_of", "days"), "last_date")
    )
    bucketed_requests = requests_with_baseline.filter("base IS NOT NULL").withColumn(
        "span", F.explode(F.sequence(_span(F.col("as_of")), _span(evaluation_end)))
    )
    step = F.datediff("sale_date", "as_of")
    actual = F.when(step.between(1, F.col("days")), F.col("actual"))
    return (
        actuals_lookup.attach(bucketed_requests, REQUEST_KEY)
        .select("*", F.inline_outer("actuals"))
        .groupBy(*REQUEST_KEY, "product_id", "base")
        .agg(
            F.count(actual).cast("int").alias("n_days"),
            *error_metrics(
                actual, WEEKLY_BASELINE.at(F.col("base"), step), ["mae", "n_in_band"]
            ),
        )
        .withColumn("n_in_band", F.col("n_in_band").cast("int"))
    )


def _span(date: Column) -> Column:
    return F.floor(F.unix_date(date) / SPAN_DAYS)


def _daily_means(sales: DataFrame, first_day: Column) -> DataFrame:
    """Compute the daily and cumulative mean amount per scope and sale date, plus the scope's last sale date.

    Sales up to ``first_day`` only contribute to the baseline mean, so they are aggregated under that date.
    """
    grouping_sets = [["product_id", "sale_date"], ["sale_date"]]
    daily = (
        sales.filter(all_not_null(["sale_date", TARGET]))
        .withColumn("sale_date", F.greatest("sale_date", first_day))
        .groupingSets(grouping_sets, "product_id", "sale_date")
        .agg(
            F.sum(TARGET).alias("total"),
            F.count("*").alias("n"),
            F.grouping("product_id").alias("is_overall"),
        )
        .filter("is_overall = 1 OR product_id IS NOT NULL")
        .withColumn("scope", forecast_scope())
    )
    window = Window.partitionBy("scope").orderBy("sale_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        daily.select(
            "scope",
            "sale_date",
            (F.col("total") / F.col("n")).alias("actual"),
            (F.sum("total").over(window) / F.sum("n").over(window)).alias("base"),
            F.max("sale_date").over(unbounded_window).alias("last_date"),
        )
    )
