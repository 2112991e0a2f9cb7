"""Multi-step forecasts for every product using the latest saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import error_metrics, rmse
from tillcast.functions.projection import (
    DEFAULT_HORIZON,
    SHORT_HORIZON,
    forecast_bounds,
    validate_horizon,
    forecast_point,
    forecast_summary,
)
from tillcast.functions.values import all_not_null, alias_columns
from tillcast.models.recursion import forecast_steps, rolled_forecast, with_forecast
from tillcast.models.registry import Registry
from tillcast.models.scoring import history_from_features
from tillcast.operators.series import get_latest_sales, get_series_tail, series_window
from tillcast.schema import TARGET
from tillcast.sources.outputs import Output
from tillcast.sources.tables import read_sales, write_json


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast from each product's last sale, feeding each prediction back as the next step's lags."""
    return forecast_steps(_forecast_from_last_sale(spark, data_dir, horizon)).select(
        "product_id", "step", F.col("sale_id").alias("seed_sale_id"), "prediction"
    )


def recursive_forecast_rolled(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast one sale per product per day, advancing the calendar features and all lags at each step."""
    model = Registry.read(spark, data_dir).load_newest().ensemble
    return forecast_steps(
        rolled_forecast(read_sales(spark, data_dir), model, horizon)
    ).select(
        "product_id",
        "step",
        F.date_add("sale_date", "step").alias("forecast_date"),
        "prediction",
    )


def recursive_backtest(
    spark: SparkSession, data_dir: str, horizon: int = SHORT_HORIZON
) -> DataFrame:
    """Backtest on each product's last ``horizon`` sales, comparing each step with a naive last-value baseline."""
    model = Registry.read(spark, data_dir).load_newest().ensemble
    history = history_from_features(model.features)
    window = series_window()
    future_amounts = F.array(
        *(
            F.lead(TARGET, step + 1).over(window)
            for step in range(validate_horizon(horizon))
        )
    )
    seed_rows = (
        get_series_tail(read_sales(spark, data_dir), history.reach + 1 + horizon)
        .withColumns({**history.columns(window), "later_amounts": future_amounts})
        .filter((F.col("recency") == horizon + 1) & F.col(TARGET).isNotNull())
    )
    actual = F.col("actual")
    return (
        forecast_steps(with_forecast(seed_rows, model, horizon))
        .withColumn("actual", F.element_at("later_amounts", F.col("step")))
        .filter(all_not_null(["actual"]))
        .groupBy("step")
        .agg(
            F.count("*").alias("n_products"),
            *error_metrics(actual, F.col("prediction"), ["mae", "rmse"]),
            rmse(actual, F.col(TARGET)).alias("naive_rmse"),
        )
    )


def model_forecast_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Publish each product's model forecast as one JSON record with dates, bounds and a summary."""
    forecast = F.col("forecast")
    total = F.aggregate(forecast, F.lit(0.0), lambda acc, prediction: acc + prediction)
    summary = {
        "first_date": F.date_add("sale_date", 1),
        "last_date": F.date_add("sale_date", horizon),
        **forecast_summary(total, F.lit(horizon), forecast[0], forecast[horizon - 1]),
        **dict(
            zip(
                ["total_lower", "total_upper"],
                forecast_bounds(total).values(),
                strict=True,
            )
        ),
    }
    points = F.transform(
        forecast,
        lambda value, offset: forecast_point(
            F.date_add("sale_date", offset + 1), value
        ),
    )
    records = _forecast_from_last_sale(spark, data_dir, horizon).select(
        "product_id",
        points.alias("forecast"),
        F.struct(*alias_columns(summary)).alias("summary"),
    )
    with Output(spark, output).commit() as folder:
        published = write_json(records, f"{folder}/forecasts").select(
            "product_id", "summary.*"
        )
    return published.select(
        *(name for name in published.columns if name != "growth_rate"), "growth_rate"
    )


def _forecast_from_last_sale(
    spark: SparkSession, data_dir: str, horizon: int
) -> DataFrame:
    model = Registry.read(spark, data_dir).load_newest().ensemble
    return with_forecast(
        get_latest_sales(
            read_sales(spark, data_dir), history_from_features(model.features)
        ),
        model,
        horizon,
    )
