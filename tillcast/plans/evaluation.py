"""Evaluation metrics for saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import (
    MONITORING_METRICS,
    TRAINING_METRICS,
    error_metrics,
)
from tillcast.functions.values import all_not_null
from tillcast.models.registry import Registry, SavedModel
from tillcast.models.scoring import (
    compute_rmse_curve,
    compute_by_model_group,
    history_from_features,
    score_sales,
    build_registry_scorer,
    source_columns,
    with_active_model_id,
    add_predictions,
    with_prediction_by_model,
)
from tillcast.operators.encoding import by_level
from tillcast.operators.series import with_history_features
from tillcast.operators.splits import TimeSeriesSplitter
from tillcast.schema import SALE_KEY, TARGET
from tillcast.sources.tables import read_sales

SEGMENTS = ("region", "sales_channel", "product_category", "sales_rep")
BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
BAND_ACCURACY = 500


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the same holdout set, in one pass per model group, and rank them by RMSE."""
    registry = Registry.read(spark, data_dir)
    holdout = _load_holdout(spark, data_dir, registry.features())

    def evaluate_models(models: Sequence[SavedModel]) -> DataFrame:
        model_ids = F.lit([model.model_id for model in models]).cast("array<bigint>")
        scored = with_prediction_by_model(
            holdout.withColumn("model_id", F.explode(model_ids)), models
        )
        return scored.groupBy("model_id").agg(*_metrics("n_rows", *TRAINING_METRICS))

    scores = compute_by_model_group(registry, evaluate_models)
    sorted_by_rmse = F.sort_array(
        F.collect_list(F.struct("rmse", F.struct("*").alias("scores")))
    )
    return scores.select(F.posexplode(sorted_by_rmse)).select(
        "col.scores.*", (F.col("pos") + 1).alias("rank")
    )


def model_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's holdout error by region, channel, category and sales rep."""
    model = Registry.read(spark, data_dir).load_newest()
    holdout = _load_holdout(spark, data_dir, model.ensemble.features, SEGMENTS)
    segments = by_level(
        add_predictions(holdout, model.ensemble), SEGMENTS, [TARGET, "prediction"]
    )
    return segments.groupBy(F.col("column_name").alias("dimension"), "level").agg(
        *_metrics("n_rows", *MONITORING_METRICS)
    )


def holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's holdout RMSE after each boosting round and flag the best round."""
    model = Registry.read(spark, data_dir).load_newest()
    sorted_by_rmse = F.sort_array(F.collect_list(F.struct("rmse", "step")))
    return (
        compute_rmse_curve(
            _load_holdout(spark, data_dir, model.ensemble.features), model.ensemble
        )
        .select(F.posexplode(sorted_by_rmse))
        .select(
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            "col.step",
            "col.rmse",
            (F.col("pos") == 0).alias("is_best"),
        )
    )


def product_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest model's metrics per product, including the count of actuals within the fixed error band."""
    by_product = _score_product_sales(spark, data_dir).groupBy("product_id")
    return by_product.agg(*_metrics("n_rows", *TRAINING_METRICS, "n_in_band"))


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an empirical error band per product from the latest model's residual quantiles."""
    residual = F.col(TARGET) - F.col("prediction")
    quantiles = F.percentile_approx(
        residual, list(BAND_QUANTILES.values()), BAND_ACCURACY
    )
    return (
        _score_product_sales(spark, data_dir)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(BAND_QUANTILES)
            ),
        )
    )


def deployed_model_monthly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the monthly error of the model active at the start of each day, to show when to retrain."""
    registry = Registry.read(spark, data_dir)
    sales = read_sales(spark, data_dir)
    previous_day_end = F.col("sale_date").cast("timestamp_ntz") - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    lagged = with_history_features(sales, history_from_features(registry.features()))
    sales_with_model = with_active_model_id(
        lagged, registry, previous_day_end, SALE_KEY, sales
    )
    return (
        sales_with_model.filter(all_not_null(["model_id", TARGET]))
        .transform(build_registry_scorer(registry))
        .groupBy(F.trunc("sale_date", "month").alias("month_start"), "model_id")
        .agg(*_metrics("n_rows", *MONITORING_METRICS))
    )


def _metrics(*names: str) -> list[Column]:
    return error_metrics(F.col(TARGET), F.col("prediction"), names)


def _load_holdout(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    further_columns: Sequence[str] = (),
) -> DataFrame:
    """Load the test split of the complete sales, with the source columns the features require."""
    columns = [TARGET, *source_columns(features), *further_columns]
    return (
        TimeSeriesSplitter.of_complete_sales(read_sales(spark, data_dir), columns)
        .split()
        .test
    )


def _score_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    model = Registry.read(spark, data_dir).load_newest()
    return score_sales(read_sales(spark, data_dir), model.ensemble).filter(
        all_not_null(["product_id", TARGET])
    )
