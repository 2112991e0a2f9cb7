"""Jobs for batch scoring and forecasting with saved models, and for retraining the serving model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.projection import DEFAULT_HORIZON, validate_horizon
from tillcast.models.bundle import ModelBundle
from tillcast.models.recursion import forecast_steps, with_forecast
from tillcast.models.registry import MODEL_TABLES, Registry
from tillcast.models.scoring import SERVED_COLUMNS, add_predictions
from tillcast.models.service import ModelService
from tillcast.models.settings import PRODUCTION_PARAMS, BoostingParams
from tillcast.models.validation import fit_on, holdout_scores
from tillcast.operators.features import feature_vector, get_seed_rows
from tillcast.operators.series import LAGS
from tillcast.operators.splits import TEST_FRACTION, TimeSeriesSplitter
from tillcast.plans.feature_tables import save_csv_features
from tillcast.plans.training_sets import (
    empty_if_too_few_rows,
    pooled_timeline,
    trainable_split,
)
from tillcast.schema import CSV_LINE_KEY, PRODUCT_DAY, TARGET
from tillcast.session import run_concurrently
from tillcast.sources.csv_lines import read_exports, unpack_exports
from tillcast.sources.outputs import Output
from tillcast.sources.requests import read_predict_requests, stage_forecast_requests
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import (
    copy_missing_tables,
    read_sales,
    create_small_df,
    write_table,
)

# Default features for the serving model. All are available before a sale's amount is known.
SERVING_FEATURES = (
    "quantity_sold",
    "unit_cost",
    "unit_price",
    "discount",
    "month",
    "day_of_week",
    "sales_amount_lag_1",
    "quantity_sold_lag_1",
    "sales_amount_lag_7",
    "region_North",
    "region_South",
    "region_West",
)

RETRAINING_SCHEMA = (
    "n_train bigint, n_test bigint, baseline_rmse double, current_model_id bigint, current_rmse double, "
    "candidate_rmse double, promoted boolean, n_models bigint, serving_model_id bigint, serving_rmse double"
)
EXTRA_SCORE_SCHEMA = (
    "file_id bigint, line_no int, product_id bigint, n_features int, extra_features array<double>, actual double, "
    "prediction double, prediction_before_save double"
)


def score_with_trained_model(
    spark: SparkSession, data_dir: str, model_dir: str, output: str | None = None
) -> DataFrame:
    """Score every complete sale with the trained model saved in ``model_dir``.

    Sales are encoded with the lookup tables saved with the model. A single-product model scores only its own product.
    """
    bundle = ModelBundle.load(spark, model_dir)
    predictions_df = add_predictions(
        bundle.features_of(read_sales(spark, data_dir, keep_extras=True)), bundle.model
    )
    scores_df = predictions_df.select(
        "sale_id", *PRODUCT_DAY, F.col(TARGET).alias("actual"), "prediction"
    )
    with Output(spark, output).commit() as commit_dir:
        return write_table(scores_df, f"{commit_dir}/scores")


def forecast_with_trained_model(
    spark: SparkSession, data_dir: str, model_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each product from its latest complete sale, using the trained model saved in ``model_dir``."""
    validate_horizon(horizon)
    bundle = ModelBundle.load(spark, model_dir)
    seeds_df = get_seed_rows(
        bundle.features_of(read_sales(spark, data_dir, keep_extras=True))
    )
    return forecast_steps(with_forecast(seeds_df, bundle.model, horizon)).select(
        "product_id", "step", F.col("sale_id").alias("seed_sale_id"), "prediction"
    )


@empty_if_too_few_rows(RETRAINING_SCHEMA)
def retrain_serving_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = SERVING_FEATURES,
    settings: BoostingParams = PRODUCTION_PARAMS,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train a candidate for scoring and forecasting, and promote it if it beats the serving model on the holdout set.

    A promoted model is added to the registry under ``output``, which is initialized from the one in ``data_dir``. To
    deploy it, set ``output`` to ``data_dir``. The report's last columns describe the latest model after reloading it.
    """
    registry_dir = Output(spark, output).root
    copy_missing_tables(spark, data_dir, registry_dir, MODEL_TABLES)
    splitter = TimeSeriesSplitter.of_complete_sales(
        read_sales(spark, data_dir), [TARGET, *SERVED_COLUMNS]
    )
    split = trainable_split(splitter, test_share)

    def evaluate_latest_model(registry: Registry) -> tuple[int | None, float | None]:
        if registry.catalog.isEmpty():
            return None, None
        latest_model = registry.load_newest()
        return latest_model.model_id, holdout_scores(split, latest_model.ensemble).rmse

    current_registry = Registry.read(spark, registry_dir)
    current_id, current_rmse = evaluate_latest_model(current_registry)
    candidate = fit_on(split, features, settings)
    metrics = holdout_scores(split, candidate)
    promoted = current_rmse is None or current_rmse > metrics.rmse
    if promoted:
        Registry.of(
            spark, candidate, settings, current_registry.unused_id()
        ).newer_than(current_registry).write(registry_dir)

    updated_registry = Registry.read(spark, registry_dir)
    comparison = (
        split.n_train,
        split.n_test,
        metrics.baseline_rmse,
        current_id,
        current_rmse,
        metrics.rmse,
        promoted,
    )
    return create_small_df(
        spark,
        [
            (
                *comparison,
                updated_registry.catalog.count(),
                *evaluate_latest_model(updated_registry),
            )
        ],
        RETRAINING_SCHEMA,
    )


@empty_if_too_few_rows(EXTRA_SCORE_SCHEMA)
def train_with_extra_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingParams = PRODUCTION_PARAMS,
    lags: Sequence[int] = LAGS,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train on the shop exports with all extra columns as features, and score the holdout set with the reloaded model.

    ``extra_features`` lists the extra columns' values by header. ``prediction_before_save`` uses the model and
    encodings as fitted, to verify that the save/load round trip is lossless.
    """
    store = Output(spark, output)
    csv_dir = unpack_exports(read_exports(spark, data_dir))
    prepared_store = Output(spark, f"{store.root}/prepared")
    features, load_result = save_csv_features(
        prepared_store, csv_dir, None, lags, keep_extras=True
    )
    split = trainable_split(
        TimeSeriesSplitter(features.model_inputs(), CSV_LINE_KEY, is_stored=True),
        test_share,
    )
    model = fit_on(split, features.names, settings)
    with store.commit() as commit_dir:
        ModelBundle.of(model, features).save(spark, commit_dir, settings)
        loaded_bundle = ModelBundle.load(spark, commit_dir)
        holdout_df = loaded_bundle.features_of(
            load_result.accepted, CSV_LINE_KEY, wanted=~split.is_train
        )
        scores_df = add_predictions(holdout_df, loaded_bundle.model).select(
            *CSV_LINE_KEY,
            "product_id",
            F.lit(len(loaded_bundle.model.features)).alias("n_features"),
            feature_vector(holdout_df, loaded_bundle.spec.extra_features).alias(
                "extra_features"
            ),
            F.col(TARGET).alias("actual"),
            "prediction",
        )
        pre_save_df = add_predictions(split.test, model, "prediction_before_save")
        joined_df = scores_df.join(
            pre_save_df.select(*CSV_LINE_KEY, "prediction_before_save"),
            list(CSV_LINE_KEY),
        )
        return write_table(joined_df, f"{commit_dir}/scores")


def train_and_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingParams = PRODUCTION_PARAMS,
    lags: Sequence[int] = LAGS,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train, save and reload the all-products model, then write a JSON response for every logged request.

    Each request is seeded from its product's latest complete sale, or the latest overall if it specifies no product.
    The result has one row per request and step; a failed request has a single row with step 0 and its error.
    """
    (features, splitter), predict_requests, forecast_requests = run_concurrently(
        spark,
        lambda: pooled_timeline(spark, data_dir, lags),
        lambda: materialize(read_predict_requests(spark, data_dir)),
        lambda: stage_forecast_requests(spark, data_dir),
    )
    split = splitter.split(test_share)
    with Output(spark, output).commit() as commit_dir:
        loaded_bundle = None
        if split.n_train:
            ModelBundle.of(fit_on(split, features.names, settings), features).save(
                spark, commit_dir, settings
            )
            loaded_bundle = ModelBundle.load(spark, commit_dir)
        service = ModelService(loaded_bundle, features, splitter.rows)
        predictions_df, forecasts_df = run_concurrently(
            spark,
            lambda: service.predict(
                predict_requests, f"{commit_dir}/predict_responses"
            ),
            lambda: service.forecast(
                forecast_requests, f"{commit_dir}/forecast_responses"
            ),
        )
    return predictions_df.unionByName(forecasts_df)
