"""Serve logged requests with a model trained on the full feature vector.

A request supplies only a few features. The rest come from a seed row: the latest complete sale of its product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.financial import financial_columns
from tillcast.functions.projection import point_ending
from tillcast.models.bundle import ModelBundle
from tillcast.models.ensemble import NODE_TYPES, TreeEnsemble
from tillcast.models.recursion import EndlessForecast, with_endless_forecast
from tillcast.models.scoring import add_predictions
from tillcast.operators.encoding import median_flag_columns
from tillcast.operators.features import (
    FeatureTable,
    feature_vector,
    get_global_seed_row,
    get_stored_seed_rows,
)
from tillcast.operators.joins import Lookup
from tillcast.operators.responses import (
    ALL_PRODUCTS,
    CURRENCY,
    forecast_scope,
    write_forecast_responses,
)
from tillcast.schema import TARGET
from tillcast.sources.requests import REQUEST_KEY
from tillcast.sources.scratch import materialize


class ModelService:
    """Serves a model using seed rows from ``features_df``. Without a model, valid requests fail with 'no_model'."""

    def __init__(
        self, bundle: ModelBundle | None, features: FeatureTable, features_df: DataFrame
    ):
        empty_model = TreeEnsemble(features.names, 0.0, dict.fromkeys(NODE_TYPES, ()))
        self._bundle = bundle or ModelBundle.of(empty_model, features)
        self._unanswerable = "no_history" if bundle else "no_model"
        product_seeds = materialize(
            get_stored_seed_rows(features_df if bundle else features_df.limit(0))
        )
        global_seed = get_global_seed_row(product_seeds).withColumn(
            "scope", F.lit(ALL_PRODUCTS)
        )
        seeds = (
            product_seeds.withColumn("scope", forecast_scope())
            .union(global_seed)
            .drop("product_id")
        )
        self._seeds = materialize(with_endless_forecast(seeds, self._bundle.model))

    def predict(self, requests: DataFrame, path: str) -> DataFrame:
        """Score each seed row with the request's quantity and region, and write one JSON response per request."""
        model = self._bundle.model
        medians = self._bundle.encodings.medians
        seeds = self._seeds.drop("quantity_sold", "region", *EndlessForecast._fields)
        seeded_df = self._seeded(
            requests.withColumnRenamed("quantity", "quantity_sold"), seeds
        )
        scored_df = add_predictions(
            seeded_df.withColumns(
                {**financial_columns(), **median_flag_columns(medians)}
            ),
            model,
        )
        results = materialize(
            _format_results(
                scored_df,
                "predict",
                F.lit(1),
                feature_vector(scored_df, model.features),
                F.col("prediction"),
            )
        )
        success = F.col("error").isNull()
        results.select(
            *REQUEST_KEY,
            success.alias("success"),
            "error",
            "prediction",
            F.when(success, CURRENCY).alias("currency"),
            F.current_timestamp().alias("timestamp"),
        ).write.json(path)
        return results

    def forecast(self, requests: DataFrame, path: str) -> DataFrame:
        """Forecast the requested number of days from each seed row, and write one JSON response per request."""
        seeded_df = self._seeded(
            requests,
            self._seeds.select("scope", "sale_id", TARGET, *EndlessForecast._fields),
        )
        forecast = EndlessForecast(*map(F.col, EndlessForecast._fields))
        days = F.col("days")
        seeded_df = seeded_df.withColumn("days", F.when(F.col("error").isNull(), days))
        formatted_df = seeded_df.withColumn(
            "endings", F.transform(forecast.path, point_ending)
        )
        point_suffixes = forecast._replace(path=F.col("endings"))
        write_forecast_responses(
            formatted_df, forecast.at, forecast.summary(days), path, point_suffixes.at
        )
        steps_df = seeded_df.withColumn(
            "step", F.explode_outer(F.sequence(F.lit(1), days))
        )
        null_vector = F.lit(None).cast("array<double>")
        return _format_results(
            steps_df, "forecast", F.col("step"), null_vector, forecast.at(F.col("step"))
        )

    def _seeded(self, requests: DataFrame, seeds: DataFrame) -> DataFrame:
        joined_df = Lookup.of(seeds, ["scope"]).attach(
            requests.withColumn("scope", forecast_scope()), REQUEST_KEY
        )
        return joined_df.withColumn(
            "error",
            F.coalesce("error", F.when(F.col("sale_id").isNull(), self._unanswerable)),
        )


def _format_results(
    df: DataFrame, request_type: str, step: Column, features: Column, prediction: Column
) -> DataFrame:
    success = F.col("error").isNull()
    result_columns = {"seed_sale_id": F.col("sale_id"), "seed_amount": F.col(TARGET)}
    result_columns |= {"features": features, "prediction": prediction}
    return df.select(
        F.lit(request_type).alias("kind"),
        *REQUEST_KEY,
        F.when(success, step).otherwise(0).alias("step"),
        "error",
        *(
            F.when(success, column).alias(name)
            for name, column in result_columns.items()
        ),
    )
