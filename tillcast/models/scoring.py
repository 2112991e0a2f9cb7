"""Model scoring for DataFrames. Scoring maps over Arrow batches, so it needs no shuffle and supports streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.models.ensemble import TreeEnsemble
from tillcast.models.registry import Registry, SavedModel
from tillcast.operators.features import feature_vector
from tillcast.operators.joins import Lookup
from tillcast.operators.series import (
    LAGS_ONLY,
    History,
    parse_lag_name,
    with_history_features,
)
from tillcast.schema import DUMMY_COLUMNS, MEASURE_COLUMNS, TARGET
from tillcast.sources.scratch import create_scratch_folder, materialize

# Source columns, in addition to the date, for the features of a served model.
SERVED_COLUMNS = (*MEASURE_COLUMNS, *DUMMY_COLUMNS, *LAGS_ONLY.names)

# Catalogs with up to this many models are inlined as an array literal. Larger ones are joined.
MAX_LISTED_SAVES = 32


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix, with nulls as NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def history_from_features(features: Iterable[str]) -> History:
    """Build a ``History`` from the lag features in ``features``."""
    return History(
        tuple(sorted({lag for _, lag in filter(None, map(parse_lag_name, features))})),
        rolling_rows=0,
    )


def source_columns(features: Sequence[str]) -> list[str]:
    """Return the served columns used by ``features``, either directly or one-hot encoded."""
    encoded_columns = {
        column
        for column in DUMMY_COLUMNS
        for name in features
        if name.startswith(f"{column}_")
    }
    return [
        column for column in SERVED_COLUMNS if column in {*features, *encoded_columns}
    ]


def add_predictions(
    rows: DataFrame, model: TreeEnsemble, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column. Null feature values are allowed; a missing feature column raises an error."""

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(model.predict(to_matrix(vectors, len(model.features))))

    return rows.withColumn(output_col, predict(feature_vector(rows, model.features)))


def score_sales(sales: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the model's lag features and ``prediction`` to each sale."""
    return add_predictions(
        with_history_features(sales, history_from_features(model.features)), model
    )


def compute_by_model_group(
    registry: Registry, compute: Callable[[Sequence[SavedModel]], DataFrame]
) -> DataFrame:
    """Union the results of ``compute`` per model group, materializing each so only one group is loaded at a time."""
    spark = registry.catalog.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    for models in registry.load_in_groups():
        compute(models).write.parquet(path, mode="append")
    return spark.read.parquet(path)


def build_registry_scorer(registry: Registry) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds ``prediction`` using each row's ``model_id``. A null ID gives a null prediction.

    For large registries, only the referenced models are loaded, one group at a time.
    """

    def score_in_groups(rows: DataFrame) -> DataFrame:
        def score_group(models: Sequence[SavedModel]) -> DataFrame:
            in_group = F.col("model_id").isin([model.model_id for model in models])
            return with_prediction_by_model(staged_df.where(in_group), models)

        staged_df = materialize(rows.sortWithinPartitions("model_id"))
        unscored_df = staged_df.where("model_id IS NULL")
        return compute_by_model_group(
            registry.only(staged_df), score_group
        ).unionByName(unscored_df, allowMissingColumns=True)

    all_models = registry.load_if_small()
    return (
        score_in_groups
        if all_models is None
        else partial(with_prediction_by_model, models=all_models)
    )


def with_prediction_by_model(
    rows: DataFrame, models: Sequence[SavedModel]
) -> DataFrame:
    """Add ``prediction`` using the model that matches each row's ``model_id``. A null ID gives a null prediction."""
    features = sorted({name for model in models for name in model.ensemble.features})
    ensembles = {model.model_id: model.ensemble for model in models}

    @F.arrow_udf("double")
    def predict(model_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, len(features))
        has_model = model_ids.is_valid().to_numpy(zero_copy_only=False)
        filled_ids = model_ids.fill_null(0).to_numpy()
        predictions = np.zeros(len(matrix))
        for model_id in np.unique(filled_ids[has_model]):
            ensemble, mask = ensembles[model_id], has_model & (filled_ids == model_id)
            predictions[mask] = ensemble.predict(
                matrix[mask][:, [features.index(name) for name in ensemble.features]]
            )
        return pa.array(predictions, mask=~has_model)

    return rows.withColumn(
        "prediction", predict("model_id", feature_vector(rows, features))
    )


def with_active_model_id(
    rows: DataFrame,
    registry: Registry,
    as_of: Column,
    identity: Sequence[str],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``model_id`` of the latest model saved at or before each row's ``as_of`` time, or null if none."""
    entries = registry.catalog.select(
        F.col("saved_at").cast("string"), "model_id"
    ).take(MAX_LISTED_SAVES + 1)
    if len(entries) <= MAX_LISTED_SAVES:
        catalog_literal = F.array(*(F.struct(*map(F.lit, entry)) for entry in entries))
        rows = rows.withColumn(
            "saves",
            catalog_literal.cast(
                "array<struct<saved_at: timestamp_ntz, model_id: bigint>>"
            ),
        )
    else:
        rows = _join_models_by_month(rows, registry, as_of, identity, keyed_like)
    latest_entry = F.array_max(
        F.filter("saves", lambda entry: entry["saved_at"] <= as_of)
    )
    return rows.withColumn("model_id", latest_entry["model_id"]).drop("saves")


def _join_models_by_month(
    rows: DataFrame,
    registry: Registry,
    as_of: Column,
    identity: Sequence[str],
    keyed_like: DataFrame | None,
) -> DataFrame:
    """Join each row to the models of the latest catalog month up to ``as_of``, plus the last model before that month."""
    month = F.unix_date(F.trunc("saved_at", "month")).alias("month")
    monthly_df = registry.catalog.groupBy(month).agg(
        F.collect_list(F.struct("saved_at", "model_id")).alias("saves")
    )
    months = F.lit(
        sorted(row.month for row in monthly_df.select("month").collect())
    ).cast("array<int>")
    next_month = F.array_min(
        F.filter(months, lambda month_start: month_start > F.col("month"))
    )
    carryover_df = monthly_df.select(
        next_month.alias("month"), F.array(F.array_max("saves")).alias("saves")
    ).dropna()
    lookup_df = (
        monthly_df.union(carryover_df)
        .groupBy("month")
        .agg(F.flatten(F.collect_list("saves")).alias("saves"))
    )

    join_key = F.array_max(
        F.filter(
            months, lambda month_start: month_start <= F.unix_date(F.to_date(as_of))
        )
    )
    keyed_like = (
        None if keyed_like is None else keyed_like.withColumn("save_month", join_key)
    )
    lookup = Lookup.of(
        lookup_df.withColumnRenamed("month", "save_month"), ["save_month"]
    )
    return lookup.attach(
        rows.withColumn("save_month", join_key), identity, keyed_like=keyed_like
    ).drop("save_month")


def compute_rmse_curve(
    rows: DataFrame, model: TreeEnsemble, *final_aggs: Column
) -> DataFrame:
    """Compute ``rmse`` after each tree (``step``) in a single pass. Each task emits one partial sum per tree.

    ``final_aggs`` are optional aggregates over the target and the full model's ``prediction``, computed in the same
    pass. They are returned in the ``final`` struct of an extra row with a null ``step``.
    """
    sum_fields = {"step": pa.int32(), "squared_error": pa.float64(), "n": pa.int64()}
    schema = pa.schema(sum_fields | dict.fromkeys([TARGET, "prediction"], pa.float64()))
    emit_rows = bool(final_aggs)

    def build_batch(size: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(size, field.type)) for field in schema],
            schema=schema,
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = model.tree_numbers.astype(np.int32)
        squared_error, n_rows = np.zeros(len(steps)), 0
        for batch in batches:
            labels = batch["label"].to_numpy()
            final_predictions = np.full(len(batch), float(model.base_score))
            for row_slice, predictions in model.staged_predictions(
                to_matrix(batch["features"], len(model.features))
            ):
                squared_error += np.square(predictions - labels[row_slice, None]).sum(
                    axis=0
                )
                final_predictions[row_slice] = predictions[:, -1]
            n_rows += len(batch)
            if emit_rows:
                yield build_batch(
                    len(batch), {TARGET: labels, "prediction": final_predictions}
                )
        if n_rows:
            yield build_batch(
                len(steps),
                {
                    "step": steps,
                    "squared_error": squared_error,
                    "n": np.full(len(steps), n_rows),
                },
            )

    label = F.col(TARGET).cast("double").alias("label")
    labelled_df = rows.select(
        feature_vector(rows, model.features).alias("features"), label
    )
    partial_df = labelled_df.mapInArrow(compute_partial_sums, from_arrow_schema(schema))
    extra_aggs = [F.struct(*final_aggs).alias("final")] if final_aggs else []
    return partial_df.groupBy("step").agg(
        F.sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse"), *extra_aggs
    )
