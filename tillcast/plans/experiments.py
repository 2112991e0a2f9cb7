"""Reports on saved models and tracked training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import TRAINING_METRICS
from tillcast.models.registry import Registry, write_importances
from tillcast.models.tracking import CURVE_METRIC, RunTracker, get_run_parameter
from tillcast.operators.ordering import RangePartitioner
from tillcast.sources.outputs import Output
from tillcast.sources.scratch import stage_and_measure

COMPARED_PARAMETERS = ("n_estimators", "max_depth", "learning_rate")


def model_info_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved models with their hyperparameters, size and training date, and flag the active model."""
    registry = Registry.read(spark, data_dir)
    model_sizes = registry.nodes.groupBy("model_id").agg(
        F.count_if(F.col("feature").isNull()).alias("n_leaves"),
        F.count_distinct("feature").cast("int").alias("n_split_features"),
    )
    return (
        registry.catalog.join(model_sizes, "model_id", "left")
        .fillna(0, ["n_leaves", "n_split_features"])
        .select(
            "model_id",
            "model_type",
            "booster",
            F.size("feature_names").alias("n_features"),
            *COMPARED_PARAMETERS,
            F.to_date("saved_at").alias("training_date"),
            "n_leaves",
            "n_split_features",
            (
                F.col("model_id") == registry.newest_entry().select("model_id").scalar()
            ).alias("is_current"),
        )
    )


def saved_model_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each saved model's features by their mean gain per split, and write each ranking as CSV."""
    importances = Registry.read(spark, data_dir).importances()
    with Output(spark, output).commit() as folder:
        write_importances(importances, f"{folder}/feature_importance")
    return importances


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank finished runs by holdout RMSE within each experiment and product, breaking ties by latest start time."""
    group_keys = ["experiment", "product_id"]
    started_at = F.col("started_at").cast("timestamp_ntz")
    age = F.timestamp_diff(
        "MICROSECOND", started_at, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    finished = (
        RunTracker(spark, data_dir)
        .finished_runs()
        .select("run_id", *group_keys, *TRAINING_METRICS, age.alias("age"))
    )
    runs, stats = stage_and_measure(finished, n_rows=F.count("*"))
    ranked = RangePartitioner(
        runs, ["rmse", "age"], ["run_id"], group_keys, **stats
    ).number(runs, "position")
    return ranked.select(
        "run_id",
        *group_keys,
        *TRAINING_METRICS,
        (F.col("position") + 1).cast("int").alias("rank"),
    )


def best_round_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best boosting round by logged holdout RMSE, and the percentage increase by the last round."""
    curve = RunTracker(spark, data_dir).points().filter(F.col("metric") == CURVE_METRIC)
    best_rmse = F.min("metric_value")
    last_rmse = F.max_by("metric_value", "step")
    return curve.groupBy("run_id").agg(
        F.count("*").alias("n_steps"),
        F.min_by("step", F.struct("metric_value", "step")).alias("best_step"),
        best_rmse.alias("best_rmse"),
        F.max("step").alias("last_step"),
        last_rmse.alias("last_rmse"),
        F.try_divide(100 * (last_rmse - best_rmse), best_rmse).alias("excess_pct"),
    )


def parameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of finished runs by number of trees, depth and learning rate."""
    hyperparams = [
        F.coalesce(get_run_parameter(name), F.lit("default")).alias(name)
        for name in COMPARED_PARAMETERS
    ]
    return (
        RunTracker(spark, data_dir)
        .finished_runs()
        .select(*hyperparams, "run_id", "rmse")
        .groupBy(*COMPARED_PARAMETERS)
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("rmse").alias("mean_rmse"),
            F.stddev_pop("rmse").alias("std_rmse"),
            F.min("rmse").alias("best_rmse"),
            F.min_by("run_id", F.struct("rmse", "run_id")).alias("best_run_id"),
        )
    )
