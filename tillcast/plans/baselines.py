"""Naive predictors and baseline forecasts used to benchmark trained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.metrics import TRAINING_METRICS, error_metrics, rmse
from tillcast.functions.projection import (
    DEFAULT_HORIZON,
    WEEKLY_BASELINE,
    forecast_bounds,
    validate_horizon,
)
from tillcast.functions.values import all_not_null, alias_columns
from tillcast.operators.series import (
    LAGS,
    get_complete_sales,
    filter_dated_sales,
    lag_name,
)
from tillcast.operators.splits import (
    DEFAULT_FOLDS,
    TimeSeriesSplitter,
    validate_n_folds,
    fold_starts,
)
from tillcast.schema import TARGET
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_sales

SUMMARY_HORIZONS = (7, 30, 90)


def naive_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each target lag and the training mean as naive predictors on the holdout set."""
    lags = {f"lag_{lag}": lag_name(TARGET, lag) for lag in LAGS}
    split = TimeSeriesSplitter.of_complete_sales(
        read_sales(spark, data_dir), [TARGET, *lags.values()]
    ).split()
    training_mean = F.lit(split.train.agg(F.avg(TARGET)).first()[0]).cast("double")
    predictors = {name: F.col(column) for name, column in lags.items()} | {
        "train_mean": training_mean
    }
    return (
        split.test.filter(training_mean.isNotNull())
        .unpivot(TARGET, alias_columns(predictors), "predictor", "prediction")
        .groupBy("predictor")
        .agg(
            *error_metrics(
                F.col(TARGET), F.col("prediction"), ["n_rows", *TRAINING_METRICS]
            )
        )
    )


def baseline_cv_scores(
    spark: SparkSession, data_dir: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Cross-validate the per-product mean baseline, falling back to the overall mean for unseen products.

    The squared error of a constant prediction can be derived from the target's count, mean and variance, so a single
    aggregation by product and block covers all folds.
    """
    validate_n_folds(n_folds)
    splitter = TimeSeriesSplitter.of_complete_sales(
        read_sales(spark, data_dir), [TARGET]
    )
    sales = splitter.in_blocks(fold_starts(splitter.n_rows, n_folds)).withColumnRenamed(
        "block", "fold"
    )
    n, total = F.col("n"), F.col("total")
    aggregates = F.count("*").alias("n"), F.sum(TARGET).alias("total")

    blocks = sorted(sales.groupBy("fold").agg(*aggregates).collect())
    train_counts = [
        sum(block.n for block in blocks[:fold]) for fold in range(n_folds + 1)
    ]
    train_totals = [
        float(sum(block.total for block in blocks[:fold]))
        for fold in range(n_folds + 1)
    ]
    n_train = F.get(F.lit(train_counts), "fold").cast("bigint")
    overall_mean = F.try_divide(F.get(F.lit(train_totals), "fold"), n_train)

    train_window = (
        Window.partitionBy("product_id")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prediction = F.coalesce(
        F.sum(total).over(train_window) / F.sum(n).over(train_window), overall_mean
    )
    fold_scores = (
        sales.groupBy("product_id", "fold")
        .agg(*aggregates, F.var_pop(TARGET).alias("variance"))
        .withColumn(
            "squared_error", n * (F.col("variance") + F.pow(total / n - prediction, 2))
        )
        .filter("fold > 0")
        .groupBy("fold")
        .agg(
            n_train.alias("n_train"),
            F.sum(n).alias("n_validate"),
            F.sqrt(F.sum("squared_error") / F.sum(n)).alias("rmse"),
        )
    )
    summary = fold_scores.agg(
        F.collect_list(F.struct("*")).alias("folds"),
        F.avg("rmse").alias("cv_mean"),
        F.stddev_pop("rmse").alias("cv_std"),
    )
    return summary.select(F.inline("folds"), "cv_mean", "cv_std")


def best_lag_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag with the lowest RMSE for each product, breaking ties by the shortest lag."""
    rmse_by_lag = {
        lag: rmse(F.col(TARGET), F.col(lag_name(TARGET, lag))) for lag in LAGS
    }
    best = F.least(
        *(
            F.struct(error.alias("rmse"), F.lit(lag).alias("lag"))
            for lag, error in rmse_by_lag.items()
        )
    )
    return (
        get_complete_sales(read_sales(spark, data_dir))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(error.alias(f"rmse_lag_{lag}") for lag, error in rmse_by_lag.items()),
            best["lag"].alias("best_lag"),
        )
    )


def baseline_forecast(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each product from its mean amount and last sale date, with trend, weekly seasonality and bounds."""
    products = (
        read_sales(spark, data_dir)
        .groupBy("product_id")
        .agg(F.avg(TARGET).alias("base"), F.max("sale_date").alias("as_of"))
        .filter(all_not_null(["product_id", "base", "as_of"]))
    )
    predicted = WEEKLY_BASELINE.at(F.col("base"), F.col("step"))
    return _expand_forecast_dates(products, F.col("as_of"), horizon).select(
        "product_id",
        "step",
        "forecast_date",
        predicted.alias("predicted_sales"),
        *alias_columns(forecast_bounds(predicted)),
    )


def baseline_forecast_summary(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = SUMMARY_HORIZONS
) -> DataFrame:
    """Return the average, total and growth of each product's baseline forecast for each horizon."""
    return (
        read_sales(spark, data_dir)
        .groupBy("product_id")
        .agg(F.avg(TARGET).alias("base"))
        .filter(all_not_null(["product_id", "base"]))
        .select(
            "product_id",
            F.explode(F.lit([validate_horizon(days) for days in horizons])).alias(
                "days"
            ),
            "base",
        )
        .withColumns(WEEKLY_BASELINE.summary(F.col("base"), F.col("days")))
    )


def category_forecast(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Sum baseline forecasts by each product's latest non-null category, using a common as-of date."""
    category_sort_key = F.when(
        F.col("product_category").isNotNull(), F.struct("sale_date", "sale_id")
    )
    products = (
        filter_dated_sales(read_sales(spark, data_dir))
        .filter(all_not_null([TARGET]))
        .groupBy("product_id")
        .agg(
            F.avg(TARGET).alias("base"),
            F.max("sale_date").alias("last_date"),
            F.max_by("product_category", category_sort_key).alias("product_category"),
        )
    )
    categories = materialize(
        products.groupBy("product_category").agg(
            F.count("*").alias("n_products"),
            F.avg("base").alias("base"),
            F.max("last_date").alias("last_date"),
        )
    )
    as_of = categories.agg(F.max("last_date")).scalar()
    # The baseline is linear in its base, so the sum of forecasts equals n_products times the forecast of the mean base.
    predicted = F.col("n_products") * WEEKLY_BASELINE.at(F.col("base"), F.col("step"))
    return _expand_forecast_dates(
        categories.dropna(subset=["product_category"]), as_of, horizon
    ).select(
        "product_category",
        "step",
        "forecast_date",
        "n_products",
        predicted.alias("predicted_sales"),
        *alias_columns(forecast_bounds(predicted)),
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Backtest the baseline against daily mean amounts in the last ``horizon`` days, fitting on earlier sales."""
    sales = read_sales(spark, data_dir).filter(all_not_null(["product_id", TARGET]))
    cutoff = F.date_sub(
        sales.agg(F.max("sale_date")).scalar(), validate_horizon(horizon)
    )
    # Dates on or before the cutoff are grouped into step 0, whose mean is the forecast base.
    means = (
        filter_dated_sales(sales)
        .withColumn("step", F.greatest(F.datediff("sale_date", cutoff), F.lit(0)))
        .groupBy("product_id", "step")
        .agg(F.avg(TARGET).alias("actual"))
    )
    base = F.max(F.when(F.col("step") == 0, F.col("actual"))).over(
        Window.partitionBy("product_id")
    )
    forecast = WEEKLY_BASELINE.at(F.col("base"), F.col("step"))
    return (
        means.withColumn("base", base)
        .filter("step > 0 AND base IS NOT NULL")
        .groupBy("product_id", "base")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            *error_metrics(F.col("actual"), forecast, ["mae", "rmse", "n_in_band"]),
        )
        .withColumn("n_in_band", F.col("n_in_band").cast("int"))
    )


def _expand_forecast_dates(series: DataFrame, as_of: Column, horizon: int) -> DataFrame:
    """Explode each series into one row per forecast day, with a one-based ``step`` and a ``forecast_date``."""
    steps = series.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(validate_horizon(horizon))))
    )
    return steps.withColumn("forecast_date", F.date_add(as_of, F.col("step")))
