"""Data drift reports comparing recent sales with the data used to fit a model and its lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.deliveries import get_latest_versions
from tillcast.operators.encoding import LEVEL_KEY, by_level
from tillcast.operators.features import build_features, feature_vector
from tillcast.operators.splits import TEST_FRACTION, TimeSeriesSplitter
from tillcast.schema import DUMMY_COLUMNS, MEAN_ENCODED_COLUMNS, TARGET
from tillcast.sources.tables import read_feed, read_sales, create_small_df


def holdout_feature_drift(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Measure the drift of each numeric feature between the training and holdout sets.

    ``shift`` is the difference in means, in training standard deviations. ``n_outside`` counts holdout values outside
    the training range, where tree models cannot extrapolate.
    """
    features = build_features(read_sales(spark, data_dir))
    feature_names = features.spec.numeric_features
    split = TimeSeriesSplitter(features.model_inputs().drop(*DUMMY_COLUMNS)).split(
        test_share
    )
    value = F.col("value")

    def unpivot_features(df: DataFrame) -> DataFrame:
        return df.select(
            F.posexplode(feature_vector(df, feature_names)).alias("position", "value")
        )

    profile = (
        unpivot_features(split.train)
        .groupBy("position")
        .agg(F.avg(value), F.stddev_samp(value), F.min(value), F.max(value))
    )
    train_stats = create_small_df(
        spark,
        [(feature_names[row.position], *row) for row in profile.collect()],
        "feature string, position int, train_mean double, train_std double, low double, high double",
    )
    return (
        unpivot_features(split.test)
        .join(train_stats, "position")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_holdout"),
            F.avg(value).alias("holdout_mean"),
            F.count_if(~value.between(F.col("low"), F.col("high"))).alias("n_outside"),
        )
        .join(train_stats, "position")
        .withColumn(
            "shift",
            F.try_divide(F.col("holdout_mean") - F.col("train_mean"), "train_std"),
        )
        .select(
            "feature",
            "train_mean",
            "train_std",
            "holdout_mean",
            "shift",
            "n_holdout",
            "n_outside",
        )
    )


def lookup_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each categorical level in the feed with historical sales to show when the lookups need refitting.

    Unseen levels have no one-hot column or mean encoding, so they are encoded as missing values.
    """
    categorical_columns = [*DUMMY_COLUMNS, *MEAN_ENCODED_COLUMNS]

    def compute_level_stats(sales: DataFrame, source: str) -> DataFrame:
        aggregates = F.count("*").alias(f"n_{source}"), F.avg(TARGET).alias(
            f"{source}_mean"
        )
        return (
            by_level(sales, categorical_columns, [TARGET])
            .groupBy(*LEVEL_KEY)
            .agg(*aggregates)
        )

    return (
        compute_level_stats(get_latest_versions(read_feed(spark, data_dir)), "fed")
        .join(
            compute_level_stats(read_sales(spark, data_dir), "history"),
            list(LEVEL_KEY),
            "left",
        )
        .withColumn("is_unseen", F.col("n_history").isNull())
        .fillna(0, ["n_history"])
    )
