"""Chronological training, test and validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.values import alias_columns
from tillcast.operators.encoding import (
    MEAN_FEATURES,
    OneHotLevels,
    MeanEncodings,
    fit_medians,
    median_flag_columns,
)
from tillcast.operators.features import STANDARD_FEATURES
from tillcast.operators.splits import (
    DEFAULT_FOLDS,
    TEST_FRACTION,
    TimeSeriesSplitter,
    validate_n_folds,
    fold_starts,
    get_train_size,
)
from tillcast.schema import LAGGED_COLUMNS, MEAN_ENCODED_COLUMNS
from tillcast.session import run_concurrently
from tillcast.sources.outputs import Output
from tillcast.sources.tables import read_sales, create_small_df, write_table


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Split the complete sales chronologically and write the ``side=train`` and ``side=test`` partitions.

    Each partition lists its sales and their positions, and can be joined to any feature table on ``sale_id``.
    """
    splitter = TimeSeriesSplitter.of_complete_sales(read_sales(spark, data_dir))
    n_train = get_train_size(splitter.n_rows, test_share)
    split_df = splitter.numbered().select(
        "sale_id",
        "sale_date",
        "position",
        F.lit(n_train).cast("bigint").alias("split_position"),
        F.when(F.col("position") < n_train, "train").otherwise("test").alias("side"),
    )
    with Output(spark, output).commit() as commit_dir:
        return write_table(split_df, f"{commit_dir}/split", ["side"])


def expanding_folds(
    spark: SparkSession, data_dir: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Assign sales to expanding-window folds, each validating on one block and training on all earlier sales."""
    validate_n_folds(n_folds)
    splitter = TimeSeriesSplitter.of_complete_sales(read_sales(spark, data_dir))
    starts = fold_starts(splitter.n_rows, n_folds)
    position = F.col("position")
    start = F.col("start")
    return (
        splitter.numbered()
        .select(
            "*",
            F.posexplode(F.lit(list(starts)).cast("array<bigint>")).alias(
                "earlier_folds", "start"
            ),
        )
        .filter(position < start + starts.step)
        .select(
            (F.col("earlier_folds") + 1).alias("fold"),
            "sale_id",
            "position",
            F.when(position < start, "train").otherwise("validate").alias("role"),
        )
    )


def train_only_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and test sets with means and medians fitted on the training set only, to prevent leakage."""
    split = TimeSeriesSplitter.of_complete_sales(
        read_sales(spark, data_dir), [*MEAN_ENCODED_COLUMNS, *LAGGED_COLUMNS]
    ).split()
    means, medians = run_concurrently(
        spark, lambda: MeanEncodings.fit(split.train), lambda: fit_medians(split.train)
    )
    return means.attach(split.rows).select(
        "sale_id", "side", *MEAN_FEATURES, *alias_columns(median_flag_columns(medians))
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, product and feature counts and date ranges for the raw, cleaned, training and test sets."""
    sales = read_sales(spark, data_dir)
    split, levels = run_concurrently(
        spark,
        lambda: TimeSeriesSplitter.of_complete_sales(sales).split(),
        lambda: OneHotLevels.fit(sales),
    )
    sales_by_stage = sales.select(
        F.lit("raw").alias("stage"), "product_id", "sale_date"
    ).unionByName(
        split.rows.select(
            F.explode(F.array(F.lit("cleaned"), "side")).alias("stage"),
            "product_id",
            "sale_date",
        )
    )
    stage_stats = sales_by_stage.groupBy("stage").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    n_features = len(STANDARD_FEATURES.numeric_features) + levels.n_dummies
    feature_counts = {
        "raw": None,
        "cleaned": n_features,
        "train": n_features,
        "test": n_features,
    }
    stages = create_small_df(
        spark, feature_counts.items(), "stage string, n_features int"
    )
    return (
        stages.join(stage_stats, "stage", "left")
        .fillna(0, ["n_rows", "n_products"])
        .select(*stage_stats.columns, "n_features")
    )
