"""Data quality and feature profiling reports to review before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.values import finite_or_null
from tillcast.operators.encoding import MEDIAN_FLAGS
from tillcast.operators.features import build_features, feature_vector
from tillcast.operators.series import LAGS_ONLY, with_complete_flag
from tillcast.schema import (
    DUMMY_COLUMNS,
    MEAN_ENCODED_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    SALE_FIELDS,
    SALE_KEY,
    TARGET,
    require_columns,
)
from tillcast.sources.tables import (
    has_invalid_date,
    read_sales,
    read_table,
    create_small_df,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
MEDIAN_ACCURACY = 5_000
# The theta sketch is exact up to 2 ** LEVEL_SKETCH_BITS distinct values, with about 1% error above that.
LEVEL_SKETCH_BITS = 14


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, in one pass, raw values that fail date parsing, exclude a sale from training or distort a feature."""
    raw = read_table(spark, data_dir, "sale_history")
    require_columns(raw, [*SALE_KEY, *REQUIRED_COLUMNS], "the sales table")
    fields = {
        name: finite_or_null(F.col(name)) if dtype == "double" else F.col(name)
        for name, _, dtype in SALE_FIELDS
    }
    checks = {f"missing_{name}": fields[name].isNull() for name in REQUIRED_COLUMNS} | {
        "invalid_date": has_invalid_date(raw),
        "zero_price": fields["unit_price"] == 0,
        "non_positive_amount": fields[TARGET] <= 0,
        "discount_out_of_range": ~fields["discount"].between(0, 1),
    }
    failed_ids = raw.select(
        *(
            F.when(condition, F.col("sale_id")).alias(name)
            for name, condition in checks.items()
        )
    )
    return _aggregate_to_rows(
        failed_ids,
        "check_name",
        {
            name: [
                F.count(name).alias("n_failed"),
                F.try_divide(F.count(name), F.count("*")).alias("failed_share"),
                F.min(name).alias("first_sale_id"),
            ]
            for name in checks
        },
    )


def history_loss_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's sales dropped for lag warm-up or missing values, and flag products with no rows left."""
    retained_date = F.when(F.col("complete"), F.col("sale_date"))
    n_sales = F.count("*")
    n_retained = F.count(retained_date)
    n_warm_up = F.least(n_sales, F.lit(LAGS_ONLY.reach))
    return (
        with_complete_flag(read_sales(spark, data_dir))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            n_sales.alias("n_sales"),
            n_warm_up.alias("n_warm_up"),
            (n_sales - n_warm_up - n_retained).alias("n_incomplete"),
            n_retained.alias("n_kept"),
            F.min(retained_date).alias("first_kept_date"),
            (n_retained == 0).alias("vanishes"),
        )
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature and its target correlation to detect target leakage and uninformative features."""
    features = build_features(read_sales(spark, data_dir))
    inputs = features.model_inputs()
    names = features.spec.numeric_features
    value, target = F.col("value"), F.col(TARGET)
    both_vary = (F.min(value) < F.max(value)) & (F.min(target) < F.max(target))
    correlation = F.try_divide(
        F.covar_samp(value, target), F.stddev_samp(value) * F.stddev_samp(target)
    )
    profile = (
        inputs.select(
            TARGET,
            F.posexplode(feature_vector(inputs, names)).alias("position", "value"),
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )
    feature_lookup = create_small_df(
        spark, enumerate(names), "position int, feature string"
    )
    return (
        feature_lookup.join(profile, "position", "left")
        .fillna(0, ["n_rows"])
        .drop("position")
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median thresholds for the high-value and bulk flags, and count the sales above and below each."""
    columns = list(MEDIAN_FLAGS.values())
    values = read_sales(spark, data_dir).select(
        *(F.col(name).cast("double") for name in columns)
    )
    estimates = values.agg(
        *(
            F.percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias(name)
            for name in columns
        )
    ).first()

    def build_median_aggs(name: str) -> list[Column]:
        median = F.lit(estimates[name]).cast("double")
        return [
            F.count(name).alias("n_values"),
            median.alias("approx_median"),
            F.count_if(F.col(name) < median).alias("n_below"),
            F.count_if(F.col(name) > median).alias("n_above"),
        ]

    return _aggregate_to_rows(
        values, "column_name", {name: build_median_aggs(name) for name in columns}
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality, to choose between one-hot and mean encoding."""

    def build_aggs(name: str) -> list[Column]:
        # Hash the values first: theta sketches ignore the empty string, which is a valid level.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.theta_sketch_estimate(
            F.theta_sketch_agg(hashed, LEVEL_SKETCH_BITS)
        )
        return [F.count(name).alias("n_values"), estimate.alias("approx_levels")]

    columns = ["product_id", *MEAN_ENCODED_COLUMNS, *DUMMY_COLUMNS, *OPTIONAL_COLUMNS]
    return _aggregate_to_rows(
        read_sales(spark, data_dir),
        "column_name",
        {name: build_aggs(name) for name in columns},
    )


def _aggregate_to_rows(
    df: DataFrame, key_column: str, aggregates: dict[str, list[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per entry, even when ``df`` is empty."""
    entries = [
        F.struct(F.lit(name).alias(key_column), *columns)
        for name, columns in aggregates.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
