"""Standalone jobs that compute individual feature groups for sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_columns
from tillcast.functions.financial import financial_columns
from tillcast.functions.values import alias_columns
from tillcast.operators.encoding import (
    MEAN_FEATURES,
    MEDIAN_FLAGS,
    Encodings,
    OneHotLevels,
    MeanEncodings,
    fit_medians,
    fit_past_means,
    median_flag_columns,
)
from tillcast.operators.series import (
    LAGS,
    ROLLING_ROWS,
    History,
    filter_dated_sales,
    with_series_windows,
    with_history_features,
)
from tillcast.operators.time_order import with_time_index
from tillcast.schema import DUMMY_COLUMNS, PRODUCT_DAY, SALE_KEY, TARGET
from tillcast.session import run_concurrently
from tillcast.sources.outputs import Output
from tillcast.sources.tables import read_feed, read_sales, write_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sale's calendar fields and its weekend, month-end and quarter-end flags."""
    return read_sales(spark, data_dir).select(
        "sale_id", "sale_date", *alias_columns(calendar_columns(F.col("sale_date")))
    )


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sale's revenue, profit margin, discount amount and net revenue."""
    return read_sales(spark, data_dir).select(
        "sale_id", *alias_columns(financial_columns())
    )


def lag_features(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute each sale's position in its product's time series and its lagged amounts and quantities."""
    history = History(tuple(lags), rolling_rows=0)
    lagged = with_history_features(
        read_sales(spark, data_dir), history, position="series_position"
    )
    return lagged.select(
        "sale_id", "product_id", "sale_date", "series_position", *history.names
    )


def rolling_amount_stats(
    spark: SparkSession, data_dir: str, frame_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Compute the rolling count, mean and standard deviation of amounts per product, including the current row."""
    rolling = History(lags=(), rolling_rows=frame_rows)

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        n_values = F.count(TARGET).over(
            window.rowsBetween(-rolling.reach, Window.currentRow)
        )
        return {"n_values": n_values.cast("int"), **rolling.columns(window)}

    features = with_series_windows(
        read_sales(spark, data_dir), build_rolling_stats, rolling.reach
    )
    return features.fillna(0, ["n_values"]).select(
        "sale_id", "product_id", "n_values", *rolling.names
    )


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous index to all sales in chronological order."""
    return with_time_index(
        read_sales(spark, data_dir).select("sale_id", "product_id", "sale_date")
    )


def median_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-value and bulk sales against the exact medians of all sales."""
    sales = read_sales(spark, data_dir)
    medians = fit_medians(sales)
    return sales.select(
        "sale_id",
        F.lit(medians["sales_amount"].value).cast("double").alias("amount_median"),
        F.lit(medians["quantity_sold"].value).cast("double").alias("quantity_median"),
        *alias_columns(median_flag_columns(medians)),
    )


def one_hot_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a boolean dummy per retained level of each low-cardinality column, and return one array per column."""
    sales = read_sales(spark, data_dir)
    levels = OneHotLevels.fit(sales)
    with Output(spark, output).commit() as folder:
        encoded = write_table(
            sales.select("sale_id", *alias_columns(levels.columns())),
            f"{folder}/dummies",
        )

    def build_dummy_array(column: str) -> Column:
        dummies = F.array(*(dummy.column_name for dummy in levels.dummies([column])))
        return dummies.cast("array<boolean>").alias(f"{column}_dummies")

    return encoded.select("sale_id", *map(build_dummy_array, DUMMY_COLUMNS))


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sale's rep and category as their mean sales amount."""
    sales = read_sales(spark, data_dir)
    return MeanEncodings.fit(sales).attach(sales).select("sale_id", *MEAN_FEATURES)


def fitted_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the one-hot levels, the rep and category means and the medians."""
    with Output(spark, output).commit() as folder:
        return Encodings.fit(read_sales(spark, data_dir)).save(f"{folder}/lookups")


def encode_new_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each feed delivery with saved lookups fitted on historical sales, and report unseen values."""
    with Output(spark, output).commit() as folder:
        Encodings.fit(read_sales(spark, data_dir)).save(f"{folder}/lookups")
    encodings = Encodings.load(spark, f"{folder}/lookups")
    input_columns = [*DUMMY_COLUMNS, *MEAN_FEATURES.values(), *MEDIAN_FLAGS.values()]
    feed = read_feed(spark, data_dir).select("delivery_id", "sale_id", *input_columns)
    encoded = encodings.apply(
        encodings.levels.attach(feed.distinct(), ["delivery_id"], feed),
        ["delivery_id"],
        feed,
    )
    array_columns = {
        "dummies": encodings.levels.set_dummies(encoded),
        "unseen": encodings.unseen(),
    }
    return encoded.select(
        "delivery_id",
        "sale_id",
        *MEAN_FEATURES,
        *MEDIAN_FLAGS,
        *alias_columns(array_columns),
    )


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean encodings and rolling statistics from earlier sales only, to avoid target leakage."""
    sales = read_sales(spark, data_dir)
    has_date = F.col("sale_date").isNotNull()
    mean_name = f"past_mean_{ROLLING_ROWS}"
    std_name = f"past_std_{ROLLING_ROWS}"

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(-ROLLING_ROWS, -1)
        return {
            mean_name: F.avg(TARGET).over(preceding_window),
            std_name: F.stddev_samp(TARGET).over(preceding_window),
        }

    features, *mean_lookups = run_concurrently(
        spark,
        lambda: with_series_windows(sales, build_rolling_stats, ROLLING_ROWS).filter(
            has_date
        ),
        lambda: fit_past_means(sales.filter(has_date), "sales_rep", "rep_past_mean"),
        lambda: fit_past_means(
            sales.filter(has_date), "product_category", "category_past_mean"
        ),
    )
    for lookup in mean_lookups:
        features = lookup.attach(features, SALE_KEY, keyed_like=sales)
    return features.select(
        "sale_id",
        "sale_date",
        "rep_past_mean",
        "category_past_mean",
        mean_name,
        std_name,
    )


def daily_product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and day, with calendar-day lags and a 7-day rolling mean.

    Days without sales count as 0 after the product's first sale. The windows run over daily totals, so partition
    size is bounded by the number of calendar days.
    """
    daily = (
        filter_dated_sales(read_sales(spark, data_dir))
        .groupBy(*PRODUCT_DAY)
        .agg(
            F.count("*").alias("n_sales"),
            F.coalesce(F.sum(TARGET), F.lit(0.0)).alias("total_amount"),
            F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("total_quantity"),
        )
    )
    window = Window.partitionBy("product_id").orderBy("day_no")
    elapsed_days = F.col("day_no") - F.first("day_no").over(window)

    def sum_amount_between(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("total_amount").over(window.rangeBetween(start_offset, end_offset)),
            F.lit(0.0),
        )

    return daily.withColumn("day_no", F.unix_date("sale_date")).select(
        *daily.columns,
        *(
            F.when(elapsed_days >= lag, sum_amount_between(-lag, -lag)).alias(
                f"amount_lag_{lag}d"
            )
            for lag in LAGS
        ),
        (sum_amount_between(-6, 0) / F.least(elapsed_days + 1, F.lit(7))).alias(
            "mean_7d"
        ),
    )
