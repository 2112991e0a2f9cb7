"""Compute lags, rolling statistics and the time index for a subset of sales without sorting the full table.

A sale's lags depend on the preceding few sales of its product. Its time index depends on the other sales on the same
day and on the row count before that day. Sales outside those lookback windows and days only need to be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.values import quoted
from tillcast.operators.series import History, plan_history
from tillcast.operators.time_order import day_number, collect_day_ranges
from tillcast.schema import LAGGED_COLUMNS, PRODUCT_DAY, require_columns
from tillcast.session import run_concurrently
from tillcast.sources.key_filter import split_by_bloom_filter
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_small_df

# Each product's sales are pruned in periods of 2**PERIOD_BITS days.
PERIOD_BITS = 6
PERIOD_KEY = ("product_id", "_period")


def history_of_wanted(
    sales: DataFrame, history: History, identity: Sequence[str], wanted: Column
) -> DataFrame:
    """Return the sales matching ``wanted``, with history features and ``time_index`` relative to all ``sales``.

    ``sales`` is scanned once. Non-matching rows keep only the columns needed to compute lags.
    """
    spark = sales.sparkSession
    required_columns = [*identity, *PRODUCT_DAY, *LAGGED_COLUMNS]
    require_columns(sales, required_columns, "the sales table")
    payload = F.when(
        wanted, F.struct(*map(quoted, sales.drop(*required_columns).columns))
    )
    projected = materialize(
        sales.select(*required_columns, wanted.alias("_wanted"), payload.alias("_rest"))
    ).withColumn("_day", day_number())
    projected = projected.withColumn("_period", F.shiftright("_day", PERIOD_BITS))
    global_offsets, selected_days, lookback_periods = run_concurrently(
        spark,
        lambda: _get_day_offsets(projected),
        lambda: _get_day_offsets(projected.filter("_wanted")),
        lambda: materialize(_get_lookback_periods(projected, history.reach)),
    )

    selected_days_df = F.broadcast(
        create_small_df(spark, zip(selected_days), "_day int")
    )
    lookback_sales, _ = split_by_bloom_filter(
        projected.join(selected_days_df, "_day", "left_anti"),
        lookback_periods,
        PERIOD_KEY,
    )
    retained = materialize(
        projected.join(selected_days_df, "_day", "left_semi")
        .unionByName(lookback_sales)
        .drop("_day", "_period")
    )
    retained_offsets, add_history = run_concurrently(
        spark,
        lambda: _get_day_offsets(retained),
        lambda: plan_history(
            retained, history, identity, time_index=True, is_stored=True
        ),
    )
    index_adjustments = [
        (day, global_offsets[day] - retained_offsets[day]) for day in selected_days
    ]
    return (
        add_history(retained)
        .filter("_wanted")
        .select("*", "_rest.*", day_number().alias("_day"))
        .join(
            F.broadcast(
                create_small_df(spark, index_adjustments, "_day int, _left_out bigint")
            ),
            "_day",
            "left",
        )
        .withColumn("time_index", F.col("time_index") + F.col("_left_out"))
        .drop("_wanted", "_rest", "_day", "_left_out")
    )


def _get_day_offsets(sales: DataFrame) -> dict[int, int]:
    """Map each day with sales to the number of sales before that day."""
    return {
        day.day_no: day.first_position
        for day in collect_day_ranges(sales, F.count("*"))
    }


def _get_lookback_periods(sales: DataFrame, lookback_rows: int) -> DataFrame:
    """Return each product's periods that contain a selected sale or one of the ``lookback_rows`` sales before it.

    The window has one row per period, so its size is bounded by the date range.
    """
    counts = sales.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_sales"), F.max("_wanted").alias("has_wanted")
    )
    descending_window = Window.partitionBy("product_id").orderBy(F.desc("_period"))
    cumulative_counts = counts.withColumn(
        "from_here_on", F.sum("n_sales").over(descending_window)
    )
    cumulative_at_next_selected = F.max(
        F.when(F.col("has_wanted"), F.col("from_here_on"))
    ).over(descending_window)
    n_between = F.col("from_here_on") - F.col("n_sales") - cumulative_at_next_selected
    return (
        cumulative_counts.withColumn("n_between", n_between)
        .filter(F.col("n_between") < lookback_rows)
        .select(*PERIOD_KEY)
    )
