"""Lag and rolling window features over each product's sales history.

A series is one product's sales ordered by date (nulls last), then by the identity columns. Lags and rolling windows
are measured in rows, not days. Sales with a null product belong to no series and get null features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.functions.values import all_not_null
from tillcast.operators.joins import as_of_join
from tillcast.operators.ordering import (
    RangePartitioner,
    get_last_n_rows,
    drop_overlap_rows,
)
from tillcast.operators.time_order import (
    compute_partition_offsets,
    repartition_with_time_index,
)
from tillcast.schema import (
    LAGGED_COLUMNS,
    MEAN_ENCODED_COLUMNS,
    MEASURE_COLUMNS,
    PRODUCT_DAY,
    SALE_KEY,
    TARGET,
    require_columns,
)
from tillcast.sources.scratch import materialize, stage_and_measure

# Lag offsets and rolling window size, in rows.
LAGS = (1, 7, 30, 90)
ROLLING_ROWS = 7

# A transform that adds per-product window columns to a sales DataFrame.
WindowTransform = Callable[[DataFrame], DataFrame]


def lag_name(column: str, lag: int) -> str:
    """Return the feature name for ``column`` lagged by ``lag`` rows."""
    return f"{column}_lag_{lag}"


def parse_lag_name(name: str) -> tuple[str, int] | None:
    """Parse a feature name into its source column and lag, or return None if it is not a lag feature."""
    column, _, lag = name.rpartition("_lag_")
    return (column, int(lag)) if column in LAGGED_COLUMNS and lag.isdigit() else None


@dataclass(frozen=True)
class History:
    """Lag offsets and rolling window size. The window includes the current row; 0 disables rolling statistics."""

    lags: tuple[int, ...] = LAGS
    rolling_rows: int = ROLLING_ROWS

    def __post_init__(self) -> None:
        if (
            len({lag for lag in self.lags if lag > 0}) < len(self.lags)
            or self.rolling_rows < 0
        ):
            raise TillcastError(
                f"lags must be positive and distinct, and the rolling frame not negative: {self}"
            )

    @property
    def reach(self) -> int:
        """The lookback size: the number of preceding rows that a sale's features depend on."""
        return max([*self.lags, self.rolling_rows - 1, 0])

    @property
    def lag_names(self) -> list[str]:
        return [lag_name(column, lag) for lag in self.lags for column in LAGGED_COLUMNS]

    @property
    def rolling_names(self) -> list[str]:
        return [
            f"{TARGET}_rolling_{stat}_{self.rolling_rows}"
            for stat in ("mean", "std")
            if self.rolling_rows
        ]

    @property
    def names(self) -> list[str]:
        return self.lag_names + self.rolling_names

    def columns(self, window: WindowSpec) -> dict[str, Column]:
        """Return the feature expressions over ``window``, which must be in series order."""
        exprs = [
            F.lag(column, lag).over(window).cast("double")
            for lag in self.lags
            for column in LAGGED_COLUMNS
        ]
        if self.rolling_rows:
            frame = window.rowsBetween(1 - self.rolling_rows, Window.currentRow)
            exprs += [F.avg(TARGET).over(frame), F.stddev_samp(TARGET).over(frame)]
        return dict(zip(self.names, exprs, strict=True))

    def of_last_sale(self) -> dict[str, Column]:
        """Return the features of a series' latest sale as aggregates over the output of ``get_series_tail``."""
        offset = F.col("recency") - 1
        lagged = [
            F.when(offset == lag, F.col(column))
            for lag in self.lags
            for column in LAGGED_COLUMNS
        ]
        exprs = [F.max(expr).cast("double") for expr in lagged]
        if self.rolling_rows:
            target_in_frame = F.when(offset < self.rolling_rows, F.col(TARGET))
            exprs += [F.avg(target_in_frame), F.stddev_samp(target_in_frame)]
        return dict(zip(self.names, exprs, strict=True))

    def next_lags(self, window: WindowSpec) -> dict[str, Column]:
        """Return the lag expressions for a hypothetical sale immediately after the current row."""
        exprs = [
            F.lag(column, lag - 1).over(window).cast("double")
            for lag in self.lags
            for column in LAGGED_COLUMNS
        ]
        return dict(zip(self.lag_names, exprs, strict=True))


FULL_HISTORY = History()
LAGS_ONLY = History(rolling_rows=0)


def with_series_windows(
    sales: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    lookback_rows: int,
    identity: Sequence[str] = SALE_KEY,
    position: str | None = None,
    time_index: bool = False,
) -> DataFrame:
    """Add window ``columns`` that depend on at most ``lookback_rows`` preceding sales, in a single shuffle.

    The same shuffle can also add each sale's ``position`` within its series and its global ``time_index``.
    """
    return _plan_series_windows(
        sales, columns, lookback_rows, identity, position, time_index
    )(sales)


def _plan_series_windows(
    sales: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    lookback_rows: int,
    identity: Sequence[str],
    position: str | None,
    time_index: bool,
    is_stored: bool = False,
) -> WindowTransform:
    keys_df, metrics = sales, {}
    if (time_index or position) and not is_stored:
        # Stage the keys so they are read and parsed once for three passes: count, sample and per-partition count.
        keys_df, metrics = stage_and_measure(
            sales.select(*PRODUCT_DAY, *identity), n_rows=F.count("*")
        )
    partitioner = RangePartitioner(
        keys_df, ["sale_date"], identity, ["product_id"], lookback_rows, **metrics
    )
    offsets = compute_partition_offsets(partitioner) if time_index else None
    window_columns = columns(partitioner.window()) | (
        {position: partitioner.position()} if position else {}
    )
    has_product = F.col("product_id").isNotNull()

    def add_window_columns(df: DataFrame) -> DataFrame:
        partitioned = (
            repartition_with_time_index(df, partitioner, offsets, identity)
            if time_index
            else partitioner.spread(df)
        )
        return drop_overlap_rows(
            partitioned.withColumns(
                {
                    name: F.when(has_product, expr)
                    for name, expr in window_columns.items()
                }
            )
        )

    return add_window_columns


def with_history_features(
    sales: DataFrame,
    history: History = FULL_HISTORY,
    identity: Sequence[str] = SALE_KEY,
    position: str | None = None,
    time_index: bool = False,
) -> DataFrame:
    """Add lag and rolling features, and optionally ``position`` and ``time_index`` as in ``with_series_windows``."""
    return plan_history(sales, history, identity, position, time_index)(sales)


def plan_history(
    sales: DataFrame,
    history: History,
    identity: Sequence[str],
    position: str | None = None,
    time_index: bool = False,
    is_stored: bool = False,
) -> WindowTransform:
    """Build the ``with_history_features`` transform for any DataFrame with the same keys as ``sales``.

    Set ``is_stored`` to skip staging the keys when ``sales`` is already materialized.
    """
    if not (history.names or position or time_index):
        return lambda df: df
    require_columns(
        sales,
        [*identity, "product_id", "sale_date", *LAGGED_COLUMNS],
        "the sales table",
    )
    return _plan_series_windows(
        sales, history.columns, history.reach, identity, position, time_index, is_stored
    )


def series_window() -> WindowSpec:
    """Return a per-product window in series order, for tables with a bounded number of sales per product."""
    return Window.partitionBy("product_id").orderBy("sale_date", *SALE_KEY)


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null product and date."""
    return sales.filter(all_not_null(PRODUCT_DAY))


def get_series_tail(sales: DataFrame, n_rows: int) -> DataFrame:
    """Return each product's last ``n_rows`` dated sales, ranked by ``recency`` (1 is the latest)."""
    return get_last_n_rows(
        filter_dated_sales(sales), ["product_id"], ["sale_date", *SALE_KEY], n_rows
    )


def get_latest_sales(sales: DataFrame, history: History = FULL_HISTORY) -> DataFrame:
    """Return each product's latest dated sale with lag and rolling features. Only the series tails are shuffled."""
    tail = get_series_tail(sales, history.reach + 1)
    return (
        tail.withColumns(history.columns(series_window()))
        .filter("recency = 1")
        .drop("recency")
    )


def get_last_daily_sales(
    sales: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    lookback_rows: int,
) -> DataFrame:
    """Return the last sale per product and day, with window ``columns`` and the ``next_day`` with a sale, if known.

    Rows are selected in the same shuffle that computes the windows, so a day spanning several range partitions yields
    one row per partition. The row with the highest ``sale_id`` is the day's last sale.
    """
    windowed = with_series_windows(
        sales,
        lambda window: columns(window) | {"next_day": F.lead("sale_date").over(window)},
        lookback_rows,
    )
    return filter_dated_sales(windowed).filter(
        ~F.col("next_day").eqNullSafe(F.col("sale_date"))
    )


class LagLookup:
    """A lookup table of lag features, materialized once from historical sales and joined to each new batch."""

    def __init__(self, historical_sales: DataFrame, history: History):
        last_daily_sales = get_last_daily_sales(
            historical_sales, history.next_lags, history.reach
        )
        previous_sale_id = F.col("sale_id").alias("previous_sale_id")
        self._table = materialize(
            last_daily_sales.select(
                *PRODUCT_DAY, "next_day", previous_sale_id, *history.lag_names
            )
        )

    def attach(self, new_sales: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Add lag features to each new sale with an as-of join on historical sales before its date.

        Only lookup rows needed for the batch's date range are shuffled. For recent sales, that is one day per product.
        """
        date_ranges = new_sales.groupBy(F.col("product_id").alias("product")).agg(
            F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
        )
        overlaps_date_range = (
            (F.col("product_id") == F.col("product"))
            & (F.col("sale_date") < F.col("last_day"))
            & (F.col("next_day").isNull() | (F.col("next_day") >= F.col("first_day")))
        )
        candidates = self._table.join(
            date_ranges, overlaps_date_range, "left_semi"
        ).drop("next_day")
        return as_of_join(
            new_sales,
            candidates,
            ["product_id"],
            "sale_date",
            identity,
            tie_break=["previous_sale_id"],
        )


def has_required_values() -> Column:
    """Return a predicate for sales with non-null feature inputs and a non-zero unit price."""
    return all_not_null(
        [*PRODUCT_DAY, TARGET, *MEAN_ENCODED_COLUMNS, *MEASURE_COLUMNS]
    ) & (F.col("unit_price") != 0)


def is_complete(history: History) -> Column:
    """Return a predicate for sales with all training inputs. The first sales of a series fail it for lack of history."""
    return has_required_values() & all_not_null(history.names)


def with_complete_flag(sales: DataFrame) -> DataFrame:
    """Add lag features and the ``complete`` flag. Required columns are checked first so they need not be shuffled."""
    lagged = with_history_features(
        sales.withColumn("complete", has_required_values()), LAGS_ONLY
    )
    return lagged.withColumn(
        "complete", F.col("complete") & all_not_null(LAGS_ONLY.names)
    )


def get_complete_sales(sales: DataFrame) -> DataFrame:
    """Return the complete sales with lag features, which are computed over all sales before filtering."""
    return with_complete_flag(sales).filter("complete").drop("complete")
