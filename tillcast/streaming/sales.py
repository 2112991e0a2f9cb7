"""Incrementally maintain tables from the stream of new, late and corrected sales.

A correction may arrive at any time and must retract the version it replaces, so these jobs keep every sale's
current version in a stored table instead of in watermarked state. Each micro-batch commits its changes to that table
together with the changes to any derived tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.values import all_not_null
from tillcast.operators.deliveries import (
    VERSION_COLUMN_TYPES,
    ChangeSet,
    get_sales_table,
    with_version_columns,
)
from tillcast.operators.encoding import LEVEL_KEY, by_level
from tillcast.operators.series import filter_dated_sales
from tillcast.schema import (
    LAGGED_COLUMNS,
    MEAN_ENCODED_COLUMNS,
    PRODUCT_DAY,
    SALE_COLUMNS,
    SALE_KEY,
    TARGET,
)
from tillcast.session import run_concurrently
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.outputs import Output
from tillcast.sources.tables import DELIVERY_KEY, read_feed, read_sales, cast_sales
from tillcast.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    run_stream,
    read_table_stream,
)
from tillcast.streaming.series_state import SERIES_COLUMNS, SeriesState
from tillcast.streaming.totals import add_to_totals, total_amount


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert the feed into the stored sales table, which is initialized from the sales history."""
    sales_table = _upsert_from_feed(
        Output(spark, output), data_dir, pace, read_sales(spark, data_dir)
    )
    return sales_table.read().select(*SALE_KEY, *SALE_COLUMNS, "delivery_id")


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain daily totals per product from the sales feed, retracting superseded versions."""
    store = Output(spark, output)
    totals = KeyedTable(
        store,
        "daily_totals",
        PRODUCT_DAY,
        keep=F.col("n_sales") > 0,
        locality=F.col("sale_date"),
    )

    def update_totals(folder: str, weighted_df: DataFrame) -> None:
        counts = {
            "n_sales": F.lit(1),
            "total_quantity": F.coalesce("quantity_sold", F.lit(0)),
        }
        add_to_totals(
            totals,
            folder,
            filter_dated_sales(weighted_df),
            counts,
            {"total_amount": total_amount()},
        )

    empty_df = (
        read_feed(spark, data_dir)
        .select(*SALE_KEY, *PRODUCT_DAY, *LAGGED_COLUMNS)
        .limit(0)
    )
    _upsert_from_feed_with_totals(store, data_dir, pace, empty_df, update_totals)
    return totals.read().select(
        *PRODUCT_DAY, "n_sales", "total_amount", "total_quantity"
    )


def stream_target_means(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the mean amount for each sales rep and category, initialized from the sales history."""
    store = Output(spark, output)
    totals = KeyedTable(store, "means", LEVEL_KEY, keep=F.col("n_rows") > 0)

    def update_totals(folder: str, weighted_df: DataFrame) -> None:
        amounts_df = by_level(
            weighted_df.filter(all_not_null([TARGET])),
            MEAN_ENCODED_COLUMNS,
            [TARGET, "weight"],
        )
        mean = F.try_divide(total_amount(), "n_rows")
        add_to_totals(
            totals, folder, amounts_df, {"n_rows": F.lit(1)}, {"mean_amount": mean}
        )

    history_df = read_sales(spark, data_dir).select(
        *SALE_KEY, *MEAN_ENCODED_COLUMNS, TARGET
    )
    _upsert_from_feed_with_totals(store, data_dir, pace, history_df, update_totals)
    return totals.read().select(*LEVEL_KEY, "n_rows", "mean_amount")


def stream_series_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the lag and rolling features of each product's latest sale for use in forecasting."""
    store = Output(spark, output)
    state = SeriesState(store)
    history_df = read_sales(spark, data_dir).select(*SERIES_COLUMNS)
    _upsert_from_feed(
        store,
        data_dir,
        pace,
        history_df,
        lambda folder: state.start(folder, history_df),
        state.advance,
    )
    return state.read()


def _upsert_from_feed(
    store: Output,
    data_dir: str,
    pace: Pace,
    initial_df: DataFrame,
    on_start: Callable[[str], None] = lambda folder: None,
    on_changes: Callable[[str, ChangeSet, DataFrame], None] | None = None,
) -> KeyedTable:
    """Upsert the feed into a table initialized with the rows and columns of ``initial_df``.

    ``on_start`` writes to the initial commit. ``on_changes`` writes to each later commit and receives the batch's
    changes and the previous sales snapshot. Without it, only the keys and version columns of stored sales are read.
    """
    spark = store.spark
    sales_table = get_sales_table(store)
    if not store.has_commits:
        with store.commit() as initial_folder:
            run_concurrently(
                spark,
                lambda: sales_table.start_with(
                    initial_folder, with_version_columns(initial_df)
                ),
                lambda: on_start(initial_folder),
            )

    def upsert_batch(deliveries_df: DataFrame, folder: str) -> None:
        existing_df = sales_table.look_up(deliveries_df)
        if on_changes is None:
            sales_table.upsert(
                folder,
                ChangeSet(
                    existing_df.select(*SALE_KEY, *VERSION_COLUMN_TYPES), deliveries_df
                ).added(),
            )
            return
        changes = ChangeSet(existing_df, deliveries_df)
        previous_df = sales_table.read()
        run_concurrently(
            spark,
            lambda: sales_table.upsert(folder, changes.added()),
            lambda: on_changes(folder, changes, previous_df),
        )

    feed_df = cast_sales(
        read_table_stream(spark, data_dir, "sale_feed", pace), DELIVERY_KEY
    )
    run_stream(
        feed_df.select(*with_version_columns(initial_df).columns),
        store,
        upsert_batch,
        pace,
    )
    return sales_table


def _upsert_from_feed_with_totals(
    store: Output,
    data_dir: str,
    pace: Pace,
    initial_df: DataFrame,
    update_totals: Callable[[str, DataFrame], None],
) -> None:
    """Upsert from the feed, passing ``update_totals`` added sales with ``weight`` 1 and retracted sales with -1."""
    _upsert_from_feed(
        store,
        data_dir,
        pace,
        initial_df,
        on_start=lambda folder: update_totals(
            folder, initial_df.withColumn("weight", F.lit(1))
        ),
        on_changes=lambda folder, changes, previous_df: update_totals(
            folder, changes.signed()
        ),
    )
