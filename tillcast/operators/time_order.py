"""Global row numbering of sales in time order: by date, product and identity, with nulls last."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import Lookup, estimate_size_bytes
from tillcast.operators.ordering import (
    PARTITION_COLUMN,
    RangePartitioner,
    count_preceding_rows,
)
from tillcast.schema import SALE_KEY, TIME_ORDER
from tillcast.sources.scratch import materialize, stage_and_measure
from tillcast.sources.tables import create_small_df

# Day number for sales with a null date, chosen to sort after every real date.
NULL_DATE_SENTINEL = 2**31 - 1


class DayIndexRange(NamedTuple):
    """The range of time-ordered row positions occupied by one day's sales."""

    day_no: int
    first_position: int
    n_rows: int


def day_number() -> Column:
    """Return the sale date as days since the Unix epoch, or ``NULL_DATE_SENTINEL`` if it is null."""
    return F.coalesce(F.unix_date("sale_date"), F.lit(NULL_DATE_SENTINEL))


def collect_day_ranges(df: DataFrame, count_expr: Column) -> list[DayIndexRange]:
    """Collect each day's index range, sized by the aggregate ``count_expr``. The date range bounds the result size."""
    daily_counts = sorted(df.groupBy(day_number()).agg(count_expr).collect())
    first_positions = accumulate((count for _, count in daily_counts), initial=0)
    return [
        DayIndexRange(day_no, start, count)
        for (day_no, count), start in zip(daily_counts, first_positions, strict=False)
    ]


def with_time_index(sales: DataFrame, identity: Sequence[str] = SALE_KEY) -> DataFrame:
    """Add ``time_index``, a zero-based global row number in time order."""
    return RangePartitioner(sales, TIME_ORDER, identity).number(sales, "time_index")


def compute_partition_offsets(partitioner: RangePartitioner) -> DataFrame:
    """Return the starting time index for each combination of day and range partition."""
    counts = materialize(
        partitioner.keys_with_piece()
        .groupBy("sale_date", PARTITION_COLUMN)
        .agg(F.count("*").alias("n_sales"))
    )
    day_ranges = collect_day_ranges(counts, F.sum("n_sales"))
    day_ranges_df = create_small_df(
        counts.sparkSession,
        day_ranges,
        "day_no int, first_position bigint, n_rows bigint",
    )
    intraday_offset = F.sum("n_sales").over(
        Window.partitionBy("day_no").orderBy(PARTITION_COLUMN)
    ) - F.col("n_sales")
    return (
        counts.withColumn("day_no", day_number())
        .join(day_ranges_df, "day_no")
        .select(
            "sale_date",
            PARTITION_COLUMN,
            (F.col("first_position") + intraday_offset).alias("_start"),
        )
    )


def repartition_with_time_index(
    sales: DataFrame,
    partitioner: RangePartitioner,
    offsets: DataFrame,
    identity: Sequence[str] = SALE_KEY,
) -> DataFrame:
    """Range-partition sales by product and date, and add ``time_index`` without a second shuffle.

    Partitions cover ranges of products, so within a day, partition order matches time order. A sale's index is its
    partition's offset for that day plus its position among the partition's sales on that day. The ``offsets`` come
    from ``compute_partition_offsets`` and are shuffled with the sales as auxiliary rows, then dropped.
    """
    day_window = Window.partitionBy("sale_date", PARTITION_COLUMN).orderBy(
        F.asc_nulls_last("product_id"), *identity
    )
    offset = F.max("_start").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    indexed = partitioner.spread(sales, offsets).withColumn(
        "time_index", offset + count_preceding_rows(day_window)
    )
    return indexed.filter(F.col("_start").isNull()).drop("_start")


def with_contiguous_position(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a contiguous zero-based ``position`` ordered by ``time_index``, which may have gaps.

    After ``repartition_with_time_index``, each Spark partition holds a contiguous run of each day's rows, so positions
    follow from the run lengths without shuffling the rows. Falls back to a full sort if the runs overlap.
    """
    sorted_df = df.sortWithinPartitions("time_index")
    id_columns = {
        "_task": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    staged = materialize(sorted_df.withColumns(id_columns)).withColumn(
        "_day", day_number()
    )
    index_bounds = F.min("time_index").alias("first"), F.max("time_index").alias("last")
    runs = materialize(
        staged.groupBy("_day", "_task").agg(
            F.count("*").alias("size"), F.min("_row").alias("row"), *index_bounds
        )
    )
    day_ranges = collect_day_ranges(
        runs.withColumn("sale_date", F.date_from_unix_date("_day")), F.sum("size")
    )
    day_ranges_df = create_small_df(
        df.sparkSession, day_ranges, "_day int, first_position bigint, n_rows bigint"
    )

    day_window = Window.partitionBy("_day").orderBy("first", "_task")
    run_start = F.col("first_position") + F.sum("size").over(day_window) - F.col("size")
    overlaps = (F.lag("last").over(day_window) > F.col("first")).alias("overlaps")
    offsets = runs.join(day_ranges_df, "_day").select(
        "_day", "_task", (run_start - F.col("row")).alias("_shift"), overlaps
    )
    offsets, metrics = stage_and_measure(
        offsets, n_overlaps=F.count_if("overlaps"), n_bytes=estimate_size_bytes(offsets)
    )
    if metrics["n_overlaps"]:
        numbered = RangePartitioner(staged, [], ["time_index"]).number(
            staged, "position"
        )
    else:
        joined = Lookup(
            offsets.drop("overlaps"), ["_day", "_task"], metrics["n_bytes"]
        ).attach(staged, ["_row"])
        numbered = joined.withColumn("position", F.col("_row") + F.col("_shift"))
    return numbered.select(*df.columns, "position")
