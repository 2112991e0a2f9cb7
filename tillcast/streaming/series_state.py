"""Incrementally maintain each product's latest lag and rolling features from the changes to its sales.

Each product's row also stores the tail of its series, including a buffer of extra rows. A micro-batch merges its
changes into those tails, so its cost does not grow with the history. The stored sales are read only for products
whose tails have become too short for the longest lag because of corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import alias_columns
from tillcast.operators.deliveries import ChangeSet
from tillcast.operators.joins import Lookup
from tillcast.operators.series import FULL_HISTORY, filter_dated_sales, get_series_tail
from tillcast.schema import LAGGED_COLUMNS, SALE_KEY
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.outputs import Output
from tillcast.sources.scratch import materialize, stage_and_measure

REQUIRED_TAIL_ROWS = FULL_HISTORY.reach + 1
RETAINED_TAIL_ROWS = REQUIRED_TAIL_ROWS + 32

SERIES_ORDER = ("sale_date", *SALE_KEY)
SERIES_COLUMNS = ("product_id", *SERIES_ORDER, *LAGGED_COLUMNS)


class SeriesState:
    """A state table with one row per product that has a dated sale."""

    def __init__(self, store: Output):
        self._table = KeyedTable(
            store, "series_state", ["product_id"], keep=F.col("n_sales") > 0
        )

    def start(self, folder: str, sales_df: DataFrame) -> None:
        """Initialize the state table from ``sales_df``."""
        self._table.write_whole(folder, _build_state_from_history(sales_df))

    def advance(
        self, folder: str, changes: ChangeSet, previous_sales_df: DataFrame
    ) -> None:
        """Upsert the state of the products affected by ``changes``."""
        needs_rebuild = F.coalesce(F.array_size("tail"), F.lit(0)) < F.least(
            "n_sales", F.lit(REQUIRED_TAIL_ROWS)
        )
        state_df, metrics = stage_and_measure(
            self._merged_with(changes), n_short=F.count_if(needs_rebuild)
        )
        if metrics["n_short"]:
            rebuild_lookup = Lookup.of(
                state_df.filter(needs_rebuild).select("product_id"), ["product_id"]
            )
            rebuild_sales_df = rebuild_lookup.attach(
                changes.applied_to(previous_sales_df), SALE_KEY, "left_semi"
            )
            state_df = state_df.filter(~needs_rebuild).unionByName(
                _build_state_from_history(rebuild_sales_df)
            )
        self._table.upsert(folder, state_df)

    def read(self) -> DataFrame:
        """Return each product's series length, last sale and that sale's features, as of the latest commit."""
        return self._table.read().drop("tail")

    def _merged_with(self, changes: ChangeSet) -> DataFrame:
        count_deltas_df = (
            filter_dated_sales(changes.signed())
            .groupBy("product_id")
            .agg(F.sum("weight").alias("growth"))
        )
        affected_df = materialize(
            count_deltas_df.join(
                self._table.look_up(count_deltas_df), "product_id", "left"
            )
        )
        counts_df = affected_df.select(
            "product_id",
            (F.coalesce("n_sales", F.lit(0)) + F.col("growth")).alias("n_sales"),
        )
        unchanged_df = affected_df.select("product_id", F.inline("tail")).join(
            changes.added(), list(SALE_KEY), "left_anti"
        )
        candidates_df = get_series_tail(
            unchanged_df.unionByName(changes.added().select(*SERIES_COLUMNS)),
            RETAINED_TAIL_ROWS,
        )

        # Exclude late sales that predate a partial tail, since sales not held in the state may fall in between.
        oldest_key = F.struct(
            *(F.array_min("tail")[name].alias(name) for name in SERIES_ORDER)
        )
        partial_tails_df = affected_df.filter(F.size("tail") < F.col("n_sales")).select(
            "product_id", oldest_key.alias("oldest")
        )
        is_contiguous = F.col("oldest").isNull() | (
            F.struct(*SERIES_ORDER) >= F.col("oldest")
        )
        return _build_state_rows(
            counts_df,
            candidates_df.join(partial_tails_df, "product_id", "left").filter(
                is_contiguous
            ),
        )


def _build_state_from_history(sales_df: DataFrame) -> DataFrame:
    counts_df = (
        filter_dated_sales(sales_df)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_sales"))
    )
    return _build_state_rows(
        counts_df, get_series_tail(sales_df.select(*SERIES_COLUMNS), RETAINED_TAIL_ROWS)
    )


def _build_state_rows(counts_df: DataFrame, tails_df: DataFrame) -> DataFrame:
    summaries_df = tails_df.groupBy("product_id").agg(
        *(F.min_by(name, "recency").alias(name) for name in (*SALE_KEY, "sale_date")),
        *alias_columns(FULL_HISTORY.of_last_sale()),
        F.collect_list(F.struct(*SERIES_ORDER, *LAGGED_COLUMNS)).alias("tail"),
    )
    return counts_df.join(summaries_df, "product_id", "left")
