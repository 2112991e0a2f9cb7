"""Deduplicate and upsert deliveries of new and corrected sales.

Each stored sale keeps its source version and is only replaced by a newer one. Upserts are therefore idempotent and
independent of delivery order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import Lookup
from tillcast.operators.ordering import get_last_n_rows
from tillcast.schema import SALE_KEY
from tillcast.sources.key_filter import split_by_bloom_filter
from tillcast.sources.keyed_table import KeyedTable, upsert_rows
from tillcast.sources.outputs import Output
from tillcast.sources.scratch import materialize

# Columns that order the versions of a sale, with their types. Both are null for sales that did not come from the feed.
VERSION_COLUMN_TYPES = {"received_at": "timestamp_ntz", "delivery_id": "bigint"}
ID_RANGE_BITS = 14


def get_sales_table(store: Output) -> KeyedTable:
    """Return the store's sales table, bucketed by ID range because batches are mostly new sales with adjacent IDs."""
    return KeyedTable(
        store, "sales", SALE_KEY, locality=F.shiftright("sale_id", ID_RANGE_BITS)
    )


def with_version_columns(sales: DataFrame) -> DataFrame:
    """Add any missing version columns to ``sales`` as nulls."""
    existing_columns = sales.columns
    return sales.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in VERSION_COLUMN_TYPES.items()
            if name not in existing_columns
        }
    )


def get_latest_versions(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest delivery of each sale."""
    typed_df = feed_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in VERSION_COLUMN_TYPES.items()}
    )
    return get_last_n_rows(typed_df, SALE_KEY, list(VERSION_COLUMN_TYPES)).drop(
        "recency"
    )


class ChangeSet:
    """The deliveries in ``feed_df`` that insert a sale into ``target_df`` or update one to a newer version.

    ``table`` has the feed's columns plus a ``replaced`` struct holding the existing row, which is null for inserts.
    """

    def __init__(self, target_df: DataFrame, feed_df: DataFrame):
        self._columns = feed_df.columns
        existing_df = with_version_columns(target_df).select(
            *SALE_KEY, F.struct("*").alias("replaced")
        )
        joined_df = get_latest_versions(feed_df).join(
            existing_df, list(SALE_KEY), "left"
        )
        existing_version = F.struct(
            *(F.col("replaced")[name].alias(name) for name in VERSION_COLUMN_TYPES)
        )
        self.table = materialize(
            joined_df.filter(F.struct(*VERSION_COLUMN_TYPES) > existing_version)
        )

    @classmethod
    def to_whole_table(cls, target_df: DataFrame, feed_df: DataFrame) -> ChangeSet:
        """Compute changes to an unbucketed table. A Bloom filter of the feed's keys prunes it without a shuffle."""
        candidates_df, _ = split_by_bloom_filter(target_df, feed_df, SALE_KEY)
        return cls(candidates_df, feed_df)

    def added(self) -> DataFrame:
        """Return the new versions of inserted and updated sales."""
        return self.table.select(*self._columns)

    def removed(self) -> DataFrame:
        """Return the previous versions of updated sales."""
        return (
            self.table.filter(F.col("replaced").isNotNull())
            .select("replaced.*")
            .select(*self._columns)
        )

    def signed(self) -> DataFrame:
        """Return added rows with ``weight`` 1 and removed rows with -1, for incremental aggregation."""
        return (
            self.added()
            .withColumn("weight", F.lit(1))
            .unionByName(self.removed().withColumn("weight", F.lit(-1)))
        )

    def applied_to(self, sales: DataFrame) -> DataFrame:
        """Return ``sales`` with the changes upserted and ``is_new`` set to true for inserted rows."""
        changes_df = self.table.select(
            *self._columns, F.col("replaced").isNull().alias("is_new")
        )
        return upsert_rows(
            sales.withColumn("is_new", F.lit(False)), changes_df, SALE_KEY
        )

    def touched_products(self) -> Lookup:
        """Return a lookup of products that had a sale added, removed or updated, with ``touched`` set to true."""
        products = self.table.select(
            F.explode(F.array("product_id", "replaced.product_id")).alias("product_id")
        )
        return Lookup.of(
            products.dropna().distinct().withColumn("touched", F.lit(True)),
            ["product_id"],
        )
