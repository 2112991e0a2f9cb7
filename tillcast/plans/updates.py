"""Jobs that update stored tables from the change feed of new, late-arriving and corrected sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.deliveries import (
    VERSION_COLUMN_TYPES,
    ChangeSet,
    get_sales_table,
    with_version_columns,
)
from tillcast.operators.features import FeatureTable, build_features
from tillcast.operators.series import LAGS_ONLY, with_history_features
from tillcast.schema import LAGGED_COLUMNS, MEASURE_COLUMNS, SALE_COLUMNS, SALE_KEY
from tillcast.session import run_concurrently
from tillcast.sources.outputs import Output
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_feed, read_sales, write_compressed


def sales_feed_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the sales table, initialized from the sales history. Only affected buckets are rewritten.

    ``action`` is each sale's status relative to the history: 'kept', 'updated' or 'inserted'.
    """
    store = Output(spark, output)
    table = get_sales_table(store)
    if not store.has_commits:
        with store.commit() as commit_dir:
            table.start_with(
                commit_dir,
                with_version_columns(read_sales(spark, data_dir)).withColumn(
                    "action", F.lit("kept")
                ),
            )

    feed_df = read_feed(spark, data_dir)
    changes = ChangeSet(
        table.look_up(feed_df).select(*SALE_KEY, *VERSION_COLUMN_TYPES, "action"),
        feed_df,
    )
    action = F.when(F.col("replaced.action") != "inserted", "updated").otherwise(
        "inserted"
    )
    with store.commit() as commit_dir:
        table.upsert(
            commit_dir, changes.table.withColumn("action", action).drop("replaced")
        )
    return table.read().select(*SALE_KEY, *SALE_COLUMNS, "delivery_id", "action")


def feature_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the all-products feature table, first building it from the sales history if it does not exist.

    Rows, lookup tables and feature names are updated in one atomic commit, which also saves the merged sales for the
    next feed. Means, medians and the time index change on every row, so all rows are recomputed, at the cost of one
    shuffle. The job is idempotent: reapplying a feed writes nothing.
    """
    store = Output(spark, output)
    sales_df = (
        store.read("sales")
        if store.holds("sales")
        else with_version_columns(read_sales(spark, data_dir))
    )

    def load_or_build_features() -> FeatureTable:
        if store.has_commits:
            return FeatureTable.load(spark, store.latest())
        with store.commit() as initial_commit_dir:
            return build_features(sales_df).save(initial_commit_dir)

    versions_df = sales_df.select(*SALE_KEY, *VERSION_COLUMN_TYPES)
    feed_df = read_feed(spark, data_dir)
    features, changes = run_concurrently(
        spark,
        load_or_build_features,
        lambda: ChangeSet.to_whole_table(versions_df, feed_df),
    )
    if changes.table.isEmpty():
        return features.compact()
    with store.commit() as commit_dir:
        merged_df = write_compressed(
            changes.applied_to(sales_df).drop("is_new"),
            f"{commit_dir}/sales",
            MEASURE_COLUMNS,
        )
        return build_features(merged_df).save(commit_dir).compact()


def lag_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose lag features the feed inserts or updates. Only affected series are computed."""
    history_df = read_sales(spark, data_dir).select(
        *SALE_KEY, "product_id", "sale_date", *LAGGED_COLUMNS
    )
    changes = ChangeSet.to_whole_table(
        history_df,
        read_feed(spark, data_dir).select(*history_df.columns, *VERSION_COLUMN_TYPES),
    )
    affected_df = changes.touched_products().attach(history_df, SALE_KEY, "left_semi")
    before_df, after_df = run_concurrently(
        spark,
        lambda: with_history_features(affected_df, LAGS_ONLY),
        lambda: with_history_features(
            materialize(changes.applied_to(affected_df)), LAGS_ONLY
        ),
    )
    lags = F.array(*LAGS_ONLY.names)
    null_lags = F.array_repeat(F.lit(None).cast("double"), len(LAGS_ONLY.names))
    joined_df = after_df.join(
        before_df.select(*SALE_KEY, lags.alias("lags_before")), list(SALE_KEY), "left"
    )
    return joined_df.filter(
        F.col("is_new") | (lags != F.coalesce("lags_before", null_lags))
    ).select(
        *SALE_KEY,
        "product_id",
        F.when(F.col("is_new"), "inserted").otherwise("updated").alias("change"),
        *LAGS_ONLY.names,
    )
