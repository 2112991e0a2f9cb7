"""Tests for the shuffle volume and storage footprint of a feature table refresh."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_rows_equal
from tests.work import measure_execution
from tillcast.operators.deliveries import ChangeSet
from tillcast.operators.encoding import Encodings
from tillcast.operators.features import build_features
from tillcast.sources.key_filter import split_by_bloom_filter
from tillcast.sources.keyed_table import upsert_rows
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_sales, create_small_df


def test_non_broadcast_feed_is_applied_without_shuffling_sales(strained):
    n_sales = 100_000
    sales = (
        strained.range(n_sales)
        .toDF("sale_id")
        .withColumn("sales_amount", F.col("sale_id") / 7)
    )
    version_columns = {
        "received_at": F.lit("2025-01-01").cast("timestamp_ntz"),
        "delivery_id": F.col("sale_id"),
    }
    feed = materialize(sales.filter("sale_id % 1000 = 0").withColumns(version_columns))
    metrics = measure_execution(
        strained,
        lambda: materialize(ChangeSet.to_whole_table(sales, feed).applied_to(sales)),
    )
    assert 0 < metrics.shuffled_bytes < n_sales


def test_bloom_filter_split_preserves_rows_and_matches_keys_across_int_widths(spark):
    keys_df = spark.range(-5000, 5000, 10).select(F.col("id").cast("int"))
    matched, unmatched = (
        [row.id for row in df.collect()]
        for df in split_by_bloom_filter(spark.range(9000), keys_df, ["id"])
    )
    assert sorted(matched + unmatched) == list(range(9000))
    assert set(range(0, 5000, 10)) <= set(matched) and len(matched) < 900


def test_upsert_uses_join_semantics_for_duplicate_and_null_keys(spark):
    existing = [(1, 1), (1, 2), (2, 3), (2, 3), (None, 4)]
    changes = [(1, 5), (None, 6), (3, 7)]
    tables = (
        create_small_df(spark, rows, "id int, units int")
        for rows in (existing, changes)
    )
    assert_rows_equal(upsert_rows(*tables, ["id"]), [*existing[2:], *changes])


def test_packed_levels_round_trip(spark, tmp_path):
    """The unusual regions and the invalid UTF-8 channel are synthetic edge cases."""
    regions = [None, "", " ", "East", "east", '"\\', "\N{GRINNING FACE}", "null"]
    rows = [
        made_up.make_sale(i, region=regions[i % len(regions)], sales_rep=f"Rep {i}")
        for i in range(128)
    ]
    sales = read_sales(spark, made_up.write_tables(tmp_path, sale_history=rows))
    sales = sales.withColumn("sales_channel", F.unhex(F.lit("FF")).cast("string"))
    packing = Encodings.fit(sales).packed_levels()
    assert set(packing.levels) == {
        "region",
        "customer_type",
        "payment_method",
        "product_category",
    }
    assert (
        sales.exceptAll(
            packing.unpack(packing.pack(sales)).select(sales.columns)
        ).count()
        == 0
    )


def test_feature_table_uses_zstd_compression(spark, awkward_dir, tmp_path):
    build_features(read_sales(spark, awkward_dir)).save(str(tmp_path))
    largest_file = max(
        Path(tmp_path, "features").glob("*.parquet"),
        key=lambda file: file.stat().st_size,
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
