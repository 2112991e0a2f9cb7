"""Scalability tests: balanced partitions, column pruning, shuffle counts and safe task retries."""

import re

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import (
    assert_matches_statement,
    max_partition_fraction,
    get_executed_plan,
)
from tillcast.operators.features import build_features, build_product_features
from tillcast.operators.ordering import (
    MAX_PIECE_ROWS,
    MAX_PARTITIONS,
    get_last_n_rows,
    target_partition_rows,
)
from tillcast.operators.series import with_history_features
from tillcast.plans import forecasts, sale_features
from tillcast.sources.tables import read_sales


def test_single_product_and_date_is_partitioned_without_skew(spark, tmp_path):
    one_sale = read_sales(
        spark, made_up.write_tables(tmp_path, sale_history=[made_up.make_sale(1)])
    )
    sales = one_sale.withColumn(
        "sale_id", F.explode(F.sequence(F.lit(0), F.lit(99_999)))
    )
    features_df = build_features(
        sales.withColumn("sales_amount", F.col("sale_id").cast("double"))
    ).sales
    is_correct = (F.col("time_index") == F.col("sale_id")) & (
        F.col("sales_amount_lag_90") == F.col("sale_id") - 90
    )
    assert features_df.filter(is_correct).count() == 100_000 - 90
    assert max_partition_fraction(features_df) < 1.25 / 8


def test_partition_count_scales_with_table_size_up_to_limit(spark):
    assert target_partition_rows(spark, 8_000_000) == 1_000_000
    assert target_partition_rows(spark, 10**10) == MAX_PIECE_ROWS
    assert 10**13 / target_partition_rows(spark, 10**13) <= MAX_PARTITIONS


def test_features_are_unchanged_when_every_scan_task_is_retried(strained, awkward_dir):
    @F.arrow_udf("bigint")
    def fail_on_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")
        return ids

    sales = read_sales(strained, awkward_dir).withColumn(
        "sale_id", fail_on_first_attempt("sale_id")
    )
    assert_matches_statement(
        build_features(sales).compact(), "feature_table_build", awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "columns", "n_shuffles"),
    [
        (sale_features.calendar_features, {"sale_id", "sale_date"}, 0),
        (sale_features.median_flags, {"sale_id", "sales_amount", "quantity_sold"}, 0),
        (
            sale_features.target_encoding,
            {"sale_id", "sales_rep", "product_category"},
            0,
        ),
        (sale_features.time_index, {"sale_id", "product_id", "sale_date"}, 1),
        (
            sale_features.rolling_amount_stats,
            {"sale_id", "product_id", "sale_date", "sales_amount"},
            1,
        ),
    ],
)
def test_job_prunes_columns_and_avoids_extra_shuffles(
    spark, sample_dir, job, columns, n_shuffles
):
    plan = get_executed_plan(job(spark, sample_dir))
    (scanned_columns,) = [
        scan
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        if "sale_id" in scan
    ]
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns
    assert len(re.findall(r"\bExchange\b", plan)) == n_shuffles


def test_get_last_n_rows_uses_salting_for_large_n(spark):
    tail = get_last_n_rows(
        spark.range(30_000).withColumn("product", F.col("id") % 1),
        ["product"],
        ["id"],
        1500,
    )
    assert sorted(tail.select("id", "recency").collect()) == [
        (i, 30_000 - i) for i in range(28_500, 30_000)
    ]
    assert "xxhash64" in get_executed_plan(tail)


def test_product_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(
        build_product_features(read_sales(spark, sample_dir), 1055).compact()
    )
    assert "EqualTo(product_id,1055)" in plan


def test_planning_per_product_positions_scans_sales_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("date")
    def track_rows_read(dates: pa.Array) -> pa.Array:
        rows_read.add(len(dates))
        return dates

    one_sale = read_sales(
        spark, made_up.write_tables(tmp_path, sale_history=[made_up.make_sale(1)])
    )
    sales = one_sale.withColumn(
        "sale_id", F.explode(F.sequence(F.lit(0), F.lit(29_999)))
    )
    features_df = with_history_features(
        sales.withColumn("sale_date", track_rows_read("sale_date")), position="position"
    )
    assert rows_read.value == 30_000
    assert features_df.filter("position = sale_id").count() == 30_000


def test_forecast_seeds_are_limited_before_shuffle(spark, sample_dir):
    post_shuffle, pre_shuffle = re.split(
        r"\bExchange\b",
        get_executed_plan(forecasts.recursive_forecast(spark, sample_dir)),
    )
    assert "WindowGroupLimit" in pre_shuffle and "ArrowEvalPython" in post_shuffle
