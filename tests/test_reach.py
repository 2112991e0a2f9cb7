"""Tests that history features for selected sales, computed from a subset of rows, match the full-table result."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillcast.operators import series
from tillcast.operators.reach import history_of_wanted
from tillcast.operators.series import History, with_history_features
from tillcast.schema import SALE_KEY


def test_history_for_selected_sales_is_computed_without_restaging_keys(
    spark, monkeypatch
):
    row_id = F.col("id")
    sales_df = spark.range(3000).select(
        row_id.alias("sale_id"),
        F.nullif(row_id % 7, F.lit(0)).alias("product_id"),
        F.when(
            row_id % 101 > 0, F.date_from_unix_date((row_id * 37 % 900).cast("int"))
        ).alias("sale_date"),
        F.when(row_id % 13 > 0, row_id * 1.5).alias("sales_amount"),
        (row_id % 11).alias("quantity_sold"),
        row_id.cast("string").alias("region"),
    )
    spec = History((1, 30))
    predicate = F.col("sale_id").isin(5, 14, 202, 1500, 2999)
    expected_df = with_history_features(sales_df, spec, time_index=True).filter(
        predicate
    )
    monkeypatch.setattr(
        series,
        "stage_and_measure",
        lambda *_, **__: pytest.fail("the keys were stored again"),
    )
    assert_rows_equal(
        history_of_wanted(sales_df, spec, SALE_KEY, predicate).select(
            expected_df.columns
        ),
        expected_df.collect(),
    )
