"""Tests for contiguous row numbering of sales with complete features."""

import re

from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_matches_statement, get_executed_plan
from tillcast.operators.time_order import with_contiguous_position
from tillcast.plans.feature_tables import feature_matrix


def test_feature_vectors_are_numbered_without_a_sort_or_shuffle(spark, tmp_path):
    sales = [made_up.make_sale(i, product_id=i % 3) for i in range(600)]
    data_dir = made_up.write_tables(tmp_path, sale_history=sales)
    df = feature_matrix(spark, data_dir)
    assert not re.search(r"\b(Exchange|Sort)\b", get_executed_plan(df))
    assert_matches_statement(df, "feature_matrix", data_dir)


def test_positions_are_contiguous_after_round_robin_repartition(spark):
    day = F.date_from_unix_date((F.col("id") / 50).cast("int"))
    df = (
        spark.range(200)
        .select((3 * F.col("id")).alias("time_index"), day.alias("sale_date"))
        .repartition(4)
    )
    actual = with_contiguous_position(df).select("time_index", "position").collect()
    assert sorted(actual) == [(3 * position, position) for position in range(200)]
