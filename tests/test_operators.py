"""Tests for the skew-handling operators against plain Python reference implementations."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, max_partition_fraction, get_executed_plan
from tillcast.errors import TillcastError
from tillcast.operators import medians, ordering
from tillcast.operators.joins import Lookup, as_of_join
from tillcast.operators.ordering import RangePartitioner, drop_overlap_rows
from tillcast.operators.series import with_series_windows
from tillcast.operators.splits import TimeSeriesSplitter, fold_starts, get_train_size
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_small_df

N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (id, key, day) rows: about half have the hot key, a quarter a null key, and half per key share a day."""
    rng = random.Random(1)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, str(row_id % 50)]),
            rng.choice([5, 5, None, row_id % 30]),
        )
        for row_id in rng.sample(range(10**12), N_ROWS)
    ]


@pytest.fixture(scope="module")
def skewed(strained, skewed_rows):
    return materialize(
        create_small_df(
            strained, skewed_rows, "id bigint, key string, day int"
        ).repartition(3)
    )


@pytest.fixture
def uncoalesced(strained):
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    strained.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[2] is None, row[2], row[0]))


def test_global_row_numbering(skewed, skewed_rows):
    numbered_df = RangePartitioner(skewed, ["day"], ["id"]).number(skewed, "position")
    assert_rows_equal(
        numbered_df,
        [(*row, position) for position, row in enumerate(sort_rows(skewed_rows))],
    )
    assert max_partition_fraction(numbered_df.filter("position >= 0")) < 0.2


def assert_lookback_matches(df, rows, lookback):
    partitioner = RangePartitioner(df, ["day"], ["id"], ["key"], lookback)
    window_columns = {
        "earlier": F.lag("id", lookback).over(partitioner.window()),
        "position": partitioner.position(),
    }
    expected = []
    for key in {row[1] for row in rows}:
        group = sort_rows(row for row in rows if row[1] == key)
        expected += [
            (*row, group[i - lookback][0] if i >= lookback else None, i)
            for i, row in enumerate(group)
        ]
    assert_rows_equal(
        drop_overlap_rows(partitioner.spread(df).withColumns(window_columns)), expected
    )


@pytest.mark.parametrize("reach", [1, 90, 1100])
def test_lookback_across_range_partitions(skewed, skewed_rows, reach):
    assert_lookback_matches(skewed, skewed_rows, reach)


def test_lookback_with_many_partitions_and_distributed_sort_of_sparse_sample(
    skewed, skewed_rows, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_PIECE_ROWS", 100)
    monkeypatch.setattr(ordering, "SAMPLES_PER_PIECE", 10)
    monkeypatch.setattr(ordering, "PIECES_PER_SAMPLE_TASK", 10)
    assert_lookback_matches(skewed, skewed_rows, 7)


def test_hot_key_is_distributed_across_partitions(skewed, uncoalesced):
    numbered_df = RangePartitioner(skewed, ["day"], ["id"], ["key"]).number(
        skewed, "position"
    )
    assert (
        max_partition_fraction(numbered_df.filter("key = 'hot' AND position >= 0"))
        < 0.4
    )


@pytest.fixture(scope="module")
def skewed_sales(skewed):
    return skewed.select(
        F.col("id").alias("sale_id"),
        F.xxhash64("key").alias("hashed"),
        F.date_from_unix_date("day").alias("sale_date"),
    ).select(
        "sale_id",
        F.nullif("hashed", F.xxhash64(F.lit(None))).alias("product_id"),
        "sale_date",
    )


def collect_sorted_by_time(sales_df):
    def sort_key(sale):
        return (
            sale.sale_date is None,
            sale.sale_date,
            sale.product_id is None,
            sale.product_id,
            sale.sale_id,
        )

    return sorted(sales_df.collect(), key=sort_key)


def test_time_index_and_lags_share_one_shuffle(skewed_sales):
    df = with_series_windows(
        skewed_sales,
        lambda window: {"before": F.lag("sale_id", 30).over(window)},
        30,
        time_index=True,
    )
    assert_rows_equal(
        df.drop("before"),
        [(*sale, i) for i, sale in enumerate(collect_sorted_by_time(skewed_sales))],
    )
    plan_above_union = get_executed_plan(df).split("Union")[0]
    assert (plan_above_union.count("Exchange"), plan_above_union.count("Window ")) == (
        1,
        2,
    )


def test_blocks_start_at_exact_positions_without_a_shuffle(skewed_sales):
    valid_df = skewed_sales.dropna()
    ordered = collect_sorted_by_time(valid_df)
    starts = [0, 1, 1500, 1500, 1501, len(ordered) - 1, len(ordered)]
    blocks_df = TimeSeriesSplitter(valid_df).in_blocks(starts)
    assert_rows_equal(
        blocks_df,
        [
            (*sale, sum(start <= i for start in starts))
            for i, sale in enumerate(ordered)
        ],
    )
    assert "Exchange" not in get_executed_plan(blocks_df)


def test_large_lookup_is_salted_instead_of_broadcast(
    strained, skewed, skewed_rows, uncoalesced
):
    values = {"hot": 1, "7": 2, "absent": 3}
    lookup = Lookup.of(
        create_small_df(strained, values.items(), "key string, value int"), ["key"]
    )
    joined_df = lookup.attach(skewed, ["id"]).select("id", "value")
    assert_rows_equal(
        joined_df, [(row_id, values.get(key)) for row_id, key, _ in skewed_rows]
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert max_partition_fraction(joined_df) < 1 / 3


def test_small_lookup_is_broadcast_based_on_measured_size(spark):
    lookup = Lookup.of(
        create_small_df(spark, [(1, "x" * 1000)], "id bigint, value string"), ["id"]
    )
    assert 1000 < lookup.n_bytes < 1100
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup.attach(spark.range(5), ["id"])
    )


@pytest.mark.parametrize(
    ("same_day", "expected"),
    [(False, [None, None, "a", "a", None]), (True, [None, "a", "a", None, None])],
)
def test_as_of_join_takes_the_latest_row_even_if_its_value_is_null(
    spark, same_day, expected
):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(5)]
    daily_df = create_small_df(
        spark,
        [(1, days[1], "a"), (1, days[3], None), (None, days[0], "z")],
        "k int, day date, v string",
    )
    left_rows = [(i, 1, days[i]) for i in range(5)] + [
        (5, None, days[4]),
        (6, 1, None),
        (7, 2, days[4]),
    ]
    joined_df = as_of_join(
        create_small_df(spark, left_rows, "id int, k int, day date"),
        daily_df,
        ["k"],
        "day",
        ["id"],
        same_day,
    )
    assert_rows_equal(
        joined_df.select("id", "v"), list(enumerate(expected + [None] * 3))
    )


def test_medians_are_exact_for_any_distribution(spark, monkeypatch):
    monkeypatch.setattr(medians, "BUCKETS_PER_REFINEMENT", 16)
    rng = random.Random(3)
    columns = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "single": [-7.5],
        "tied": [5.0] * 400 + [6.0] * 400,
        "dense": [1000 + rng.random() * 1e-6 for _ in range(1000)],
        "around_zero": [rng.gauss(0, 1e-5) for _ in range(999)],
        "extreme": [-1.7e308, 1e-300, 1.6e308, 1.7e308, 1.7e308],
        "empty": [],
    }
    rows = zip(
        *(values + [None] * (1000 - len(values)) for values in columns.values()),
        strict=True,
    )
    df = create_small_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    actual = medians.exact_medians(df, list(columns))
    for name, values in columns.items():
        assert (actual[name].value, actual[name].n_values) == (
            statistics.median(values) if values else None,
            len(values),
        )


def test_split_and_fold_positions():
    assert (get_train_size(522), get_train_size(90, 0.3), get_train_size(1)) == (
        417,
        62,
        0,
    )
    assert all(
        get_train_size(n) == n * 4 // 5 for n in [*range(2000), 10**12, 10**12 + 5]
    )
    assert list(fold_starts(10, 3)) == [4, 6, 8]
    assert not fold_starts(3, 3)
    with pytest.raises(TillcastError, match="at least 2 folds"):
        fold_starts(10, 1)
    with pytest.raises(TillcastError, match="between 0 and 1"):
        get_train_size(10, 1.0)
