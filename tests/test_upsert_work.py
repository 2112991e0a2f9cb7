"""Tests for upsert semantics and how often an upsert shuffles the sales history."""

import random

import pytest

from tests import made_up
from tests.compare import assert_rows_equal
from tests.work import measure_shuffle_bytes, measure_execution
from tillcast.operators.encoding import by_level
from tillcast.plans.updates import sales_feed_merge
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.outputs import Output
from tillcast.sources.tables import create_small_df
from tillcast.streaming import sales as streams

N_SALES, REP_BYTES = 500, 4000
HISTORY_BYTES = N_SALES * REP_BYTES


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory, awkward_tables):
    """Write sales with large, incompressible sales_rep values that dominate the data size."""
    rng = random.Random(0)
    sales = [
        made_up.make_sale(number, sales_rep=rng.randbytes(REP_BYTES // 2).hex())
        for number in range(N_SALES)
    ]
    feed = awkward_tables["sale_feed"][:5]
    return made_up.write_tables(
        tmp_path_factory.mktemp("bulky"), sale_history=sales, sale_feed=feed
    )


def test_merge_shuffles_history_once(strained, bulky_dir):
    metrics = measure_execution(strained, lambda: sales_feed_merge(strained, bulky_dir))
    assert 0 < metrics.shuffled_bytes < 1.5 * HISTORY_BYTES


def test_upsert_replaces_all_matching_rows_and_appends_null_keys(spark, tmp_path):
    table = KeyedTable(Output(spark, tmp_path), "stock", ["id"])
    initial_rows = [(1, 1), (1, 2), (2, 3), (2, 3), (None, 4)]
    changes = [(1, 5), (None, 6), (3, 7)]
    for write, rows in [(table.start_with, initial_rows), (table.upsert, changes)]:
        with table.output.commit() as commit_dir:
            write(commit_dir, create_small_df(spark, rows, "id int, units int"))
    assert_rows_equal(table.read(), [*initial_rows[2:], *changes])


def test_streaming_upsert_shuffles_history_once(strained, bulky_dir):
    assert (
        0
        < measure_shuffle_bytes(
            strained, lambda: streams.stream_sales_upsert(strained, bulky_dir)
        )
        < 1.5 * HISTORY_BYTES
    )


def test_streaming_target_means_shuffle_history_only_for_lookup_and_merge(
    strained, bulky_dir, monkeypatch
):
    monkeypatch.setattr(
        streams,
        "by_level",
        lambda df, _, carried: by_level(df, ["product_category"], carried),
    )
    assert (
        0
        < measure_shuffle_bytes(
            strained, lambda: streams.stream_target_means(strained, bulky_dir)
        )
        < 2.5 * HISTORY_BYTES
    )


def test_streaming_target_means_look_up_replaced_sales_without_shuffling_history(
    strained, bulky_dir, monkeypatch
):
    monkeypatch.setattr(
        streams,
        "by_level",
        lambda df, _, carried: by_level(df, ["product_category"], carried),
    )
    assert (
        0
        < measure_shuffle_bytes(
            strained, lambda: streams.stream_target_means(strained, bulky_dir)
        )
        < 1.5 * HISTORY_BYTES
    )
