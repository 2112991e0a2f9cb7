"""Test the shared helpers for processing skewed data."""

import random
from collections import Counter
from itertools import accumulate, combinations

from pyspark.sql import functions as F

from tests.compare import max_partition_fraction
from tests.llm.corpus import reference_connected_components
from tillcast.llm.candidates import TILE_KEYS, in_blocks, in_tiles
from tillcast.llm.columns import prefix_sums
from tillcast.llm.components import EDGE_SCHEMA, connected_components
from tillcast.llm.skew import KeySummary, numbered
from tillcast.sources.tables import create_small_df


def test_prefix_sums_for_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 7, 8, 9, 1000)]
    rows = (
        create_small_df(spark, zip(arrays), "numbers array<int>")
        .select(prefix_sums(F.col("numbers")))
        .collect()
    )
    assert [row[0] for row in rows] == [list(accumulate(numbers)) for numbers in arrays]


def test_skewed_join_key_is_spread_across_partitions(scattered):
    df = scattered.range(40_000).withColumn("key", F.col("id") * (F.col("id") % 2))
    joined_df = KeySummary.of(
        df.groupBy("key").agg(F.count("*").alias("n_rows")), ["key"]
    ).attach(df, spread_by="id")
    assert dict(joined_df.groupBy("n_rows").count().collect()) == {
        20_000: 20_000,
        1: 20_000,
    }
    assert max_partition_fraction(joined_df) < 0.25


def test_row_numbers_follow_sort_order_with_nulls_and_ties(scattered):
    names = [
        None,
        None,
        "",
        "Z",
        "a",
        "a",
        "\uff2e",
        "\U0001f30d",
        'q"\\',
        *(f"n{i}" for i in range(500)),
    ]
    ranked_df, n_rows = numbered(
        create_small_df(scattered, zip(names), "name string").repartition(5),
        [F.col("name")],
        "rank",
    )
    assert (
        n_rows == len(names)
        and max_partition_fraction(ranked_df.filter("rank >= 0")) < 0.4
    )
    assert sorted((row.rank, row.name) for row in ranked_df.collect()) == list(
        enumerate([None, None, *sorted(names[2:])])
    )


def test_row_numbering_spreads_skewed_sort_key_across_partitions(scattered):
    keys_df = scattered.range(20_000).select(
        (F.col("id") * (F.col("id") % 2)).alias("key")
    )
    ranked_df, n_rows = numbered(keys_df, [F.col("key")], "rank")
    assert (
        n_rows == 20_000 and max_partition_fraction(ranked_df.filter("rank >= 0")) < 0.3
    )
    assert sorted(ranked_df.collect()) == list(
        zip([0] * 10_000 + list(range(1, 20_000, 2)), range(20_000))
    )


def test_connected_components_on_path_star_and_random_graphs(scattered):
    rng = random.Random(1)
    path = rng.sample(range(-150, 150), 300)
    edges = [*zip(path, path[1:]), *((2**62, leaf) for leaf in range(1000, 1500))]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(280)] * 2
    actual = connected_components(
        create_small_df(scattered, edges, EDGE_SCHEMA).repartition(8)
    ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_tiles_cover_each_candidate_pair_exactly_once(spark):
    members = [(7, node, 0.2, node >= 20) for node in range(50)] + [
        (8, node, 0.5, True) for node in range(9)
    ]
    tiled_df = in_tiles(
        in_blocks(
            create_small_df(
                spark, members, "hub bigint, node bigint, load double, settled boolean"
            )
        )
    )
    pair_counts = Counter(
        (left.node, right.node)
        for left, right in combinations(tiled_df.orderBy("node").collect(), 2)
        if all(left[name] == right[name] for name in TILE_KEYS)
        and {left.block, right.block} == {left.low_block, left.high_block}
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(50), 2) if pair[0] < 20
    )
