"""Test source targets against a water-filling reference, and check that rounding is unbiased and meets them."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import max_partition_fraction
from tests.llm.corpus import (
    has_own_columns,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillcast.llm.mixing import (
    MixConfig,
    mix_documents,
    named_weights,
    pivotal_round,
    plan_mix,
    round_robin_weights,
)
from tillcast.llm.queries import source_mix
from tillcast.sources.tables import create_small_df

SCHEMA = "doc_id bigint, text string, source string"
ROUND_ROBIN_WEIGHTS = round_robin_weights((3, 1, 2))


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]


def assert_plan_meets_targets(plan: list) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )
        assert all(
            0 <= row.copies <= 2
            and abs(row.copies - target / max(sizes[source], 1)) < 1
            for row in rows
        )


def test_pivotal_rounding_preserves_total_and_is_unbiased():
    probabilities = np.array([0.3, 0.3, 0.9, 0.5, 0.0, 0.2, 0.6])
    sizes = np.array([5.0, 200, 1, 0, 9, 40, 40])
    rng = np.random.default_rng(0)
    outcomes = np.array([pivotal_round(probabilities, sizes, rng) for _ in range(8000)])
    assert outcomes @ sizes == pytest.approx(probabilities @ sizes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.02)


def test_report_meets_targets_on_sample_data(spark, corpus_dir):
    plan = source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        d["doc_id"]: len(d["text"].split()) for d in read_parquet_rows(corpus_dir)
    }
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_plan_meets_targets(plan)


def test_plan_is_independent_of_partitioning_with_skewed_source_and_low_fan_in(
    spark, scattered
):
    sources = ["hot", "hot", "hot", None, "", "Z", "é", "\U0001f30d", "\uff2e"]
    docs = [(i, "w " * (1 + i * 7 % 23), sources[i % 9]) for i in range(1200)] + [
        (-1, "a b", "tiny")
    ]
    single_partition_plan, multi_partition_plan = (
        sorted(
            plan_mix(
                create_small_df(session, docs, SCHEMA).repartition(n),
                ROUND_ROBIN_WEIGHTS,
                MixConfig(fan_in=6),
            ).collect()
        )
        for session, n in ((spark, 1), (scattered, 5))
    )
    assert single_partition_plan == multi_partition_plan and len(
        single_partition_plan
    ) == len(docs)
    assert_plan_meets_targets(single_partition_plan)


def test_heavily_duplicated_row_is_spread_across_partitions_and_target_is_met(
    scattered,
):
    doc_id = F.col("id") * (F.col("id") % 2)
    columns = {
        "doc_id": doc_id,
        "text": F.concat(F.lit("a b c "), doc_id),
        "source": F.lit("s"),
    }
    docs = scattered.range(12_000, numPartitions=16).withColumns(
        {**columns, "id": F.col("id") % 3}
    )
    plan = plan_mix(docs, ROUND_ROBIN_WEIGHTS).collect()
    assert_plan_meets_targets(plan)

    mixed_df = mix_documents(docs, ROUND_ROBIN_WEIGHTS)
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert all(
        2000 <= sum(row[:2] == (extra_id, 0) for row in rows) <= 4000
        for extra_id in range(3)
    )
    assert max_partition_fraction(mixed_df) < 0.25


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "d e f", "x"),
        (2, None, "x"),
        (3, "", "x"),
    ]
    docs += [
        (4, "w " * 500_000, "long"),
        (5, " \n", "wordless"),
        (6, "g", "unnamed"),
        (7, "h", None),
    ]
    input_df = with_conflicting_columns(create_small_df(spark, docs, SCHEMA))
    weights = named_weights({"x": 1, "long": 1, "wordless": 1})
    config = MixConfig(volume=(500_000 + 16) / 500_010)
    mixed_df = mix_documents(input_df, weights, config)
    rows = mixed_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(docs[:6] * 2 + docs[6:7])
    assert mixed_df.columns == input_df.columns and all(map(has_own_columns, rows))


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_result(spark, docs):
    assert mix_documents(
        create_small_df(spark, docs, SCHEMA), ROUND_ROBIN_WEIGHTS
    ).isEmpty()
