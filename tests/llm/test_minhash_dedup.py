"""Test MinHash sketches against exact Jaccard similarity and duplicate clusters against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_statement, assert_rows_equal
from tests.llm.corpus import (
    create_documents_df,
    has_own_columns,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tillcast.llm import minhash_dedup
from tillcast.llm.candidates import in_tiles
from tillcast.llm.minhash_dedup import (
    EMPTY_BIN,
    MinHashConfig,
    drop_near_duplicates,
    fast_sketches,
    near_duplicates,
    similar_pairs,
)
from tillcast.llm.queries import near_duplicate_report


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(texts, threshold_percent):
    shingle_sets = list(enumerate(map(shingles, texts)))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("n_elements", [1, 4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_with_low_variance(n_elements):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(40):
        elements = rng.integers(1 << 64, size=2 * n_elements, dtype=np.uint64)
        doc_indices = np.repeat([0, 1], [2 * n_elements, n_elements])
        full_sketch, half_sketch, empty_sketch = fast_sketches(
            doc_indices, np.concatenate([elements, elements[:n_elements]]), 3, 256
        )
        assert (
            EMPTY_BIN not in full_sketch
            and EMPTY_BIN not in half_sketch
            and set(empty_sketch) == {EMPTY_BIN}
        )
        estimates.append((full_sketch == half_sketch).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015)
        and np.std(estimates) < 1.3 * 0.5 / 16
    )


def test_verification_is_exact_at_the_threshold():
    words = generate_text(104, 0).split()
    texts = [" ".join(words[:length]) for length in (104, 89, 88, 3)] + [
        " ".join(words[:3]).upper(),
        "",
        " ",
        "É",
        "é",
    ]
    actual_pairs = list(zip(*similar_pairs(pa.array(texts), MinHashConfig(percent=85))))
    assert (
        actual_pairs == brute_force_similar_pairs(texts, 85) == [(0, 1), (1, 2), (3, 4)]
    )


def test_report_matches_all_pairs_reference(spark, corpus_dir):
    assert_matches_statement(
        near_duplicate_report(spark, corpus_dir), "near_duplicate_report", corpus_dir
    )


def test_finds_all_duplicates_in_clusters_spanning_multiple_blocks(scattered):
    rng = random.Random(3)
    chain = [generate_text(200, 1)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    high_similarity = [
        apply_random_edits(generate_text(300, 2), 1, rng) for _ in range(150)
    ]
    moderate_similarity = [
        apply_random_edits(generate_text(200, 3), 4, rng) for _ in range(60)
    ]
    single_edit_variants = [
        apply_random_edits(text, 1, rng) for text in moderate_similarity[::2]
    ]
    with_common_passage = [
        f"{generate_text(60, 4)} {generate_text(40, seed)}" for seed in range(100, 150)
    ]
    texts = (
        chain
        + high_similarity
        + moderate_similarity
        + single_edit_variants
        + with_common_passage
        + [generate_text(50, 5)] * 150
    )
    rng.shuffle(texts)

    result_df = near_duplicates(
        create_documents_df(scattered, texts).repartition(5),
        MinHashConfig(block_docs=8),
    )
    components = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts, 80)
    )
    expected = [
        (doc_id, len(shingles(texts[doc_id])), root, doc_id == root)
        for doc_id, root in components.items()
    ]
    assert_rows_equal(result_df.drop("identity"), expected)


def test_pages_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    pages = [
        f"{generate_text(170, 8)} {generate_text(30, seed)}"
        for seed in range(1000, 1600)
    ]
    texts = pages + [page + " more" for page in pages[:3]]
    tiling_inputs = []
    monkeypatch.setattr(
        minhash_dedup,
        "in_tiles",
        lambda blocked_df: tiling_inputs.append(blocked_df) or in_tiles(blocked_df),
    )
    result_df = near_duplicates(
        create_documents_df(spark, texts), MinHashConfig(block_docs=8)
    )
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id", "component_id"),
        [(600, 0), (601, 1), (602, 2)],
    )
    assert {row.node for row in tiling_inputs[0].collect()} <= {0, 1, 2, 600, 601, 602}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 6)
    text = generate_text(30, 7)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Two words"),
        (4, "two\tWORDS "),
        (5, long_text),
        (6, long_text + " more"),
    ]
    rows += [
        (7, text),
        (7, text),
        (None, text),
        (8, "a " * 300_000),
        (9, "a a a a a"),
        (10, text),
        (10, "own text"),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids))
    components = [0, 1, 2, 3, 3, 5, 5, 7, 7, None, 8, 8, 7, 7]
    expected = [
        (doc_id, len(shingles(text)), root, doc_id == root)
        for (doc_id, text), root in zip(rows, components)
    ]
    assert_rows_equal(near_duplicates(docs).drop("identity"), expected)
    deduplicated_rows = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [
        None,
        0,
        1,
        2,
        3,
        5,
        7,
        8,
    ] and all(map(has_own_columns, deduplicated_rows))


def test_handles_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).isEmpty()
