"""Test E8 lattice decoding against its definition and embedding deduplication against an all-pairs reference."""

import math

import numpy as np

from tests.compare import assert_rows_equal, assert_tables_equal, run_statement
from tests.llm.corpus import with_conflicting_columns
from tillcast.llm.embedding_dedup import (
    E8_ROOTS,
    LatticeSearchConfig,
    lattice_cells,
    near_duplicate_vectors,
    nearest_e8,
)
from tillcast.llm.queries import embedding_duplicate_report
from tillcast.sources.tables import read_table, create_small_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return one random unit vector per input vector, with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert E8_ROOTS.shape == (240, 8) and set((E8_ROOTS**2).sum(axis=1)) == {2}
    assert set(map(frozenset, decoded % 1)) == {frozenset([0]), frozenset([0.5])}
    assert not (decoded.sum(axis=1) % 2).any()
    error = points - decoded
    assert (
        np.linalg.norm(error[:, None] - E8_ROOTS, axis=2).min(axis=1)
        >= np.linalg.norm(error, axis=1)
    ).all()


def test_multi_probe_improves_recall_at_threshold_with_few_random_collisions():
    rng = np.random.default_rng(1)
    vectors = random_vectors_at_cosine(rng.normal(size=(2000, 64)), 1, rng)
    cells, neighbour_cells = (
        lattice_cells(unit_vectors, LatticeSearchConfig())
        for unit_vectors in (vectors, random_vectors_at_cosine(vectors, 0.98, rng))
    )
    multi_probe_recall = (
        ((cells[:, :, :1] == neighbour_cells) | (neighbour_cells[:, :, :1] == cells))
        .any(axis=(1, 2))
        .mean()
    )
    assert (cells[:, :, 0] == neighbour_cells[:, :, 0]).any(
        axis=1
    ).mean() < 0.99 and multi_probe_recall > 0.998
    assert len(np.unique(cells)) > 0.995 * cells.size


def test_duplicates_match_all_pairs_reference_with_single_or_multiple_blocks(
    spark, scattered, sample_dir, tmp_path
):
    rng = np.random.default_rng(2)
    sample = np.array(
        [row.embedding for row in read_table(spark, sample_dir, "embeddings").collect()]
    )
    chain = [sample[:1]]
    for _ in range(15):
        chain.append(random_vectors_at_cosine(chain[-1], 0.985, rng))
    dense_cluster = random_vectors_at_cosine(sample[[1] * 150], 0.99, rng)
    exact_duplicates = sample[[2] * 300]
    above_threshold = 5 * random_vectors_at_cosine(sample[:60], 0.9801, rng)
    below_threshold = random_vectors_at_cosine(sample[60:120], 0.9799, rng)
    vectors = np.vstack(
        [
            sample,
            *chain,
            dense_cluster,
            exact_duplicates,
            above_threshold,
            below_threshold,
        ]
    )
    rows = [
        (i - 50, vector, int(i % 5 == 0))
        for i, vector in enumerate(rng.permutation(vectors).tolist())
    ]
    embeddings_df = create_small_df(spark, rows, SCHEMA.replace("double", "float"))
    embeddings_df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")

    small_block_config = LatticeSearchConfig(block_vectors=20)
    multi_block_df = near_duplicate_vectors(
        read_table(scattered, tmp_path, "embeddings"), small_block_config
    )
    expected = run_statement("embedding_duplicate_report", tmp_path)
    for result_df in (embedding_duplicate_report(spark, str(tmp_path)), multi_block_df):
        assert_tables_equal(result_df.toArrow(), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None)]
    expected = [(i, 0, i, True) for i in range(14)] + [
        (None, 0, None, True),
        (30, 0, 30, True),
        (31, 0, 31, True),
    ]
    rows += [(None, [1.0, 2.0], 0), (30, [1.0, 2.0], 1), (31, [1.0, 2.0, 0.0], 0)]
    rows += [
        (20, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (21, [1e300, 2e300], 0),
        (22, [1e-300, 2e-300], 0),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
    ]
    rows += [(40, [1.0] * 5000, 0), (41, [1.0] * 4999 + [2.0], 0)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert_rows_equal(
        near_duplicate_vectors(
            with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(create_small_df(spark, [], SCHEMA)).isEmpty()
