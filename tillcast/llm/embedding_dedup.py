"""Near-duplicate embedding detection using multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table randomly projects a unit vector into several 8-dimensional spaces and quantises each projection to the
nearest E8 point (Conway and Sloane, 1982). Together, these points identify the vector's cell. Each vector also probes
the cells across its nearest facets. Candidates are verified by cosine similarity in size-limited tiles, which return
only match counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.functions.values import all_not_null
from tillcast.llm.batches import mix64, iter_row_slices
from tillcast.llm.candidates import TILE_KEYS, in_blocks, in_tiles, build_neighbourhoods
from tillcast.llm.components import (
    connected_components,
    spanning_stars,
    with_components,
)
from tillcast.llm.skew import KeySummary
from tillcast.sources.scratch import materialize

HASH_BATCH_SIZE = 2048

# The 240 shortest vectors of E8: the offsets from a lattice point to the neighbours whose cells share a facet with it.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


class LatticeSearchConfig(NamedTuple):
    """LSH search parameters. Two vectors match when their cosine similarity is at least ``threshold``.

    A cell is the product of ``lattices`` E8 cells, scaled so that two vectors exactly at the threshold differ by
    ``spread`` per coordinate on average. Increasing ``lattices`` or ``spread`` reduces false candidates; increasing
    ``tables`` or ``probes`` improves recall. ``block_vectors`` is the number of vectors per block; it affects only how
    the work is partitioned, not the results.
    """

    threshold: float = 0.98
    tables: int = 12
    lattices: int = 3
    probes: int = 2
    spread: float = 0.1
    seed: int = 0
    block_vectors: int = 1024


def near_duplicate_vectors(
    vectors: DataFrame, config: LatticeSearchConfig = LatticeSearchConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    An ``embedding`` matches those with the same ``label`` and dimension that the search finds at or above the
    threshold, in double precision. Identical vectors always match. ``n_links`` counts a row's direct matches, and
    ``component_id`` is the smallest id in its connected component, which is the one kept.

    Rows with a null id or label never match, nor do vectors that are null, empty, all zero, or contain a null or
    non-finite value. Rows that share an id count as separate vectors and belong to the same component. Other columns
    are ignored, and empty input returns an empty result.
    """
    if not 0 < config.threshold < 1:
        raise TillcastError("the cosine threshold must lie between 0 and 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    is_valid = F.coalesce(
        all_not_null(["vec_id", "label"]) & is_finite & is_nonzero, F.lit(False)
    )
    # Two hashes identify a labelled vector. Only the first is used for routing, where a collision just adds candidates.
    keys = {
        "node": F.xxhash64("label", "embedding"),
        "check": F.xxhash64(F.lit(1), "label", "embedding"),
    }
    valid_rows = (
        vectors.select("vec_id", "label", "embedding")
        .filter(is_valid)
        .withColumns(keys)
    )
    distinct_vectors = KeySummary.of(
        valid_rows.groupBy(*keys, F.xxhash64("label").alias("scope"), "embedding").agg(
            F.min("vec_id").cast("bigint").alias("first_id"),
            F.count("*").alias("n_rows"),
        ),
        list(keys),
    )

    matches = materialize(_verify_candidates(distinct_vectors.table, config))
    match_counts = matches.groupBy(*keys).agg(F.sum("n_links").alias("n_links"))
    vector_stats = distinct_vectors.table.select(*keys, "first_id", "n_rows").join(
        match_counts, list(keys), "left"
    )
    members = KeySummary.of(vector_stats, list(keys)).attach(
        valid_rows.select("vec_id", *keys), spread_by="vec_id"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
    members = materialize(
        members.select("vec_id", "first_id", n_links.alias("n_links"))
    )

    edges = (
        matches.select("first_id", "root")
        .union(members.select("first_id", "vec_id"))
        .toDF("node", "other")
    )
    components = connected_components(edges.filter(F.col("node") != F.col("other")))
    invalid_rows = vectors.filter(~is_valid).select("vec_id", F.lit(0).alias("n_links"))
    return with_components(
        members.drop("first_id").unionByName(invalid_rows), "vec_id", components
    )


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantise each point to the nearest E8 lattice point.

    E8 consists of the integer vectors with an even sum (D8) and the same vectors shifted by 1/2 in every coordinate.
    """

    def round_to_d8(values: np.ndarray) -> np.ndarray:
        rounded = np.rint(values)
        error = values - rounded
        is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
        return rounded + is_max_error * (
            rounded.sum(axis=-1, keepdims=True) % 2
        ) * np.copysign(1, error)

    int_points = round_to_d8(points)
    half_int_points = round_to_d8(points - 0.5) + 0.5
    int_is_nearer = ((points - int_points) ** 2 - (points - half_int_points) ** 2).sum(
        axis=-1, keepdims=True
    ) <= 0
    return np.where(int_is_nearer, int_points, half_int_points)


def lattice_cells(unit_vectors: np.ndarray, config: LatticeSearchConfig) -> np.ndarray:
    """Return the home cell id followed by the probed cell ids, for each unit vector and hash table."""
    n_vectors, n_dimensions = unit_vectors.shape
    rng = np.random.default_rng([config.seed, n_dimensions])
    scale = config.spread / sqrt(2 - 2 * config.threshold)

    def to_int_coords(points: np.ndarray) -> np.ndarray:
        return (2 * points).astype(np.int64).view(np.uint64)

    tables = []
    for table_salt in rng.integers(1 << 64, size=config.tables, dtype=np.uint64):
        projection = rng.normal(0, scale, (n_dimensions, 8 * config.lattices))
        shift = rng.uniform(0, 2, 8 * config.lattices)
        # A cell id is linear in the cell's coordinates, so each neighbour's id differs by a fixed offset.
        coeffs = rng.integers(1 << 64, size=(config.lattices, 8), dtype=np.uint64)
        projected = (unit_vectors @ projection + shift).reshape(-1, 8)
        points = nearest_e8(projected)
        home_cell = (
            to_int_coords(points).reshape(n_vectors, -1) @ coeffs.reshape(-1, 1)
            + table_salt
        )
        facet_scores = ((points - projected) @ E8_ROOTS.T).reshape(n_vectors, -1)
        nearest_facets = np.argpartition(facet_scores, config.probes, axis=1)[
            :, : config.probes
        ]
        tables.append(
            np.hstack(
                [
                    home_cell,
                    home_cell
                    + (coeffs @ to_int_coords(E8_ROOTS).T).ravel()[nearest_facets],
                ]
            )
        )
    return np.stack(tables, axis=1)


def _verify_candidates(vectors: DataFrame, config: LatticeSearchConfig) -> DataFrame:
    """Return the matching row count and local component root for each distinct vector and tile where it matches."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, HASH_BATCH_SIZE):
            yield from _assign_buckets(batch, config)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(tile, config.threshold)

    assignment_schema = "node bigint, bucket bigint, is_home boolean"
    assignments = materialize(
        vectors.select("node", "scope", "embedding").mapInArrow(
            hash_batches, assignment_schema
        )
    )
    members = in_blocks(
        build_neighbourhoods(
            assignments.withColumn("load", F.lit(1 / config.block_vectors))
        )
    )
    node_blocks = members.groupBy("node").agg(
        F.collect_list(F.struct("hub", "block", "n_open", "n_blocks")).alias("homes")
    )
    joined = vectors.join(node_blocks, "node").select(
        *vectors.columns, F.col("homes.hub").alias("hubs"), F.inline("homes")
    )
    result_schema = (
        "node bigint, check bigint, first_id bigint, n_links bigint, root bigint"
    )
    return in_tiles(joined).groupBy(*TILE_KEYS).applyInArrow(verify_tile, result_schema)


def _assign_buckets(
    batch: pa.RecordBatch, config: LatticeSearchConfig
) -> Iterator[pa.RecordBatch]:
    dims = pc.list_value_length(batch["embedding"])
    for dim in pc.unique(dims):
        same_dim_rows = batch.filter(pc.equal(dims, dim))
        cells = lattice_cells(_normalize_embeddings(same_dim_rows["embedding"]), config)
        buckets = (
            mix64(cells)
            + same_dim_rows["scope"].to_numpy().view(np.uint64)[:, None, None]
        )
        yield pa.record_batch(
            {
                "node": np.repeat(same_dim_rows["node"].to_numpy(), cells[0].size),
                "bucket": buckets.ravel().view(np.int64),
                "is_home": np.arange(cells.size) % (config.probes + 1) == 0,
            }
        )


def _compute_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    block, scope, ids, row_counts = (
        tile[name].to_numpy() for name in ("block", "scope", "first_id", "n_rows")
    )
    hub, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
    low_idx = np.flatnonzero(block == low_block)
    high_idx = np.flatnonzero(block == high_block)
    unit_vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
    dims = pc.list_value_length(tile["embedding"]).to_numpy()
    is_match = (unit_vectors[low_idx] @ unit_vectors[high_idx].T >= threshold) & (
        scope[low_idx, None] == scope[high_idx]
    )
    is_match &= dims[low_idx, None] == dims[high_idx]

    # Two vectors may share several neighbourhoods. Count their match only in the one with the smallest hub.
    membership = _earlier_hub_membership(tile["hubs"].combine_chunks(), hub)
    is_match &= membership[low_idx] @ membership[high_idx].T == 0
    left, right = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    left, right = low_idx[left], high_idx[right]

    n_links = np.bincount(left, row_counts[right], len(tile)) + np.bincount(
        right, row_counts[left], len(tile)
    )
    stars = spanning_stars(left, right)
    root = ids.copy()
    root[stars["node"]] = ids[stars["other"]]
    match_counts = tile.select(["node", "check", "first_id"]).append_column(
        "n_links", pa.array(n_links.astype(np.int64))
    )
    return match_counts.append_column("root", pa.array(root)).filter(n_links > 0)


def _earlier_hub_membership(hubs: pa.Array, hub: int) -> np.ndarray:
    """Build a 0/1 matrix of each row's membership in the neighbourhoods whose hub is smaller than ``hub``."""
    flat_hubs = hubs.flatten().to_numpy()
    row_idx = pc.list_parent_indices(hubs).to_numpy()
    earlier_hubs, col_idx = np.unique(flat_hubs[flat_hubs < hub], return_inverse=True)
    membership = np.zeros((len(hubs), len(earlier_hubs)), np.float32)
    membership[row_idx[flat_hubs < hub], col_idx] = 1
    return membership


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Zero-pad the vectors to one dimension and L2-normalise them, rescaling first so that squares cannot overflow."""
    dims = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = embeddings.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
