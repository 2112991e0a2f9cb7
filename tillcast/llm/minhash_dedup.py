"""Near-duplicate document detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Sketches are split into LSH bands, and texts that share a band are verified on their full sets of word shingles. Each
task emits only a spanning forest of its edges. A large neighbourhood is first verified within each block. A member is
then compared across blocks only if it is still outside the largest component and has few enough unique shingles to
reach the threshold. This keeps the cost linear for a million near duplicates, or a million pages with the same
boilerplate, while pruning only candidates whose edges could not change a component.
"""

from __future__ import annotations

from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillcast.errors import TillcastError
from tillcast.llm.batches import (
    map_text_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    matrix_to_list_array,
)
from tillcast.llm.candidates import TILE_KEYS, in_blocks, in_tiles, build_neighbourhoods
from tillcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_stars,
    with_components,
)
from tillcast.llm.skew import KeySummary, identity, select_documents_by_identity
from tillcast.operators.joins import Lookup
from tillcast.sources.scratch import materialize, stage_and_measure

MAX_BAND_WIDTH = 16
BLOCK_SHINGLES = 1 << 18
MATRIX_CELLS = 1 << 21
EMPTY_BIN = np.iinfo(np.uint64).max


class MinHashConfig(NamedTuple):
    """MinHash settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` is the approximate probability that a pair exactly at the threshold shares no band. ``block_docs`` is
    the number of documents per block; it affects partitioning only, not results.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    miss_rate: float = 1e-4
    seed: int = 0
    block_docs: int = 512

    @property
    def band_width(self) -> int:
        """The maximum number of sketch coordinates per band at this miss rate."""
        if self.percent == 100:
            return MAX_BAND_WIDTH
        max_width = log(1 - self.miss_rate ** (1 / self.bands)) / log(
            self.percent / 100
        )
        return min(max(floor(max_width), 1), MAX_BAND_WIDTH)


def near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``identity`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Long texts are not truncated, and a text shorter than
    the shingle width yields a single shingle. ``component_id`` is the smallest id in the connected component, and that
    document is kept. Rows with a null text, no words or a null id match nothing and are kept. Rows that share an id
    are treated as one document with the edges of all its texts. Other columns are ignored, and empty input returns an
    empty result.
    """
    if not 0 < rule.percent <= 100:
        raise TillcastError("the similarity must be from 1 to 100 percent")
    sketch = map_text_slices(
        lambda texts: _compute_band_hashes(texts, rule),
        "n_shingles bigint, bands array<bigint>",
    )
    sketched = docs.select("doc_id", "text", sketch.alias("sketch"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketches = materialize(
        sketched.select("doc_id", identity().alias("identity"), digest, "sketch.*")
    )

    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    load = F.least(
        F.greatest(F.max("n_shingles") / BLOCK_SHINGLES, F.lit(1 / rule.block_docs)),
        F.lit(1.0),
    )
    by_digest = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("n_rows"),
        F.first("bands").alias("bands"),
        load.alias("load"),
    )
    summary = KeySummary.of(by_digest, ["digest"])
    duplicates = summary.attach(eligible.drop("bands"), spread_by="doc_id").filter(
        F.col("doc_id") != F.col("node")
    )
    buckets = summary.table.select(
        "node", "load", F.explode("bands").alias("bucket"), F.lit(True).alias("is_home")
    )

    known_edges = duplicates.select("node", F.col("doc_id").alias("other"))
    components = _compute_verified_components(
        docs, build_neighbourhoods(buckets), known_edges, rule
    )
    return with_components(
        sketches.select("doc_id", "n_shingles", "identity"), "doc_id", components
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns unchanged and repeated rows deduplicated."""
    return select_documents_by_identity(
        docs, near_duplicates(docs, rule).filter("kept")
    )


def _compute_verified_components(
    docs: DataFrame, members: DataFrame, known_edges: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compute connected components from the known edges and the verified edges within each neighbourhood."""

    def verify_candidates(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        left, right = similar_pairs(table["text"].combine_chunks(), rule)
        return pa.table(spanning_stars(nodes[left], nodes[right]))

    texts = docs.select(F.col("doc_id").alias("node"), "text").dropna()
    member_lookup = Lookup.of(members.select("node").distinct(), ["node"])
    texts = materialize(
        member_lookup.attach(texts, ["text"], "left_semi").distinct()
    ).hint("merge")
    blocked, metrics = stage_and_measure(
        in_blocks(members), most_blocks=F.max("n_blocks")
    )
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(
        F.array("block")
    )
    with_hubs = blocked.join(texts, "node").select(
        "hub", F.explode(blocks).alias("block"), "node", "text"
    )
    intra_block_edges = with_hubs.groupBy("hub", "block").applyInArrow(
        verify_candidates, EDGE_SCHEMA
    )
    components = connected_components(intra_block_edges.unionByName(known_edges))
    if (metrics["most_blocks"] or 0) <= 1:
        return components

    multi_block = blocked.filter(F.col("n_blocks") > 1).select(*members.columns)
    overlaps = _overlaps(texts.join(multi_block, "node", "left_semi"), rule)
    candidates = _filter_candidate_members(
        materialize(
            with_components(multi_block.join(overlaps, "node"), "node", components)
        ),
        rule,
    )
    tiles = in_tiles(in_blocks(candidates).join(texts, "node")).select(
        *TILE_KEYS, "node", "text"
    )
    cross_block_edges = tiles.groupBy(*TILE_KEYS).applyInArrow(
        verify_candidates, EDGE_SCHEMA
    )
    return connected_components(
        cross_block_edges.unionByName(
            components.withColumnRenamed("component_id", "other")
        )
    )


def _overlaps(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Count each node's shingles: in total (``size``), unique to it (``own``) and ``shared`` with another input text.

    Hash collisions and nodes with multiple texts can only cause the overlap to be overestimated.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingles = Shingles.of(batch, rule.shingle_words)
        offsets = lengths_to_offsets(
            np.bincount(shingles.owner, minlength=len(batch))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, shingles.hashes(rule.seed)[shingles.owner.argsort()].view(np.int64)
        )

    hashed = texts.select(
        "node",
        "text",
        map_text_slices(hash_shingles, "array<bigint>").alias("shingles"),
    )
    # Add a unique sentinel to each text so that texts with no unique shingles are still counted.
    tagged = hashed.withColumns(
        {"tag": F.xxhash64("node", "text"), "size": F.size("shingles")}
    )
    exploded = tagged.withColumn(
        "shingle", F.explode(F.array_append("shingles", F.col("tag")))
    )
    text_keys = "node", "tag", "size"
    by_shingle = exploded.groupBy("shingle").agg(
        *(F.min(key).alias(key) for key in text_keys), F.count("*").alias("n")
    )
    n_unique = F.col("count") - 1
    by_text = by_shingle.filter("n = 1").groupBy(*text_keys).count()
    return by_text.groupBy("node").agg(
        F.min("size").alias("size"),
        F.min(n_unique).alias("own"),
        F.max(F.col("size") - n_unique).alias("shared"),
    )


def _filter_candidate_members(members: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Keep the members that could match, flagging those in their neighbourhood's largest component as ``settled``."""
    by_component = members.groupBy("hub", "component_id").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    by_hub = by_component.groupBy("hub").agg(
        F.max_by("component_id", "n").alias("main"),
        F.min("size").alias("smallest"),
        F.sum("n").alias("n_rows"),
    )
    min_union_size = F.greatest("shared", "smallest") + F.col("own")
    with_hub_stats = KeySummary.of(by_hub, ["hub"]).attach(members, spread_by="node")
    eligible = with_hub_stats.filter(
        100 * F.col("shared") >= rule.percent * min_union_size
    )
    return materialize(
        eligible.select(
            "hub",
            "node",
            "load",
            (F.col("component_id") == F.col("main")).alias("settled"),
        )
    )


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, sorted by ``number``, a collision-free shingle id."""

    owner: np.ndarray
    number: np.ndarray
    words: list[np.ndarray]
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build word shingles. Word ids start at 1; 0 pads the single shingle of a text shorter than ``width``."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        word_to_text = pc.list_parent_indices(tokens).to_numpy()[is_word]
        n_words = np.bincount(word_to_text, minlength=len(texts))

        padded = np.zeros(len(word_to_text) + width * len(texts), np.int32)
        padded[np.arange(len(word_to_text)) + width * word_to_text] = (
            encoded.indices.to_numpy()[is_word] + 1
        )
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(lengths_to_offsets(n_words + width)[:-1], n_windows)
        ids = np.zeros(len(starts), np.int64)
        for offset in range(width):
            ids = _append_digits(
                ids, padded[starts + offset], len(encoded.dictionary) + 1
            )

        packed_keys = _append_digits(
            ids, np.repeat(np.arange(len(texts)), n_windows), len(texts)
        )
        packed_keys, first_idx = np.unique(packed_keys, return_index=True)
        ids, text_idx = np.divmod(packed_keys, len(texts))
        return cls(
            text_idx,
            ids,
            [padded[offset:][starts[first_idx]] for offset in range(width)],
            encoded.dictionary,
        )

    def hashes(self, seed: int) -> np.ndarray:
        """Return a hash of each shingle that is stable across tasks."""
        words = [b"", *self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = np.full(len(self.owner), seed, np.uint64)
        for word_ids in self.words:
            hashes = mix64(hashes + word_hashes[word_ids])
        return hashes


def fast_sketches(
    set_ids: np.ndarray, hashes: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Sketch each set as ``size`` coordinates, whose collision probability equals the sets' Jaccard similarity.

    Each of the first ``size`` rounds hashes every element to a random bin. Each of the next ``size`` rounds assigns
    all elements to one bin, so no bin stays empty. Bins keep their minimum value and values increase with each round,
    so a set can stop early once all its bins are filled. A large set needs only one round.
    """
    sketches = np.full((n_sets, size), EMPTY_BIN, np.uint64)
    next_round = 0
    while len(set_ids):
        batch_size = max(1, min(next_round, MATRIX_CELLS // len(set_ids)))
        rounds = np.arange(
            next_round, min(next_round + batch_size, 2 * size), dtype=np.uint64
        )
        draws = mix64(hashes[:, None] + mix64(rounds + 1))
        bins = np.where(
            rounds < size, ((draws & 0xFFFFFF) * size) >> 24, rounds - size
        ).astype(np.int64)
        np.minimum.at(
            sketches.ravel(),
            (set_ids[:, None] * size + bins).ravel(),
            (rounds << 40 | draws >> 24).ravel(),
        )
        has_empty_bin = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        set_ids = set_ids[has_empty_bin]
        hashes = hashes[has_empty_bin]
        next_round = next_round + batch_size
    return sketches


def similar_pairs(
    texts: pa.Array, rule: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of texts in one tile whose exact Jaccard similarity meets the threshold."""
    text_idx, shingle_ids, _, _ = Shingles.of(texts, rule.shingle_words)
    sizes = np.bincount(text_idx, minlength=len(texts))
    is_shared = (np.diff(shingle_ids, prepend=-1) == 0) | (
        np.diff(shingle_ids, append=-1) == 0
    )
    is_candidate = (
        100 * np.bincount(text_idx[is_shared], minlength=len(texts))
        >= rule.percent * sizes
    )
    mask = is_shared & is_candidate[text_idx]
    candidates, row_idx = np.unique(text_idx[mask], return_inverse=True)
    col_idx = np.cumsum(np.diff(shingle_ids[mask], prepend=-1) != 0) - 1

    intersection = np.zeros((len(candidates), len(candidates)))
    n_columns = col_idx.max(initial=-1) + 1
    width = max(1, min(n_columns, MATRIX_CELLS // (len(candidates) + 1)))
    for start in range(0, n_columns, width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + width]))
        incidence = np.zeros((len(candidates), width), np.float32)
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersection += incidence @ incidence.T
    union = sizes[candidates, None] + sizes[candidates] - intersection
    left, right = np.nonzero(np.triu(100 * intersection >= rule.percent * union, 1))
    return candidates[left], candidates[right]


def _compute_band_hashes(texts: pa.Array, rule: MinHashConfig) -> pa.Array:
    shingles = Shingles.of(texts, rule.shingle_words)
    sketches = fast_sketches(
        shingles.owner,
        shingles.hashes(rule.seed),
        len(texts),
        rule.bands * rule.band_width,
    )
    bands = mix64(np.arange(rule.bands, dtype=np.uint64))
    for coordinates in np.split(sketches, rule.band_width, axis=1):
        bands = mix64(bands + coordinates)
    sizes = np.bincount(shingles.owner, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [sizes, matrix_to_list_array(bands.view(np.int64))], ["n_shingles", "bands"]
    )


def _append_digits(numbers: np.ndarray, digits: np.ndarray, base: int) -> np.ndarray:
    """Append a digit to each number, first replacing the numbers with their dense ranks if they would overflow."""
    if numbers.max(initial=0) >= (1 << 62) // base:
        numbers = np.unique(numbers, return_inverse=True)[1]
    return numbers * base + digits
