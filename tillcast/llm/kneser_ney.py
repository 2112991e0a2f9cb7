"""Interpolated Kneser-Ney models of character 4-grams (Chen and Goodman, 1999), stored in sorted hash arrays.

Each character is encoded as a 16-bit symbol, so a 4-gram packs into one 64-bit integer with its last character in the
highest bits. Spark computes all statistics from the full counts; only the final probabilities are pruned to fit in
task memory.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    to_code_points,
    map_characters,
    mix64,
    lengths_to_offsets,
)
from tillcast.sources.scratch import materialize

ORDER = 4
SYMBOL_BITS = 16
SPACE = ord(" ")

# Lower bound on a context's backoff weight, since anything smaller could be rounding error.
MIN_BACKOFF_WEIGHT = 2.0**-40
# N-grams with equal counts are hashed into this many buckets so that pruning can break ties.
TIE_BREAK_BUCKETS = 256


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each symbol of each text, and the symbol count of each text.

    Letters and marks are lowercased. Runs of other characters collapse to one space, and a space follows the last word.
    """
    code_points, offsets = to_code_points(pc.binary_join_element_wise(texts, "", " "))
    symbols = map_characters(code_points, _encode_character, np.uint16)
    in_word = symbols != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    padded = np.concatenate(
        [np.array([0, 0, SPACE], np.uint16), symbols[keep_mask]]
    ).astype("<u2", copy=False)
    ngrams = np.ndarray(
        len(padded) - ORDER + 1, "<u8", padded, strides=padded.strides
    ).copy()

    # Each text starts after a space. Mask out the symbols before that space, which belong to the previous text.
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    ngrams[starts] &= ~_prefix_mask(2)
    ngrams[starts + 1] &= ~_prefix_mask(1)
    return ngrams, lengths


class HashArray(NamedTuple):
    """Lookup table sorted by key hash and queried by binary search. May be empty."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        """Build a lookup table from distinct keys and their values."""
        hashes = mix64(keys)
        sort_idx = hashes.argsort()
        return cls(hashes[sort_idx], values[sort_idx].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` where it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: list[tuple[HashArray, HashArray]]

    @classmethod
    def of(cls, estimates: pa.Table) -> CharacterModel:
        """Build a model from rows of ``order``, ``gram`` and ``chance`` (the discounted probability).

        A context's backoff weight is the probability mass not assigned to its n-grams.
        """
        levels = []
        for order in range(1, ORDER + 1):
            rows = estimates.filter(pc.equal(estimates["order"], order)).sort_by("gram")
            ngrams = rows["gram"].to_numpy().view(np.uint64)
            probs = rows["chance"].to_numpy()
            contexts, context_idx = np.unique(
                ngrams & _prefix_mask(order - 1), return_inverse=True
            )
            backoff_weights = np.maximum(
                1 - np.bincount(context_idx, probs), MIN_BACKOFF_WEIGHT
            )
            levels.append(
                (HashArray.of(ngrams, probs), HashArray.of(contexts, backoff_weights))
            )
        return cls(levels)


def estimate_probabilities(
    counts: DataFrame, keys: Sequence[str], max_ngrams: int
) -> DataFrame:
    """Estimate ``CharacterModel`` rows for each value of ``keys`` from the count ``n`` of each distinct 4-``gram``.

    Each model keeps at most ``max_ngrams`` of the most frequent n-grams per order. The pruned probability mass goes to
    the next lower order, so a pruned n-gram backs off to its suffix instead of being scored as unseen.
    """
    level_keys = [*keys, "order"]
    by_order = [counts.select(*keys, F.lit(ORDER).alias("order"), "gram", "n")]
    suffix = (F.col("order") - 1).alias("order"), F.shiftrightunsigned(
        "gram", SYMBOL_BITS
    ).alias("gram")
    while len(by_order) < ORDER:
        # Lower orders use continuation counts: the number of distinct preceding characters.
        by_order.append(
            by_order[-1].groupBy(*keys, *suffix).agg(F.count("*").alias("n"))
        )
    ngrams = by_order[0].union(materialize(reduce(DataFrame.union, by_order[1:])))
    ngrams = ngrams.withColumn(
        "rank",
        F.col("n") * TIE_BREAK_BUCKETS
        + F.pmod(F.xxhash64("gram"), F.lit(TIE_BREAK_BUCKETS)),
    )

    # The alphabet size bounds each context's window partition. The cutoffs are small enough to broadcast: one row per
    # order, and only for models that retain n-grams.
    context = F.expr(f"gram & (shiftleft(1L, {SYMBOL_BITS} * (`order` - 1)) - 1)")
    with_totals = ngrams.withColumn(
        "total", F.sum("n").over(Window.partitionBy(*level_keys, context))
    )
    top_ngrams = with_totals.join(
        F.broadcast(_cuts(ngrams, level_keys, max_ngrams)), level_keys
    ).filter(F.col("rank") >= F.col("lowest_rank"))
    prob = (F.col("n") - F.col("discount")) / F.col("total")
    return top_ngrams.select(
        *keys, F.col("order").cast("tinyint"), "gram", prob.alias("chance")
    )


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given the preceding three."""
    lookups = []
    for order in range(ORDER, 0, -1):
        suffixes, suffix_idx = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        # Deduplicate and sort the hashes for faster lookups, and reuse them across all models.
        hashed = (
            np.unique(mix64(keys), return_inverse=True)
            for keys in (ngrams, ngrams & _prefix_mask(order - 1))
        )
        lookups.insert(0, (*hashed, suffix_idx))
        ngrams = suffixes
    for model in models:
        probs = np.array([2.0**-SYMBOL_BITS])
        for (discounted_probs, backoff_weights), (
            (hashes, ngram_idx),
            (contexts, context_idx),
            suffix_idx,
        ) in zip(model.levels, lookups):
            probs = (
                discounted_probs.get(hashes, 0)[ngram_idx]
                + backoff_weights.get(contexts, 1)[context_idx] * probs[suffix_idx]
            )
        yield probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy under each model, and its symbol count.

    Cross-entropy is in bits per symbol, and is 0 for a text with no symbols.
    """
    ngrams, lengths = text_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    ngram_idx = encoded.indices.to_numpy().astype(np.intp)
    is_nonempty = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][is_nonempty]
    entropies = np.zeros((len(texts), len(models)))
    for model_idx, probs in enumerate(
        ngram_probabilities(models, encoded.dictionary.to_numpy())
    ):
        entropies[is_nonempty, model_idx] = (
            np.add.reduceat((-np.log2(probs)).take(ngram_idx), starts)
            / lengths[is_nonempty]
        )
    return entropies, lengths


def _cuts(ngrams: DataFrame, level_keys: Sequence[str], max_ngrams: int) -> DataFrame:
    """Compute each level's ``discount`` and the ``lowest_rank`` within ``max_ngrams`` from a count histogram."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*level_keys).orderBy(F.desc("rank"))
    )
    histogram = (
        ngrams.groupBy(*level_keys, "n", "rank")
        .count()
        .withColumn("fits", cumulative_count <= max_ngrams)
    )
    n_singletons, n_doubletons = (
        F.sum(F.when(F.col("n") == freq, F.col("count")).otherwise(0))
        for freq in (1, 2)
    )
    discount = F.least(
        F.greatest(
            F.try_divide(n_singletons, n_singletons + 2 * n_doubletons), F.lit(0.1)
        ),
        F.lit(0.9),
    )
    lowest_rank = F.min(F.when(F.col("fits"), F.col("rank")))
    return (
        histogram.groupBy(*level_keys)
        .agg(discount.alias("discount"), lowest_rank.alias("lowest_rank"))
        .dropna()
    )


def _prefix_mask(n_symbols: int) -> np.uint64:
    return np.uint64((1 << SYMBOL_BITS * n_symbols) - 1)


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return SPACE
    code_point = ord(character.lower()[0])
    # Map code points beyond 16 bits into the surrogate range, which no character uses. They may collide there.
    return code_point if code_point <= 0xFFFF else 0xD800 + code_point % 0x800
