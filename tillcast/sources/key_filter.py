"""A Bloom filter for finding the rows that a batch of changes may affect, without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets a few bits in one 64-bit word, and each row of the filter stores one page of words.
FILTER_BITS_PER_KEY = 12
NUM_HASHES = 4
WORDS_PER_PAGE = 16

# Caps the filter at 32 MiB. Above 22 million keys, the only effect is more false positives reaching the exact join.
MAX_PAGES = 2**18


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for ``keys_df``, using a broadcast Bloom filter.

    ``keys_df`` is evaluated multiple times.
    """
    keys_df = keys_df.select(*keys)
    common_schema = df.select(*keys).union(keys_df).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    n_pages = min(
        keys_df.count() * FILTER_BITS_PER_KEY // (64 * WORDS_PER_PAGE) + 1, MAX_PAGES
    )

    page_index, word_index, bitmask = _bloom_position(F.col("hash"), n_pages)
    words = F.array(
        *(
            F.bit_or(F.when(word_index == i, bitmask).otherwise(0))
            for i in range(WORDS_PER_PAGE)
        )
    )
    hashes_df = (
        keys_df.select(key_hash.alias("hash"))
        .withColumn("_page", page_index)
        .repartition("_page")
    )
    pages_df = F.broadcast(hashes_df.groupBy("_page").agg(words.alias("_words")))

    page_index, word_index, bitmask = _bloom_position(key_hash, n_pages)
    might_contain = (page_index == F.col("_page")) & (
        F.get("_words", word_index).bitwiseAND(bitmask) == bitmask
    )
    return df.join(pages_df, might_contain, "left_semi"), df.join(
        pages_df, might_contain, "left_anti"
    )


def _bloom_position(key_hash: Column, n_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index and bitmask, each derived from a separate bit range of its hash."""
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, _extract_hash_field(key_hash, 6 * i, 64))
        for i in range(NUM_HASHES)
    )
    return (
        _extract_hash_field(key_hash, 32, n_pages),
        _extract_hash_field(key_hash, 6 * NUM_HASHES, WORDS_PER_PAGE),
        reduce(Column.bitwiseOR, bits),
    )


def _extract_hash_field(key_hash: Column, shift: int, modulus: int) -> Column:
    return F.pmod(F.shiftright(key_hash, shift), F.lit(modulus)).cast("int")
