"""Deterministic shuffling and sharding, using only DataFrame operations.

Rows are indexed in id order, and a keyed Feistel network permutes the indices (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). A row's shard and slot depend only on its index, the row count and the seed.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.llm.columns import let, row_hash, unique_column_name
from tillcast.llm.skew import numbered

FEISTEL_ROUNDS = 8
ROWS_PER_FILE = 20_000


def permute_index(index: Column, n_rows: int, seed: int = 0) -> Column:
    """Map an index in ``[0, n_rows)`` to its position in a seeded permutation of that range.

    The Feistel domain size is the smallest perfect square that covers the range. Out-of-range results are re-encrypted
    (cycle walking). A cycle visits each out-of-range value at most once, which bounds the number of steps.
    """
    radix = isqrt(max(n_rows - 1, 0)) + 1
    base = F.lit(radix).cast("bigint")

    def feistel_round(value: Column, round_no: Column) -> Column:
        left = F.call_function("div", value, base)
        right = value % base
        return (
            right * base
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_no, right), base)) % base
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, feistel_round
        )

    def walk_step(value: Column, _: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(value, radix * radix - n_rows)
        return F.when(value < n_rows, value).otherwise(
            F.aggregate(steps, value, walk_step)
        )

    return let(encrypt(index.cast("bigint")), cycle_walk)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on input order or
    partitioning. Every row gets a unique slot regardless of its text: null ids are indexed first, ties on id are broken
    by row hash, and duplicate rows are indexed consecutively. Existing ``shard`` and ``slot`` columns are overwritten
    and all others are preserved. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise TillcastError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    index_col = unique_column_name(docs, "position")
    indexed_df, n_rows = numbered(docs, [F.col("doc_id"), row_hash(docs)], index_col)
    shuffled_df = indexed_df.withColumn(
        index_col, permute_index(F.col(index_col), n_rows, seed)
    )
    shard = (F.col(index_col) % n_shards).cast("int")
    slot = F.call_function("div", F.col(index_col), F.lit(n_shards))
    return shuffled_df.withColumns({"shard": shard, "slot": slot}).drop(index_col)


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet, then read it back and return it.

    Partition ``shard=S/part=P`` holds up to ``rows_per_file`` slots of shard S in order, starting at
    ``P * rows_per_file``, so write parallelism is not limited by the number of shards.
    """
    part_col = unique_column_name(docs, "part")
    sharded_df = assign_shards(docs, n_shards, seed).withColumn(
        part_col, F.expr(f"slot div {rows_per_file:d}")
    )
    sorted_df = sharded_df.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.parquet(path, partitionBy=["shard", part_col], compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path).drop(part_col)
