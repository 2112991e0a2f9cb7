"""Joins, row numbering and row selection that tolerate heavy skew, such as one key covering a third of the corpus."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillcast.llm.columns import nested_literal, row_hash, unique_column_name
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import materialize, stage_and_measure

# Over-partition by this factor so that load stays balanced when partitions are hashed to tasks.
PARTITIONS_PER_TASK = 4
MIN_ROWS_PER_SALT = 64


@dataclass(frozen=True)
class KeySummary:
    """A materialized table with one row per key and that key's row count in ``n_rows``.

    The table grows with the corpus, so it needs a shuffle join. Its exact counts determine which keys to salt.
    """

    table: DataFrame
    keys: Sequence[str]
    n_salts: Column

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> KeySummary:
        """Materialize ``table`` and detect its hot keys."""
        staged_df, stats = stage_and_measure(
            table, total=F.sum("n_rows"), most=F.max("n_rows")
        )
        n_partitions = PARTITIONS_PER_TASK * get_shuffle_partitions(table.sparkSession)
        rows_per_salt = max((stats["total"] or 0) / n_partitions, MIN_ROWS_PER_SALT)
        key_hash, n_salts = F.xxhash64(*keys), F.lit(1)
        if (stats["most"] or 0) > rows_per_salt:
            # The collect is bounded: fewer than n_partitions keys can each exceed 1 / n_partitions of the rows.
            tiers = staged_df.filter(F.col("n_rows") > rows_per_salt).groupBy(
                F.ceil(F.log2(F.col("n_rows") / rows_per_salt))
            )
            for tier, hashes in tiers.agg(F.collect_list(key_hash)).collect():
                n_salts = F.when(key_hash.isin(hashes), 2**tier).otherwise(n_salts)
        return cls(staged_df, keys, n_salts)

    def attach(self, df: DataFrame, spread_by: str | Column) -> DataFrame:
        """Inner-join the summary to ``df``, salting hot keys by ``spread_by`` to distribute them across tasks."""
        salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), self.n_salts))
        summary_df = self.table.withColumn(
            "_salt", F.sequence(F.lit(0), self.n_salts - 1)
        )
        replicated_df = summary_df.withColumn("_salt", F.explode("_salt"))
        return salted_df.join(replicated_df.hint("merge"), [*self.keys, "_salt"]).drop(
            "_salt"
        )


def task_salted_key(column: str | Column) -> Column:
    """Hash ``column`` with the partition id, so that salting can also distribute fully identical rows."""
    return F.xxhash64(F.spark_partition_id(), column)


def with_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add an arbitrary unique id to each row. The result is materialized so the ids are stable across actions."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def numbered(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a global zero-based row index, along with the row count.

    Rows are ordered by the integer or string columns in ``order_by``, nulls first. Only the sort keys are
    range-partitioned, and only each range's minimum key and size are collected. A row's index is its range's offset
    plus its rank within the range, which avoids a single-partition window. Tied rows are numbered in arbitrary order,
    and are also split across ranges if they exceed one task's share.
    """
    indexed_df, range_sizes = _number_rows_by_range(df, order_by, index_col)
    rows_per_task = max(
        sum(range_sizes) / get_shuffle_partitions(df.sparkSession),
        PARTITIONS_PER_TASK * MIN_ROWS_PER_SALT,
    )
    if max(range_sizes, default=0) > rows_per_task:
        id_col = unique_column_name(df, f"{index_col}_serial")
        indexed_df, _ = _number_rows_by_range(
            with_unique_ids(df, id_col), [*order_by, F.col(id_col)], index_col
        )
        indexed_df = indexed_df.drop(id_col)
    return indexed_df, sum(range_sizes)


def _number_rows_by_range(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> tuple[DataFrame, list[int]]:
    """Return ``df`` with a row index, along with the size of each range partition."""
    sort_key = F.struct(*(column.alias(f"by_{i}") for i, column in enumerate(order_by)))
    keys_df = materialize(df.select(sort_key.alias("key")))
    ranges = sorted(
        keys_df.repartitionByRange(
            PARTITIONS_PER_TASK * get_shuffle_partitions(df.sparkSession), "key"
        )
        .groupBy(F.spark_partition_id())
        .agg(F.to_json(F.min("key")).alias("first_key"), F.count("*").alias("n_rows"))
        .collect()
    )
    lower_bounds = nested_literal(
        [json.loads(row.first_key) for row in ranges],
        ArrayType(keys_df.schema["key"].dataType),
    )
    range_sizes = [row.n_rows for row in ranges]
    offsets = list(accumulate(range_sizes, initial=0))
    key_col = unique_column_name(df, f"{index_col}_key")
    range_col = unique_column_name(df, f"{index_col}_range")

    def binary_search_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, low + step) <= F.col(key_col), low + step
        ).otherwise(low)

    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(ranges).bit_length()))], "array<int>"
    )
    bucketed_df = df.withColumn(key_col, sort_key).withColumn(
        range_col, F.aggregate(steps, F.lit(0), binary_search_step)
    )
    rank = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    row_index = F.get(nested_literal(offsets, "array<bigint>"), F.col(range_col)) + rank
    return (
        bucketed_df.withColumn(index_col, row_index).drop(key_col, range_col),
        range_sizes,
    )


def identity() -> Column:
    """Return a composite key of ``doc_id`` and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def select_documents_by_identity(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``identity`` in ``wanted``, pruning duplicates before the single shuffle."""
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "repeat")
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(row_hash(docs))
    )
    deduped_df = (
        docs.withColumn(key_col, identity())
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
    )
    return deduped_df.join(
        wanted.select(F.col("identity").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)
