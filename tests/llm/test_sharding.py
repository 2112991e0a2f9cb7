"""Tests that the Feistel shuffle is a reproducible permutation and that shard files preserve its order."""

import zlib
from collections import Counter
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    has_own_columns,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillcast.errors import TillcastError
from tillcast.llm.queries import shard_manifest
from tillcast.llm.sharding import assign_shards, permute_index, write_shards


def get_global_positions(rows, n_shards):
    return sorted(row.slot * n_shards + row.shard for row in rows)


@pytest.mark.parametrize("n_rows", [1, 2, 3, 5, 16, 17, 10_001])
def test_cycle_walking_permutes_any_number_of_rows(spark, n_rows):
    permuted = (
        spark.range(n_rows).select(permute_index(F.col("id"), n_rows, seed=3)).collect()
    )
    assert sorted(row[0] for row in permuted) == list(range(n_rows))


def test_permutes_individual_indices_in_trillion_row_range(spark):
    n_rows = 10**12 + 1
    permuted = {
        row[0]
        for row in spark.range(n_rows - 500, n_rows)
        .select(permute_index(F.col("id"), n_rows))
        .collect()
    }
    assert (
        len(permuted) == 500
        and 0 <= min(permuted) < n_rows / 10
        and max(permuted) < n_rows
    )


def test_manifest_lists_all_documents_in_balanced_contiguous_shards(spark, corpus_dir):
    rows = shard_manifest(spark, corpus_dir).orderBy("doc_id").collect()
    text_bytes_by_id = {
        doc["doc_id"]: doc["text"].encode() for doc in read_parquet_rows(corpus_dir)
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text))
        for doc_id, text in text_bytes_by_id.items()
    }
    assert get_global_positions(rows, 40) == list(range(len(text_bytes_by_id))) and {
        row[3::3] for row in rows
    } == {("rows", None)}
    assert abs(correlation(range(len(rows)), [row.slot for row in rows])) < 0.1


def test_shard_assignment_depends_on_seed_not_partitioning(spark, scattered):
    def collect_assignments(session, n_partitions, seed):
        docs = create_documents_df(session, map(str, range(300))).repartition(
            n_partitions
        )
        return sorted(assign_shards(docs, 7, seed).collect())

    assert (
        collect_assignments(spark, 1, seed=1)
        == collect_assignments(scattered, 5, seed=1)
        != collect_assignments(spark, 1, seed=2)
    )


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    texts = [None, "", "x" * 2_000_000, *["same"] * 20]
    ids = [None, None, 2**63 - 1, *[4] * 20]
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids)).withColumn(
        "Shard", F.lit("stale")
    )
    rows = write_shards(docs, str(tmp_path / "shards"), 3, rows_per_file=5).collect()
    assert Counter((row.text, row.doc_id) for row in rows) == Counter(zip(texts, ids))
    assert get_global_positions(rows, 3) == list(range(23)) and all(
        map(has_own_columns, rows)
    )
    files = sorted(tmp_path.glob("shards/shard=0/*/*.parquet"))
    assert [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files] == [
        [0, 1, 2, 3, 4],
        [5, 6, 7],
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), str(tmp_path / "shards"), 3)
        .select("shard", "slot")
        .isEmpty()
    )
    with pytest.raises(TillcastError, match="one shard"):
        assign_shards(create_documents_df(spark, []), 0)
