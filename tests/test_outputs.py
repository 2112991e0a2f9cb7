"""Tests that outputs stay consistent across interruptions, reruns and upserts."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_executed_plan
from tillcast.errors import TillcastError
from tillcast.session import run_concurrently
from tillcast.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable
from tillcast.sources.outputs import AppendOnlyTable, Output
from tillcast.sources.scratch import (
    get_checkpoint_folder,
    short_lived_scratch,
    materialize,
)
from tillcast.sources.tables import create_small_df


def test_interrupted_commit_preserves_previous_output(spark, tmp_path):
    with pytest.raises(TillcastError, match="no job has finished"):
        Output(spark, tmp_path).latest()
    with Output(spark, tmp_path).commit() as folder:
        spark.range(2).write.parquet(f"{folder}/rows")
    with pytest.raises(InterruptedError), Output(spark, tmp_path).commit() as folder:
        spark.range(5).write.parquet(f"{folder}/rows")
        raise InterruptedError
    assert Output(spark, tmp_path).read("rows").count() == 2

    with Output(spark, tmp_path).commit() as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
    assert Output(spark, tmp_path).read("rows").count() == 3


@pytest.mark.parametrize("first_number", [0, 1])
def test_latest_commit_is_resolved_by_number(spark, tmp_path, first_number):
    for number in range(first_number, 19):
        with Output(spark, tmp_path).commit(number) as folder:
            pass
        assert (
            Output(spark, tmp_path).last_number,
            Output(spark, tmp_path).latest(),
        ) == (number, folder)


def test_appended_commits_use_tiered_compaction(spark, tmp_path):
    folder_counts = []
    for number in range(1, 12):
        table = AppendOnlyTable(Output(spark, tmp_path), "log", merge_every=3)
        with table.output.commit(number) as folder:
            table.append(folder, create_small_df(spark, [(number,)], "number int"))
        df = table.read("number int")
        assert_rows_equal(df, list(zip(range(1, number + 1))))
        folder_counts.append(len({Path(file).parent for file in df.inputFiles()}))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]


@pytest.mark.parametrize(
    ("n_untouched", "most_buckets"), [(0, range(1, 4)), (20_000, [32])]
)
def test_keyed_table_applies_upserts_and_deletes_and_scales_buckets(
    spark, tmp_path, n_untouched, most_buckets
):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "10000")
    initial_load = {1: 1, 2: 1, 3: 1} | {
        key: key for key in range(10, 10 + n_untouched)
    }
    expected = {}
    for changes in [
        initial_load,
        {2: 2, 4: 2},
        {2: 3, 1: 0},
        {},
        {3: 0, 1: 4},
        {4: 5},
        {2: 0},
        {5: 1},
    ]:
        output = Output(session, tmp_path)
        table = KeyedTable(output, "stock", ["id"], keep=F.col("units") > 0)
        write = table.upsert if output.has_commits else table.write_whole
        with output.commit() as folder:
            write(
                folder, create_small_df(session, changes.items(), "id int, units int")
            )
        expected |= changes
        assert_rows_equal(
            table.read(), [item for item in expected.items() if item[1] > 0]
        )
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) in most_buckets
    )


def test_small_batch_prunes_buckets_and_reads_do_not_shuffle(strained, tmp_path):
    output = Output(strained, tmp_path)
    table = KeyedTable(output, "stock", ["id"], locality=F.floor(F.col("id") / 100))
    for write, n_rows in [(table.write_whole, 10_000), (table.upsert, 50)]:
        with output.commit() as folder:
            write(folder, strained.range(n_rows).withColumn("units", F.lit(n_rows)))
    assert [
        len(list(commit.glob("stock/bucket=*")))
        for commit in sorted(tmp_path.glob("0*"))
    ] == [8, 1]
    matched_df = table.look_up(strained.range(49, 51))
    assert len({Path(file).parent for file in matched_df.inputFiles()}) == 1
    assert_rows_equal(matched_df, [(49, 50), (50, 10_000)])
    assert (
        "Exchange" not in get_executed_plan(table.read())
        and table.read().count() == 10_000
    )


def test_short_lived_scratch_removes_only_data_staged_in_its_scope(spark):
    def get_first_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    persistent_path = get_first_input_path(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: get_first_input_path(materialize(spark.range(3)))
        )
        assert scoped_path.exists()
    assert persistent_path.exists() and not scoped_path.exists()
    assert persistent_path.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillcastError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
