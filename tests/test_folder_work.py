"""Tests that a folder of many small CSV files is read with few tasks."""

from tests import made_up
from tests.work import measure_execution
from tillcast.session import get_shuffle_partitions
from tillcast.sources.csv_lines import read_folder_lines


def test_task_count_does_not_scale_with_small_file_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    n_files = 10 * max(
        get_shuffle_partitions(session), spark.sparkContext.defaultParallelism
    )
    for i in range(n_files):
        (tmp_path / f"export-{i}.csv").write_text(
            made_up.format_csv([made_up.make_sale(i)])
        )
    lines_df = read_folder_lines(session, str(tmp_path)).filter("line_no = 2")
    collected = []
    assert (
        measure_execution(session, lambda: collected.extend(lines_df.collect())).n_tasks
        < n_files / 2
    )
    assert sorted(line.file_id for line in collected) == list(range(n_files))
