"""A stream's final result does not depend on order, batching, repeats, stops or replays."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import assert_matches_statement, assert_rows_equal
from tillcast.plans.ingest import ingest_csv_folder
from tillcast.sources import outputs
from tillcast.sources.csv_lines import WHOLE_FILE_BYTES_SETTING
from tillcast.streaming import ingest, sales, serving
from tillcast.streaming.runner import Pace

STREAMED_TABLES = {
    ingest.stream_csv_ingest: "sale_exports",
    sales.stream_sales_upsert: "sale_feed",
    sales.stream_daily_totals: "sale_feed",
    sales.stream_target_means: "sale_feed",
    sales.stream_series_state: "sale_feed",
    serving.stream_score_sales: "sale_feed",
    serving.stream_error_monitor: "sale_feed",
    serving.stream_forecast_responses: "forecast_requests",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_survives_stops_before_and_after_a_commit(
    spark, awkward_tables, awkward_dir, tmp_path, monkeypatch, job
):
    name = STREAMED_TABLES[job]
    data_dir = made_up.write_tables(
        tmp_path / "in", **{k: rows for k, rows in awkward_tables.items() if k != name}
    )
    mark_committed = outputs.touch

    def deliver(part: int) -> None:
        made_up.write_table(
            Path(data_dir, f"{name}.parquet", f"{part}.parquet"),
            name,
            awkward_tables[name][part::3],
        )

    def run_until(commit_number: int, is_committed: bool) -> None:
        def stop_at_marker(session, path):
            is_reached = f"/{commit_number:010d}-" in path
            if is_committed or not is_reached:
                mark_committed(session, path)
            if is_reached:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(outputs, "touch", stop_at_marker)
            job(spark, data_dir, tmp_path / "out")

    deliver(2)
    run_until(1, is_committed=True)
    deliver(0)
    run_until(2, is_committed=False)
    deliver(1)
    assert_matches_statement(
        job(spark, data_dir, tmp_path / "out"), job.__name__, awkward_dir
    )


@pytest.mark.parametrize(
    ("staying", "corrected", "total", "files_per_batch"),
    [
        (0.1, 0.2, 0.3, 1),
        (2e12, 0.25, 2e12 + 0.25, 1),
        (2e12, 0.25, 2e12 + 0.25, 2),
        (1e-300, 0.0, 1e-300, 1),
    ],
)
def test_taking_back_a_huge_amount_leaves_no_residue(
    spark, awkward_tables, tmp_path, staying, corrected, total, files_per_batch
):
    first = awkward_tables["sale_feed"][0]
    feed = [
        first
        | made_up.make_sale(
            n, sales_amount=amount, sales_rep="Ada", product_category="Toys"
        )
        | {"delivery_id": at}
        for at, (n, amount) in enumerate([(1, staying), (2, 1e30), (2, corrected)])
    ]
    data_dir = made_up.write_tables(tmp_path, sale_history=[])
    pace = Pace(files_per_batch)
    made_up.write_table(
        tmp_path / "sale_feed.parquet" / "a.parquet", "sale_feed", feed[:2]
    )
    os.utime(tmp_path / "sale_feed.parquet" / "a.parquet", (1e9, 1e9))
    made_up.write_table(
        tmp_path / "sale_feed.parquet" / "b.parquet", "sale_feed", feed[2:]
    )
    (row,) = sales.stream_daily_totals(spark, data_dir, pace=pace).collect()
    assert (row.n_sales, row.total_amount) == (2, total)
    assert [
        row[2:]
        for row in sales.stream_target_means(spark, data_dir, pace=pace).collect()
    ] == [(2, total / 2)] * 2


def test_series_state_recovers_when_corrections_use_up_a_tail(
    spark, awkward_tables, tmp_path
):
    history = [made_up.make_sale(number) for number in range(300)]
    history += [made_up.make_sale(number, product_id=8) for number in range(1100, 1400)]
    history += [made_up.make_sale(2000, product_id=9)]
    moved_away = [made_up.make_sale(number, product_id=7) for number in range(150, 300)]
    before_the_tail = [
        made_up.make_sale(number, product_id=8) for number in range(3000, 3040)
    ]
    undated = [
        made_up.make_sale(number, sale_date=None)
        for number in (*range(1360, 1400), 2000)
    ]
    received_at = awkward_tables["sale_feed"][0]["received_at"]
    feed = [
        sale | {"delivery_id": at, "received_at": received_at}
        for at, sale in enumerate(moved_away + before_the_tail + undated)
    ]
    data_dir = made_up.write_tables(tmp_path, sale_history=history, sale_feed=feed)
    assert_matches_statement(
        sales.stream_series_state(spark, data_dir), "stream_series_state", data_dir
    )


def test_small_large_and_compressed_files_are_all_loaded(spark, tmp_path):
    def content(n_sales: int) -> bytes:
        return made_up.format_csv(
            [made_up.make_sale(number) for number in range(n_sales)]
        ).encode()

    session = spark.newSession()
    inbox = tmp_path / "in box"
    session.conf.set(WHOLE_FILE_BYTES_SETTING, "2000")
    inbox.mkdir()
    (inbox / "small.CSV").write_bytes(content(3))
    (inbox / "large [1] {a,b} 5%.csv").write_bytes(content(100))
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(content(7)))

    expected = [(3,), (100,), (7,)]
    assert_rows_equal(
        ingest.watch_csv_folder(session, str(inbox)).select("n_accepted"), expected
    )
    assert_rows_equal(
        ingest_csv_folder(session, str(inbox))
        .groupBy("file_id")
        .count()
        .select("count"),
        expected,
    )
