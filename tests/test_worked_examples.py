"""Small test cases with hand-computed expected results, independent of the reference SQL statements."""

from datetime import date, datetime
from math import pi, sin, sqrt

import pytest

from tests.compare import assert_rows_equal
from tests.made_up import make_sale, write_tables
from tillcast.plans import (
    baselines,
    drift,
    experiments,
    sale_features,
    serving,
    updates,
)

DAY_2_SEASONALITY = 1000 * sin(2 * pi / 7)


def history(
    *rows: tuple, columns=("product_id", "sale_date", "sales_amount"), **shared_fields
) -> list[dict]:
    return [
        make_sale(i, **dict(zip(columns, row, strict=True)), **shared_fields)
        for i, row in enumerate(rows)
    ]


def with_delivery_metadata(*sales: dict) -> list[dict]:
    return [
        row | {"delivery_id": i, "received_at": datetime(2025, 1, 1)}
        for i, row in enumerate(sales)
    ]


def test_requested_forecast_accuracy(spark, tmp_path):
    sales = [
        (1, "1/1/2024", 800.0),
        (1, "1/10/2024", 1200.0),
        (2, "1/9/2024", 4000.0),
        (1, "1/11/2024", 1000.0),
    ]
    sales += [
        (1, "1/11/2024", 1100.0),
        (1, "1/18/2024", 2070.0),
        (1, "1/19/2024", 5.0),
        (3, "1/11/2024", 3900.0),
    ]
    bodies = [
        '{"product_id": 1, "days": 8}',
        '{"days": 1}',
        '{"product_id": 2}',
        '{"product_id": 3}',
        '{"days": 0}',
    ]
    requests = [
        {"request_id": i, "received_at": datetime(2024, 1, 10, 9), "body": body}
        for i, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, sale_history=history(*sales), forecast_requests=requests
    )
    expected = [
        (0, 1, 1000.0, 2, (50 + 1000) / 2, 1),
        (1, None, 2000.0, 1, 0.0, 1),
        (2, 2, 4000.0, 0, None, 0),
    ]
    assert_rows_equal(serving.requested_forecast_accuracy(spark, data_dir), expected)


def test_lag_feature_changes(spark, tmp_path):
    rows = [
        (1, "1/1/2024", 10.0),
        (1, "1/2/2024", 20.0),
        (1, "1/3/2024", 30.0),
        (2, "1/9/2024", 40.0),
    ]
    sales = history(*rows, (3, "1/1/2024", 50.0), (3, "1/2/2024", 60.0))
    feed = with_delivery_metadata(
        sales[1] | {"product_id": 2},
        sales[4],
        make_sale(9, product_id=3, sale_date="1/5/2024"),
    )
    changes = updates.lag_feature_changes(
        spark, write_tables(tmp_path, sale_history=sales, sale_feed=feed)
    )
    expected = [
        (1, 2, "updated", None),
        (2, 1, "updated", 10.0),
        (3, 2, "updated", 20.0),
        (9, 3, "inserted", 60.0),
    ]
    assert_rows_equal(
        changes.select("sale_id", "product_id", "change", "sales_amount_lag_1"),
        expected,
    )


def test_baseline_cv_scores(spark, tmp_path):
    warm_up_rows = [(product, "1/1/2024", 7.0) for product in (1, 2) for _ in range(90)]
    amounts = [
        (1, 10.0),
        (1, 30.0),
        (2, 50.0),
        (1, 50.0),
        (2, 10.0),
        (2, 30.0),
        (1, 30.0),
    ]
    cv_rows = [
        (product, f"2/{day}/2024", amount)
        for day, (product, amount) in enumerate(amounts, 1)
    ]
    scores = baselines.baseline_cv_scores(
        spark, write_tables(tmp_path, sale_history=history(*warm_up_rows, *cv_rows))
    )
    errors = [30.0, 30.0, 40.0, 0.0, 0.0]
    assert_rows_equal(
        scores,
        [
            (fold, fold + 1, 1, error, 20.0, sqrt(280))
            for fold, error in enumerate(errors, 1)
        ],
    )


def test_baseline_backtest(spark, tmp_path):
    sales = [
        (1, "12/1/2023", 500.0),
        (1, "1/1/2024", 1500.0),
        (1, "1/2/2024", 1000.0),
        (1, "1/2/2024", 1060.0),
    ]
    sales += [
        (1, "1/9/2024", 670.0),
        (2, "1/31/2024", 1.0),
        (3, "1/1/2024", 1.0),
        (None, "6/1/2024", 1.0),
    ]
    scores = baselines.baseline_backtest(
        spark, write_tables(tmp_path, sale_history=history(*sales))
    )
    assert_rows_equal(
        scores, [(1, 1000.0, 2, (30 + 400) / 2, sqrt((30**2 + 400**2) / 2), 1)]
    )


def test_category_forecast(spark, tmp_path):
    sales = [
        (1, "1/1/2024", 100.0, "Old"),
        (1, "1/2/2024", 200.0, "Toys"),
        (1, "1/3/2024", 300.0, None),
    ]
    sales += [
        (2, "1/1/2024", 800.0, "Toys"),
        (3, "1/20/2024", 5.0, None),
        (4, "1/25/2024", None, "Audio"),
    ]
    rows = history(
        *sales, columns=("product_id", "sale_date", "sales_amount", "product_category")
    )
    forecast = baselines.category_forecast(
        spark, write_tables(tmp_path, sale_history=rows), horizon=2
    )
    totals = {1: 1000.0, 2: 1010 + 2 * DAY_2_SEASONALITY}
    assert_rows_equal(
        forecast,
        [
            ("Toys", step, date(2024, 1, 20 + step), 2, x, 0.9 * x, 1.1 * x)
            for step, x in totals.items()
        ],
    )


def test_daily_product_series(spark, tmp_path):
    sales = [
        (1, "1/1/2024", 10.0),
        (1, "1/1/2024", None),
        (1, "1/2/2024", 30.0),
        (1, "1/9/2024", 70.0),
        (1, None, 1.0),
    ]
    data_dir = write_tables(tmp_path, sale_history=history(*sales, quantity_sold=2))
    expected = [
        (1, date(2024, 1, 1), 2, 10.0, 4, None, None, None, None, 10.0),
        (1, date(2024, 1, 2), 1, 30.0, 2, 10.0, None, None, None, 20.0),
        (1, date(2024, 1, 9), 1, 70.0, 2, 0.0, 30.0, None, None, 10.0),
    ]
    assert_rows_equal(sale_features.daily_product_series(spark, data_dir), expected)


def test_past_only_features(spark, tmp_path):
    sales = [
        (1, "1/1/2024", 10.0, "Ada"),
        (1, "1/1/2024", 30.0, "Ada"),
        (1, "1/2/2024", 999.0, "Ada"),
    ]
    sales += [(None, "1/2/2024", 5.0, "Bo"), (1, "2/30/2024", 1e6, "Ada")]
    rows = history(
        *sales,
        columns=("product_id", "sale_date", "sales_amount", "sales_rep"),
        product_category="Toys",
    )
    features = sale_features.past_only_features(
        spark, write_tables(tmp_path, sale_history=rows)
    ).drop("sale_date")
    expected = [
        (0, None, None, None, None),
        (1, None, None, 10.0, None),
        (2, 20.0, 20.0, 20.0, sqrt(200)),
    ]
    assert_rows_equal(features, [*expected, (3, None, 20.0, None, None)])


def points(*rows: tuple) -> list[dict]:
    names = ("run_id", "metric", "step", "metric_value", "logged_at")
    return [
        dict(zip(names, (*row[:4], datetime(2024, 1, row[4])), strict=True))
        for row in rows
    ]


def test_best_round_by_run(spark, tmp_path):
    curve = [
        (0, 9.0, 1),
        (1, 1.0, 1),
        (1, 4.0, 2),
        (3, 4.0, 1),
        (7, 5.0, 1),
        (7, 4.5, 1),
        (8, float("nan"), 1),
    ]
    metrics = points(*(("a", "train_rmse", *point) for point in curve))
    metrics += points(("b", "train_rmse", 0, 0.0, 1), ("c", "RMSE", 0, 1.0, 1))
    rounds = experiments.best_round_by_run(
        spark, write_tables(tmp_path, run_metrics=metrics)
    )
    assert_rows_equal(
        rounds, [("a", 4, 1, 4.0, 7, 5.0, 25.0), ("b", 1, 0, 0.0, 0, 0.0, None)]
    )


def test_parameter_comparison(spark, tmp_path):
    def make_run(run_id, *depths, status="FINISHED"):
        return {
            "run_id": run_id,
            "status": status,
            "params": [{"name": "max_depth", "value": d} for d in depths],
        }

    runs = [
        make_run("b", "5", "9"),
        make_run("a", "5"),
        make_run("c", "5"),
        make_run("d", "5", status="FAILED"),
        make_run("e"),
        make_run("f", "5.0"),
    ]
    rmse_by_run = {"a": 2.0, "b": 2.0, "c": 5.0, "d": 0.1, "e": 7.0}
    metrics = points(
        *((run_id, "RMSE", 0, rmse, 1) for run_id, rmse in rmse_by_run.items())
    )
    comparison = experiments.parameter_comparison(
        spark, write_tables(tmp_path, training_runs=runs, run_metrics=metrics)
    )
    stats_by_depth = [
        ("5", 3, 3.0, sqrt(2), 2.0, "a"),
        ("default", 1, 7.0, 0.0, 7.0, "e"),
    ]
    assert_rows_equal(
        comparison,
        [("default", depth, "default", *stats) for depth, *stats in stats_by_depth],
    )


def test_holdout_feature_drift(spark, tmp_path):
    sales = [
        make_sale(sale_id, unit_cost=cost)
        for sale_id, cost in enumerate([1.0] * 90 + [10.0, 20.0, 30.0, 30.0, 70.0])
    ]
    report = drift.holdout_feature_drift(
        spark, write_tables(tmp_path, sale_history=sales), test_share=0.4
    ).collect()
    drift_by_feature = {row.feature: row[1:] for row in report}
    assert drift_by_feature["unit_cost"] == pytest.approx((20, 10, 50, 3, 2, 1))
    assert drift_by_feature["year"] == (2023, 0, 2023, None, 2, 0) and len(report) == 33


def test_lookup_drift_report(spark, tmp_path):
    sales = history(
        ("North", 10.0),
        ("North", 30.0),
        ("West", 1.0),
        columns=("region", "sales_amount"),
    )
    changes = [(7, "West", 1.0), (7, "North", 50.0), (8, "north", None)]
    feed = with_delivery_metadata(
        *(
            make_sale(sale_id, region=region, sales_amount=amount)
            for sale_id, region, amount in changes
        )
    )
    report = drift.lookup_drift_report(
        spark, write_tables(tmp_path, sale_history=sales, sale_feed=feed)
    )
    expected = [
        ("region", "North", 1, 50.0, 2, 20.0, False),
        ("region", "north", 1, None, 0, None, True),
    ]
    assert_rows_equal(report.filter("column_name = 'region'"), expected)
