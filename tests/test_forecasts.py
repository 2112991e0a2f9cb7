"""Tests for model forecasts, checked against a reference predictor, and their published JSON."""

import json
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pytest

from tests import made_up
from tests.brute_force import (
    Walker,
    build_daily_series,
    compute_latest_features,
    root_mean_square,
)
from tests.compare import assert_matches_statement, assert_rows_equal
from tillcast.errors import MissingColumnsError, NoModelError, TillcastError
from tillcast.models.registry import Registry
from tillcast.models.scoring import MAX_LISTED_SAVES, score_sales
from tillcast.operators import responses
from tillcast.plans import baselines, evaluation, experiments, forecasts, serving
from tillcast.sources.outputs import Output
from tillcast.sources.tables import read_sales
from tillcast.streaming.serving import stream_forecast_responses


@pytest.fixture(scope="module")
def model(awkward_tables):
    return Walker.newest(awkward_tables)


@pytest.fixture(scope="module")
def series(awkward_tables):
    return build_daily_series(awkward_tables["sale_history"])


@pytest.fixture(scope="module")
def no_models_dir(tmp_path_factory, awkward_tables):
    tables = awkward_tables | {"saved_models": [], "model_nodes": []}
    return made_up.write_tables(tmp_path_factory.mktemp("no_models"), **tables)


def read_published_records(spark, output_dir, name):
    files = Path(Output(spark, output_dir).latest(), name).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_recursive_forecast_feeds_predictions_back(spark, awkward_dir, model, series):
    expected = [
        (product, step, sales[-1]["sale_id"], prediction)
        for product, sales in series.items()
        for step, prediction in enumerate(
            model.forecast(compute_latest_features(sales), 30), 1
        )
    ]
    assert_rows_equal(forecasts.recursive_forecast(spark, awkward_dir), expected)
    assert_rows_equal(
        forecasts.recursive_forecast(spark, awkward_dir, 1),
        [row for row in expected if row[1] == 1],
    )


def test_rolled_forecast_extends_each_series(spark, awkward_dir, model, series):
    expected = []
    for product, sales in series.items():
        extended = list(sales)
        for step in range(1, 31):
            extended.append(
                sales[-1] | {"sale_date": sales[-1]["sale_date"] + timedelta(step)}
            )
            extended[-1]["sales_amount"] = model.predict(
                compute_latest_features(extended)
            )
            expected.append(
                (product, step, extended[-1]["sale_date"], extended[-1]["sales_amount"])
            )
    assert_rows_equal(forecasts.recursive_forecast_rolled(spark, awkward_dir), expected)


def test_recursive_backtest_holds_out_last_seven_sales(
    spark, awkward_dir, model, series
):
    eligible_series = [
        sales
        for sales in series.values()
        if len(sales) >= 8 and sales[-8]["sales_amount"] is not None
    ]
    backtests = [
        (sales, model.forecast(compute_latest_features(sales[:-7]), 7))
        for sales in eligible_series
    ]
    expected = []
    for step in range(7):
        labeled = [
            (sales, preds)
            for sales, preds in backtests
            if sales[step - 7]["sales_amount"] is not None
        ]
        errors = [
            preds[step] - sales[step - 7]["sales_amount"] for sales, preds in labeled
        ]
        naive_errors = [
            sales[-8]["sales_amount"] - sales[step - 7]["sales_amount"]
            for sales, _ in labeled
        ]
        metrics = (
            fmean(map(abs, errors)),
            root_mean_square(errors),
            root_mean_square(naive_errors),
        )
        expected.append((step + 1, len(labeled), *metrics))
    assert_rows_equal(forecasts.recursive_backtest(spark, awkward_dir), expected)


def test_model_forecast_report_publishes_one_record_per_product(
    spark, awkward_dir, model, series, tmp_path
):
    result_df = forecasts.model_forecast_report(spark, awkward_dir, tmp_path)
    records = {
        record["product_id"]: record
        for record in read_published_records(spark, tmp_path, "forecasts")
    }
    expected = []
    for product, sales in series.items():
        preds = model.forecast(compute_latest_features(sales), 30)
        days = [sales[-1]["sale_date"] + timedelta(step) for step in range(1, 31)]
        total = sum(preds)
        growth = 100 * (preds[-1] - preds[0]) / preds[0]
        expected.append(
            (
                product,
                days[0],
                days[-1],
                total / 30,
                total,
                0.9 * total,
                1.1 * total,
                growth,
            )
        )
        assert records[product]["forecast"] == [
            {
                "date": day.isoformat(),
                "predicted_sales": value,
                "lower_bound": 0.9 * value,
                "upper_bound": 1.1 * value,
            }
            for day, value in zip(days, preds, strict=True)
        ]
    assert_rows_equal(result_df, expected)


def test_forecast_responses_match_report_rows(spark, awkward_dir, tmp_path):
    rows = serving.forecast_report(spark, awkward_dir, tmp_path).collect()
    flattened = []
    for response in read_published_records(spark, tmp_path, "responses"):
        assert response["success"] == ("error" not in response)
        if not response["success"]:
            flattened.append(
                (response["request_id"], 0, response["error"], *[None] * 7)
            )
        for step, point in enumerate(response.get("forecast", []), 1):
            flattened.append(
                (
                    response["request_id"],
                    step,
                    None,
                    *point.values(),
                    *response["summary"].values(),
                )
            )
    assert_rows_equal(
        flattened,
        [
            (*row[:3], row.forecast_date and row.forecast_date.isoformat(), *row[4:])
            for row in rows
        ],
    )


@pytest.mark.parametrize("job", [serving.forecast_report, stream_forecast_responses])
def test_chunked_responses_match_unchunked_responses(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    job(spark, awkward_dir, tmp_path / "whole")
    monkeypatch.setattr(responses, "POINTS_PER_CHUNK", 15)
    job(spark, awkward_dir, tmp_path / "chunked")
    whole, chunked = (
        sorted(read_published_records(spark, tmp_path / name, "responses"), key=repr)
        for name in ("whole", "chunked")
    )
    assert whole == chunked and {30, 45, 400} <= {
        len(response.get("forecast", [])) for response in chunked
    }


def test_every_prediction_request_gets_one_json_response(
    spark, awkward_dir, awkward_tables, tmp_path
):
    serving.predict_responses(spark, awkward_dir, tmp_path)
    records = read_published_records(spark, tmp_path, "responses")
    assert len(records) == len(
        {request["request_id"] for request in awkward_tables["predict_requests"]}
    )
    assert {response.get("error") for response in records} >= {
        None,
        "bad_json",
        "no_model",
        "no_history",
    }
    for response in records:
        assert (
            {"prediction", "currency", "timestamp"}
            if response["success"]
            else {"error"}
        ) <= response.keys()


@pytest.mark.parametrize(
    "job", [serving.batch_score_sales, forecasts.recursive_forecast]
)
def test_inference_jobs_raise_on_empty_registry(spark, no_models_dir, job):
    with pytest.raises(NoModelError):
        job(spark, no_models_dir)


@pytest.mark.parametrize(
    "job",
    [
        serving.predict_responses,
        experiments.model_info_report,
        experiments.saved_model_importance,
        evaluation.saved_model_comparison,
        evaluation.deployed_model_monthly_error,
    ],
)
def test_model_reports_handle_empty_registry(spark, no_models_dir, job):
    assert_matches_statement(job(spark, no_models_dir), job.__name__, no_models_dir)


@pytest.mark.parametrize(
    "job", [serving.predict_responses, evaluation.deployed_model_monthly_error]
)
def test_deployed_model_is_resolved_in_large_catalog(
    spark, awkward_tables, tmp_path, job
):
    base = awkward_tables["saved_models"][0] | {"n_estimators": 1}
    hours = [*range(0, 240, 11), *range(1200, 1500, 12), 1488]
    models = [
        base | {"model_id": -n, "saved_at": base["saved_at"] + timedelta(hours=h)}
        for n, h in enumerate(hours)
    ]
    leaf = {"tree_no": 0, "node_no": 1, "missing_left": False, "gain": 0.0}
    nodes = [
        leaf | {"model_id": -n, "node_value": float(n)} for n in range(len(models))
    ]
    data_dir = made_up.write_tables(
        tmp_path, **awkward_tables | {"saved_models": models, "model_nodes": nodes}
    )
    assert len(models) > MAX_LISTED_SAVES
    assert_matches_statement(job(spark, data_dir), job.__name__, data_dir)


@pytest.mark.parametrize(
    ("column", "named"),
    [
        ("unit_cost", "unit_cost"),
        ("region", "region_North"),
        ("sales_amount", "sales_amount"),
    ],
)
def test_scoring_rejects_input_with_missing_feature(spark, awkward_dir, column, named):
    ensemble = Registry.read(spark, awkward_dir).load_newest().ensemble
    with pytest.raises(MissingColumnsError, match=named):
        score_sales(read_sales(spark, awkward_dir).drop(column), ensemble)


@pytest.mark.parametrize(
    "job",
    [
        baselines.baseline_forecast,
        forecasts.recursive_forecast,
        forecasts.recursive_forecast_rolled,
    ],
)
def test_horizon_below_one_is_rejected(spark, awkward_dir, job):
    with pytest.raises(TillcastError, match="horizon"):
        job(spark, awkward_dir, horizon=0)
