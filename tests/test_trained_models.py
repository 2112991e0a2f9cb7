"""End-to-end tests for training and saving models from CSV files, then loading them for prediction."""

from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from tests import made_up
from tests.compare import assert_matches_statement, assert_rows_equal, run_statement
from tillcast.errors import MissingColumnsError, NoModelError
from tillcast.models.bundle import ModelBundle
from tillcast.models.registry import NODE_SCHEMA
from tillcast.models.settings import PRODUCTION_PARAMS
from tillcast.plans import trained_models
from tillcast.plans.serving import batch_score_sales
from tillcast.schema import SALE_FIELDS, SaleField
from tillcast.sources.outputs import Output
from tillcast.sources.tables import read_table, create_small_df, table_path

FAST_PARAMS = PRODUCTION_PARAMS._replace(n_estimators=3, max_depth=4)
STUMP_PARAMS = PRODUCTION_PARAMS._replace(n_estimators=1, max_depth=1)
SALES = [
    made_up.make_sale(sale_id, product_id=made_up.HOT_PRODUCT_ID if sale_id % 3 else 2)
    for sale_id in range(450)
]


def test_scoring_without_saved_model_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(NoModelError):
        trained_models.score_with_trained_model(spark, awkward_dir, str(tmp_path))


def test_candidate_is_promoted_only_if_rmse_improves(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, sale_history=SALES)
    orphaned_nodes = create_small_df(
        spark, [(1, 0, 1, None, 1e9, False, 0.0)], NODE_SCHEMA
    )
    orphaned_nodes.write.parquet(table_path(data_dir, "model_nodes"))

    def retrain(params):
        result = trained_models.retrain_serving_model(
            spark, data_dir, data_dir, settings=params
        )
        (row,) = result.collect()
        assert (row.n_train, row.n_test) == (
            216,
            54,
        ) and row.candidate_rmse < row.baseline_rmse
        assert row.promoted == (
            row.current_rmse is None or row.current_rmse > row.candidate_rmse
        )
        assert row.serving_rmse == pytest.approx(
            row.candidate_rmse if row.promoted else row.current_rmse
        )
        return row.current_model_id, row.promoted, row.n_models, row.serving_model_id

    assert retrain(STUMP_PARAMS) == (None, True, 1, 2)
    assert retrain(FAST_PARAMS) == (2, True, 2, 3)
    assert retrain(STUMP_PARAMS) == (3, False, 2, 3)
    scores = batch_score_sales(spark, data_dir)
    assert scores.first().model_id == 3
    assert_matches_statement(scores, "batch_score_sales", data_dir)


def test_retraining_rejects_features_unavailable_at_serving_time(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="net_revenue"):
        trained_models.retrain_serving_model(
            spark,
            made_up.write_tables(tmp_path, sale_history=SALES),
            features=["month", "net_revenue"],
        )


def test_promoted_model_supersedes_future_dated_model(spark, awkward_tables, tmp_path):
    models = [awkward_tables["saved_models"][0] | {"saved_at": datetime(2999, 1, 1)}]
    tables = {
        "sale_history": SALES,
        "saved_models": models,
        "model_nodes": awkward_tables["model_nodes"],
    }
    row = trained_models.retrain_serving_model(
        spark, made_up.write_tables(tmp_path, **tables), settings=FAST_PARAMS
    ).first()
    assert (row.current_model_id, row.promoted, row.serving_model_id) == (7, True, 8)


def test_model_learns_from_extra_columns_and_scores_after_reload(spark, tmp_path):
    """No standard feature leaks the target: quantity is 0, and the discount masks it in the other two derived features."""
    tier_amounts = {"gold": 900.0, "tin": 500.0, None: 100.0}
    tiers = np.random.default_rng(0).choice(list(tier_amounts), 400).tolist()
    sales = [
        made_up.make_sale(
            n,
            sales_amount=tier_amounts[tier],
            quantity_sold=0,
            discount=(n % 41 - 20.5) * 1e4 / tier_amounts[tier],
        )
        | {"Tier": tier, "Aisle": n % 7}
        for n, tier in enumerate(tiers)
    ]
    extended_csv = made_up.format_csv(
        sales,
        [*SALE_FIELDS, SaleField("Tier", "Tier", ""), SaleField("Aisle", "Aisle", "")],
    )
    standard_csv = made_up.format_csv([sales[-1] | {"sales_amount": 100.0}])
    exports = [
        {"file_id": 1, "content": extended_csv},
        {"file_id": 2, "content": standard_csv},
    ]
    data_dir = made_up.write_tables(tmp_path, sale_exports=exports)
    params = FAST_PARAMS._replace(colsample_bytree=1.0)

    rows = trained_models.train_with_extra_columns(
        spark, data_dir, tmp_path / "out", params, (1,), 0.25
    ).collect()
    expected = [
        (
            1,
            n + 2,
            1055,
            34,
            [float(n % 7), tier and tier_amounts[tier]],
            *[tier_amounts[tier]] * 3,
        )
        for n, tier in enumerate(tiers[301:], 301)
    ]
    assert_rows_equal(
        rows, [*expected, (2, 2, 1055, 34, [None, None], 100.0, 100.0, 100.0)]
    )
    assert all(row.prediction == row.prediction_before_save for row in rows)
    assert (
        "extra_tier_encoded"
        in ModelBundle.load(spark, tmp_path / "out").model.nodes["feature"]
    )


def compute_expected_predictions(
    bundle: ModelBundle, request: dict, seed: dict | None
) -> list[tuple]:
    """Return the expected rows for a parsed request, covering the columns from step through prediction."""
    if request["error"] or not seed:
        return [(0, request["error"] or "no_history", *[None] * 4)]
    features, is_forecast = (
        dict(zip(bundle.model.features, seed["features"], strict=True)),
        "days" in request,
    )
    if not is_forecast:
        quantity = float(request["quantity"])
        region_dummy = f"region_{request['region']}"
        features |= {
            name: float(name == region_dummy)
            for name in features
            if name.startswith("region_")
        }
        features |= {"quantity_sold": quantity, "revenue": seed["label"] * quantity}
        features["bulk_purchase"] = float(
            quantity > bundle.encodings.medians["quantity_sold"].value
        )
    rows = []
    for step in range(1, request.get("days", 1) + 1):
        vector = list(features.values())
        (prediction,) = bundle.model.predict(np.array([vector])).tolist()
        rows.append(
            (
                step,
                None,
                seed["sale_id"],
                seed["label"],
                None if is_forecast else vector,
                prediction,
            )
        )
        features |= {
            "sales_amount_lag_1": prediction,
            "quantity_sold_lag_1": prediction,
        }
    return rows


def test_requests_are_served_by_newly_trained_model(
    strained, awkward_dir, awkward_tables, tmp_path
):
    rows = trained_models.train_and_serve_requests(
        strained, awkward_dir, tmp_path, FAST_PARAMS
    ).collect()
    bundle = ModelBundle.load(strained, tmp_path)
    commit_dir = Output(strained, tmp_path).latest()
    product_by_sale_id = {
        sale["sale_id"]: sale["product_id"] for sale in awkward_tables["sale_history"]
    }
    matrix = sorted(
        run_statement("feature_matrix", awkward_dir).to_pylist(),
        key=lambda sale: sale["position"],
    )
    seeds = {product_by_sale_id[sale["sale_id"]]: sale for sale in matrix} | {
        None: matrix[-1]
    }

    for kind in ("predict", "forecast"):
        expected = {
            request["request_id"]: compute_expected_predictions(
                bundle, request, seeds.get(request["product_id"])
            )
            for request in run_statement(
                f"{kind}_request_parse", awkward_dir
            ).to_pylist()
        }
        expected_rows = [
            (request_id, *row)
            for request_id, steps in expected.items()
            for row in steps
        ]
        assert_rows_equal([row[1:] for row in rows if row.kind == kind], expected_rows)
        responses = strained.read.json(f"{commit_dir}/{kind}_responses").collect()
        outcomes = {
            (request_id, error is None, error)
            for request_id, _, error, *_ in expected_rows
        }
        assert_rows_equal(
            [
                (response.request_id, response.success, response.error)
                for response in responses
            ],
            [*outcomes],
        )
    for response in (response for response in responses if response.success):
        predictions = [row[-1] for row in expected[response.request_id]]
        assert [point.predicted_sales for point in response.forecast] == pytest.approx(
            predictions
        )
        assert response.summary.avg_prediction == pytest.approx(fmean(predictions))
