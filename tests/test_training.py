"""Evaluate the training jobs on held-out sales. Most tests configure a small number of trees to run quickly."""

import math
from statistics import fmean

import numpy as np
import pytest
from tests.brute_force import root_mean_square
from tests.compare import run_statement
from tillcast.models.settings import (
    PRODUCTION_PARAMS,
    VALIDATION_PARAMS,
    BoostingParams,
)
from tillcast.plans.experiments import model_info_report, run_leaderboard

FAST_PARAMS = PRODUCTION_PARAMS._replace(n_estimators=3, max_depth=4)


@pytest.fixture(scope="module")
def complete(sample_dir):
    """Return the complete sales records in chronological order."""
    return sorted(
        run_statement("ordered_complete_sales", sample_dir).to_pylist(),
        key=lambda sale: sale["position"],
    )


def mean_predictor_rmse(train, test):
    mean = fmean(sale["sales_amount"] for sale in train)
    return root_mean_square(sale["sales_amount"] - mean for sale in test)


def split_train_test(sales):
    return sales[: len(sales) * 4 // 5], sales[len(sales) * 4 // 5 :]


def test_default_boosting_params():
    assert PRODUCTION_PARAMS == BoostingParams(200, 5, 0.1, 0.8, 0.8, 42)
    assert VALIDATION_PARAMS == BoostingParams(100, 4, 0.1, 1.0, 1.0, 42)
