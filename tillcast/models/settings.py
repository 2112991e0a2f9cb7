"""Hyperparameters for gradient-boosted trees with squared-error loss."""

from __future__ import annotations

from typing import NamedTuple


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. Defaults match the production model, and every field is logged with a training run."""

    n_estimators: int = 200
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    random_state: int = 42


PRODUCTION_PARAMS = BoostingParams()

# Cross-validation fits a smaller model without row or column subsampling.
VALIDATION_PARAMS = BoostingParams(
    n_estimators=100, max_depth=4, subsample=1.0, colsample_bytree=1.0
)

# Maximum number of bins per feature when searching for splits.
MAX_BINS = 64
