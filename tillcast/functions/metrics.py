"""Prediction error metrics. All support map-side partial aggregation, so large groups add no shuffle cost."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.projection import is_within_bounds

TRAINING_METRICS = ("mae", "mse", "rmse", "r2", "mape")
MONITORING_METRICS = ("bias", "mae", "rmse")

# Minimum MAPE denominator; zero and negative actuals are clamped to this value.
MAPE_FLOOR = 1e-10


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    error = predicted - actual
    return F.sqrt(F.avg(error * error))


def error_metrics(
    actual: Column, predicted: Column, names: Iterable[str]
) -> list[Column]:
    """Return the requested aggregates: any of ``n_rows``, ``n_in_band``, ``bias`` and the training metrics.

    R2 is null for fewer than two rows. If the actuals are constant, it is 1 for a perfect fit and 0 otherwise.
    """
    error = predicted - actual
    mse = F.avg(error * error)
    r2 = F.when(F.min(actual) == F.max(actual), (mse == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, F.var_pop(actual))
    )
    metrics = {
        "n_rows": F.count(error),
        "n_in_band": F.count_if(is_within_bounds(actual, predicted)),
        "bias": F.avg(error),
        "mae": F.avg(F.abs(error)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(F.count(error) > 1, r2),
        "mape": 100 * F.avg(F.abs(error) / F.greatest(actual, F.lit(MAPE_FLOOR))),
    }
    return [metrics[name].alias(name) for name in names]
