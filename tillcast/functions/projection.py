"""The trend and seasonality baseline, plus the bounds and summary published with every forecast."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.functions.values import alias_columns

# Forecast horizons in steps: the default, and the short one used right after training.
DEFAULT_HORIZON = 30
SHORT_HORIZON = 7

# Fixed forecast bounds, as multiples of the predicted value.
LOWER_BOUND = 0.9
UPPER_BOUND = 1.1


def validate_horizon(steps: int) -> int:
    """Return ``steps``, or raise ``TillcastError`` if it is less than 1."""
    if steps < 1:
        raise TillcastError(f"a forecast needs a horizon of at least 1, not {steps}")
    return steps


def forecast_bounds(predicted: Column) -> dict[str, Column]:
    """Return the lower and upper forecast bounds. These are fixed percentages, not a statistical interval."""
    return {
        "lower_bound": LOWER_BOUND * predicted,
        "upper_bound": UPPER_BOUND * predicted,
    }


def is_within_bounds(actual: Column, predicted: Column) -> Column:
    """Check whether the actual value falls within the forecast bounds."""
    return actual.between(*forecast_bounds(predicted).values())


def forecast_point(date: Column, predicted: Column) -> Column:
    """Build the struct for one published forecast point: date, prediction and bounds."""
    return F.struct(
        date.cast("string").alias("date"), *_forecast_output_columns(predicted)
    )


def _forecast_output_columns(predicted: Column) -> list[Column]:
    return alias_columns({"predicted_sales": predicted} | forecast_bounds(predicted))


def forecast_points(
    predict: Callable[[Column], Column], as_of: Column, first: Column, last: Column
) -> Column:
    """Build the array of forecast points for steps ``first`` to ``last``, using ``predict(step)``."""
    return F.transform(
        F.sequence(first, last),
        lambda step: forecast_point(F.date_add(as_of, step), predict(step)),
    )


def point_ending(predicted: Column) -> Column:
    """Return the JSON suffix of a ``forecast_point``: everything after the date field."""
    return F.substr(F.to_json(F.struct(*_forecast_output_columns(predicted))), F.lit(2))


def points_as_json(
    get_suffix: Callable[[Column], Column], as_of: Column, steps: Column
) -> Column:
    """Build the JSON for ``forecast_points`` starting at step 1, given each step's ``point_ending``."""

    def serialize_point(step: Column) -> Column:
        date_prefix = F.concat(
            F.lit('{"date":"'), F.date_add(as_of, step).cast("string"), F.lit('",')
        )
        return F.concat(F.coalesce(date_prefix, F.lit("{")), get_suffix(step))

    return F.concat(
        F.lit("["),
        F.concat_ws(",", F.transform(F.sequence(F.lit(1), steps), serialize_point)),
        F.lit("]"),
    )


def forecast_summary(
    total: Column, steps: Column, first: Column, last: Column
) -> dict[str, Column]:
    """Return a forecast's average, total and percentage growth. Growth is null if the first value is 0."""
    return {
        "avg_prediction": total / steps,
        "total_prediction": total,
        "growth_rate": F.try_divide(100 * (last - first), first),
    }


@dataclass(frozen=True)
class Baseline:
    """Model-free forecast: a linear trend of ``slope`` times the base level per day, plus sinusoidal seasonality."""

    slope: float = 0.01
    amplitude: float = 1000.0
    period: int = 7

    def __post_init__(self) -> None:
        if self.period < 2:
            raise TillcastError(
                f"a seasonal wave needs a period of at least 2 days, not {self.period}"
            )

    def at(self, base: Column, step: Column) -> Column:
        """Return the forecast ``step`` days ahead. Step 1 equals the base level."""
        elapsed = step - 1
        angle = 2 * math.pi * (elapsed % self.period) / self.period
        return base * (1 + self.slope * elapsed) + self.amplitude * F.sin(angle)

    def summary(self, base: Column, days: Column) -> dict[str, Column]:
        """Summarise steps 1 to ``days`` in closed form, so the cost is independent of the horizon."""
        trend_sum = base * days * (1 + self.slope * (days - 1) / 2)
        half_angle = math.pi / self.period
        remainder_days = days % self.period
        seasonal_sum = (
            F.sin(half_angle * remainder_days)
            * F.sin(half_angle * (remainder_days - 1))
            / math.sin(half_angle)
        )
        return forecast_summary(
            trend_sum + self.amplitude * seasonal_sum, days, base, self.at(base, days)
        )


WEEKLY_BASELINE = Baseline()
