"""Sale date parsing and calendar features."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.values import flag

# Month/day/year with optional leading zeros. Year 0 is not a valid calendar year.
SALE_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

SATURDAY = 5
MONTH_END_FROM_DAY = 25


def parse_sale_date(text: Column) -> Column:
    """Parse a month/day/year string as a date, returning null for other formats and invalid dates."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_text = F.concat(F.substring_index(text, "/", -1), F.lit("-"), month_and_day)
    return F.when(text.rlike(SALE_DATE_PATTERN), iso_text.try_cast("date"))


def is_weekend(date: Column) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return flag(F.weekday(date) >= SATURDAY)


def is_month_end(date: Column) -> Column:
    """Return 1 if the day of the month is ``MONTH_END_FROM_DAY`` or later, otherwise 0."""
    return flag(F.dayofmonth(date) >= MONTH_END_FROM_DAY)


def is_quarter_end(date: Column) -> Column:
    """Return 1 for month-end days in the last month of a quarter, otherwise 0."""
    return F.when(F.month(date).isin(3, 6, 9, 12), is_month_end(date)).otherwise(0)


# ``week`` is the ISO week and ``day_of_week`` starts at 0 for Monday.
CALENDAR_FIELDS = {
    "year": F.year,
    "month": F.month,
    "quarter": F.quarter,
    "week": F.weekofyear,
    "day": F.dayofmonth,
    "day_of_week": F.weekday,
    "day_of_year": F.dayofyear,
}
CALENDAR_FLAGS = {
    "is_weekend": is_weekend,
    "is_month_end": is_month_end,
    "is_quarter_end": is_quarter_end,
}
CALENDAR_FEATURES: Mapping[str, Callable[[Column], Column]] = (
    CALENDAR_FIELDS | CALENDAR_FLAGS
)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return all calendar feature columns for a date. A null date produces null fields and flags of 0."""
    return {name: feature_fn(date) for name, feature_fn in CALENDAR_FEATURES.items()}
