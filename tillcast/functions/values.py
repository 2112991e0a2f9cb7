"""Helper expressions shared by the other column functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Turn a mapping of names to expressions into a select list."""
    return [column.alias(name) for name, column in columns.items()]


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null on invalid input or 64-bit overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null on invalid or non-finite input."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
