"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillcast.functions.values import quoted


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Catalyst would re-evaluate it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Encode nested lists and dicts as one literal, keeping the query plan small regardless of the entry count."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array with a Hillis-Steele scan, in O(n log n) rather than O(n^2)."""

    def add_shifted(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tie-breaker."""
    return F.xxhash64(*(quoted(name).cast("string") for name in df.columns))


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name, prefixing ``wanted`` with underscores until it is unused in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while wanted in existing_names:
        wanted = f"_{wanted}"
    return wanted
