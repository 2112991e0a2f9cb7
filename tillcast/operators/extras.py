"""Derive additional features from input columns outside the sales schema.

These columns arrive in ``extras``, a map from header to string value. Numeric columns are used directly, and string
columns are mean-encoded, like sales reps. Extras are sparse: a sale without a value is kept and its feature is null.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import parse_decimal, parse_integer
from tillcast.sources.tables import collect_within_column_limit

EXTRA_PREFIX = "extra_"


class ExtraColumn(NamedTuple):
    """A column outside the sales schema: its input header, its name in the feature table, and its data type."""

    header: str
    name: str
    type: str

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def feature(self) -> str:
        return f"{self.name}_encoded" if self.is_text else self.name

    def value(self) -> Column:
        """Return the value parsed as this column's type, or null if it is missing or cannot be parsed."""
        raw_value = F.try_element_at("extras", F.lit(self.header))
        return (
            raw_value
            if self.is_text
            else {"bigint": parse_integer, "double": parse_decimal}[self.type](
                raw_value
            )
        )


def infer_extra_columns(sales_df: DataFrame) -> tuple[ExtraColumn, ...]:
    """Infer the columns in ``extras``, sorted by header, each with the narrowest type that fits all its values."""
    value = F.col("value")
    narrowest_type = (
        F.when(F.count(parse_integer(value)) == F.count(value), "bigint")
        .when(F.count(parse_decimal(value)) == F.count(value), "double")
        .otherwise("string")
    )
    types_df = (
        sales_df.select(F.explode("extras").alias("header", "value"))
        .groupBy("header")
        .agg(narrowest_type)
    )
    extras, used_names = [], set()
    for header, data_type in sorted(
        collect_within_column_limit(
            types_df, "unknown columns; some files may lack a header line"
        )
    ):
        name = EXTRA_PREFIX + re.sub("[^a-z0-9]+", "_", header.lower())
        while used_names & (
            required_names := {name, f"{name}_encoded", f"{name}_seen"}
        ):
            name += "_"
        used_names |= required_names
        extras.append(ExtraColumn(header, name, data_type))
    return tuple(extras)
