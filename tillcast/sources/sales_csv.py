"""Parse numbered CSV lines into typed sales. Fields are mapped by header name, and malformed lines are quarantined."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.functions.calendar import parse_sale_date
from tillcast.functions.csv_text import parse_field_value, split_fields
from tillcast.functions.values import parse_decimal, parse_integer
from tillcast.schema import CSV_LINE_KEY, SALE_COLUMNS, SALE_FIELDS
from tillcast.sources.tables import write_table

QUARANTINE_COLUMNS = (*CSV_LINE_KEY, "file_name", "reason", "line")

_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_sale_date,
    "string": lambda text: text,
}


class LoadedSales(NamedTuple):
    """The accepted and rejected rows of a load, read back from storage, and their row counts."""

    accepted: DataFrame
    rejected: DataFrame
    n_accepted: int
    n_rejected: int


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") != "")


def _value_at(offset: Column) -> Column:
    return parse_field_value(F.get("fields", offset))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed sale, unknown fields as ``extras``, and any rejection ``reason``."""
    split_df = lines_df.filter(_is_data_line()).withColumn(
        "fields", split_fields(F.col("line"))
    )
    # Using one expression per field would generate a method too large for the JVM to compile.
    extracted_df = split_df.withColumns(
        {
            "texts": F.transform("offsets", _value_at),
            "extras": F.transform_values(
                "extra_offsets", lambda name, offset: _value_at(offset)
            ),
        }
    )
    raw_values = {
        name: F.get("texts", index) for index, name in enumerate(SALE_COLUMNS)
    }
    typed_df = extracted_df.withColumns(
        {name: _PARSERS[dtype](raw_values[name]) for name, _, dtype in SALE_FIELDS}
    )

    def has_parse_error(*dtypes: str) -> Column:
        return reduce(
            or_,
            (
                raw_values[name].isNotNull() & F.isnull(name)
                for name, _, dtype in SALE_FIELDS
                if dtype in dtypes
            ),
        )

    reason = (
        F.when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
        .when(has_parse_error("bigint", "double"), "bad_number")
        .when(has_parse_error("date"), "bad_date")
    )
    return typed_df.withColumn("reason", reason).select(
        *QUARANTINE_COLUMNS, *SALE_COLUMNS, "extras"
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be loaded, with their rejection reasons."""
    # A filter on the reason would be pushed below the parsing steps and repeat them for every field it references.
    reason = F.col("reason")
    exploded_reason = F.explode(F.when(reason.isNotNull(), F.array(reason)))
    return (
        parse_lines(lines_df)
        .withColumn("reason", exploded_reason)
        .select(*QUARANTINE_COLUMNS)
    )


def load_sales(
    lines_df: DataFrame, path: str, keep_extras: bool = False
) -> LoadedSales:
    """Parse each line once and write it to the ``status=accepted`` or ``status=rejected`` partition under ``path``."""
    is_rejected = F.col("reason").isNotNull()
    columns = [*SALE_COLUMNS, "extras"] if keep_extras else SALE_COLUMNS
    parsed_df = parse_lines(lines_df).select(*QUARANTINE_COLUMNS, *columns)
    with_status_df = parsed_df.withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "status": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    observation = Observation()
    count_exprs = F.count_if(~is_rejected).alias("n_accepted"), F.count_if(
        is_rejected
    ).alias("n_rejected")
    stored_df = write_table(
        with_status_df.observe(observation, *count_exprs), path, ["status"]
    )
    return LoadedSales(
        stored_df.filter("status = 'accepted'").select(*CSV_LINE_KEY, *columns),
        stored_df.filter("status = 'rejected'").select(*QUARANTINE_COLUMNS),
        **observation.get,
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each header position in each file, using only well-formed lines.

    An integer column with missing values is inferred as 'double', as it would be in a numeric matrix.
    """
    split_df = lines_df.withColumn(
        "fields", F.when(_is_data_line(), split_fields(F.col("line")))
    )
    flagged_df = split_df.withColumn(
        "usable", F.col("fields").isNotNull() & (F.size("fields") <= F.col("width"))
    )
    cells_df = flagged_df.select(
        "file_id",
        "usable",
        "fields",
        F.posexplode("header").alias("offset", "column_name"),
    )
    values_df = cells_df.withColumn(
        "value", F.when(F.col("usable"), _value_at(F.col("offset")))
    )
    n_rows = F.count_if("usable")
    n_values = F.count("value")
    inferred_type = (
        F.when(
            (n_rows == 0) | (F.count(parse_decimal(F.col("value"))) < n_values),
            "string",
        )
        .when(F.count(parse_integer(F.col("value"))) == n_rows, "bigint")
        .otherwise("double")
    )
    return values_df.groupBy(
        "file_id", (F.col("offset") + 1).alias("position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        n_rows.alias("n_rows"),
        (n_rows - n_values).alias("n_missing"),
    )
