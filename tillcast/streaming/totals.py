"""Maintain running totals by applying each micro-batch's delta, which may be negative.

Floating-point sums would drift as amounts are added and retracted, and the error would depend on batch boundaries.
Each amount is therefore split into a decimal part and a residual, stored as an integer multiple of a power of two.
Both parts are summed exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import alias_columns
from tillcast.schema import TARGET
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.scratch import materialize

AMOUNT_DECIMAL_TYPE = "decimal(18, 6)"
TOTAL_DECIMAL_TYPE = "decimal(38, 6)"

# Exponent bucket width. Doubles in a bucket share a unit below the least significant bit of the smallest of them.
EXPONENT_STEP = 8
PRECISION_BITS = 54
MIN_EXPONENT = -1074


def total_amount() -> Column:
    """Reconstruct the total sales amount from the decimal and residual sums in a row of running totals."""

    def add_residual(acc: Column, entry: Column) -> Column:
        return acc + entry["value"].cast("double") * F.pow(2, entry["key"])

    entries_desc = F.sort_array(F.map_entries("units_by_power"), asc=False)
    return F.aggregate(entries_desc, F.lit(0.0), add_residual) + F.col(
        "exact_amount"
    ).cast("double")


def add_to_totals(
    table: KeyedTable,
    folder: str,
    weighted_df: DataFrame,
    counts: Mapping[str, Column],
    derived_columns: Mapping[str, Column],
) -> None:
    """Add each row's amount and integer ``counts``, multiplied by its ``weight`` of 1 or -1, to its key's totals.

    ``derived_columns`` are stored alongside the totals for downstream readers.
    """
    deltas_df = _aggregate_deltas(weighted_df, table.keys, counts)
    if not table.output.has_commits:
        table.write_whole(folder, deltas_df.withColumns(derived_columns))
        return

    def add_null_safe(delta: Column, stored: Column) -> Column:
        return F.coalesce(delta + stored, delta, stored)

    deltas_df = materialize(deltas_df)
    previous_df = table.look_up(deltas_df).select(
        *table.keys, F.struct("*").alias("before")
    )
    merged_units = F.map_zip_with(
        "units_by_power",
        "before.units_by_power",
        lambda _, delta, stored: add_null_safe(delta, stored),
    )
    sums = {
        name: add_null_safe(F.col(name), F.col("before")[name])
        for name in (*counts, "exact_amount")
    }
    sums["units_by_power"] = F.coalesce(
        F.map_filter(merged_units, lambda _, n_units: n_units != 0), "units_by_power"
    )
    totals_df = deltas_df.join(previous_df, table.keys, "left").select(
        *table.keys, *alias_columns(sums)
    )
    table.upsert(folder, materialize(totals_df.withColumns(derived_columns)))


def _aggregate_deltas(
    weighted_df: DataFrame, keys: list[str], counts: Mapping[str, Column]
) -> DataFrame:
    amount = F.coalesce(TARGET, F.lit(0.0)) * F.col("weight")
    decimal_amount = F.coalesce(
        amount.try_cast(AMOUNT_DECIMAL_TYPE), F.lit(0).cast(AMOUNT_DECIMAL_TYPE)
    )
    residual = F.col("rest")
    exponent = (
        F.floor(F.log2(F.abs(residual)) / EXPONENT_STEP) * EXPONENT_STEP
        - PRECISION_BITS
    )
    decomposed_df = (
        weighted_df.withColumn("exact_amount", decimal_amount)
        .withColumn("rest", amount - F.col("exact_amount"))
        .withColumn("power", F.greatest(exponent, F.lit(MIN_EXPONENT)))
        .withColumn(
            "n_units",
            (residual / F.pow(2, "power")).cast("bigint").cast("decimal(28, 0)"),
        )
        .withColumns({name: count * F.col("weight") for name, count in counts.items()})
    )
    sums = [F.sum(name).alias(name) for name in counts]
    sums.append(F.sum("exact_amount").cast(TOTAL_DECIMAL_TYPE).alias("exact_amount"))
    by_exponent_df = decomposed_df.groupBy(*keys, "power").agg(
        *sums, F.sum("n_units").alias("n_units")
    )
    unit_entries = F.collect_list(
        F.when(F.col("n_units") != 0, F.struct("power", "n_units"))
    )
    return by_exponent_df.groupBy(*keys).agg(
        *sums, F.map_from_entries(unit_entries).alias("units_by_power")
    )
