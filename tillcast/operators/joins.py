"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tillcast.operators.ordering import target_partition_rows
from tillcast.session import get_int_setting
from tillcast.sources.scratch import materialize, stage_and_measure

BROADCAST_BYTES_SETTING = "spark.tillcast.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024

# Skewed keys are split into salt buckets. These set the buckets per task's row budget and the sampled rows per bucket.
SALTS_PER_TASK = 4
SAMPLES_PER_SALT = 128


def estimate_size_bytes(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df``, or of the rows matching ``condition``."""
    row_bytes = F.lit(8 * (len(df.columns) + 2)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | StructType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return F.coalesce(
        F.sum(row_bytes if condition is None else F.when(condition, row_bytes)),
        F.lit(0),
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate and at most one row per join key."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, join_keys: Sequence[str]) -> Lookup:
        """Stage ``df`` and estimate its size in the same pass."""
        staged_df, metrics = stage_and_measure(df, n_bytes=estimate_size_bytes(df))
        return cls(staged_df, join_keys, **metrics)

    def attach(
        self,
        df: DataFrame,
        identity: Sequence[str],
        how: str = "left",
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup to ``df``, using a broadcast join if it is small and a salted shuffle join otherwise.

        ``identity`` distinguishes rows that share a join key. ``keyed_like`` is a DataFrame with the same join keys as
        ``df`` that is cheaper to scan for skew.
        """
        join_keys = list(self.keys)
        if self.n_bytes <= get_int_setting(
            df.sparkSession, BROADCAST_BYTES_SETTING, BROADCAST_BYTES
        ):
            return df.join(F.broadcast(self.table), join_keys, how)

        skewed_keys_df = F.broadcast(
            _find_skewed_keys(df if keyed_like is None else keyed_like, join_keys)
        )
        n_salts = F.coalesce("_n_salts", F.lit(1))

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            annotated_df = input_df.withColumn(
                "_key_hash", F.xxhash64(*join_keys)
            ).join(skewed_keys_df, "_key_hash", "left")
            return annotated_df.withColumn("_salt", salt).drop("_key_hash", "_n_salts")

        salted_df = add_salt(df, F.pmod(F.xxhash64(*identity), n_salts))
        replicated_lookup_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
            "_salt"
        )


def _find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that needs multiple salts. The task count bounds the result size."""
    rows_per_salt = ceil(
        target_partition_rows(df.sparkSession, df.count()) / SALTS_PER_TASK
    )
    fraction = min(SAMPLES_PER_SALT / rows_per_salt, 1.0)
    key_counts_df = (
        df.select(F.xxhash64(*join_keys).alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    salt_counts_df = key_counts_df.select(
        "_key_hash",
        F.ceil(F.col("count") / (fraction * rows_per_salt)).alias("_n_salts"),
    )
    return materialize(salt_counts_df.filter(F.col("_n_salts") > 1))


def as_of_join(
    df: DataFrame,
    daily_df: DataFrame,
    join_keys: Sequence[str],
    date_column: str,
    identity: Sequence[str],
    same_day: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each row to its key's latest ``daily_df`` record before its date, including that date if ``same_day`` is set.

    ``daily_df`` has one row per key and date, or a few ordered by ``tie_break``. ``df`` is deduplicated to the same
    grain before windowing, so each key's window is bounded by the number of dates, however many rows share the key.
    """
    grain = [*join_keys, date_column]
    value_columns = [name for name in daily_df.columns if name not in grain]
    values_df = daily_df.dropna(subset=grain).select(
        *grain, F.struct(*value_columns).alias("_values")
    )
    probe_df = df.select(*grain).dropna().distinct()
    is_probe = F.col("_values").isNull()
    as_of_window = (
        Window.partitionBy(*join_keys)
        .orderBy(
            date_column,
            is_probe.asc() if same_day else is_probe.desc(),
            *(f"_values.{name}" for name in tie_break),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = (
        values_df.unionByName(probe_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_values", ignorenulls=True).over(as_of_window))
        .filter(is_probe & F.col("_latest").isNotNull())
        .select(*grain, "_latest.*")
    )
    return Lookup.of(matched_df, grain).attach(df, identity)
