"""Fit and apply feature encodings: one-hot levels, mean target encodings and median flags."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.values import flag, alias_columns
from tillcast.operators.joins import Lookup, estimate_size_bytes
from tillcast.operators.medians import (
    MedianSearch,
    exact_medians,
    complete_median_searches,
)
from tillcast.operators.ordering import RangePartitioner
from tillcast.schema import DUMMY_COLUMNS, MEAN_ENCODED_COLUMNS, SALE_KEY, TARGET
from tillcast.sources.scratch import stage_and_measure
from tillcast.sources.tables import (
    collect_within_column_limit,
    create_small_df,
    write_table,
)

# Each flag marks the sales that lie strictly above the median of a column.
MEDIAN_FLAGS = {"high_value_sale": "sales_amount", "bulk_purchase": "quantity_sold"}
MEAN_FEATURES = {f"{column}_encoded": column for column in MEAN_ENCODED_COLUMNS}

# Spark limits grouping sets to 64 columns, so dozens of extra string columns require an additional pass.
GROUPING_SETS_PER_PASS = 32

# A string column with fewer than 2**PACKED_BITS levels is packed into this many bits for the shuffle.
PACKED_BITS = 7

MAX_NAME_LENGTH = 64
LEVEL_KEY = ("column_name", "level")
LOOKUP_SCHEMA = (
    "column_name string, level string, kind string, value double, n_rows bigint"
)


def by_level(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``level`` rows, dropping null levels."""
    return df.unpivot(list(id_columns), list(columns), *LEVEL_KEY).filter(
        F.col("level").isNotNull()
    )


class DummyVariable(NamedTuple):
    """A retained level of a one-hot encoded column. The dropped reference level has ``position`` 0."""

    source: str
    level: str
    position: int

    @property
    def feature(self) -> str:
        return f"{self.source}_{self.level}"

    @property
    def column_name(self) -> str:
        """The sanitized column name. The position disambiguates levels that differ only in case or punctuation."""
        return f"{self.source}_{self.position}_{re.sub('[^A-Za-z0-9]+', '_', self.level)[:MAX_NAME_LENGTH]}"

    @property
    def is_set(self) -> Column:
        return F.col(self.source).eqNullSafe(self.level)


@dataclass(frozen=True)
class _LevelTable:
    """Materialized ``value`` and ``n_rows`` per column and level. Kept as a DataFrame because it grows with the data.

    ``sizes`` holds each column's ``n_levels``, ``first`` level and ``n_bytes``, so a small lookup (categories) can be
    broadcast even when another (sales reps) is too large.
    """

    table: DataFrame
    sizes: Mapping[str, Row]

    @classmethod
    def within(
        cls, stats_df: DataFrame, metrics: Mapping[str, Row], columns: Sequence[str]
    ) -> Self:
        """Build a level table from the statistics and size metrics for ``columns``."""
        filtered_df = stats_df.filter(F.col("column_name").isin(*columns)).select(
            *LEVEL_KEY, "value", "n_rows"
        )
        return cls(filtered_df, {column: metrics[column] for column in columns})

    def attach(
        self,
        df: DataFrame,
        identity: Sequence[str] = SALE_KEY,
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``<column>_encoded`` and ``<column>_seen`` (true for a fitted level, otherwise null)."""
        keyed_like = df if keyed_like is None else keyed_like
        for column, size in self.sizes.items():
            lookup_columns = {
                column: F.col("level"),
                f"{column}_encoded": F.col("value"),
                f"{column}_seen": F.lit(True),
            }
            lookup_df = self.table.filter(F.col("column_name") == column).select(
                *alias_columns(lookup_columns)
            )
            df = Lookup(lookup_df, [column], size.n_bytes).attach(
                df, identity, keyed_like=keyed_like
            )
        return df


class MeanEncodings(_LevelTable):
    """The unsmoothed mean sales amount for each sales rep, category and extra string value."""

    @classmethod
    def fit(cls, sales_df: DataFrame) -> MeanEncodings:
        return cls.within(
            *_compute_encoding_stats(sales_df, averaged=MEAN_ENCODED_COLUMNS),
            MEAN_ENCODED_COLUMNS,
        )


class OneHotLevels(_LevelTable):
    """The levels of the one-hot columns. They are collected to the driver only when expanded into columns."""

    @classmethod
    def fit(cls, sales_df: DataFrame) -> OneHotLevels:
        return cls.within(
            *_compute_encoding_stats(sales_df, counted=DUMMY_COLUMNS), DUMMY_COLUMNS
        )

    @property
    def n_dummies(self) -> int:
        return sum(max(size.n_levels - 1, 0) for size in self.sizes.values())

    @cached_property
    def _listed(self) -> list[Row]:
        return sorted(
            collect_within_column_limit(
                self.table.select(*LEVEL_KEY), f"levels of {', '.join(DUMMY_COLUMNS)}"
            )
        )

    def dummies(self, columns: Sequence[str] = DUMMY_COLUMNS) -> list[DummyVariable]:
        """Return the dummy variables, dropping each column's first level. Null and unseen values set none of them."""
        return [
            DummyVariable(column, level, position)
            for column in columns
            for position, level in enumerate(
                level for name, level in self._listed if name == column
            )
            if position > 0
        ]

    def columns(self) -> dict[str, Column]:
        """Return one boolean column per dummy variable."""
        return {dummy.column_name: dummy.is_set for dummy in self.dummies()}

    def set_dummies(self, df: DataFrame) -> Column:
        """Return the feature names of each sale's active dummies. Call ``attach`` first on sales not used for fitting."""

        def get_dummy_name(column: str) -> Column:
            is_seen = (
                F.col(f"{column}_seen")
                if f"{column}_seen" in df.columns
                else F.lit(True)
            )
            has_dummy = is_seen & (F.col(column) > F.lit(self.sizes[column].first))
            return F.when(has_dummy, F.concat(F.lit(f"{column}_"), column)).otherwise(
                ""
            )

        return F.array_remove(F.array(*map(get_dummy_name, DUMMY_COLUMNS)), "")

    def with_positions(self) -> DataFrame:
        """Return the table with ``value`` set to each level's index in code point order."""
        n_rows = sum(size.n_levels for size in self.sizes.values())
        return RangePartitioner(
            self.table, [], ["level"], ["column_name"], n_rows=n_rows
        ).number(self.table, "value")


def _compute_encoding_stats(
    sales_df: DataFrame,
    counted: Sequence[str] = (),
    averaged: Sequence[str] = (),
    medians: Sequence[MedianSearch] = (),
) -> tuple[DataFrame, dict]:
    """Compute per-level counts, per-level target means and each median's initial histogram in one pass."""
    null_level = F.lit(None).cast("string")
    null_bucket = F.lit(None).cast("bigint")
    bucket_searches = {f"{median.column}_bucket": median for median in medians}
    grouping_sets = [
        columns
        for columns in (
            list(counted),
            *([name] for name in (*averaged, *bucket_searches)),
        )
        if columns
    ]

    def build_stats_struct(
        key: str, column: str, level: Column, bucket: Column, value: Column
    ) -> Column:
        key_fields = {
            "column_name": F.when(F.grouping(key) == 0, column),
            "level": level,
            "bucket": bucket,
        }
        agg_fields = {
            "total": F.sum(value),
            "n_rows": F.count(value),
            "low": F.min(value),
            "high": F.max(value),
        }
        return F.struct(*alias_columns(key_fields | agg_fields))

    entries = {
        column: build_stats_struct(
            column, column, F.col(column), null_bucket, F.lit(0.0)
        )
        for column in counted
    }
    entries |= {
        column: build_stats_struct(
            column, column, F.col(column), null_bucket, F.col(TARGET)
        )
        for column in averaged
    }
    for key, median in bucket_searches.items():
        entries[key] = build_stats_struct(
            key,
            median.column,
            null_level,
            F.col(key),
            F.col(median.column).cast("double"),
        )

    def aggregate_batch(batch: list[list[str]]) -> DataFrame:
        keys = [name for grouping_set in batch for name in grouping_set]
        return bucketed_df.groupingSets(batch, *keys).agg(
            F.array(*map(entries.get, keys)).alias("entries")
        )

    bucketed_df = sales_df.withColumns(
        {key: median.bucket() for key, median in bucket_searches.items()}
    )
    batch_dfs = (
        aggregate_batch(grouping_sets[i : i + GROUPING_SETS_PER_PASS])
        for i in range(0, len(grouping_sets), GROUPING_SETS_PER_PASS)
    )
    final_aggs = {
        "value": F.try_divide(F.sum("total"), F.sum("n_rows")),
        "n_rows": F.sum("n_rows"),
    }
    stats_df = (
        reduce(
            DataFrame.union,
            (batch_df.select(F.inline("entries")) for batch_df in batch_dfs),
        )
        .filter("column_name IS NOT NULL AND (level IS NOT NULL OR bucket IS NOT NULL)")
        .groupBy(*LEVEL_KEY, "bucket")
        .agg(
            *alias_columns(final_aggs),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    bucket_struct = F.struct(
        "column_name", "bucket", F.col("n_rows").alias("n"), "low", "high"
    )
    histograms = F.collect_list(F.when(F.col("bucket").isNotNull(), bucket_struct))
    return stage_and_measure(
        stats_df,
        histograms=histograms,
        **_size_aggregates(stats_df, [*counted, *averaged]),
    )


def _size_aggregates(stats_df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build per-column size aggregates. ``n_bytes`` estimates the joined lookup: a level and two fixed-width values."""
    lookup_df = stats_df.select("level", "value", "n_rows")

    def build_size_struct(condition: Column) -> Column:
        first_level = F.min(F.when(condition, F.col("level")))
        n_bytes = estimate_size_bytes(lookup_df, condition)
        return F.struct(
            F.count_if(condition).alias("n_levels"),
            first_level.alias("first"),
            n_bytes.alias("n_bytes"),
        )

    return {
        column: build_size_struct(F.col("column_name") == column) for column in columns
    }


def fit_past_means(sales_df: DataFrame, column: str, output_column: str) -> Lookup:
    """Compute the mean sales amount over all prior days for each value of ``column`` and sale date."""
    grouped = sales_df.filter(F.col(column).isNotNull()).groupBy(column, "sale_date")
    daily_df = grouped.agg(
        F.sum(TARGET).alias("total"), F.count(TARGET).alias("n_amounts")
    )
    prior_days_window = (
        Window.partitionBy(column)
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean = F.try_divide(
        F.sum("total").over(prior_days_window),
        F.sum("n_amounts").over(prior_days_window),
    )
    return Lookup.of(
        daily_df.select(column, "sale_date", mean.alias(output_column)),
        [column, "sale_date"],
    )


def fit_medians(sales_df: DataFrame) -> dict[str, MedianSearch]:
    """Compute the median thresholds for the high-value and bulk purchase flags."""
    return exact_medians(sales_df, list(MEDIAN_FLAGS.values()))


def median_flag_columns(medians: Mapping[str, MedianSearch]) -> dict[str, Column]:
    """Return the high-value and bulk purchase flags. A null value or median yields 0."""
    return {
        name: flag(F.col(column) > F.lit(medians[column].value))
        for name, column in MEDIAN_FLAGS.items()
    }


class PackedLevels(NamedTuple):
    """Dictionary-encodes low-cardinality columns into one bigint. ``levels`` must be exhaustive; null has code 0."""

    levels: Mapping[str, list[str]]

    def pack(self, df: DataFrame) -> DataFrame:
        packed = F.lit(0).cast("bigint")
        for i, (column, levels) in enumerate(self.levels.items()):
            code = F.coalesce(
                F.array_position(_string_array_literal(levels), F.col(column)), F.lit(0)
            )
            packed += F.shiftleft(code, i * PACKED_BITS)
        return df.withColumn("_levels", packed).drop(*self.levels)

    def unpack(self, df: DataFrame) -> DataFrame:
        columns = {}
        for i, (column, levels) in enumerate(self.levels.items()):
            code = F.shiftright("_levels", i * PACKED_BITS) % 2**PACKED_BITS
            columns[column] = F.get(
                _string_array_literal([None, *levels]), code.cast("int")
            )
        return df.withColumns(columns).drop("_levels")


def _string_array_literal(values: Sequence[str | None]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


@dataclass(frozen=True)
class Encodings:
    """All fitted encodings. They are saved with the model so that new sales are encoded consistently."""

    levels: OneHotLevels
    means: MeanEncodings
    medians: Mapping[str, MedianSearch]

    @classmethod
    def fit(
        cls, sales_df: DataFrame, mean_encoded: Sequence[str] = MEAN_ENCODED_COLUMNS
    ) -> Encodings:
        medians = [MedianSearch(column) for column in MEDIAN_FLAGS.values()]
        stats_df, metrics = _compute_encoding_stats(
            sales_df, DUMMY_COLUMNS, mean_encoded, medians
        )

        def try_resolve_median(median: MedianSearch) -> bool:
            return median.narrow(
                sorted(
                    {
                        row
                        for row in metrics["histograms"]
                        if row.column_name == median.column
                    }
                )
            )

        complete_median_searches(
            sales_df, [median for median in medians if not try_resolve_median(median)]
        )
        levels = OneHotLevels.within(stats_df, metrics, DUMMY_COLUMNS)
        means = MeanEncodings.within(stats_df, metrics, mean_encoded)
        return cls(levels, means, {median.column: median for median in medians})

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        mean_encoded: Sequence[str] = MEAN_ENCODED_COLUMNS,
    ) -> Encodings:
        stats_df = spark.read.schema(LOOKUP_SCHEMA).parquet(path)
        medians = F.collect_list(
            F.when(
                F.col("kind") == "median", F.struct("column_name", "value", "n_rows")
            )
        )
        metrics = stats_df.agg(
            medians.alias("medians"),
            *alias_columns(_size_aggregates(stats_df, [*DUMMY_COLUMNS, *mean_encoded])),
        ).first()
        levels = OneHotLevels.within(stats_df, metrics, DUMMY_COLUMNS)
        means = MeanEncodings.within(stats_df, metrics, mean_encoded)
        return cls(
            levels,
            means,
            {row.column_name: MedianSearch(*row) for row in metrics.medians},
        )

    def save(self, path: str) -> DataFrame:
        """Write one row per dummy level, mean and median, and return the table as read back."""
        median_rows = [
            (median.column, "all", "median", median.value, median.n_values)
            for median in self.medians.values()
        ]
        levels_df = self.levels.with_positions().withColumn("kind", F.lit("dummy"))
        means_df = self.means.table.withColumn("kind", F.lit("mean"))
        medians_df = create_small_df(means_df.sparkSession, median_rows, LOOKUP_SCHEMA)
        return write_table(
            medians_df.unionByName(levels_df).unionByName(means_df), path
        )

    def apply(
        self,
        df: DataFrame,
        identity: Sequence[str] = SALE_KEY,
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the mean encodings and the median flags."""
        return self.means.attach(df, identity, keyed_like).withColumns(
            median_flag_columns(self.medians)
        )

    def packed_levels(self) -> PackedLevels:
        """Build a packer that is valid only for the sales used for fitting. Columns with invalid UTF-8 stay unpacked."""
        sizes = {**self.levels.sizes, **self.means.sizes}
        packable_columns = [
            name
            for name in (*DUMMY_COLUMNS, *MEAN_ENCODED_COLUMNS)
            if sizes[name].n_levels < 2**PACKED_BITS
        ]
        levels_df = self.levels.table.union(self.means.table).select(*LEVEL_KEY)
        level_rows = sorted(
            levels_df.filter(
                F.col("column_name").isin(packable_columns) & F.is_valid_utf8("level")
            ).collect()
        )
        levels = {
            column: [level for name, level in level_rows if name == column]
            for column in packable_columns
        }
        return PackedLevels(
            {
                column: values
                for column, values in levels.items()
                if len(values) == sizes[column].n_levels
            }
        )

    def unseen(self) -> Column:
        """Return the names of each row's columns whose value was unseen at fit time. Attach means and levels first."""
        columns = sorted([*self.means.sizes, *self.levels.sizes])
        names = [
            F.when(F.col(column).isNotNull() & F.col(f"{column}_seen").isNull(), column)
            for column in columns
        ]
        return F.array_compact(F.array(*names))
