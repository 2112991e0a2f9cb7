"""Compute exact medians without sorting or collecting the values.

Spark's ``median`` keeps every distinct value in one buffer. Here each pass builds a bounded histogram, and the next
pass refines only the bucket that contains the median. Amounts with cent precision take two passes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# The first histogram is logarithmic, so it needs no prior range and has under 100,000 buckets for all doubles.
BUCKETS_PER_LOG_UNIT = 64
BUCKETS_PER_REFINEMENT = 16_384


@dataclass
class MedianSearch:
    """The state of one column's median search. ``value`` stays None if the column has no non-null values."""

    column: str
    value: float | None = None
    n_values: int = 0
    _range: tuple[float, float] | None = None
    _n_below_range: int = 0

    def bucket(self) -> Column:
        """Return each row's bucket in the next histogram, or null if its value is outside the search range."""
        value = F.col(self.column).cast("double")
        if self._range is None:
            return F.floor(
                F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT
            )
        low, high = self._range
        return F.when(
            value.between(low, high),
            F.floor((value - low) / (high - low) * BUCKETS_PER_REFINEMENT),
        )

    def narrow(self, histogram: Sequence[Row]) -> bool:
        """Narrow the search range using a histogram sorted by bucket, and return whether the search is complete."""
        if not histogram:
            return True
        start_ranks = list(
            accumulate((bucket.n for bucket in histogram), initial=self._n_below_range)
        )
        if self._range is None:
            self.n_values = start_ranks[-1]
        lower_idx, upper_idx = (
            bisect_right(start_ranks, rank) - 1
            for rank in ((self.n_values - 1) // 2, self.n_values // 2)
        )
        median_bucket = histogram[lower_idx]
        if lower_idx != upper_idx:
            self.value = median_bucket.high / 2 + histogram[upper_idx].low / 2
        elif median_bucket.low == median_bucket.high:
            self.value = median_bucket.low
        else:
            self._range, self._n_below_range = (
                median_bucket.low,
                median_bucket.high,
            ), start_ranks[lower_idx]
        return self.value is not None


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, MedianSearch]:
    """Compute each column's interpolated median in shared passes. Nulls are ignored; other values must be finite."""
    medians = {column: MedianSearch(column) for column in columns}
    complete_median_searches(df, list(medians.values()))
    return medians


def complete_median_searches(df: DataFrame, pending: list[MedianSearch]) -> None:
    """Run histogram passes over ``df`` until every pending search is complete."""
    while pending:
        entries = [
            F.struct(
                F.col(median.column).cast("double").alias("value"),
                median.bucket().alias("bucket"),
            )
            for median in pending
        ]
        buckets = sorted(
            df.select(F.posexplode(F.array(*entries)).alias("search", "entry"))
            .filter(F.col("entry.bucket").isNotNull())
            .groupBy("search", "entry.bucket")
            .agg(
                F.count("*").alias("n"),
                F.min("entry.value").alias("low"),
                F.max("entry.value").alias("high"),
            )
            .collect()
        )
        pending = [
            median
            for search_idx, median in enumerate(pending)
            if not median.narrow(
                [bucket for bucket in buckets if bucket.search == search_idx]
            )
        ]
