"""Chronological training and validation splits. Training rows always precede validation rows to prevent leakage."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.functions.values import flag
from tillcast.operators.ordering import RangePartitioner
from tillcast.operators.series import get_complete_sales
from tillcast.operators.time_order import day_number, collect_day_ranges
from tillcast.schema import SALE_KEY, TIME_ORDER
from tillcast.sources.scratch import stage_and_measure

TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5


class TrainTestSplit(NamedTuple):
    """Rows labelled 'train' or 'test' in ``side``, with each set's size and the key predicate that splits them."""

    rows: DataFrame
    n_train: int
    n_test: int
    is_train: Column
    keys: Sequence[str] = ()

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("side = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("side = 'test'")


def validate_test_fraction(test_fraction: float) -> float:
    """Return ``test_fraction``, raising ``TillcastError`` unless it is strictly between 0 and 1."""
    if not 0 < test_fraction < 1:
        raise TillcastError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    return test_fraction


def get_train_size(n_rows: int, test_fraction: float = TEST_FRACTION) -> int:
    """Return the number of training rows out of ``n_rows``."""
    return int(n_rows * (1 - validate_test_fraction(test_fraction)))


def validate_n_folds(n_folds: int) -> int:
    """Return ``n_folds``, raising ``TillcastError`` if it is less than 2."""
    if n_folds < 2:
        raise TillcastError(f"cross-validation needs at least 2 folds, not {n_folds}")
    return n_folds


def fold_starts(n_rows: int, n_folds: int) -> range:
    """Return the start positions of the validation blocks, stepping by block size. Empty if there are too few rows."""
    block_size = n_rows // (validate_n_folds(n_folds) + 1)
    return (
        range(n_rows - n_folds * block_size, n_rows, block_size)
        if block_size
        else range(0)
    )


class TimeSeriesSplitter:
    """Split dated sales ordered by date, product and identity. The input is staged once unless ``is_stored`` is set."""

    def __init__(
        self, df: DataFrame, identity: Sequence[str] = SALE_KEY, is_stored: bool = False
    ):
        if is_stored:
            self.rows, self.n_rows = df, df.count()
        else:
            self.rows, metrics = stage_and_measure(df, n_rows=F.count("*"))
            self.n_rows = metrics["n_rows"]
        self.keys = [*TIME_ORDER, *identity]
        self._identity = identity

    @classmethod
    def of_complete_sales(
        cls, sales: DataFrame, columns: Sequence[str] = ()
    ) -> TimeSeriesSplitter:
        """Create a splitter over the complete sales, keeping only their keys and ``columns``."""
        return cls(
            get_complete_sales(sales).select(
                *dict.fromkeys([*SALE_KEY, *TIME_ORDER, *columns])
            )
        )

    def numbered(self) -> DataFrame:
        """Return the rows with their zero-based ``position`` in time order."""
        return RangePartitioner(
            self.rows, TIME_ORDER, self._identity, n_rows=self.n_rows
        ).number(self.rows, "position")

    def in_blocks(self, starts: Sequence[int]) -> DataFrame:
        """Return the rows with a ``block`` index that begins at 0 and increments at each position in ``starts``.

        Daily row counts locate the day on which each block starts. Only the keys on those days need sorting, which
        avoids shuffling the full table.
        """
        starts = [start for start in starts if start < self.n_rows]
        return self.rows.withColumn(
            "block", sum(map(flag, self._is_at_or_after(starts)), F.lit(0))
        )

    def _is_at_or_after(self, positions: Sequence[int]) -> list[Column]:
        if not positions:
            return []
        day_ranges = collect_day_ranges(self.rows, F.count("*"))
        boundary_days = [
            day_ranges[
                bisect_right(day_ranges, position, key=lambda day: day.first_position)
                - 1
            ]
            for position in positions
        ]
        boundaries = [
            (day.day_no, position - day.first_position)
            for day, position in zip(boundary_days, positions, strict=True)
        ]

        day_no = day_number()
        intraday_order = ["product_id", *self._identity]
        keys_df = self.rows.filter(
            day_no.isin([day.day_no for day in boundary_days])
        ).select(day_no.alias("day_no"), *intraday_order)
        n_keys = sum(day.n_rows for day in set(boundary_days))
        numbered = RangePartitioner(
            keys_df, ["product_id"], self._identity, ["day_no"], n_rows=n_keys
        ).number(keys_df, "place")
        is_boundary = reduce(
            or_,
            (
                (F.col("day_no") == day) & (F.col("place") == offset)
                for day, offset in boundaries
            ),
        )
        boundary_rows = {
            (row.day_no, row.place): row
            for row in numbered.filter(is_boundary).collect()
        }

        def get_boundary_key(boundary: tuple[int, int]) -> Column:
            return F.struct(
                *(
                    F.lit(boundary_rows[boundary][name]).cast(dtype).alias(name)
                    for name, dtype in keys_df.dtypes
                )
            )

        return [
            F.struct(day_no.alias("day_no"), *intraday_order)
            >= get_boundary_key(boundary)
            for boundary in boundaries
        ]

    def split(self, test_fraction: float = TEST_FRACTION) -> TrainTestSplit:
        """Hold out the last ``test_fraction`` of rows for testing. The split point may fall within a day."""
        n_train = get_train_size(self.n_rows, test_fraction)
        (is_test,) = (
            self._is_at_or_after([n_train]) if n_train < self.n_rows else [F.lit(False)]
        )
        return self._split(self.rows, ~is_test, n_train, self.n_rows - n_train)

    def folds(self, n_folds: int = DEFAULT_FOLDS) -> list[TrainTestSplit]:
        """Return expanding-window cross-validation folds.

        Each fold tests on one of the last ``n_folds`` equal-sized blocks and trains on all earlier rows.
        """
        starts = fold_starts(self.n_rows, n_folds)
        boundary_predicates = self._is_at_or_after(starts)
        return [
            self._split(
                self.rows.filter(~is_after_test), ~is_after_train, start, starts.step
            )
            for start, is_after_train, is_after_test in zip(
                starts,
                boundary_predicates,
                [*boundary_predicates[1:], F.lit(False)],
                strict=False,
            )
        ]

    def _split(
        self, df: DataFrame, is_train: Column, n_train: int, n_test: int
    ) -> TrainTestSplit:
        split_df = df.withColumn("side", F.when(is_train, "train").otherwise("test"))
        return TrainTestSplit(split_df, n_train, n_test, is_train, self.keys)
