"""Row numbers and lookback windows over groups of any size.

A standard window sends an entire group to one task, which fails for a skewed product with a third of all sales and for
a global time ordering. ``RangePartitioner`` splits the sorted table into evenly sized range partitions and assigns one
to each task, so a large group can span several partitions.

Sampling determines the partition boundaries but never affects results. The boundaries become literals in the query
plan, so a row's partition depends only on that row and is deterministic across passes and task retries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from tillcast.functions.values import flag
from tillcast.session import get_int_setting, get_shuffle_partitions

MIN_PARTITION_ROWS_SETTING = "spark.tillcast.minPieceRows"
MIN_PARTITION_ROWS = 10_000
# A task runs two sorts of its partition at once, which still fits in memory at this row count.
MAX_PIECE_ROWS = 1_500_000
MAX_PARTITIONS = 65_536

# The number of keys sampled per partition, and the number of partitions whose samples one task sorts.
SAMPLES_PER_PIECE = 1024
PIECES_PER_SAMPLE_TASK = 256

# Columns added by ``RangePartitioner.spread``. Overlap rows are included in a partition only as input to its windows.
PARTITION_COLUMN = "_piece"
OVERLAP_COLUMN = "_guest"
_KEY_COLUMN = "_key"


def target_partition_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target rows per partition: an even split across the shuffle partitions, clamped to the size limits."""
    avg_rows = min(ceil(n_rows / get_shuffle_partitions(spark)), MAX_PIECE_ROWS)
    return max(
        avg_rows,
        get_int_setting(spark, MIN_PARTITION_ROWS_SETTING, MIN_PARTITION_ROWS),
        ceil(n_rows / MAX_PARTITIONS),
    )


def get_last_n_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows of each group, with ``recency`` 1 on the final row. Nulls sort last.

    Spark applies a small limit in every map task before the shuffle. A larger limit is first applied to salted
    subgroups, so in either case no single task receives all rows of a large group.
    """

    def limit_per_group(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        recency_window = Window.partitionBy(*keys).orderBy(
            *map(F.desc_nulls_first, order_by)
        )
        return input_df.withColumn(
            "recency", F.row_number().over(recency_window)
        ).filter(F.col("recency") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df,
            *group_by,
            F.pmod(F.xxhash64(*order_by), F.lit(get_shuffle_partitions(spark))),
        )
    return limit_per_group(df, *group_by)


def count_preceding_rows(window: WindowSpec) -> Column:
    """Count the rows preceding the current row in a window over a range partition, excluding overlap rows."""
    return F.count_if(~F.col(OVERLAP_COLUMN)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def drop_overlap_rows(partitioned_df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns once the windows over ``RangePartitioner.spread`` are computed."""
    return partitioned_df.filter(~F.col(OVERLAP_COLUMN)).drop(
        PARTITION_COLUMN, OVERLAP_COLUMN
    )


class RangePartitioner:
    """Range-partitions ``df``, ordering each ``group_by`` group by ``order_by`` (nulls last), then the unique ``identity``.

    ``lookback_rows`` is the maximum number of preceding rows a window may read. Planning counts the rows, unless
    ``n_rows`` provides an estimate, and samples the key columns, so ``df`` should be read directly from a stored table.
    The methods accept any DataFrame with the same keys.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        identity: Sequence[str],
        group_by: Sequence[str] = (),
        lookback_rows: int = 0,
        n_rows: int | None = None,
    ):
        self._group = list(group_by)
        self._sort = [*order_by, *identity]
        self._reach = lookback_rows
        nulls_last_fields = [
            field
            for name in (*group_by, *order_by)
            for field in (F.isnull(name).alias(f"{name}_is_null"), name)
        ]
        sort_key = F.struct(*nulls_last_fields, *identity)
        # The boundaries have nullable fields. Cast the key once so Spark does not cast it in every comparison.
        self._key_type = df.select(sort_key).schema.toNullable()[0].dataType
        self._key = sort_key.cast(self._key_type)
        self._keyed = df.select(*group_by, *self._sort, self._key.alias(_KEY_COLUMN))
        self._cuts, self._overlaps = self._choose_cuts(
            identity, df.count() if n_rows is None else n_rows
        )
        self._search = self._search_steps()

    def keys_with_piece(self) -> DataFrame:
        """Return the key columns with each row's ``PARTITION_COLUMN``, without a shuffle."""
        return self._with_piece(self._keyed)

    def spread(
        self, df: DataFrame, extra_overlap_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition by key range, copying at least ``lookback_rows`` preceding rows into each partition as overlap.

        Any window whose partition keys include ``PARTITION_COLUMN`` then needs no further shuffle.
        Rows in ``extra_overlap_df`` must already have their partition ID set.
        """
        partitioned_df = self._with_piece(df.withColumn(_KEY_COLUMN, self._key))
        partition_id = F.col(PARTITION_COLUMN)
        if self._cuts and self._reach:
            in_overlap = self._in_group_of_cut(partition_id) & (
                F.col(_KEY_COLUMN) > F.get(self._keys(self._overlaps), partition_id)
            )
            overlap_flags = F.when(in_overlap, F.lit([False, True])).otherwise(
                F.lit([False])
            )
            partitioned_df = partitioned_df.withColumn(
                OVERLAP_COLUMN, F.explode(overlap_flags)
            ).withColumn(PARTITION_COLUMN, partition_id + flag(F.col(OVERLAP_COLUMN)))
        else:
            partitioned_df = partitioned_df.withColumn(OVERLAP_COLUMN, F.lit(False))
        partitioned_df = partitioned_df.drop(_KEY_COLUMN)
        if extra_overlap_df is not None:
            partitioned_df = partitioned_df.unionByName(
                extra_overlap_df.withColumn(OVERLAP_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        return (
            partitioned_df.repartitionById(len(self._cuts) + 1, PARTITION_COLUMN)
            if self._cuts
            else partitioned_df
        )

    def window(self) -> WindowSpec:
        """Return the window that orders each group's rows within a partition of the ``spread`` output."""
        return Window.partitionBy(*self._group, PARTITION_COLUMN).orderBy(
            *map(F.asc_nulls_last, self._sort)
        )

    def position(self) -> Column:
        """Return each ``spread`` row's zero-based position in its group. Requires an extra pass over the key columns."""
        prev_boundary_idx = F.col(PARTITION_COLUMN) - 1
        prior_row_count = F.get(
            _array_literal(self._group_sizes_at_cuts(), LongType()), prev_boundary_idx
        )
        offset = F.when(
            self._in_group_of_cut(prev_boundary_idx), prior_row_count
        ).otherwise(0)
        return offset + count_preceding_rows(self.window())

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's zero-based position in its group as column ``name``."""
        return drop_overlap_rows(self.spread(df).withColumn(name, self.position()))

    def _choose_cuts(
        self, identity: Sequence[str], n_rows: int
    ) -> tuple[list[dict], list[dict]]:
        """Return the sorted partition upper bounds and, for each, the key after which rows overlap the next partition.

        The two are ``lookback_rows`` sampled rows apart, which guarantees at least that many overlap rows for any sample.
        """
        partition_rows = target_partition_rows(self._keyed.sparkSession, n_rows)
        if n_rows <= partition_rows:
            return [], []
        samples_per_partition = max(
            min(SAMPLES_PER_PIECE, partition_rows), self._reach + 1
        )
        sample_df = self._keyed.filter(
            F.pmod(F.xxhash64(*identity), F.lit(partition_rows)) < samples_per_partition
        ).select(_KEY_COLUMN)
        n_tasks = ceil(n_rows / partition_rows / PIECES_PER_SAMPLE_TASK)
        sorted_df = sample_df.repartitionByRange(
            n_tasks, _KEY_COLUMN
        ).sortWithinPartitions(_KEY_COLUMN)
        # These ranks are consecutive within a task but have large gaps between tasks.
        ranked_df = sorted_df.withColumn("rank", F.monotonically_increasing_id() + 1)
        rank = F.col("rank")
        candidates_df = ranked_df.filter(
            (rank % samples_per_partition == 0)
            | ((rank + self._reach) % samples_per_partition == 0)
        )
        keys_by_rank = {
            r: json.loads(key)
            for r, key in candidates_df.select(rank, F.to_json(_KEY_COLUMN)).collect()
        }
        boundary_ranks = sorted(
            r
            for r in keys_by_rank
            if r % samples_per_partition == 0 and r - self._reach in keys_by_rank
        )
        if len(boundary_ranks) * partition_rows >= n_rows:
            # Drop the last boundary to avoid a tiny final partition.
            boundary_ranks.pop()
        return [keys_by_rank[r] for r in boundary_ranks], [
            keys_by_rank[r - self._reach] for r in boundary_ranks
        ]

    def _search_steps(self) -> list[Column]:
        """Build a binary search over the boundaries. Each step resolves one more bit of the row's partition ID."""
        partition_id = F.col(PARTITION_COLUMN)
        strides = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]
        midpoints = [
            self._keys(self._cuts[stride - 1 :: 2 * stride]) for stride in strides
        ]
        return [
            2 * partition_id + flag(F.get(keys, partition_id) < F.col(_KEY_COLUMN))
            for keys in midpoints
        ]

    def _with_piece(self, keyed_df: DataFrame) -> DataFrame:
        """Assign partition IDs with one projection per search step.

        A loop expression is not compiled and is several times slower.
        Do not filter on the result: Spark would inline every step into the next one.
        """
        return reduce(
            lambda df, step: df.withColumn(PARTITION_COLUMN, step),
            [F.lit(0), *self._search],
            keyed_df,
        )

    def _group_sizes_at_cuts(self) -> list[int]:
        """Return, for each boundary, the row count of its group up to and including the boundary."""
        if not self._cuts:
            return []
        partition_id = F.col(PARTITION_COLUMN)
        counts_by_partition = dict(
            self.keys_with_piece()
            .groupBy(F.when(self._in_group_of_cut(partition_id), partition_id))
            .count()
            .collect()
        )
        groups = [
            [boundary.get(name) for name in self._group] for boundary in self._cuts
        ]
        sizes: list[int] = []
        for index, group in enumerate(groups):
            sizes.append(
                counts_by_partition[index]
                + (sizes[-1] if index and group == groups[index - 1] else 0)
            )
        return sizes

    def _in_group_of_cut(self, boundary_idx: Column) -> Column:
        boundary = F.get(self._keys(self._cuts), boundary_idx)
        return reduce(
            and_,
            (boundary[name].eqNullSafe(F.col(name)) for name in self._group),
            boundary.isNotNull(),
        )

    def _keys(self, keys: Sequence[dict]) -> Column:
        return _array_literal(keys, self._key_type)


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array that Spark constant-folds into one literal. ``lit`` would make a JVM call for every value."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))
