"""Atomic commits that keep output consistent when a job is interrupted, rerun or run in batches.

Jobs never overwrite data. Each writes all its tables to a new numbered directory and then adds a commit marker;
readers see only committed directories. Cleanup of old and uncommitted directories is left to storage retention policies.

``_attempts/N`` points to the directory of the latest attempt at commit N, so commits are found by number without
listing directories.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import TillcastError
from tillcast.sources.folders import exists, read_text, touch, write_text
from tillcast.sources.scratch import create_scratch_folder

COMMIT_MARKER = "_COMMITTED"


class Output:
    """A single-writer store for the commits under an output directory. ``root`` defaults to a scratch directory.

    Commit numbers are consecutive and start at 0 or 1. ``last_number`` is the latest, or -1 if there are no commits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)
        self.last_number = self._find_last_commit() if root else -1

    @property
    def has_commits(self) -> bool:
        """Whether the store has at least one completed commit."""
        return self.last_number >= 0

    def folder_of(self, commit_number: int) -> str:
        """Return the directory of the given commit."""
        return f"{self.root}/{read_text(self.spark, self._attempt(commit_number))}"

    def latest(self) -> str:
        """Return the directory of the latest commit."""
        if not self.has_commits:
            raise TillcastError(f"no job has finished writing to {self.root}")
        return self.folder_of(self.last_number)

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[str]:
        """Yield a new directory, and commit it if the block exits without an exception."""
        commit_number = self.last_number + 1 if commit_number is None else commit_number
        name = f"{commit_number:010d}-{uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        write_text(self.spark, self._attempt(commit_number), name)
        touch(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}")
        self.last_number = commit_number

    def holds(self, name: str) -> bool:
        """Return whether the latest commit contains the named table, or False if there are no commits."""
        return self.has_commits and exists(self.spark, f"{self.latest()}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table from the latest commit."""
        return self.spark.read.parquet(f"{self.latest()}/{name}")

    def _attempt(self, commit_number: int) -> str:
        return f"{self.root}/_attempts/{commit_number}"

    def _is_committed(self, commit_number: int) -> bool:
        was_attempted = exists(self.spark, self._attempt(commit_number))
        return was_attempted and exists(
            self.spark, f"{self.folder_of(commit_number)}/{COMMIT_MARKER}"
        )

    def _find_last_commit(self) -> int:
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return 0 if self._is_committed(0) else -1
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2,
                key=lambda n: not self._is_committed(n),
            )
            - 1
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that each commit appends to, starting at commit 1.

    Compaction is tiered: every ``merge_every`` commits are merged, as are every ``merge_every`` merged outputs. A
    million commits are therefore read from fewer than a hundred directories, and no row is written more than four times.
    """

    output: Output
    name: str
    merge_every: int = 32

    def append(self, commit_dir: str, df: DataFrame) -> None:
        """Append ``df`` as part of the commit being written to ``commit_dir``."""
        df.write.parquet(f"{commit_dir}/{self.name}")
        commit_number = max(self.output.last_number, 0) + 1
        if paths_to_compact := self._paths(
            after=commit_number - self._span(commit_number)
        ):
            merged_df = self.output.spark.read.schema(df.schema).parquet(
                f"{commit_dir}/{self.name}", *paths_to_compact
            )
            merged_df.write.parquet(f"{commit_dir}/{self.name}_merged")

    def read(self, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from all commits."""
        spark = self.output.spark
        paths = self._paths(after=0)
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else spark.createDataFrame([], schema)
        )

    def _span(self, commit_number: int) -> int:
        """Return the number of commits compacted into this commit, including itself."""
        return (
            1
            if commit_number % self.merge_every
            else self.merge_every * self._span(commit_number // self.merge_every)
        )

    def _paths(self, after: int) -> list[str]:
        paths, commit_number = [], self.output.last_number
        while commit_number > after:
            span = self._span(commit_number)
            paths.append(
                f"{self.output.folder_of(commit_number)}/{self.name}{'_merged' if span > 1 else ''}"
            )
            commit_number -= span
        return paths
