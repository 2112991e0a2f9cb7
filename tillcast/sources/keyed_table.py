"""Upserts on plain Parquet. Tables are bucketed by key, and a commit reads and rewrites only the affected buckets."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.errors import TillcastError
from tillcast.functions.values import all_not_null
from tillcast.session import get_int_setting, get_shuffle_partitions
from tillcast.sources.folders import glob_paths, read_text, get_total_bytes, write_text
from tillcast.sources.key_filter import split_by_bloom_filter
from tillcast.sources.outputs import Output
from tillcast.sources.tables import build_writer

# When the average bucket exceeds this size, the table is rebucketed into GROWTH_FACTOR times as many buckets.
BUCKET_BYTES_SETTING = "spark.tillcast.bucketBytes"
BUCKET_BYTES = 256 * 1024 * 1024
GROWTH_FACTOR = 4

# A new table's buckets start at this fraction of the size limit, so that a task can sort one in memory.
INITIAL_BUCKET_FRACTION = 1 / 16

# Manifest key for all rows of a table that has not been bucketed yet.
UNBUCKETED = "all"


def upsert_rows(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing_df`` with the rows of ``changes_df`` upserted on ``keys``."""
    candidates_df, unmatched_df = split_by_bloom_filter(existing_df, changes_df, keys)
    false_positives_df = candidates_df.join(
        changes_df.select(*keys), list(keys), "left_anti"
    )
    return unmatched_df.unionByName(false_positives_df).unionByName(
        changes_df, allowMissingColumns=True
    )


class _BucketManifest(NamedTuple):
    """Table metadata for one commit: each non-empty bucket's path relative to the output root and its size in bytes."""

    schema: dict
    n_buckets: int
    buckets: dict[str, tuple[str, int]]


class KeyedTable:
    """A copy-on-write table with one row per key. Reads are plain scans regardless of the number of upserts.

    Rows with the same value of ``locality``, an expression over the keys, share a bucket, so choose one that clusters
    the rows of a typical batch of changes. Upserting a row that fails the ``keep`` predicate deletes its key.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        keys: Sequence[str],
        keep: Column | None = None,
        locality: Column | None = None,
    ):
        self.output = output
        self.name = name
        self.keys = list(keys)
        self._keep = F.lit(True) if keep is None else keep
        bucket_columns = map(F.col, keys) if locality is None else [locality]
        self._hash = F.xxhash64(*(column.cast("string") for column in bucket_columns))

    def write_whole(
        self, commit_dir: str, df: DataFrame, n_buckets: int | None = None
    ) -> None:
        """Overwrite the table with ``df`` as part of the commit being written to ``commit_dir``."""
        empty_manifest = _BucketManifest(
            df.schema.jsonValue(),
            n_buckets or get_shuffle_partitions(self.output.spark),
            {},
        )
        self._write(
            commit_dir,
            df.select("*", self._bucket(empty_manifest)).hint("rebalance", "bucket"),
            empty_manifest,
        )

    def start_with(self, commit_dir: str, df: DataFrame) -> None:
        """Initialize the table like ``write_whole``, but avoid a shuffle by deferring bucketing to the first upsert."""
        spark = self.output.spark
        path = f"{commit_dir}/{self.name}"
        build_writer(df.filter(self._keep)).parquet(path)
        n_bytes = get_total_bytes(spark, [path])
        n_buckets = max(
            get_shuffle_partitions(spark),
            ceil(n_bytes / (self._bucket_bytes() * INITIAL_BUCKET_FRACTION)),
        )
        self._describe(
            path,
            _BucketManifest(
                df.schema.jsonValue(),
                n_buckets,
                {UNBUCKETED: (self._below_root(path), n_bytes)},
            ),
        )

    def upsert(self, commit_dir: str, changes_df: DataFrame) -> None:
        """Upsert rows in the commit being written to ``commit_dir``. ``changes_df`` is evaluated multiple times."""
        manifest = self._layout()
        needs_rebucketing = (
            sum(n_bytes for _, n_bytes in manifest.buckets.values())
            > manifest.n_buckets * self._bucket_bytes()
        )
        affected_buckets = (
            set(manifest.buckets)
            if needs_rebucketing
            else self._buckets_of(changes_df, manifest)
        )
        unchanged_buckets = {
            bucket: entry
            for bucket, entry in manifest.buckets.items()
            if bucket not in affected_buckets
        }
        base_manifest = _BucketManifest(
            manifest.schema,
            manifest.n_buckets * (GROWTH_FACTOR if needs_rebucketing else 1),
            unchanged_buckets,
        )
        self._write(
            commit_dir,
            self._merged(
                self._scan(manifest, affected_buckets), changes_df, base_manifest
            ),
            base_manifest,
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        manifest = self._layout()
        return self._scan(manifest, manifest.buckets)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``, scanning only the buckets for those keys."""
        manifest = self._layout()
        keys_df = df.select(*self.keys)
        buckets = self._buckets_of(keys_df, manifest) & set(manifest.buckets)
        existing_df = self._scan(manifest, buckets)
        n_bytes = sum(manifest.buckets[bucket][1] for bucket in buckets)
        if (
            UNBUCKETED in buckets
            or n_bytes > self._bucket_bytes() * INITIAL_BUCKET_FRACTION
        ):
            existing_df, _ = split_by_bloom_filter(existing_df, keys_df, self.keys)
        return existing_df.join(keys_df.distinct(), self.keys, "left_semi")

    def _merged(
        self, existing_df: DataFrame, changes_df: DataFrame, manifest: _BucketManifest
    ) -> DataFrame:
        """Merge like ``upsert_rows``, partitioned by ``bucket``. The bucketing shuffle also co-locates equal keys."""
        is_change = F.col("_is_change")
        old_df = existing_df.withColumn("_is_change", F.lit(False))
        new_df = changes_df.withColumn("_is_change", F.lit(True))
        combined_df = old_df.unionByName(new_df, allowMissingColumns=True).select(
            "*", self._bucket(manifest)
        )
        has_change = F.max(is_change).over(
            Window.partitionBy("bucket", *self.keys)
        ) & all_not_null(self.keys)
        flagged_df = combined_df.repartitionById(
            manifest.n_buckets, "bucket"
        ).withColumn("_stays", is_change | ~has_change)
        return flagged_df.filter("_stays").drop("_is_change", "_stays")

    def _bucket_bytes(self) -> int:
        return get_int_setting(self.output.spark, BUCKET_BYTES_SETTING, BUCKET_BYTES)

    def _layout(self) -> _BucketManifest:
        if not self.output.holds(f"{self.name}.json"):
            raise TillcastError(f"{self.output.root} holds no table named {self.name}")
        return _BucketManifest(
            **json.loads(
                read_text(self.output.spark, f"{self.output.latest()}/{self.name}.json")
            )
        )

    def _bucket(self, manifest: _BucketManifest) -> Column:
        return F.pmod(self._hash, F.lit(manifest.n_buckets)).cast("int").alias("bucket")

    def _buckets_of(self, df: DataFrame, manifest: _BucketManifest) -> set[str]:
        if UNBUCKETED in manifest.buckets:
            return {UNBUCKETED}
        return {
            str(bucket)
            for (bucket,) in df.select(self._bucket(manifest)).distinct().collect()
        }

    def _scan(self, manifest: _BucketManifest, buckets: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.output.root}/{manifest.buckets[bucket][0]}"
            for bucket in buckets
            if bucket in manifest.buckets
        ]
        return self.output.spark.read.schema(
            StructType.fromJson(manifest.schema)
        ).parquet(*paths)

    def _write(
        self, commit_dir: str, bucketed_df: DataFrame, base_manifest: _BucketManifest
    ) -> None:
        """Write the rows partitioned by ``bucket``, then a manifest that adds those buckets to ``base_manifest``."""
        spark = self.output.spark
        path = f"{commit_dir}/{self.name}"
        build_writer(bucketed_df.filter(self._keep)).parquet(path, partitionBy="bucket")
        buckets = dict(base_manifest.buckets)
        for bucket_path in glob_paths(spark, f"{path}/bucket=*"):
            bucket = bucket_path.rpartition("=")[2]
            buckets[bucket] = (
                f"{self._below_root(path)}/bucket={bucket}",
                get_total_bytes(spark, [bucket_path]),
            )
        self._describe(path, base_manifest._replace(buckets=buckets))

    def _below_root(self, path: str) -> str:
        return path.removeprefix(f"{self.output.root}/")

    def _describe(self, path: str, manifest: _BucketManifest) -> None:
        write_text(self.output.spark, f"{path}.json", json.dumps(manifest._asdict()))
