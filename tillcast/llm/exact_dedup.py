"""Exact deduplication with skew-safe aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: within each input task, within salted groups, and across salts. Every stage
groups by the full text as well as its digest, so a digest collision can never merge different texts. After the first
stage, each text has at most one row per input task, however many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import text_or_empty
from tillcast.llm.skew import (
    KeySummary,
    task_salted_key,
    identity,
    select_documents_by_identity,
    with_unique_ids,
)

N_SALTS = 64

# Matches any run of ASCII whitespace except a single space. Skipping single spaces saves one replacement per word.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_GROUP_KEYS = ("digest", "variant")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame, salts: int = N_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``digest`` and ``identity``. Exactly one row per group is kept, even among fully identical rows. Null text is
    treated as empty, and texts are compared in full regardless of length. Non-null ids take precedence over null ids;
    a group with only null ids has a null ``keep_id``. Other columns are ignored, and empty input returns an empty result.
    """
    content = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    df = docs.select("doc_id", identity().alias("identity"), content.alias("content"))
    # Make the digest non-nullable, or Catalyst would recompute it just to filter nulls from the join input.
    df = df.withColumn("digest", F.concat_ws("", digest(F.col("content"))))
    groups = KeySummary.of(_aggregate_by_text(df, salts), _GROUP_KEYS)

    members = groups.attach(
        _with_variants(df, groups.table), task_salted_key("identity")
    )
    flagged = _with_kept_flag(
        members.drop("collides").withColumnRenamed("n_rows", "group_size")
    )
    return flagged.select(
        "doc_id", "keep_id", "group_size", "kept", "digest", "identity"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = N_SALTS) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns unchanged."""
    return select_documents_by_identity(
        docs, exact_duplicates(docs, salts).filter("kept")
    )


def _aggregate_by_text(df: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text. ``variant`` holds the text only when its digest collides."""
    # All rows in a task share one salt, so map-side partial aggregation removes every local duplicate.
    salted_groups = (
        df.select(
            "doc_id",
            "digest",
            "content",
            (F.spark_partition_id() % salts).alias("salt"),
        )
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n_rows"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n_rows").alias("n_rows"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
    )
    return groups.withColumn("variant", _variant_key()).drop("content")


def _with_variants(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``variant`` join key, retaining the text only for colliding digests."""
    collisions = groups.filter("collides").select("digest", "collides")
    if collisions.isEmpty():
        return df.withColumn("variant", F.lit("")).drop("content")
    return (
        df.join(collisions.distinct(), "digest", "left")
        .withColumn("variant", _variant_key())
        .drop("content")
    )


def _with_kept_flag(members: DataFrame) -> DataFrame:
    """Add ``kept``. Ties on a group's smallest id are broken by aggregation, so tied rows need not be co-located."""
    members = with_unique_ids(members, "serial")
    has_keep_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    is_candidate = has_keep_id & (F.col("group_size") > 1)
    tie_breaker = F.struct("identity", "serial")
    winners = (
        members.filter(is_candidate)
        .groupBy(*_GROUP_KEYS)
        .agg(F.min(tie_breaker).alias("winner"), F.count("*").alias("n_rows"))
    )
    if winners.filter(F.col("n_rows") > 1).isEmpty():
        return members.withColumn("kept", has_keep_id)
    candidates = KeySummary.of(winners, _GROUP_KEYS).attach(
        members.filter(is_candidate), spread_by="serial"
    )
    resolved = candidates.withColumn("kept", tie_breaker == F.col("winner")).drop(
        "winner", "n_rows"
    )
    return (
        members.filter(~is_candidate)
        .withColumn("kept", has_keep_id)
        .unionByName(resolved)
    )


def _variant_key() -> Column:
    return F.when(F.col("collides"), F.col("content")).otherwise("")
