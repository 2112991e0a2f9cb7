"""Group hash buckets into size-limited comparison tasks without enumerating or dropping candidate pairs.

A bucket's hub is the smallest node that has it as a home bucket. Buckets with the same hub are merged into one
neighbourhood, so near-duplicates that share most of their buckets are shuffled once. Large neighbourhoods are split
into blocks, and each pair of blocks forms a tile that is processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.skew import KeySummary
from tillcast.sources.scratch import materialize

TILE_KEYS = ("hub", "low_block", "high_block")


def build_neighbourhoods(assignments: DataFrame) -> DataFrame:
    """Return one row per neighbourhood member, with columns ``hub``, ``node`` and ``load``.

    Each row of ``assignments`` maps a ``node`` to a ``bucket``. ``is_home`` distinguishes home buckets from probed
    ones, and ``load`` is the fraction of a block that the node occupies. Buckets that have a single node or are only
    probed are skipped.
    """
    hub = F.min(F.when(F.col("is_home"), F.col("node"))).alias("hub")
    buckets = assignments.groupBy("bucket").agg(hub, F.count("*").alias("n_rows"))
    shared_buckets = KeySummary.of(
        buckets.filter((F.col("n_rows") > 1) & F.col("hub").isNotNull()), ["bucket"]
    )
    return materialize(
        shared_buckets.attach(assignments, spread_by="node")
        .groupBy("hub", "node")
        .agg(F.max("load").alias("load"))
    )


def in_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into ``n_blocks`` blocks and add each member's ``block``.

    Members flagged by the optional ``settled`` column do not need to be compared with each other. They are assigned to
    the blocks after the first ``n_open``. Neighbourhoods with only settled members are dropped.
    """
    is_settled = F.col("settled") if "settled" in members.columns else F.lit(False)
    n_open = F.ceil(F.sum(F.when(is_settled, 0).otherwise(F.col("load"))))
    n_settled = F.ceil(F.sum(F.when(is_settled, F.col("load")).otherwise(0)))
    block_counts = members.groupBy("hub").agg(
        n_open.alias("n_open"),
        (n_open + n_settled).alias("n_blocks"),
        F.count("*").alias("n_rows"),
    )
    joined = KeySummary.of(block_counts.filter(F.col("n_open") > 0), ["hub"]).attach(
        members, spread_by="node"
    )
    member_hash = F.xxhash64("hub", "node")
    settled_block = F.col("n_open") + F.pmod(
        member_hash, F.col("n_blocks") - F.col("n_open")
    )
    return joined.withColumn(
        "block",
        F.when(is_settled, settled_block).otherwise(F.pmod(member_hash, "n_open")),
    ).drop("n_rows")


def in_tiles(members: DataFrame) -> DataFrame:
    """Replicate each ``in_blocks`` row to every tile (``TILE_KEYS``) that includes its block.

    Each pair of members that needs comparing is assigned to exactly one tile.
    """
    n_partners = F.when(F.col("block") < F.col("n_open"), F.col("n_blocks")).otherwise(
        F.col("n_open")
    )
    exploded = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tiled = exploded.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    return tiled.drop("partner", "n_open", "n_blocks")
