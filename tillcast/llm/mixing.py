"""Source mixing to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents a fractional expected copy count. Word budget is transferred at random
within pairs of documents so that one count becomes an integer, preserving the pair's total words and each expected
value. Each group's fractional residual is rounded at the next level of a tree, so a source ends up within one document
of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.llm.columns import nested_literal, row_hash, word_count
from tillcast.llm.skew import KeySummary, task_salted_key, numbered
from tillcast.operators.joins import Lookup
from tillcast.sources.scratch import materialize, stage_and_measure

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


class MixConfig(NamedTuple):
    """Mix settings: target ``volume`` times the corpus word count, with at most ``max_copies`` copies per document.

    ``fan_in`` is the maximum number of documents per node of the rounding tree.
    """

    volume: float = 1.5
    max_copies: int = 2
    fan_in: int = 256
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source get the ``default`` weight."""

    def add_weight(sources: DataFrame) -> DataFrame:
        mapped_weight = F.try_element_at(
            nested_literal(dict(weights), "map<string, double>"), F.col("source")
        )
        return sources.withColumn("weight", F.coalesce(mapped_weight, F.lit(default)))

    return add_weight


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weight(sources: DataFrame) -> DataFrame:
        ranked, _ = numbered(
            sources, [F.col("source").isNull().cast("int"), F.col("source")], "rank"
        )
        index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(nested_literal(list(weights), "array<double>"), index)
        ).drop("rank")

    return add_weight


def plan_mix(
    docs: DataFrame, weighting: Weighting, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Sizes and targets are in words.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (per source),
    ``copies`` and ``fingerprint``, a hash of id, source and text. Duplicate rows count as separate documents. A null
    source is treated as its own source, and ids may be null or duplicated. A null or empty text has size 0 and is
    rounded independently; long texts are never split. A source with no words or no positive weight gets no copies.
    The result does not depend on partitioning or other columns, and empty input returns an empty result.
    """
    if config.fan_in < 2 or config.volume < 0 or config.max_copies < 0:
        raise TillcastError(
            "a mix needs a fan-in of 2 or more, and neither volume nor copies can be negative"
        )
    size = word_count(F.col("text")).alias("size")
    sizes = materialize(
        docs.select("doc_id", "source", _source_key(), _fingerprint(), size)
    )
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources, stats = stage_and_measure(
        weighting(materialize(totals)), size=F.sum("source_size"), most=F.max("n_docs")
    )

    target = _allocate_budget(
        sources, config.volume * (stats["size"] or 0), config.max_copies
    )
    targets = Lookup.of(
        sources.select("source_key", "source_size", "n_docs", target.alias("target")),
        ["source_key"],
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Consecutive positions distribute a source's rows evenly across its leaf nodes, even if the rows are identical.
    indexed, _ = numbered(sizes, _sort_keys(), "position")
    leaf = F.col("position") % F.ceil(F.col("n_docs") / config.fan_in)
    leaves = targets.attach(indexed, ["position"], keyed_like=sizes).withColumns(
        {"copies": expected_copies, "node": leaf}
    )
    rounded = _round_hierarchically(leaves, stats["most"] or 0, config).withColumn(
        "copies", F.col("copies").cast("int")
    )
    return rounded.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "fingerprint"
    )


def mix_documents(
    docs: DataFrame, weighting: Weighting, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, leaving all columns unchanged.

    Planned copies are distributed as evenly as possible among rows with the same id, source and text.
    """
    plan = plan_mix(docs, weighting, config)
    counts = plan.groupBy(_source_key(), "fingerprint").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    summary = KeySummary.of(
        counts.filter(F.col("copies") > 0), ["source_key", "fingerprint"]
    )
    packed = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        _fingerprint(),
        row_hash(docs).alias("row_hash"),
    )
    sampled = summary.attach(packed, task_salted_key("row_hash")).withColumn(
        "turn", F.lit(0)
    )

    is_uneven = F.col("copies") % F.col("n_rows") > 0
    if not summary.table.filter(is_uneven).isEmpty():
        duplicates, _ = numbered(
            materialize(sampled.filter(is_uneven)),
            [*_sort_keys(), F.col("row_hash")],
            "turn",
        )
        sampled = sampled.filter(~is_uneven).unionByName(duplicates)
    copies_per_row = F.expr("(copies + turn % n_rows) div n_rows").cast("int")
    return sampled.select(
        "row", F.explode(F.array_repeat(F.lit(0), copies_per_row))
    ).select("row.*")


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving expected values and the sum of ``probs * sizes``."""
    probs = np.where(sizes > 0, probs, rng.random(len(probs)) < probs)
    while len(fractional_idx := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left = fractional_idx[:-1:2]
        right = fractional_idx[1::2]
        allocated = probs * sizes
        headroom = (1 - probs) * sizes
        gain = np.minimum(headroom[left], allocated[right])
        loss = np.minimum(allocated[left], headroom[right])
        left_gains = rng.random(len(left)) * (gain + loss) < loss
        recipient = np.where(left_gains, left, right)
        donor = np.where(left_gains, right, left)
        transferred = np.where(left_gains, gain, loss)
        probs[recipient] = 1 - (headroom[recipient] - transferred) / sizes[recipient]
        probs[donor] = (allocated[donor] - transferred) / sizes[donor]
    return probs


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _fingerprint() -> Column:
    return F.xxhash64("doc_id", "source", "text").alias("fingerprint")


def _sort_keys() -> list[Column]:
    return [F.xxhash64("source_key"), F.col("fingerprint")]


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their cap."""
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_n_active = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, active_weight, n_active = sources.agg(
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(~is_capped),
        ).first()
        if not active_weight or n_active == prev_n_active:
            return F.least(weight * words_per_weight, cap)
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0.0)) / active_weight
        )
        prev_n_active = n_active


def _round_hierarchically(
    unrounded: DataFrame, max_source_docs: int, config: MixConfig, level: int = 0
) -> DataFrame:
    """Round copy counts within each ``node``, then pass its remaining fractional document to the parent node."""
    is_root = max_source_docs <= config.fan_in ** (level + 1)

    def round_node(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        probs, base_copies = np.modf(table["copies"].to_numpy())
        rng = np.random.default_rng([config.seed, level, table["position"][0].as_py()])
        probs = pivotal_round(probs, table["size"].to_numpy(), rng)
        if is_root:
            probs = rng.random(len(probs)) < probs
        return table.set_column(
            table.column_names.index("copies"), "copies", pa.array(base_copies + probs)
        )

    rounded = unrounded.groupBy("source_key", "node").applyInArrow(
        round_node, unrounded.schema.toNullable()
    )
    if is_root:
        return rounded
    rounded = materialize(rounded)
    is_integer = F.col("copies") == F.floor("copies")
    residuals = rounded.filter(~is_integer).withColumn(
        "node", F.expr(f"node div {config.fan_in:d}")
    )
    return rounded.filter(is_integer).unionByName(
        _round_hierarchically(residuals, max_source_docs, config, level + 1)
    )
