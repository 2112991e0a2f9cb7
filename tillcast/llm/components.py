"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.skew import KeySummary
from tillcast.sources.scratch import materialize, stage_and_measure

EDGE_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node with ``component_id``, the smallest node in its component.

    ``edges`` has columns ``node`` and ``other``. In each iteration, a node's parent is its smallest neighbour. Edges to
    a parent are redirected to the grandparent, all other edges move to their endpoints' parents (Liu and Tarjan, 2019),
    and each task contracts its local edges, until only stars remain. The edge count never grows and the iteration count
    is roughly logarithmic. Each iteration is materialised, so recovering from a lost executor is cheap.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges, metrics = stage_and_measure(
        oriented_edges.filter("node <> other"), n_links=F.count("*")
    )
    # The session's partition count is sized for the corpus. Edges are far smaller, so use fewer partitions to reduce
    # the task overhead of each iteration.
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        ceil(metrics["n_links"] / EDGES_PER_TASK),
    )
    while True:
        edges = materialize(
            edges.distinct()
            .coalesce(n_partitions)
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        endpoints = edges.unionByName(
            edges.select(F.col("other").alias("node"), "other")
        )
        degrees = endpoints.groupBy("node").agg(
            F.min("other").alias("parent"), F.count("*").alias("n_rows")
        )
        nodes = KeySummary.of(degrees.coalesce(n_partitions), ["node"])
        if nodes.table.filter(
            (F.col("parent") != F.col("node")) & (F.col("n_rows") > 1)
        ).isEmpty():
            return nodes.table.select("node", F.col("parent").alias("component_id"))

        new_endpoint = F.when(
            F.col("parent") == F.col("other"), F.col("node")
        ).otherwise(F.col("parent"))
        partly_relabelled = nodes.attach(edges, spread_by="other").select(
            F.col("other").alias("node"), new_endpoint.alias("other")
        )
        edges = nodes.attach(partly_relabelled, spread_by="other").select(
            F.col("parent").alias("node"), "other"
        )


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id``, which defaults to the row's own id, and ``kept``, which is true where the two match."""
    row_id = F.col(id_column)
    labelled = df.join(
        components.withColumnRenamed("node", id_column), id_column, "left"
    )
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", row_id))
    return labelled.withColumn("kept", row_id.eqNullSafe(F.col("component_id")))


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Contract a task's edges into stars, with one edge from each node to the smallest node in its local component."""
    ids, endpoints = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    root = np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(ids))
    return {"node": ids[is_leaf], "other": ids[root[is_leaf]]}


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        return pa.record_batch(
            spanning_stars(edges["node"].to_numpy(), edges["other"].to_numpy())
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer, n_buffered = [*buffer, batch], n_buffered + len(batch)
        if n_buffered >= EDGES_PER_TASK:
            yield contract_buffer(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield contract_buffer(buffer)
