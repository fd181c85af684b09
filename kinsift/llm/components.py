"""Distributed connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from kinsift.storage import (
    materialize,
    materialize_parquet,
    materialize_counted,
    materialize_with_metrics,
)

# Maximum number of edges a task contracts in memory at a time, before the distributed iterations begin.
LOCAL_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest node id it is connected to.

    `edges` must have two non-null integer columns. The number of iterations is logarithmic in the component size, and
    each is checkpointed. High-degree nodes are aggregated before the shuffle and only appear in joins whose skewed
    partitions adaptive query execution can split.
    """
    input_edges, n_edges = materialize_counted(
        edges.toDF("node", "other").filter("node != other")
    )
    coalesced_edges = input_edges.coalesce(max(1, math.ceil(n_edges / LOCAL_EDGES)))
    edges = materialize(
        coalesced_edges.mapInArrow(_contract_partition, "node bigint, other bigint")
    )
    node = col("node")
    neighbor = col("other")
    min_neighbor = col("low")
    for is_large_star in itertools.cycle((True, False)):
        adjacency = edges.union(edges.select("other", "node"))
        neighbor_stats, metrics = materialize_with_metrics(
            adjacency.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            ),
            n_unsettled=count_if((min_neighbor < node) & (min_neighbor != col("high"))),
        )
        if not metrics["n_unsettled"]:
            return neighbor_stats.select(
                "node", least(node, min_neighbor).alias("component")
            )
        if is_large_star:
            new_edges = (
                adjacency.filter(neighbor > node)
                .join(neighbor_stats, "node")
                .select(neighbor, least(node, min_neighbor))
            )
        else:
            new_edges = (
                adjacency.filter(neighbor < node)
                .join(neighbor_stats, "node")
                .select(
                    when(neighbor == min_neighbor, node).otherwise(neighbor),
                    min_neighbor,
                )
            )
        edges = materialize_parquet(new_edges.toDF("node", "other").distinct())


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with the same connectivity, buffering a bounded number at a time."""
    buffered, n_buffered = [], 0
    for batch in itertools.chain(batches, [None]):
        if buffered and (batch is None or n_buffered + len(batch) > LOCAL_EDGES):
            yield _build_star_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                )
            )
            buffered, n_buffered = [], 0
        if batch is not None:
            buffered.append(batch)
            n_buffered += len(batch)


def _build_star_edges(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(
        np.concatenate((src_nodes, dst_nodes)).astype(np.int64), return_inverse=True
    )
    (src, dst), roots = node_indices.reshape(2, -1), np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "other": nodes[roots[leaves]]})
