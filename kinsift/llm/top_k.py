"""Exact top-k vector search that prunes most pairs using segment statistics (Hwang et al., 2012).

Split two vectors into segments of s values. Their squared distance is at least the sum over all segments of
s * ((difference of means)^2 + (difference of standard deviations)^2), and shorter segments give a tighter bound. Since
2 x.y = |x|^2 + |y|^2 - distance^2, this also gives an upper bound on the inner product. Each pair's bound is compared
with its query's current k-th best score at each resolution, coarse to fine, and only unpruned pairs are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from kinsift.functions.arrays import flatten, get_parent_indices, concat_ranges
from kinsift.functions.hashing import seeded_bucket
from kinsift.llm.batches import find_run_starts
from kinsift.operators.ranking import top_k_per_group
from kinsift.session import task_count
from kinsift.storage import materialize_with_metrics

# Approximate number of vector elements a task holds in memory for each side (queries and base vectors).
BLOCK_VALUES = 2**21

_TILE_QUERIES, _TILE_ROWS = 256, 2_048
_PAIR_BATCH_SIZE = 2**14
# When more than this fraction of a tile's pairs remain, one matrix product is faster than gathering individual pairs.
_DENSE_THRESHOLD = 1 / 32
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class TopKParams:
    """Options for top-`k` search by `metric` (`inner_product` or `euclidean`), pruning at each of `segment_lengths`."""

    k: int = 5
    metric: str = "inner_product"
    segment_lengths: Sequence[int] = (16, 4, 2)
    exclude_own: bool = True

    def __post_init__(self) -> None:
        if self.metric not in ("inner_product", "euclidean"):
            raise ValueError(f"unknown metric {self.metric}")
        if min((self.k, *self.segment_lengths)) < 1:
            raise ValueError("k and the segment lengths must be positive")


def exact_top_k(
    queries: DataFrame, vectors: DataFrame, params: TopKParams = TopKParams()
) -> DataFrame:
    """Return the top `k` vectors for each query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` has columns `query_id` and `vec`; `vectors` has `vec_id` and `vec`. The score is the inner product
    (descending) or the squared distance (ascending), with ties broken by the smaller id. Integer vectors get exact
    64-bit scores that saturate on overflow. With `exclude_own`, vectors with the query's id are skipped. Rows with a
    null id, a null vector, or a null or non-finite element are dropped. Shorter vectors are zero-padded. Duplicate rows
    in `vectors` are separate results, and queries with the same id share one ranking. Other columns are ignored, and
    the result is empty if either input is.

    Each query block is cogrouped with each shard of `vectors` in one task, which emits at most `k` rows per query.
    """
    is_integral = all(
        isinstance(df.schema["vec"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    kind = "bigint" if is_integral else "double"
    size_metric = {"n_values": F.sum(size("vec") + 1)}
    queries, query_stats = materialize_with_metrics(
        _filter_valid_vectors(queries, "query_id", kind).distinct(), **size_metric
    )
    indexed_df = _filter_valid_vectors(vectors, "vec_id", kind).withColumn(
        "row", monotonically_increasing_id()
    )
    vectors, vector_stats = materialize_with_metrics(indexed_df, **size_metric)
    n_blocks = max(1, math.ceil(query_stats["n_values"] / BLOCK_VALUES))
    n_shards = task_count(vectors.sparkSession, vector_stats["n_values"], BLOCK_VALUES)
    n_tasks = task_count(vectors.sparkSession, n_blocks * n_shards, 1)

    first_cell = seeded_bucket(0, n_blocks, "id", "vec") * n_shards
    shard = seeded_bucket(0, n_shards, "row")
    blocks = queries.withColumn(
        "cell", explode(sequence(first_cell, first_cell + (n_shards - 1)))
    )
    shards = vectors.withColumn(
        "cell", explode(sequence(shard, lit(n_blocks * n_shards - 1), lit(n_shards)))
    )
    blocks, shards = (
        df.select(
            "id", "vec", "cell", (col("cell") % n_tasks).cast("int").alias("task")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "cell")
        for df in (blocks, shards)
    )
    candidates = blocks.cogroup(shards).applyInArrow(
        partial(_search_shard, params), f"query_id long, vec_id long, gain {kind}"
    )
    ranked = top_k_per_group(
        candidates, ["query_id"], [desc("gain"), "vec_id"], params.k
    )
    score = col("gain") if params.metric == "inner_product" else F.abs("gain")
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so that row distances lower-bound vector distances."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack((segments.mean(axis=2), segments.std(axis=2))) * math.sqrt(length)


def _filter_valid_vectors(df: DataFrame, id_column: str, kind: str) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("bigint").alias("id"), col("vec").cast(f"array<{kind}>")
    )
    is_finite = forall("vec", lambda value: F.abs(value.cast("double")) < math.inf)
    return typed_df.filter(col("id").isNotNull() & is_finite)


@dataclass(frozen=True)
class _VectorBatch:
    """Vectors with their squared norms and their segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int, params: TopKParams) -> _VectorBatch:
        values, offsets = flatten(table["vec"])
        vectors = np.zeros((len(table), width), values.dtype)
        vectors[get_parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            values
        )
        statistics = [
            segment_statistics(vectors, length)
            for length in sorted(params.segment_lengths, reverse=True)
        ]
        return cls(
            table["id"].to_numpy(),
            vectors,
            np.square(vectors, dtype=float).sum(axis=1),
            statistics,
        )

    def __getitem__(self, span: slice) -> _VectorBatch:
        return _VectorBatch(
            self.ids[span],
            self.vectors[span],
            self.squares[span],
            [level[span] for level in self.statistics],
        )


def _search_shard(params: TopKParams, block: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's top-k rows in a shard by `gain`: the inner product or the negated squared distance."""
    results = [(np.zeros(0, int), np.zeros(0, int), flatten(shard["vec"])[0][:0])]
    if len(block) and len(shard):
        width = max(
            np.diff(flatten(table["vec"])[1]).max(initial=1) for table in (block, shard)
        )
        queries = _VectorBatch.of(block, width, params)
        base = _VectorBatch.of(shard, width, params)
        tile_starts = range(0, len(block), _TILE_QUERIES)
        results += (
            _scan_tiles(queries[start : start + _TILE_QUERIES], base, params)
            for start in tile_starts
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "gain"]
    )


def _scan_tiles(
    queries: _VectorBatch, base: _VectorBatch, params: TopKParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the base vectors in growing tiles, so each tile is pruned with thresholds from about as many earlier rows."""
    query_rows = np.zeros(0, int)
    ids = np.zeros(0, int)
    gains = np.zeros(0, base.vectors.dtype)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(base.ids):
        tile = base[start : start + min(start + params.k + 1, _TILE_ROWS)]
        start += len(tile.ids)
        rows, columns = _prune_pairs(queries, tile, thresholds, params)
        tile_gains = _apply_to_pairs(
            partial(_exact_gains, params.metric),
            queries.vectors,
            tile.vectors,
            rows,
            columns,
        )
        query_rows = np.append(query_rows, rows)
        ids = np.append(ids, tile.ids[columns])
        gains = np.append(gains, tile_gains)
        order = np.lexsort((ids, -gains, query_rows))
        ranks = concat_ranges(
            0, np.diff(find_run_starts(query_rows[order]), append=len(order))
        )
        kth_best = order[ranks == params.k - 1]
        top_k = order[ranks < params.k]
        thresholds[query_rows[kth_best]] = gains[kth_best]
        query_rows = query_rows[top_k]
        ids = ids[top_k]
        gains = gains[top_k]
    return queries.ids[query_rows], ids, gains


def _prune_pairs(
    queries: _VectorBatch,
    tile: _VectorBatch,
    thresholds: np.ndarray,
    params: TopKParams,
) -> tuple[np.ndarray, ...]:
    """Return the indices of pairs whose upper bound meets the query's threshold at every resolution."""
    squared_norms = queries.squares[:, None] + tile.squares
    min_dot = (
        thresholds[:, None]
        if params.metric == "inner_product"
        else (thresholds[:, None] + squared_norms) / 2
    )
    min_dot = min_dot - _BOUND_TOLERANCE * squared_norms
    is_candidate = (queries.ids[:, None] != tile.ids) | (not params.exclude_own)
    for query_stats, tile_stats in zip(queries.statistics, tile.statistics):
        if np.count_nonzero(is_candidate) > _DENSE_THRESHOLD * is_candidate.size:
            is_candidate &= query_stats @ tile_stats.T >= min_dot
        else:
            pairs = np.nonzero(is_candidate)
            is_candidate[pairs] = (
                _apply_to_pairs(
                    partial(np.einsum, "ij,ij->i"), query_stats, tile_stats, *pairs
                )
                >= min_dot[pairs]
            )
    return np.nonzero(is_candidate)


def _apply_to_pairs(
    func, left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Apply `func` to the given row pairs of `left` and `right`, in batches to bound memory use."""
    spans = (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(rows) + 1, _PAIR_BATCH_SIZE)
    )
    return np.concatenate(
        [func(left[rows[span]], right[columns[span]]) for span in spans]
    )


def _exact_gains(metric: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    max_abs = max(
        np.abs(matrix, dtype=float).max(initial=0) for matrix in (left, right)
    )
    may_overflow = (
        left.dtype == np.int64 and 4 * max_abs**2 * left.shape[1] >= _INT64_MAX
    )
    if may_overflow:
        left, right = left.astype(object), right.astype(object)
    gains = (
        (left * right).sum(axis=1)
        if metric == "inner_product"
        else -((left - right) ** 2).sum(axis=1)
    )
    return (
        gains.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64) if may_overflow else gains
    )
