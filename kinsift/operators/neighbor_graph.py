"""Build an approximate k-nearest-neighbor graph over a large collection of vectors.

Points are recursively partitioned into small overlapping cells: each oversized cell samples random leaders and assigns
every point to its nearest few, until all cells are small enough. A leader with too few points is also assigned its
nearest points from adjacent cells. Neighbors are then computed within each cell, and each point keeps the nearest
across all its cells. The total cost is O(n log n), and tasks process cells one bounded chunk at a time.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from kinsift.functions.arrays import to_list_array, to_matrix
from kinsift.functions.hashing import (
    DEFAULT_SEED,
    content_hash,
    seeded_bucket,
    seeded_uniform,
)
from kinsift.functions.vectors import lengths, find_approx_nearest_rows
from kinsift.operators.joins import broadcast_if_small, skew_join
from kinsift.operators.ranking import top_k_per_group
from kinsift.session import task_count
from kinsift.storage import materialize, materialize_parquet, materialize_with_metrics

# Cells larger than MAX_CELL_POINTS are split into cells of about TARGET_CELL_POINTS points.
MAX_CELL_POINTS = 4_096
TARGET_CELL_POINTS = 400
# Approximate maximum number of cells produced by one split. Larger cells need multiple splits.
FAN_OUT = 2_048
# Number of cells a point is assigned to at each of the first levels. Deeper levels use only the nearest cell.
OVERLAP = (3, 2)

_LINKS_SCHEMA = "layer int, id bigint, cell bigint, off_centre double, distances array<double>, ids array<bigint>"
_MIN_CELL_POINTS = 32
_POINTS_PER_CHUNK = 10_000
_POINTS_PER_TASK = 100_000


def limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` rows with the smallest ids for each distinct vector, adding `vec_key` and `copy_no`."""
    keyed = vectors.withColumn("vec_key", content_hash("vec"))
    return top_k_per_group(keyed, ["vec_key"], ["id"], max_copies, "copy_no")


def build_neighbor_graph(
    vectors: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find exactly min(k, n - 1) neighbors for each of n rows with a bigint `id` and a valid `vec`.

    Returns `id`, `neighbor_id`, the exact Euclidean `distance`, and `rank`. Only the first k + 1 copies of a vector
    are compared, since no point needs more of them as neighbors. The remaining copies reuse the neighbors of the last
    compared copy.
    """
    is_last_copy = col("copy_no") == k + 1
    candidates = limit_duplicate_vectors(vectors, k + 1).withColumn("layer", lit(0))
    points, metrics = materialize_with_metrics(
        candidates, n_last=count_if(is_last_copy)
    )
    neighbors = find_layer_neighbors(
        points.select("layer", "id", "vec"), k, seed
    ).select("id", "links")
    if metrics["n_last"]:
        neighbors = materialize(neighbors)
        shared_neighbors = neighbors.join(points.filter(is_last_copy), "id").select(
            "vec_key", col("id").alias("last_id"), "links"
        )
        keyed = vectors.select("id", content_hash("vec").alias("vec_key"))
        duplicates = skew_join(
            keyed, shared_neighbors, "vec_key", k * metrics["n_last"]
        )
        neighbors = neighbors.union(
            duplicates.filter(col("id") > col("last_id")).select("id", "links")
        )
    edges = neighbors.select("id", posexplode("links"))
    return edges.selectExpr(
        "id", "col.id AS neighbor_id", "col.distance", "pos + 1 AS rank"
    )


def find_layer_neighbors(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find `k` approximate nearest neighbors of each point within its layer, or all other points if there are fewer.

    `points` must be materialized, with columns `layer`, `id` and `vec`, and no vector may occur more than k + 1 times
    in a layer. Returns `layer`, `id`, `links` (an ascending array of `distance` and `id` structs) and `cell` (of the
    cells containing the point, the one with the nearest centroid).
    """

    def find_cell_neighbors(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        vectors = to_matrix(cell["vec"])
        neighbor_indices = find_approx_nearest_rows(vectors, vectors, k + 1)
        neighbor_columns = {
            "off_centre": lengths(vectors - vectors.mean(axis=0)),
            "distances": to_list_array(
                np.column_stack(
                    [
                        lengths(vectors[indices] - vectors)
                        for indices in neighbor_indices.T
                    ]
                )
            ),
            "ids": to_list_array(cell["id"].to_numpy()[neighbor_indices]),
        }
        return pa.table(
            {name: cell[name] for name in ("layer", "id", "cell")} | neighbor_columns
        )

    def is_distinct_neighbor(neighbor: Column, index: Column) -> Column:
        return (neighbor["id"] != col("id")) & ~neighbor["id"].eqNullSafe(
            get("offered", index - 1)["id"]
        )

    cells, n_points = _partition_into_cells(points, max(k + 1, _MIN_CELL_POINTS), seed)
    cell_neighbors = (
        cells.repartition(
            task_count(points.sparkSession, n_points, _POINTS_PER_TASK), "cell"
        )
        .groupBy("cell")
        .applyInArrow(find_cell_neighbors, _LINKS_SCHEMA)
    )
    candidates = arrays_zip(col("distances").alias("distance"), col("ids").alias("id"))
    merged = cell_neighbors.groupBy("layer", "id").agg(
        F.min(struct("off_centre", "cell"))["cell"].alias("cell"),
        sort_array(flatten(collect_list(candidates))).alias("offered"),
    )
    return merged.select(
        "layer",
        "id",
        "cell",
        F.slice(F.filter("offered", is_distinct_neighbor), 1, k).alias("links"),
    )


def _partition_into_cells(
    points: DataFrame, min_points: int, seed: int
) -> tuple[DataFrame, int]:
    """Return one row per point and assigned `cell`, and the row count. Splits leave at least `min_points` per cell."""
    points = points.withColumn("cell", col("layer").cast("bigint"))
    for overlap in itertools.chain(OVERLAP, itertools.repeat(1)):
        is_oversized = col("size") > max(MAX_CELL_POINTS, 2 * min_points)
        cell_sizes = points.groupBy("cell").agg(count("*").alias("size"))
        cell_sizes, metrics = materialize_with_metrics(
            cell_sizes, n_points=F.sum("size"), n_crowded=count_if(is_oversized)
        )
        if not metrics["n_crowded"]:
            return points, metrics["n_points"]
        with_sizes = points.join(
            broadcast_if_small(cell_sizes.filter(is_oversized), metrics["n_crowded"]),
            "cell",
            "left",
        )
        n_tasks = task_count(points.sparkSession, metrics["n_points"], _POINTS_PER_TASK)
        assignments = _assign_to_leaders(
            with_sizes.filter(col("size").isNotNull()),
            overlap,
            min_points,
            seed,
            n_tasks,
        )
        reassigned = assignments.withColumn("cell", xxhash64("cell", "leader")).select(
            *points.columns
        )
        points = materialize_parquet(
            with_sizes.filter(col("size").isNull())
            .select(*points.columns)
            .union(reassigned)
        )


def _assign_to_leaders(
    oversized_cells: DataFrame, overlap: int, min_points: int, seed: int, n_tasks: int
) -> DataFrame:
    """Return one row per point and `leader`: the `overlap` nearest in its cell, plus any it is added to as backfill."""

    def assign_chunk(points: pa.Table, leaders: pa.Table) -> pa.Table:
        points, pairs = points.sort_by("id"), np.column_stack(
            (np.arange(len(points)), np.zeros(len(points), int))
        )
        if len(points) and len(leaders):
            leader_vectors = np.unique(to_matrix(leaders["leader_vec"]), axis=0)
            # Center on the leaders' median to preserve precision when distances are small relative to vector norms.
            center = np.median(leader_vectors, axis=0)
            chunk_min_points = min_points if points["piece"][0].as_py() == 0 else 0
            pairs = _compute_leader_assignments(
                to_matrix(points["vec"]) - center,
                leader_vectors - center,
                overlap,
                chunk_min_points,
            )
        offsets = np.searchsorted(pairs[:, 0], np.arange(len(points) + 1))
        assigned_leaders = pa.ListArray.from_arrays(
            offsets, np.ascontiguousarray(pairs[:, 1])
        )
        return points.select(["layer", "id", "vec", "cell"]).append_column(
            "leaders", assigned_leaders
        )

    n_chunks = ceil(col("size") / max(_POINTS_PER_CHUNK, 4 * min_points))
    sample_fraction = least(lit(overlap / TARGET_CELL_POINTS), FAN_OUT / col("size"))
    leaders = (
        oversized_cells.filter(seeded_uniform(seed, "cell", "id") < sample_fraction)
        .select("cell", explode(sequence(lit(0), n_chunks - 1)), "vec")
        .toDF("led_cell", "led_piece", "leader_vec")
    )
    chunks = oversized_cells.withColumn("piece", seeded_bucket(seed, n_chunks, "id"))
    assigned = (
        chunks.repartition(n_tasks, "cell", "piece")
        .groupBy("cell", "piece")
        .cogroup(
            leaders.repartition(n_tasks, "led_cell", "led_piece").groupBy(
                "led_cell", "led_piece"
            )
        )
        .applyInArrow(
            assign_chunk,
            "layer int, id bigint, vec array<float>, cell bigint, leaders array<bigint>",
        )
    )
    return assigned.withColumn("leader", explode("leaders"))


def _compute_leader_assignments(
    points: np.ndarray, leaders: np.ndarray, overlap: int, min_points: int
) -> np.ndarray:
    """Return sorted (point, leader) index pairs, backfilling undersized leaders with their `min_points` nearest."""

    def to_index_pairs(
        source_indices: np.ndarray, neighbor_indices: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            (
                np.repeat(source_indices, neighbor_indices.shape[1]),
                neighbor_indices.ravel(),
            )
        )

    pairs = to_index_pairs(
        np.arange(len(points)), find_approx_nearest_rows(points, leaders, overlap)
    )
    undersized = np.flatnonzero(
        np.bincount(pairs[:, 1], minlength=len(leaders)) < min_points
    )
    if not len(undersized):
        return pairs
    backfill_pairs = to_index_pairs(
        undersized, find_approx_nearest_rows(leaders[undersized], points, min_points)
    )[:, ::-1]
    return np.unique(np.vstack((pairs, backfill_pairs)), axis=0)
