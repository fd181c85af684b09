"""A persisted graph index for approximate nearest neighbor search, traversed by all queries at once.

As in Malkov and Yashunin's HNSW (2018), each distinct vector is linked to its nearest neighbors, and progressively
sparser random layers add longer-range links. Each node is assigned to a small cell of nearby nodes from its highest
layer. Each version of the index is a directory of tables:

* `params`: the parameters that the graph was built with.
* `nodes`: `cell`, `id`, `vec` and `links`, an array of (`id`, `cell`, `rank`), clustered by cell. Filtering the links
  by rank gives the graph that a smaller `n_links` would have produced.
* `entries`: `id` and `cell` of the top-level nodes, the entry points of every search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    sort_array,
    struct,
)

from kinsift import storage
from kinsift.functions.arrays import (
    flatten,
    get_parent_indices,
    concat_ranges,
    get_run_slices,
    to_matrix,
)
from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.functions.hashing import DEFAULT_SEED, seeded_bucket, seeded_uniform
from kinsift.functions.vectors import lengths
from kinsift.operators.clustered_table import ClusteredTable, part_count
from kinsift.operators.joins import broadcast_if_small, is_broadcastable
from kinsift.operators.neighbor_graph import (
    limit_duplicate_vectors,
    find_layer_neighbors,
)
from kinsift.operators.ranking import top_k_per_group
from kinsift.operators.settings import expand_param_grid
from kinsift.session import core_count, run_in_parallel, task_count
from kinsift.versions import Versions

# Each layer samples 1 / LAYER_RATIO of the vectors in the layer below.
LAYER_RATIO = 12
# A cell with more visits than this in one hop is replicated across tasks to reduce skew.
VISITS_PER_COPY = 48
# Search states with up to this many array values in total are broadcast, which avoids shuffling the cells.
BROADCAST_WALK_VALUES = 8_000_000

_VISITS_PER_TASK = 2_500
_SCAN_TASKS_PER_CORE = 3
# Approximate size of a node with its vector and links, measured in narrow rows.
_NODE_ROWS = 32
_LINK_TYPE = "struct<id: bigint, cell: bigint>"
_NODES_SCHEMA = "cell bigint, id bigint, vec array<float>, links array<struct<id: bigint, cell: bigint, rank: int>>"

# The state of a beam search (a walk) is one row: these keys, `query_vec`, the best candidates so far (`finds`), the
# visited node ids (`measured`), and the `frontier` of nodes to visit next.
_WALK_KEY_COLUMNS = ["n_links", "beam", "query_id"]
_CANDIDATES_TYPE = (
    f"array<struct<distance: double, id: bigint, links: array<{_LINK_TYPE}>>>"
)
_WALK_STATE_COLUMNS = [
    *_WALK_KEY_COLUMNS,
    "query_vec",
    "measured",
    "finds.distance AS to_beat",
    "frontier.id AS starts",
]
_VISITED_SCHEMA = f"n_links int, beam int, query_id bigint, finds {_CANDIDATES_TYPE}, measured array<bigint>"


@dataclass(frozen=True)
class GraphParams:
    """Build parameters: the number of links per vector in each layer, the seed, and the number of entry points."""

    n_links: int = 16
    seed: int = DEFAULT_SEED
    n_entries: int = 16


@dataclass(frozen=True)
class _Layout(GraphParams):
    n_parts: int = 1


@dataclass(frozen=True)
class GraphIndex:
    """One version of the index, stored in `folder`. Base rows and queries need a unique bigint `id` and valid `vec`."""

    spark: SparkSession
    folder: str
    params: _Layout

    @classmethod
    def build(
        cls, base: DataFrame, path: str, params: GraphParams = GraphParams()
    ) -> GraphIndex:
        """Build the index, replacing any existing one at `path`. Vectors are deduplicated, keeping the smallest id."""
        spark = base.sparkSession
        versions = Versions(base.sparkSession, path)
        points, n_points = storage.materialize_counted(
            limit_duplicate_vectors(base, 1).select("id", "vec")
        )
        random_value = seeded_uniform(params.seed, "id")
        n_layers = 1 + math.floor(
            math.log(max(n_points / params.n_entries, 1), LAYER_RATIO)
        )
        layered = expand_param_grid(points, layer=range(n_layers)).filter(
            random_value < F.pow(1.0 / LAYER_RATIO, "layer")
        )
        neighbors = find_layer_neighbors(
            layered, params.n_links, params.seed
        ).withColumn("links", col("links.id"))
        neighbors = storage.materialize(neighbors)
        is_highest_layer = (col("layer") == n_layers - 1) | (
            random_value >= F.pow(1.0 / LAYER_RATIO, col("layer") + 1)
        )
        node_cells = neighbors.filter(is_highest_layer).select("id", "cell")
        cell_lookup = broadcast_if_small(node_cells, n_points)
        nodes = points.join(cell_lookup, "id").join(
            _build_bidirectional_links(neighbors, cell_lookup, params.n_links),
            "id",
            "left",
        )

        layout = _Layout(
            **asdict(params), n_parts=part_count(spark, n_points * _NODE_ROWS)
        )
        index = cls(spark, versions.begin(), layout)
        run_in_parallel(
            spark,
            lambda: index._nodes().append(
                nodes.withColumn("links", coalesce("links", array()))
            ),
            lambda: storage.save_table(
                node_cells.orderBy(random_value, "id").limit(params.n_entries),
                f"{index.folder}/entries",
            ),
        )
        versions.publish(index.folder, index.params)
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> GraphIndex:
        """Load a saved index."""
        return cls(spark, *Versions(spark, path).open(_Layout))

    def nodes(self) -> DataFrame:
        """Return the indexed vectors with their cells and links."""
        return self._nodes().read()

    def nearest(self, queries: DataFrame, beam: int = 10) -> DataFrame:
        """Return the nearest neighbor found for each query: `query_id`, `id`, `distance` and `n_candidates`."""
        neighbors = self.walk(queries, [self.params.n_links], [beam])
        return neighbors.filter(col("rank") == 1).select(
            "query_id", "id", "distance", "n_candidates"
        )

    def top(self, queries: DataFrame, k: int, beam: int = 10) -> DataFrame:
        """Return the `k` nearest distinct vectors found for each query: `query_id`, `id`, `distance` and `rank`."""
        neighbors = self.walk(queries, [self.params.n_links], [max(k, beam)])
        return neighbors.filter(col("rank") <= k).select(
            "query_id", "id", "distance", "rank"
        )

    def walk(
        self, queries: DataFrame, link_counts: Sequence[int], beam_widths: Sequence[int]
    ) -> DataFrame:
        """Run a beam search for each combination of query, `n_links` and `beam`, and return its top `beam` results.

        A search keeps its nearest candidates and evaluates their neighbors until the candidates stop improving. Each
        hop reads only the cells in the frontier and continues the search within each cell as far as possible.
        Results have `id`, `distance`, `rank` and `n_candidates`, the number of nodes that the search evaluated.
        """
        if max(link_counts) > self.params.n_links:
            raise ValueError(
                f"the graph was built with {self.params.n_links} links per vector"
            )
        entry_points = (
            self.spark.read.schema("id bigint, cell bigint")
            .parquet(f"{self.folder}/entries")
            .collect()
        )
        entry_points_sql = ", ".join(
            f"struct({entry.id}L, {entry.cell}L)" for entry in entry_points
        )
        searches = expand_param_grid(
            queries.selectExpr("id AS query_id", "vec"),
            n_links=link_counts,
            beam=beam_widths,
        ).selectExpr(
            *_WALK_KEY_COLUMNS,
            "vec AS query_vec",
            f"CAST(array() AS {_CANDIDATES_TYPE}) AS finds",
            "CAST(array() AS array<bigint>) AS measured",
            f"CAST(array({entry_points_sql}) AS array<{_LINK_TYPE}>) AS frontier",
        )
        completed = _run_beam_search(searches, self._nodes())
        neighbors = completed.selectExpr(
            *_WALK_KEY_COLUMNS,
            "posexplode(finds) AS (place, find)",
            "bigint(size(measured)) AS n_candidates",
        )
        return neighbors.selectExpr(
            *_WALK_KEY_COLUMNS,
            "find.id",
            "find.distance",
            "place + 1 AS rank",
            "n_candidates",
        )

    def _nodes(self) -> ClusteredTable:
        return ClusteredTable(
            self.spark,
            f"{self.folder}/nodes",
            _NODES_SCHEMA,
            ["cell"],
            self.params.n_parts,
        )


def _build_bidirectional_links(
    neighbors: DataFrame, node_cells: DataFrame, n_links: int
) -> DataFrame:
    """Collect each node's `links` across layers: forward links, plus reverse links to nodes that rank it highest."""
    exploded = neighbors.selectExpr(
        "layer", "id AS source", "posexplode(links) AS (place, target)"
    )
    forward = exploded.selectExpr("layer", "source", "target", "place + 1 AS rank")
    reverse = top_k_per_group(
        forward, ["layer", "target"], ["rank", "source"], n_links, "back_rank"
    )
    links = forward.drop("layer").union(
        reverse.select("target", "source", greatest("rank", "back_rank"))
    )
    links_with_cells = links.withColumnRenamed("target", "id").join(node_cells, "id")
    deduplicated = (
        links_with_cells.repartition("source")
        .groupBy("source", "id", "cell")
        .agg(F.min("rank").alias("rank"))
    )
    adjacency_lists = deduplicated.groupBy("source").agg(
        sort_array(collect_list(struct("id", "cell", "rank")))
    )
    return adjacency_lists.toDF("id", "links")


def _run_beam_search(searches: DataFrame, nodes: ClusteredTable) -> DataFrame:
    """Iterate until all frontiers are empty. Checkpointing each hop truncates lineage and limits rework to one hop."""
    spark = searches.sparkSession
    completed = []
    searches = storage.materialize_parquet(searches)
    state_size_sql = (
        "sum(size(query_vec) + size(measured) + size(finds) + 2 * size(frontier))"
    )
    while True:
        completed.append(searches.filter("size(frontier) = 0"))
        visits = searches.selectExpr(
            "*", "explode(array_distinct(frontier.cell)) AS cell"
        )
        if not (partitions := nodes.parts_of(visits)):
            return reduce(DataFrame.unionByName, completed)
        active = searches.filter("size(frontier) > 0")
        n_visits = sum(partitions.values())
        if (
            is_broadcastable(n_visits)
            and active.selectExpr(state_size_sql).first()[0] <= BROADCAST_WALK_VALUES
        ):
            states = active.selectExpr(
                *_WALK_STATE_COLUMNS, "array_distinct(frontier.cell) AS cells"
            )
            broadcast_states = spark.sparkContext.broadcast(
                states.toArrow().combine_chunks()
            )
            hop_results = _expand_by_broadcast(
                broadcast_states,
                visits,
                nodes.read_unsplit(
                    partitions, _SCAN_TASKS_PER_CORE * core_count(spark)
                ),
            )
            searches = storage.materialize_parquet(
                _advance_frontier(active, hop_results)
            )
            broadcast_states.destroy()
        else:
            searches = storage.materialize_parquet(
                _advance_frontier(
                    active, _expand_by_shuffle(visits, n_visits, nodes.read(partitions))
                )
            )


def _expand_by_broadcast(
    states: Broadcast, visits: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Search the frontier cells using broadcast states. Each cell must lie within a single partition of `nodes`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids, offsets = flatten(states.value["cells"])
        order = np.argsort(cell_ids)
        cell_ids = cell_ids[order]
        state_indices = get_parent_indices(offsets)[order]
        best_distances = {}
        runs = (
            batch[run]
            for batch in batches
            for run in get_run_slices(batch["cell"].to_numpy())
        )
        for cell, cell_batches in groupby(runs, lambda run: run["cell"][0].as_py()):
            cell_states = states.value.take(
                state_indices[
                    cell_ids.searchsorted(cell) : cell_ids.searchsorted(cell, "right")
                ]
            )
            yield from _search_within_cell(
                cell_states, pa.Table.from_batches(cell_batches), best_distances
            ).to_batches()

    cells = nodes.join(broadcast(visits.select("cell").distinct()), "cell")
    return cells.sortWithinPartitions("cell").mapInArrow(
        search_partition, _VISITED_SCHEMA
    )


def _expand_by_shuffle(visits: DataFrame, n_visits: int, nodes: DataFrame) -> DataFrame:
    """Search the frontier cells using a salted cogroup, which scales to any number of searches."""
    n_copies = ceil(count("*") / VISITS_PER_COPY).alias("n_copies")
    replica_counts = broadcast_if_small(visits.groupBy("cell").agg(n_copies), n_visits)
    cells = nodes.join(replica_counts, "cell")
    cells = cells.selectExpr(
        "cell", "explode(sequence(0, n_copies - 1)) AS copy", "id", "vec", "links"
    )
    states = visits.join(replica_counts, "cell").select(
        col("cell").alias("visited_cell"),
        seeded_bucket(0, col("n_copies"), *_WALK_KEY_COLUMNS).alias("visited_copy"),
        *map(expr, _WALK_STATE_COLUMNS),
    )
    n_tasks = task_count(visits.sparkSession, n_visits, _VISITS_PER_TASK)
    states = states.repartition(n_tasks, "visited_cell", "visited_copy").groupBy(
        "visited_cell", "visited_copy"
    )
    cells = cells.repartition(n_tasks, "cell", "copy").groupBy("cell", "copy")
    return states.cogroup(cells).applyInArrow(
        lambda cell_states, cell_nodes: _search_within_cell(
            cell_states, cell_nodes, {}
        ),
        _VISITED_SCHEMA,
    )


def _advance_frontier(searches: DataFrame, hop_results: DataFrame) -> DataFrame:
    """Keep each search's top `beam` candidates and set its frontier to their unvisited neighbors."""
    merged = (
        searches.drop("frontier")
        .unionByName(hop_results, allowMissingColumns=True)
        .groupBy(*_WALK_KEY_COLUMNS)
        .agg(
            any_value("query_vec", True).alias("query_vec"),
            expr("slice(sort_array(flatten(collect_list(finds))), 1, beam) AS finds"),
            expr("flatten(collect_list(measured)) AS measured"),
        )
    )
    with_unvisited = with_column_evaluated_once(
        merged, "unmeasured", expr("array_except(flatten(finds.links).id, measured)")
    )
    frontier_sql = "filter(flatten(finds.links), link -> array_contains(unmeasured, link.id)) AS frontier"
    return with_unvisited.selectExpr(*merged.columns, frontier_sql)


def _search_within_cell(
    states: pa.Table, nodes: pa.Table, best_distances: dict[tuple, np.ndarray]
) -> pa.Table:
    """Advance each search within one cell until it stops improving, and return its new candidates and visited ids.

    `best_distances` is updated in place with each search's smallest distances across the cells of one hop. Candidates
    farther than those are pruned.
    """
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    vectors = to_matrix(nodes["vec"])
    adjacency_lists = nodes["links"].combine_chunks()
    links = adjacency_lists.flatten()
    offsets = adjacency_lists.offsets.to_numpy()

    def get_row_indices(node_ids: np.ndarray) -> np.ndarray:
        """Map node ids to row indices. Ids from other cells map to the sentinel index `len(ids)`."""
        rows = np.searchsorted(ids, node_ids)
        return np.where(ids.take(rows, mode="clip") == node_ids, rows, len(ids))

    def get_link_indices(rows: np.ndarray, n_links: int) -> np.ndarray:
        indices = concat_ranges(offsets[rows], offsets[rows + 1] - offsets[rows])
        return indices[ranks[indices] <= n_links]

    target_rows = get_row_indices(links.field("id").to_numpy())
    ranks = links.field("rank").to_numpy()
    candidate_ids = []
    candidate_distances = []
    link_indices = []
    visited_ids = []
    columns = (
        states[name].to_numpy()
        for name in (*_WALK_KEY_COLUMNS, "query_vec", "measured", "to_beat", "starts")
    )
    for (
        n_links,
        beam,
        query_id,
        query_vec,
        prev_visited_ids,
        distances,
        start_ids,
    ) in zip(*columns):
        prev_distances = best_distances.get(
            search_key := (n_links, beam, query_id), distances
        )
        is_unvisited = np.ones(len(ids) + 1, bool)
        is_unvisited[get_row_indices(prev_visited_ids)] = is_unvisited[-1] = False
        was_unvisited = is_unvisited.copy()
        beam_rows = np.full(len(distances), -1)
        frontier = get_row_indices(start_ids)
        while len(frontier := np.unique(frontier[is_unvisited[frontier]])):
            is_unvisited[frontier] = False
            distances = np.append(distances, lengths(vectors[frontier] - query_vec))
            prev_beam_size = len(beam_rows)
            top_indices = np.argsort(distances, kind="stable")[:beam]
            beam_rows = np.append(beam_rows, frontier)[top_indices]
            distances = distances[top_indices]
            frontier = target_rows[
                get_link_indices(beam_rows[top_indices >= prev_beam_size], n_links)
            ]
        best_distances[search_key] = np.sort(
            np.append(prev_distances, distances[beam_rows >= 0])
        )[:beam]
        is_candidate = (beam_rows >= 0) & (
            distances <= best_distances[search_key].max(initial=0)
        )
        candidate_ids.append(ids[beam_rows[is_candidate]])
        candidate_distances.append(distances[is_candidate])
        for row in beam_rows[is_candidate]:
            link_indices.append(
                offsets[row]
                + np.flatnonzero(ranks[offsets[row] : offsets[row + 1]] <= n_links)
            )
        visited_ids.append(ids[np.flatnonzero(was_unvisited != is_unvisited)])

    out_links = links.take(np.concatenate([np.zeros(0, int), *link_indices]))
    out_links = _split_into_lists(
        pa.StructArray.from_arrays(
            [out_links.field("id"), out_links.field("cell")], ["id", "cell"]
        ),
        link_indices,
    )
    fields = {
        "distance": np.concatenate(candidate_distances),
        "id": np.concatenate(candidate_ids),
        "links": out_links,
    }
    candidates = pa.record_batch(fields).to_struct_array()
    list_columns = {
        "finds": _split_into_lists(candidates, candidate_ids),
        "measured": _split_into_lists(np.concatenate(visited_ids), visited_ids),
    }
    return pa.table(
        {**{name: states[name] for name in _WALK_KEY_COLUMNS}, **list_columns}
    )


def _split_into_lists(
    values: pa.Array | np.ndarray, parts: Sequence[np.ndarray]
) -> pa.ListArray:
    """Split `values` into consecutive lists with the same lengths as `parts`."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]), values)
