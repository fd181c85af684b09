"""Exact top-k search over bags and vectors, the ground truth for the approximate searches.

The base table is searched one shard at a time, and each task emits only its top `k` rows per query, so the full cross
product of queries and base rows is never shuffled. Queries are broadcast to the base partitions, one size-limited block
at a time. If that would take too many passes, query blocks and base shards are cogrouped with a shuffle instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from kinsift.functions.arrays import to_matrix
from kinsift.functions.bags import (
    SimilarityMeasure,
    resolve_measure,
    drop_unused_fields,
)
from kinsift.functions.hashing import seeded_bucket
from kinsift.functions.postings import QUERY_BATCH_SIZE, find_top_matches
from kinsift.functions.vectors import METRICS, nearest_rows
from kinsift.operators.copies import DeduplicatedBags, with_bag_key
from kinsift.operators.joins import skew_join
from kinsift.operators.ranking import top_k_per_group
from kinsift.session import core_count
from kinsift.storage import (
    materialize,
    materialize_parquet,
    materialize_counted,
    materialize_with_metrics,
)

# Size limits, measured in total array elements such as bag terms or vector components.
MAX_BROADCAST_VALUES = 4_000_000
SHARD_VALUES = 4_000_000
# Number of base values that a task decodes and searches at a time, which bounds its memory use.
BAG_VALUES_AT_ONCE = 1_000_000
VECTOR_VALUES_AT_ONCE = 800_000
# Maximum number of query blocks to broadcast sequentially.
MAX_PASSES = 16
# Each task emits its top rows for every query, so the task count must not grow with the base table.
_TASKS_PER_CORE = 2

# Batches of matches: query row indices, shard row indices, and columns that include `cost` (lower is better).
SearchResults = Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]


def find_most_similar(
    queries: DataFrame, base: DataFrame, measure: SimilarityMeasure | str, k: int
) -> DataFrame:
    """Find each query's `k` most similar base rows with a similarity above 0. Both tables have `id` and `bag`.

    Returns `query_id`, `id`, `score` and `rank`; ties go to the smaller id. Each shard is turned into an inverted
    index, so a query is compared only with rows it shares an element with. Queries are deduplicated, and only the
    first `k` rows of each group of duplicate base rows are searched.
    """
    measure = resolve_measure(measure)

    def search_bags(
        query_block: pa.Table, shard: pa.Table, max_costs: np.ndarray
    ) -> SearchResults:
        for query_indices, row_indices, scores in find_top_matches(
            measure, query_block["bag"], shard["bag"], -max_costs, k
        ):
            yield query_indices, row_indices, {"cost": -scores}

    search = ShardedSearch(search_bags, k, BAG_VALUES_AT_ONCE, measure.tie_decimals)
    bag = drop_unused_fields("bag", measure)
    query_bags = DeduplicatedBags.collapse(queries.select("id", "bag"))
    candidates = top_k_per_group(
        with_bag_key(base).select("id", "bag_key", bag), ["bag_key"], ["id"], k
    )
    distinct_queries = query_bags.distinct.select(col("bag_key").alias("id"), bag)
    matches = search.run(
        distinct_queries, candidates.select("id", "bag"), F.size("bag.elements")
    )
    matches, n_matches = materialize_counted(
        matches.selectExpr("query_id AS bag_key", "id", "-cost AS score", "rank")
    )
    results = skew_join(
        query_bags.members.withColumnRenamed("id", "query_id"),
        matches,
        "bag_key",
        n_matches,
    )
    return results.select(
        "query_id", "id", measure.reported(col("score")).alias("score"), "rank"
    )


def find_nearest_vectors(
    queries: DataFrame,
    base: DataFrame,
    k: int,
    metric: str = "euclidean",
    skip_equal: bool = False,
) -> DataFrame:
    """Find each query's `k` nearest base rows. Both tables have `id` and a finite `vec` of the same dimension.

    Returns `query_id`, `id`, `distance` and `rank`; ties go to the smaller id. `skip_equal` excludes vectors that are
    identical to the query.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")

    def search_vectors(
        query_block: pa.Table, shard: pa.Table, _: np.ndarray
    ) -> SearchResults:
        base_vectors = to_matrix(shard["vec"])
        for offset in range(0, len(query_block), QUERY_BATCH_SIZE):
            query_vectors = to_matrix(
                query_block["vec"].slice(offset, QUERY_BATCH_SIZE)
            )
            row_indices, distances = zip(
                *nearest_rows(query_vectors, base_vectors, k, metric, skip_equal)
            )
            query_indices = np.repeat(
                offset + np.arange(len(query_vectors)), list(map(len, row_indices))
            )
            yield query_indices, np.concatenate(row_indices), {
                "cost": np.concatenate(distances)
            }

    search = ShardedSearch(search_vectors, k, VECTOR_VALUES_AT_ONCE)
    matches = search.run(
        queries.select("id", "vec"), base.select("id", "vec"), F.size("vec")
    )
    return matches.withColumnRenamed("cost", "distance")


@dataclass(frozen=True)
class ShardedSearch:
    """Runs a `search` function over query blocks and base shards of about `shard_values` values, each sorted by id.

    The function also receives each query's cost threshold, above which a match cannot be in its top `k`. Each query
    keeps its `k` best matches, or all of them if `k` is None. `extras` names any additional numeric columns that the
    function returns per match.
    """

    search: Callable[[pa.Table, pa.Table, np.ndarray], SearchResults]
    k: int | None
    shard_values: int
    tie_decimals: int | None = None
    extras: Sequence[str] = ()

    def run(self, queries: DataFrame, base: DataFrame, size: Column) -> DataFrame:
        """Return `query_id`, `id`, `cost`, the extras and, if `k` is set, `rank`. `size` is a row's value count."""
        numeric_cols = ("cost", *self.extras, "ranked_by")
        schema = f"query_id {dict(queries.dtypes)['id']}, id {dict(base.dtypes)['id']}"
        schema += "".join(f", {name} double" for name in numeric_cols)
        queries, query_metrics = materialize_with_metrics(
            queries, n_values=F.sum(size + 1)
        )
        base = base.withColumn("n_values", size + 1)
        spark = queries.sparkSession

        def scan(df: DataFrame, block: Broadcast) -> DataFrame:
            df = df.coalesce(_TASKS_PER_CORE * core_count(spark))
            return self._ranked(
                df.mapInArrow(
                    lambda batches: self._answer(block.value, batches), schema
                )
            )

        def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
            if match_batches := list(
                self._answer(block.combine_chunks(), shard.to_batches())
            ):
                return pa.Table.from_batches(match_batches)
            return pa.table(
                {"query_id": block["id"][:0], "id": shard["id"][:0]}
                | dict.fromkeys(numeric_cols, np.empty(0))
            )

        if query_metrics["n_values"] <= MAX_BROADCAST_VALUES:
            return scan(
                base, spark.sparkContext.broadcast(queries.toArrow().combine_chunks())
            )
        if query_metrics["n_values"] <= MAX_BROADCAST_VALUES * MAX_PASSES:
            base = materialize_parquet(base)
            n_blocks = math.ceil(query_metrics["n_values"] / MAX_BROADCAST_VALUES)
            results = []
            for block_index in range(n_blocks):
                block = queries.filter(seeded_bucket(0, n_blocks, "id") == block_index)
                broadcast_block = spark.sparkContext.broadcast(
                    block.toArrow().combine_chunks()
                )
                results.append(materialize(scan(base, broadcast_block)))
                broadcast_block.destroy()
            return reduce(DataFrame.union, results)
        base, base_metrics = materialize_with_metrics(base, n_values=F.sum("n_values"))
        n_blocks, n_shards = (
            max(1, math.ceil(metrics["n_values"] / SHARD_VALUES))
            for metrics in (query_metrics, base_metrics)
        )
        blocks = _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        shards = _partition_and_replicate(base, "shard", n_shards, "block", n_blocks)
        return self._ranked(blocks.cogroup(shards).applyInArrow(search_cogroup, schema))

    def _ranked(self, matches: DataFrame) -> DataFrame:
        if self.k is not None:
            matches = top_k_per_group(
                matches, ["query_id"], ["ranked_by", "id"], self.k
            )
        return matches.drop("ranked_by")

    def _answer(
        self, queries: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the matches for a block of queries across all of a task's base rows."""
        max_costs = np.full(len(queries), np.inf)
        shards = _iter_shards(batches, self.shard_values) if len(queries) else ()
        matches_by_shard = (self._finds(queries, shard, max_costs) for shard in shards)
        for matches in (
            chain.from_iterable(matches_by_shard)
            if self.k is None
            else self._best_of(matches_by_shard, max_costs)
        ):
            yield from matches.set_column(
                0, "query_id", queries["id"].take(matches["owner"])
            ).to_batches()

    def _finds(
        self, queries: pa.Table, shard: pa.Table, max_costs: np.ndarray
    ) -> Iterator[pa.Table]:
        for query_indices, row_indices, columns in self.search(
            queries, shard, max_costs
        ):
            sort_key = (
                columns["cost"]
                if self.tie_decimals is None
                else columns["cost"].round(self.tie_decimals)
            )
            matches = pa.table(
                {
                    "owner": query_indices,
                    "id": shard["id"].take(row_indices),
                    **columns,
                    "ranked_by": sort_key,
                }
            )
            yield matches.filter(sort_key <= max_costs[query_indices])

    def _best_of(
        self, matches_by_shard: Iterable[Iterator[pa.Table]], max_costs: np.ndarray
    ) -> list[pa.Table]:
        """Merge matches shard by shard, lowering `max_costs` in place to each query's `k`-th best cost so far."""

        def keep_top_k(matches: pa.Table) -> pa.Table:
            matches = matches.sort_by(
                [
                    ("owner", "ascending"),
                    ("ranked_by", "ascending"),
                    ("id", "ascending"),
                ]
            )
            query_indices = matches["owner"].to_numpy()
            ranks = np.arange(1, len(query_indices) + 1) - np.searchsorted(
                query_indices, query_indices
            )
            max_costs[query_indices[ranks == self.k]] = matches["ranked_by"].to_numpy()[
                ranks == self.k
            ]
            return matches.filter(ranks <= self.k)

        top_matches = []
        for shard_matches in matches_by_shard:
            if tables := [*top_matches, *map(keep_top_k, shard_matches)]:
                top_matches = [keep_top_k(pa.concat_tables(tables))]
        return top_matches


def _iter_shards(
    batches: Iterable[pa.RecordBatch], n_values: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables sorted by id, cutting each table at the row that brings it to `n_values` values."""
    # Start with a small shard to establish cost thresholds before most rows are searched.
    buffer, remaining = [], n_values // 8
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(batch["n_values"].to_numpy(), dtype=np.int64)
            n_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_sizes[n_rows - 1]
            if remaining <= 0:
                shard = pa.Table.from_batches(buffer).sort_by("id")
                buffer = []
                remaining = n_values
                yield shard
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("id")


def _partition_and_replicate(
    df: DataFrame, own: str, n_own: int, other: str, n_other: int
) -> GroupedData:
    """Hash-partition one side of the join by id and replicate its rows for every partition of the other side."""
    partitioned = df.withColumn(own, pmod(xxhash64("id"), lit(n_own)).cast("int"))
    partitioned = partitioned.withColumn(
        other, explode(sequence(lit(0), lit(n_other - 1)))
    )
    return partitioned.groupBy("block", "shard")
