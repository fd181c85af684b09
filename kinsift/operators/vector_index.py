"""A persistent locality-sensitive hashing (LSH) index for approximate nearest neighbor search over vectors.

The index is stored as a folder of tables:

* `params`: the parameters of a built-in hash family, which later inserts and searches must reuse.
* `vectors`: `id`, `vec` and `keys`, with one key per hash table. Query sets small enough to broadcast are matched and
  scored while scanning this table, which avoids shuffling vectors. Larger query sets are joined on the hash keys.
* `buckets` (optional): `band`, `bucket` and `id`, sorted for point lookups by bucket.
"""

from __future__ import annotations

import itertools
import math
import statistics
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, struct, xxhash64, zip_with

from kinsift.functions.arrays import flatten, concat_ranges, to_list_array, to_matrix
from kinsift.functions.hashing import seeded_uniform
from kinsift.functions.vectors import (
    HashFamily,
    Metric,
    VectorHash,
    distance,
    rowwise_distances,
    hash_keys,
    same_cell_probability,
)
from kinsift.operators import exact_search
from kinsift.operators.joins import broadcast_if_small, skew_join
from kinsift.operators.ranking import top_k_per_group
from kinsift.operators.sampling import sample_rows
from kinsift.operators.settings import expand_param_grid
from kinsift.storage import (
    exists,
    load_params,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    save_params,
    save_table,
)

_DISTINCT_VECTORS_SCHEMA = "ids array<bigint>, vec array<float>, keys array<bigint>"
_CANDIDATES_SCHEMA = "query_id bigint, ids array<bigint>, distance double"
_CANDIDATE_STATS_SCHEMA = "query_id bigint, key_length int, tables_needed bigint, distance double, n_candidates bigint"
# Chunk sizes, in (vector, query) pairs, for candidate matching and distance computation during a scan.
_MATCH_CHUNK_PAIRS = 2**19
_DISTANCE_CHUNK_PAIRS = 2**11
_BATCHES_PER_AGGREGATION = 16


@dataclass(frozen=True)
class CellWidthFitParams:
    """Parameters for fitting the cell width.

    The target is for `n_probes` sampled vectors to collide with their nearest neighbor with probability `recall`.
    Neighbors are searched in a sample of `sample_growth * sqrt(n_base)` vectors, with a minimum of `least_sample`.
    Neighbor distances shrink as the sample grows, so queries examine a decreasing fraction of the base set. The sample
    is still sparse enough that near-duplicates within the base set, which a new query would not have, do not bias the
    distances downward.
    """

    recall: float = 0.95
    n_probes: int = 128
    least_sample: int = 2_000
    sample_growth: float = 10.0


def fit_cell_width(
    base: DataFrame, params: VectorHash, fit: CellWidthFitParams = CellWidthFitParams()
) -> float:
    """Return the smallest cell width expected to reach the target recall, ignoring exact duplicates."""
    n_base = max(base.count(), 1)
    sample_fraction = (
        max(fit.least_sample, fit.sample_growth * math.sqrt(n_base)) / n_base
    )
    sample = base.filter(seeded_uniform(params.seed, "id") < sample_fraction)
    probes = sample_rows(sample, "id", fit.n_probes, params.seed).dropDuplicates(
        ["vec"]
    )
    nearest = exact_search.find_nearest_vectors(
        probes, sample, 1, params.family, skip_equal=True
    )
    distances = sorted(row.distance for row in nearest.collect())

    def expected_recall(width: float) -> float:
        collision_probs = (
            same_cell_probability(params.family, width / dist) for dist in distances
        )
        return statistics.fmean(
            1 - (1 - prob**params.key_length) ** params.n_tables
            for prob in collision_probs
        )

    width = distances[0] if distances else 1.0
    while distances and expected_recall(width) < fit.recall:
        width *= 1.02
    return width


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index stored at `path` that uses the hash family `params`.

    Base rows and queries must have a unique bigint `id` and a `vec`. Unless a `metric` is given, searches use Manhattan
    distance for the Manhattan family and Euclidean distance for all others. A query's candidates are the vectors that
    share at least one bucket with it.
    """

    spark: SparkSession
    path: str
    params: HashFamily

    @classmethod
    def build(
        cls,
        base: DataFrame,
        path: str,
        params: HashFamily,
        with_lookup: bool = False,
        fit: CellWidthFitParams = CellWidthFitParams(),
    ) -> VectorIndex:
        """Build an index, overwriting any at `path`. An existing lookup table is rebuilt regardless of `with_lookup`."""
        if isinstance(params, VectorHash):
            if params.family != "angular" and not params.cell_width:
                params = replace(params, cell_width=fit_cell_width(base, params, fit))
        elif exists(base.sparkSession, f"{path}/params"):
            raise FileExistsError(
                f"{path} holds the settings of a built-in hash family"
            )
        index = cls(base.sparkSession, path, params)
        vectors = save_table(index._keyed(base), f"{path}/vectors")
        if with_lookup or index._has_lookup():
            save_table(
                _explode_bucket_keys(vectors).sortWithinPartitions("bucket"),
                f"{path}/buckets",
            )
        if isinstance(params, VectorHash):
            save_params(index.spark, params, f"{path}/params")
        return index

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, family: HashFamily | None = None
    ) -> VectorIndex:
        """Load a saved index. Custom hash families are not persisted and must be passed again as `family`."""
        return cls(
            spark, path, family or load_params(spark, VectorHash, f"{path}/params")
        )

    def insert(self, base: DataFrame) -> None:
        """Insert vectors whose id is not yet indexed. Idempotent; retrying completes an interrupted insert."""
        new_vectors, n_new = materialize_counted(
            self._keyed(base.join(self.vectors(), "id", "left_anti"))
        )
        if not n_new:
            return
        if self._has_lookup():
            existing_buckets = self.buckets().join(
                broadcast_if_small(new_vectors.select("id"), n_new), "id", "left_semi"
            )
            missing_buckets = _explode_bucket_keys(new_vectors).join(
                existing_buckets, ["id", "band"], "left_anti"
            )
            missing_buckets.sortWithinPartitions("bucket").write.mode("append").parquet(
                f"{self.path}/buckets"
            )
        new_vectors.write.mode("append").parquet(f"{self.path}/vectors")

    def vectors(self) -> DataFrame:
        """Return the `id` and `vec` of the indexed vectors."""
        return self._stored().drop("keys")

    def buckets(self) -> DataFrame:
        """Return `band`, `bucket` and `id`, with one row per vector and hash table."""
        if not self._has_lookup():
            return _explode_bucket_keys(self._stored())
        return self.spark.read.schema("band int, bucket bigint, id bigint").parquet(
            f"{self.path}/buckets"
        )

    def matches(self, queries: DataFrame, metric: Metric | None = None) -> DataFrame:
        """Return `query_id`, `id` and `distance` for all candidates."""
        return self._candidates(queries, metric).select(
            "query_id", explode("ids").alias("id"), "distance"
        )

    def nearest(self, queries: DataFrame, metric: Metric | None = None) -> DataFrame:
        """Return each query's nearest candidate, if any, as `query_id`, `id`, `distance` and `n_candidates`."""
        best = F.min(struct("distance", col("ids")[0].alias("id"))).alias("best")
        n_candidates = F.sum(F.size("ids")).alias("n_candidates")
        per_query = (
            self._candidates(queries, metric)
            .groupBy("query_id")
            .agg(best, n_candidates)
        )
        return per_query.select("query_id", "best.id", "best.distance", "n_candidates")

    def top(
        self, queries: DataFrame, k: int, metric: Metric | None = None
    ) -> DataFrame:
        """Return each query's `k` nearest candidates as `query_id`, `id`, `distance` and `rank`."""
        first_k_ids = explode(F.slice("ids", 1, k)).alias("id")
        candidates = self._candidates(queries, metric).select(
            "query_id", first_k_ids, "distance"
        )
        return top_k_per_group(candidates, ["query_id"], ["distance", "id"], k)

    def reach_by_setting(
        self,
        queries: DataFrame,
        table_counts: Sequence[int],
        key_lengths: Sequence[int],
    ) -> DataFrame:
        """Run a parameter sweep on an angular index, using only its first `n_tables` tables and `key_length` key bits.

        Returns `n_candidates` and the minimum `distance` for each combination and each `query_id` that has candidates.
        """
        if self._family_name() != "angular":
            raise ValueError("only angular keys can be shortened")
        return (
            expand_param_grid(
                self._candidates(queries, None, key_lengths), n_tables=table_counts
            )
            .filter("tables_needed <= n_tables")
            .groupBy("n_tables", "key_length", "query_id")
            .agg(
                F.min("distance").alias("distance"),
                F.sum("n_candidates").alias("n_candidates"),
            )
        )

    def _candidates(
        self, queries: DataFrame, metric: Metric | None, key_lengths: Sequence[int] = ()
    ) -> DataFrame:
        """Return `query_id`, `distance` and sorted `ids` for all candidates, scoring duplicates within a batch once.

        If `key_lengths` is given, keys only need to match on that many low-order bits, and tasks emit the partial
        aggregates from `_aggregate_candidate_stats` instead of individual candidates.
        """
        mask = 2 ** min(key_lengths) - 1 if key_lengths else -1
        metric = metric or (
            "manhattan" if self._family_name() == "manhattan" else "euclidean"
        )
        queries, totals = materialize_with_metrics(
            self._keyed(queries).toDF("query_id", "query_vec", "query_keys"),
            n_keys=F.sum(F.size("query_keys")),
            n_values=F.sum(F.size("query_vec")),
        )
        if totals["n_keys"] + totals["n_values"] <= exact_search.MAX_BROADCAST_VALUES:
            broadcast_queries = self.spark.sparkContext.broadcast(queries.toArrow())

            def scan_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                candidates = _scan_candidates(
                    broadcast_queries.value, metric, mask, batches
                )
                return (
                    _aggregate_candidate_stats(key_lengths, candidates)
                    if key_lengths
                    else candidates
                )

            return self._stored().mapInArrow(
                scan_partition,
                _CANDIDATE_STATS_SCHEMA if key_lengths else _CANDIDATES_SCHEMA,
            )

        deduplicated = materialize(
            self._stored()
            .mapInArrow(_deduplicate_vectors, _DISTINCT_VECTORS_SCHEMA)
            .withColumn("id", col("ids")[0])
        )
        join_key = xxhash64("band", col("bucket").bitwiseAND(mask)).alias("key")
        probes = _explode_bucket_keys(queries.toDF("id", "vec", "keys")).select(
            join_key, col("id").alias("query_id")
        )
        collisions = skew_join(
            _explode_bucket_keys(deduplicated).select(join_key, "id"),
            probes,
            "key",
            totals["n_keys"],
        )
        with_vectors = (
            collisions.select("query_id", "id")
            .distinct()
            .join(deduplicated, "id")
            .join(queries, "query_id")
        )
        key_diffs = zip_with("keys", "query_keys", lambda a, b: a.bitwiseXOR(b)).alias(
            "differences"
        )
        candidates = with_vectors.select(
            "query_id",
            "ids",
            distance("query_vec", "vec", metric).alias("distance"),
            key_diffs,
        )
        return (
            candidates.mapInArrow(
                lambda batches: _aggregate_candidate_stats(key_lengths, batches),
                _CANDIDATE_STATS_SCHEMA,
            )
            if key_lengths
            else candidates
        )

    def _family_name(self) -> str | None:
        return self.params.family if isinstance(self.params, VectorHash) else None

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.select("id", col("vec").cast("array<float>")).withColumn(
            "keys", hash_keys(self.params, "vec")
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(
            "id bigint, vec array<float>, keys array<bigint>"
        ).parquet(f"{self.path}/vectors")

    def _has_lookup(self) -> bool:
        return exists(self.spark, f"{self.path}/buckets")


def _explode_bucket_keys(df: DataFrame) -> DataFrame:
    return df.select(posexplode("keys").alias("band", "bucket"), "id")


def _deduplicate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate vectors within each batch, collecting the sorted `ids` of each distinct vector."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        values = flatten(batch["vec"])[0]
        vector_bytes = values.view(f"V{values.nbytes // len(batch)}")
        _, first_indices, inverse, counts = np.unique(
            vector_bytes, return_index=True, return_inverse=True, return_counts=True
        )
        grouped_ids = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), ids[np.lexsort((ids, inverse))]
        )
        yield batch.select(["vec", "keys"]).take(first_indices).add_column(
            0, "ids", grouped_ids
        )


def _scan_candidates(
    queries: pa.Table, metric: Metric, mask: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each stored vector's hash keys against the query keys and compute the distance for every colliding pair."""
    if not len(queries):
        return
    query_ids = queries["query_id"].to_numpy()
    query_vectors = to_matrix(queries["query_vec"])
    query_keys = flatten(queries["query_keys"])[0].reshape(len(queries), -1)
    sort_orders = np.argsort(query_keys.T & mask)
    sorted_query_keys = np.sort(query_keys.T & mask)
    chunk_size = max(1, _MATCH_CHUNK_PAIRS // len(queries))
    for stored in (
        chunk
        for batch in _deduplicate_vectors(batches)
        for chunk in _iter_chunks(batch, chunk_size)
    ):
        vectors = to_matrix(stored["vec"])
        keys = flatten(stored["keys"])[0].reshape(len(stored), -1)
        is_candidate = np.zeros((len(stored), len(queries)), bool)
        for order, probe_keys, stored_keys in zip(
            sort_orders, sorted_query_keys, keys.T & mask
        ):
            starts = probe_keys.searchsorted(stored_keys)
            ends = probe_keys.searchsorted(stored_keys, "right")
            is_candidate[
                np.repeat(np.arange(len(stored)), ends - starts),
                order[concat_ranges(starts, ends - starts)],
            ] = True
        for pair_indices in _iter_chunks(
            np.flatnonzero(is_candidate), _DISTANCE_CHUNK_PAIRS
        ):
            row_indices, query_indices = np.divmod(pair_indices, len(queries))
            columns = {
                "query_id": query_ids[query_indices],
                "ids": stored["ids"].take(row_indices),
            }
            columns["distance"] = rowwise_distances(
                query_vectors[query_indices], vectors[row_indices], metric
            )
            if mask != -1:
                columns["differences"] = to_list_array(
                    keys[row_indices] ^ query_keys[query_indices]
                )
            yield pa.record_batch(columns)


def _aggregate_candidate_stats(
    key_lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the minimum `distance` and candidate count by query, `key_length` and first matching hash table."""

    def extract_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
        key_diffs = flatten(batch["differences"])[0].reshape(len(batch), -1)
        match_masks = (
            key_diffs & (2**key_length - 1) == 0 for key_length in key_lengths
        )
        columns = (
            column.to_numpy()
            for column in (
                batch["query_id"],
                batch["distance"],
                batch["ids"].value_lengths(),
            )
        )
        return [
            *map(np.copy, columns),
            *(
                (is_match.argmax(axis=1) + 1) * is_match.any(axis=1)
                for is_match in match_masks
            ),
        ]

    for chunk in itertools.batched(
        map(extract_arrays, batches), _BATCHES_PER_AGGREGATION
    ):
        query_indices, distances, id_counts, *tables_needed = map(
            np.concatenate, zip(*chunk)
        )
        query_ids, query_indices = np.unique(query_indices, return_inverse=True)
        for key_length, n_tables in zip(key_lengths, tables_needed):
            group_ids = n_tables * len(query_ids) + query_indices
            counts = np.bincount(group_ids, id_counts * (n_tables > 0)).astype(np.int64)
            min_distances = np.full(len(counts), np.inf)
            non_empty_groups = np.flatnonzero(counts)
            np.minimum.at(min_distances, group_ids, distances)
            yield pa.record_batch(
                {
                    "query_id": query_ids[non_empty_groups % len(query_ids)],
                    "key_length": np.full(len(non_empty_groups), key_length, np.int32),
                    "tables_needed": non_empty_groups // len(query_ids),
                    "distance": min_distances[non_empty_groups],
                    "n_candidates": counts[non_empty_groups],
                }
            )


def _iter_chunks(values: Sequence, size: int) -> Iterator[Sequence]:
    return (values[start : start + size] for start in range(0, len(values), size))
