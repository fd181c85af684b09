"""Test that searches match brute force while storage and memory use stay proportional to the input."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from kinsift import storage
from kinsift.functions.bags import SimilarityMeasure
from kinsift.operators import exact_search, graph_index, partitioning, vector_index
from kinsift.operators.copies import deduplicate_bags, with_bag_key
from kinsift.operators.joins import bloom_prefilter
from kinsift.operators.minhash_tuning import MinHashSweep
from kinsift.plans.vector_quality import vector_search_sweep
from tests.support import assert_same_rows, create_bags_df, rows, write_source


def make_colliding_bags(n_bags):
    """Return near-duplicate bags that all share hash buckets."""
    return {bag_id: [*range(20), 100 + bag_id] for bag_id in range(n_bags)}


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_exact_search_processes_elements_in_bounded_batches(spark, monkeypatch):
    def size_checked_minimum(a, b):
        assert len(a) <= 150
        return np.minimum(a, b)

    monkeypatch.setattr(exact_search, "BAG_VALUES_AT_ONCE", 100)
    query_df = create_bags_df(spark, {0: make_colliding_bags(200)[150]})
    base_df = create_bags_df(spark, make_colliding_bags(200))
    matches_df = exact_search.find_most_similar(
        query_df, base_df, SimilarityMeasure("jaccard", size_checked_minimum), 3
    )
    assert_same_rows(
        rows(matches_df), [(0, 150, 1.0, 1), (0, 0, 20 / 22, 2), (0, 1, 20 / 22, 3)]
    )


@pytest.fixture
def few_vectors_at_a_time(monkeypatch):
    """Make exact search fail if a batch of base vectors exceeds the size limit."""
    original_nearest_rows = exact_search.nearest_rows

    def size_checked_nearest_rows(query_vectors, base_vectors, *args):
        assert base_vectors[1:].size < 2_000
        return original_nearest_rows(query_vectors, base_vectors, *args)

    monkeypatch.setattr(exact_search, "VECTOR_VALUES_AT_ONCE", 2_000)
    monkeypatch.setattr(exact_search, "nearest_rows", size_checked_nearest_rows)


def test_exact_neighbor_search_uses_bounded_shards(spark, few_vectors_at_a_time):
    base_df = spark.range(3_000, numPartitions=1).selectExpr(
        "id", "array_repeat(float(id DIV 2), 4) AS vec"
    )
    neighbors_df = exact_search.find_nearest_vectors(
        base_df.filter("id = 2999"), base_df, 3
    )
    assert sorted(rows(neighbors_df)) == [
        (2999, 2996, 2, 3),
        (2999, 2998, 0, 1),
        (2999, 2999, 0, 2),
    ]


def test_bloom_prefilter_drops_unmatched_entries_before_shuffle(spark):
    entries_df, probes_df = (
        spark.range(n_rows).select("id", xxhash64("id").alias("key"))
        for n_rows in (400_000, 2_000)
    )
    bytes_before = get_shuffle_write_bytes(spark)
    filtered_ids = sorted(
        row.id for row in rows(bloom_prefilter(entries_df, probes_df, "key"))
    )
    assert filtered_ids[:2_000] == list(range(2_000)) and len(filtered_ids) < 2_100
    assert get_shuffle_write_bytes(spark) - bytes_before < 400_000


def test_graph_walk_broadcasts_small_query_set_instead_of_shuffling_index(
    spark, tmp_path, monkeypatch
):
    graph = graph_index.GraphIndex.build(
        create_points_df(spark, 900, 256), str(tmp_path)
    )
    queries_df = create_points_df(spark, 2, 256)
    assert graph._nodes().read_unsplit(range(graph.params.n_parts), 2).count() == 900

    def walk_and_measure_shuffle():
        bytes_before = get_shuffle_write_bytes(spark)
        return (
            sorted(rows(graph.walk(queries_df, [8], [3]))),
            get_shuffle_write_bytes(spark) - bytes_before,
        )

    broadcast_rows, bytes_with_broadcast = walk_and_measure_shuffle()
    monkeypatch.setattr(graph_index, "BROADCAST_WALK_VALUES", 0)
    shuffle_rows, bytes_without_broadcast = walk_and_measure_shuffle()
    assert (
        broadcast_rows == shuffle_rows
        and bytes_with_broadcast < bytes_without_broadcast / 10
    )


def create_points_df(spark, n_points, n_dims):
    vectors = np.random.default_rng(n_points).random((n_points, n_dims), np.float32)
    return spark.createDataFrame(
        pa.table({"id": np.arange(n_points), "vec": list(vectors)})
    )


def test_exact_neighbor_search_supports_k_larger_than_shard(
    spark, few_vectors_at_a_time
):
    base_df = spark.range(300, numPartitions=1).selectExpr(
        "id", "array_repeat(float(id), 64) AS vec"
    )
    neighbors_df = exact_search.find_nearest_vectors(
        base_df.filter("id = 299"), base_df, 100
    )
    assert sorted(rows(neighbors_df.select("rank", "id"))) == [
        (rank, 300 - rank) for rank in range(1, 101)
    ]


def test_angular_sweep_computes_ground_truth_in_bounded_shards(
    spark, tmp_path, few_vectors_at_a_time
):
    base_rows = [tuple(row) for row in rows(create_points_df(spark, 80, 128))]
    source = write_source(tmp_path, base_vectors=base_rows, query_vectors=base_rows[:3])
    assert [row.accuracy for row in rows(vector_search_sweep(spark, source))] == [1] * 9


def test_extra_key_lengths_add_little_shuffle_to_minhash_sweep(spark):
    bags_df = create_bags_df(
        spark, {bag_id: range(9 * bag_id, 9 * bag_id + 9) for bag_id in range(600)}
    )
    bags_df = storage.materialize(deduplicate_bags(with_bag_key(bags_df)))

    def measure_shuffle_bytes(key_lengths):
        bytes_before = get_shuffle_write_bytes(spark)
        assert {
            row.n_collisions
            for row in rows(
                MinHashSweep([50], key_lengths)._collisions(bags_df, bags_df, 1)
            )
        } == {600}
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes([2, 3, 4]) < 1.2 * measure_shuffle_bytes([2, 4])


def make_disjoint_bags(bag_ids):
    """Return bags that have no elements in common."""
    return {bag_id: range(9 * bag_id, 9 * bag_id + 9) for bag_id in bag_ids}


def test_repartition_by_key_scales_partition_count_with_table_size(
    spark, tmp_path, monkeypatch
):
    texts_df = storage.save_table(
        spark.range(2_000).selectExpr("id", "md5(string(id)) AS text"), str(tmp_path)
    )
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        partitioning,
        "TAKEN_APART_SHARE",
        storage.estimate_stored_size(texts_df)[1] // min_partitions,
    )
    repartitioned_df = partitioning.repartition_by_key(texts_df, "id")
    assert (
        repartitioned_df.rdd.getNumPartitions() >= min_partitions
        and repartitioned_df.count() == 2_000
    )


def test_candidate_scan_of_hot_bucket_uses_bounded_memory():
    vectors = list(np.random.default_rng(0).random((10_000, 4), np.float32))
    base_batch = pa.record_batch(
        {"id": np.arange(10_000), "vec": vectors, "keys": [[7]] * 10_000}
    )
    queries = pa.table(
        base_batch[:400].columns, ["query_id", "query_vec", "query_keys"]
    )
    tracemalloc.start()
    try:
        assert (
            sum(
                map(
                    len,
                    vector_index._scan_candidates(
                        queries, "euclidean", -1, [base_batch]
                    ),
                )
            )
            == 4_000_000
        )
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()
