"""Jobs that benchmark approximate vector search: accuracy against ground truth, candidate counts and throughput."""

from __future__ import annotations

import math
import posixpath
import time
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from kinsift.functions.hashing import DEFAULT_SEED, candidate_probability
from kinsift.functions.vectors import (
    METRICS,
    VectorHash,
    angle,
    get_invalid_vector_reason,
)
from kinsift.jobs import file_job, job
from kinsift.operators.exact_search import find_nearest_vectors
from kinsift.operators.graph_index import GraphIndex, GraphParams
from kinsift.operators.settings import expand_param_grid
from kinsift.operators.vector_index import VectorIndex
from kinsift.plans.files import load_neighbor_files
from kinsift.plans.vectors import (
    ANGULAR,
    EUCLIDEAN,
    MANHATTAN,
    VECTOR_DIM,
    read_base_and_queries,
)
from kinsift.session import run_in_parallel
from kinsift.sources.sinks import quarantine
from kinsift.sources.vector_files import read_vector_files
from kinsift.storage import materialize, materialize_counted, resolve_output_folder

HASH_METHODS = {"euclidean": EUCLIDEAN, "angular": ANGULAR, "manhattan": MANHATTAN}
METHODS = (*HASH_METHODS, "graph")


@job
def vector_search_accuracy(
    spark: SparkSession, source: str, output: str | None = None, width: int = VECTOR_DIM
) -> DataFrame:
    """Report accuracy against ground truth and mean candidate count for the four approximate search methods.

    A query is a hit if no base vector is closer than its result. Queries with no result count as misses.
    """
    output = resolve_output_folder(spark, output)
    (base, n_base), (queries, n_queries) = map(
        materialize_counted, read_base_and_queries(spark, source, output, width)
    )
    truth_by_metric = {
        metric: materialize(_compute_ground_truth(queries, base, metric))
        for metric in METRICS
    }

    def evaluate(method: str) -> DataFrame:
        neighbors = _build(method, base, output).nearest(queries)
        return neighbors.join(
            truth_by_metric.get(method, truth_by_metric["euclidean"]), "query_id"
        ).agg(
            *_report_header_columns(method, n_queries, n_base),
            count("*").alias("n_answered"),
            _mean_per_query(count_if(_is_hit()), n_queries).alias("accuracy"),
            _mean_per_query(F.sum("n_candidates"), n_queries).alias("mean_candidates"),
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, *(partial(evaluate, method) for method in METHODS)),
    )


@file_job
def benchmark_vector_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    base_files: str = "base",
    query_files: str = "queries",
    truth_files: str = "truth",
    width: int = VECTOR_DIM,
    n_top: int = 1,
    methods: Sequence[str] = ("euclidean", "angular", "graph"),
) -> DataFrame:
    """Evaluate search methods on `.fvecs` files, per query, against the ground truth in `.ivecs` files.

    The three paths are files or folders, relative to `source` unless absolute. Record numbers are used as IDs. A result
    is a hit if it is in the top `n_top` of its query's ground truth, which is loaded and never recomputed.
    """
    output = resolve_output_folder(spark, output)

    def load_vectors(path: str, name: str) -> DataFrame:
        records = read_vector_files(spark, posixpath.join(source, path))
        validated = records.withColumn(
            "reason",
            coalesce("reason", get_invalid_vector_reason(col("values"), width)),
        )
        valid_records = quarantine(
            validated, ["path", "byte_offset", "record_no"], f"{output}/unusable_{name}"
        )
        return valid_records.select("record_no", "values").toDF("id", "vec")

    base, queries, ground_truth = run_in_parallel(
        spark,
        partial(load_vectors, base_files, "base"),
        partial(load_vectors, query_files, "queries"),
        partial(
            load_neighbor_files, spark, posixpath.join(source, truth_files), output
        ),
    )

    def search(method: str) -> DataFrame:
        neighbors = (
            _build(method, base, output)
            .nearest(queries)
            .selectExpr("query_id", "id AS neighbor_no", "distance")
        )
        all_queries = queries.select(
            lit(method).alias("method"), col("id").alias("query_id")
        )
        return all_queries.join(neighbors, "query_id", "left").withColumnRenamed(
            "query_id", "query_no"
        )

    results = reduce(
        DataFrame.union,
        run_in_parallel(spark, *(partial(search, method) for method in methods)),
    )
    with_truth_rank = results.join(
        ground_truth.withColumnRenamed("rank", "truth_rank"),
        ["query_no", "neighbor_no"],
        "left",
    )
    evaluated = materialize(
        with_truth_rank.withColumn(
            "hit", coalesce(col("truth_rank") <= n_top, lit(False))
        )
    )
    accuracy_by_method = evaluated.groupBy("method").agg(
        avg(col("hit").cast("int")).alias("accuracy")
    )
    columns = (
        "method",
        "query_no",
        "neighbor_no",
        "distance",
        "truth_rank",
        "hit",
        "accuracy",
    )
    return evaluated.join(broadcast(accuracy_by_method), "method").select(*columns)


@job
def vector_search_throughput(
    spark: SparkSession, source: str, output: str | None = None, width: int = VECTOR_DIM
) -> DataFrame:
    """Build the four indexes, then time each search in isolation and report its queries per second."""
    output = resolve_output_folder(spark, output)
    (base, n_base), (queries, n_queries) = map(
        materialize_counted, read_base_and_queries(spark, source, output, width)
    )

    def measure_throughput(method: str, index: VectorIndex | GraphIndex) -> DataFrame:
        start_time = time.perf_counter()
        neighbors = materialize(index.nearest(queries))
        elapsed_seconds = time.perf_counter() - start_time
        return neighbors.agg(
            *_report_header_columns(method, n_queries, n_base),
            _mean_per_query(F.sum("n_candidates"), n_queries).alias("mean_candidates"),
            lit(elapsed_seconds).alias("seconds"),
            lit(n_queries / elapsed_seconds).alias("queries_per_second"),
        )

    indexes = run_in_parallel(
        spark, *(partial(_build, method, base, output) for method in METHODS)
    )
    return reduce(DataFrame.union, map(measure_throughput, METHODS, indexes))


@job
def vector_search_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    table_counts: Sequence[int] = (5, 10, 20),
    key_lengths: Sequence[int] = (12, 16, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the accuracy and candidate counts of angular LSH across table counts and key lengths.

    Every configuration searches a subset of the same index, so differences reflect the parameters, not random hashing.
    """
    output = resolve_output_folder(spark, output)
    base, queries = read_base_and_queries(spark, source, output, width)
    queries, n_queries = materialize_counted(queries)
    largest_config = VectorHash(
        "angular", max(table_counts), max(key_lengths), seed=seed
    )
    index = VectorIndex.build(base, f"{output}/index", largest_config)
    true_neighbors = _compute_ground_truth(queries, index.vectors()).join(
        index.vectors().toDF("true_id", "true_vec"), "true_id"
    )
    ground_truth = true_neighbors.join(
        queries.toDF("query_id", "vec"), "query_id"
    ).select(
        "query_id",
        "true_distance",
        (1 - angle("vec", "true_vec") / math.pi).alias("agreement"),
    )
    param_grid = {"n_tables": table_counts, "key_length": key_lengths}
    results = index.reach_by_setting(queries, table_counts, key_lengths)
    return (
        expand_param_grid(ground_truth, **param_grid)
        .join(results, ["query_id", *param_grid], "left")
        .unionByName(
            expand_param_grid(spark.range(1, numPartitions=1).drop("id"), **param_grid),
            allowMissingColumns=True,
        )
        .groupBy(*param_grid)
        .agg(
            _mean_per_query(count_if(_is_hit()), n_queries).alias("accuracy"),
            avg(candidate_probability(col("agreement"), *map(col, param_grid))).alias(
                "expected_accuracy"
            ),
            _mean_per_query(F.sum("n_candidates"), n_queries).alias("mean_candidates"),
        )
    )


@job
def vector_graph_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    link_counts: Sequence[int] = (8, 16),
    beams: Sequence[int] = (10, 40),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare graph search per query across link counts and beam widths. All configurations run in one traversal."""
    output = resolve_output_folder(spark, output)
    base, queries = read_base_and_queries(spark, source, output, width)
    graph = GraphIndex.build(
        base, f"{output}/graph", GraphParams(max(link_counts), seed)
    )
    neighbors = (
        graph.walk(queries, link_counts, beams)
        .filter(col("rank") == 1)
        .withColumnRenamed("id", "vec_id")
    )
    evaluated = materialize(
        neighbors.join(
            _compute_ground_truth(queries, graph.nodes()), "query_id"
        ).withColumn("hit", _is_hit())
    )
    accuracy_by_config = evaluated.groupBy("n_links", "beam").agg(
        avg(col("hit").cast("int")).alias("accuracy")
    )
    return evaluated.join(broadcast(accuracy_by_config), ["n_links", "beam"]).select(
        "n_links",
        "beam",
        "query_id",
        "vec_id",
        "distance",
        "true_distance",
        "hit",
        "n_candidates",
        "accuracy",
    )


def _build(method: str, base: DataFrame, output: str) -> VectorIndex | GraphIndex:
    path = f"{output}/{method}"
    return (
        GraphIndex.build(base, path)
        if method == "graph"
        else VectorIndex.build(base, path, HASH_METHODS[method])
    )


def _compute_ground_truth(
    queries: DataFrame, base: DataFrame, metric: str = "euclidean"
) -> DataFrame:
    return (
        find_nearest_vectors(queries, base, 1, metric)
        .drop("rank")
        .toDF("query_id", "true_id", "true_distance")
    )


def _is_hit() -> Column:
    return col("distance") <= col("true_distance")


def _mean_per_query(total: Column, n_queries: int) -> Column:
    return try_divide(coalesce(total, lit(0)), lit(n_queries))


def _report_header_columns(method: str, n_queries: int, n_base: int) -> list[Column]:
    sizes = {"n_queries": n_queries, "n_base": n_base}
    return [
        lit(method).alias("method"),
        *(lit(size).cast("bigint").alias(name) for name, size in sizes.items()),
    ]
