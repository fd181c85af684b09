"""Jobs that index dense vectors and run exact and approximate nearest neighbor search."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.functions.vectors import (
    HashFamily,
    Metric,
    VectorHash,
    get_invalid_vector_reason,
)
from kinsift.jobs import job
from kinsift.operators.exact_search import find_nearest_vectors
from kinsift.operators.graph_index import GraphIndex, GraphParams
from kinsift.operators.neighbor_graph import build_neighbor_graph
from kinsift.operators.ranking import number_rows
from kinsift.operators.vector_index import VectorIndex, CellWidthFitParams
from kinsift.sources.catalog import read_repartitioned
from kinsift.sources.sinks import select_accepted, select_rejected
from kinsift.storage import materialize, resolve_output_folder, save_table

# Expected dimension of a valid vector.
VECTOR_DIM = 128

# Default parameters for each LSH family. Cell widths are fitted to the data.
EUCLIDEAN = VectorHash("euclidean", n_tables=50, key_length=20)
MANHATTAN = VectorHash("manhattan", n_tables=60, key_length=12)
ANGULAR = VectorHash("angular", n_tables=20, key_length=20)


def read_vectors(
    spark: SparkSession, source: str, output: str, width: int, *tables: str
) -> list[DataFrame]:
    """Return `id` and `vec` of each table's valid vectors, recording rejected IDs and reasons in `output/unusable`."""
    reason = get_invalid_vector_reason(col("vec"), width)
    raw_dfs = {
        name: read_repartitioned(spark, source, name, reused=True).toDF("id", "vec")
        for name in tables
    }
    validated_dfs = {
        name: df.withColumn("reason", reason) for name, df in raw_dfs.items()
    }
    rejected_dfs = [
        select_rejected(df, ["id"]).withColumn("table", lit(name))
        for name, df in validated_dfs.items()
    ]
    save_table(reduce(DataFrame.union, rejected_dfs), f"{output}/unusable")
    return [select_accepted(df, ["id", "vec"]) for df in validated_dfs.values()]


def read_base_and_queries(
    spark: SparkSession, source: str, output: str, width: int
) -> list[DataFrame]:
    """Return the valid base vectors and the valid query vectors."""
    return read_vectors(spark, source, output, width, "base_vectors", "query_vectors")


@job
def vector_exact_neighbors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    k: int = 100,
    metric: str = "euclidean",
) -> DataFrame:
    """Compute each query's exact `k` nearest base vectors and write them to the `ground_truth` table."""
    output = resolve_output_folder(spark, output)
    base, queries = read_base_and_queries(spark, source, output, width)
    return save_table(
        _rename_id_to_vec_id(find_nearest_vectors(queries, base, k, metric)),
        f"{output}/ground_truth",
    )


@job
def vector_euclidean_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    keys: VectorHash = EUCLIDEAN,
    fit: CellWidthFitParams = CellWidthFitParams(),
) -> DataFrame:
    """Save an LSH `index` of the base vectors and find each query's approximate Euclidean nearest neighbor."""
    return _hash_search(spark, source, output, width, keys, fit)


@job
def vector_manhattan_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    keys: VectorHash = MANHATTAN,
    fit: CellWidthFitParams = CellWidthFitParams(),
) -> DataFrame:
    """Save an LSH `index` of the base vectors and find each query's approximate Manhattan nearest neighbor."""
    return _hash_search(spark, source, output, width, keys, fit)


@job
def vector_angular_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    keys: VectorHash = ANGULAR,
) -> DataFrame:
    """Save an LSH `index`, retrieve candidates by angular similarity, and return the nearest one for each query."""
    return _hash_search(spark, source, output, width, keys)


@job
def vector_ranked_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    keys: VectorHash = EUCLIDEAN,
    k: int = 10,
    fit: CellWidthFitParams = CellWidthFitParams(),
) -> DataFrame:
    """Save an LSH `index` of the base vectors and return the `k` nearest candidates for each query."""
    index, queries = _build_hash_index(spark, source, output, width, keys, fit)
    return _rename_id_to_vec_id(index.top(queries, k))


def index_and_search(
    spark: SparkSession,
    source: str,
    output: str | None,
    width: int,
    family: HashFamily,
    metric: Metric,
) -> DataFrame:
    """Save an `index` of the base vectors hashed with `family`, and rank all of each query's candidates by `metric`."""
    index, queries = _build_hash_index(spark, source, output, width, family)
    return _rename_id_to_vec_id(
        number_rows(
            materialize(index.matches(queries, metric)),
            ["distance", "id"],
            ["query_id"],
        )
    )


@dataclass(frozen=True)
class PositiveBandHash:
    """LSH family for `positive_hamming`: each table's key is the `value > 0` bitmask of `band_width` adjacent values.

    Vectors whose Hamming distance is less than the number of tables collide in at least one table.
    """

    band_width: int = 16

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys for each row of `vectors`."""
        bits = np.pad(vectors > 0, ((0, 0), (0, -vectors.shape[1] % self.band_width)))
        return bits.reshape(len(vectors), -1, self.band_width) @ (
            1 << np.arange(self.band_width)
        )


def positive_hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between the masks `a > 0` and `b > 0`."""
    return np.count_nonzero((a > 0) != (b > 0), axis=1)


@job
def vector_custom_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    keys: PositiveBandHash = PositiveBandHash(),
) -> DataFrame:
    """Rank each query's candidates by `positive_hamming` distance, as an example of `index_and_search`."""
    return index_and_search(spark, source, output, width, keys, positive_hamming)


@job
def vector_angular_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    keys: VectorHash = ANGULAR,
) -> DataFrame:
    """Save an LSH `index` of the base vectors keyed by sign bits, and return the bucket assignments."""
    output = resolve_output_folder(spark, output)
    (base,) = read_vectors(spark, source, output, width, "base_vectors")
    buckets = _rename_id_to_vec_id(
        VectorIndex.build(base, f"{output}/index", keys, with_lookup=True).buckets()
    )
    fits_int = keys.family == "angular" and keys.key_length < 32
    return buckets.select(
        "vec_id", "band", col("bucket").cast("int" if fits_int else "bigint")
    )


@job
def vector_neighbor_graph(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    n_links: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build an approximate k-NN graph with `n_links` neighbors per base vector and write it to the `links` table."""
    output = resolve_output_folder(spark, output)
    (base,) = read_vectors(spark, source, output, width, "base_vectors")
    return save_table(
        _rename_id_to_vec_id(build_neighbor_graph(base, n_links, seed)),
        f"{output}/links",
    )


@job
def vector_graph_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    graph: GraphParams = GraphParams(),
    beam: int = 10,
) -> DataFrame:
    """Save a navigable `graph` of the base vectors and beam search it for each query's approximate nearest neighbor."""
    output = resolve_output_folder(spark, output)
    base, queries = read_base_and_queries(spark, source, output, width)
    return _rename_id_to_vec_id(
        GraphIndex.build(base, f"{output}/graph", graph).nearest(queries, beam)
    )


def _build_hash_index(
    spark: SparkSession,
    source: str,
    output: str | None,
    width: int,
    keys: HashFamily,
    fit: CellWidthFitParams = CellWidthFitParams(),
) -> tuple[VectorIndex, DataFrame]:
    output = resolve_output_folder(spark, output)
    base, queries = read_base_and_queries(spark, source, output, width)
    return VectorIndex.build(base, f"{output}/index", keys, fit=fit), queries


def _hash_search(
    spark: SparkSession,
    source: str,
    output: str | None,
    width: int,
    keys: VectorHash,
    fit: CellWidthFitParams = CellWidthFitParams(),
) -> DataFrame:
    index, queries = _build_hash_index(spark, source, output, width, keys, fit)
    return _rename_id_to_vec_id(index.nearest(queries))


def _rename_id_to_vec_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "vec_id")
