"""Validation, distance metrics and locality-sensitive hashing (LSH) for dense vectors.

Arithmetic is 64-bit and runs in NumPy on Arrow batches, which is much faster than Spark's higher-order functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    greatest,
    least,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from kinsift.functions.arrays import (
    flatten,
    get_parent_indices,
    argsort_smallest_k,
    to_list_array,
    to_matrix,
)
from kinsift.functions.hashing import DEFAULT_SEED

METRICS = ("euclidean", "manhattan")
HASH_FAMILIES = (*METRICS, "angular")

# One of `METRICS`, or a function that returns the row-wise distances between two matrices.
Metric = str | Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maximum number of distances held in memory at once.
_MAX_MATRIX_CELLS = 1_000_000
# Safety margin well above the relative rounding error of a matrix product.
_ROUNDING_MARGIN = 1e-11
_EXTRA_CANDIDATES = 32


def get_invalid_vector_reason(vec: Column, n_dims: int) -> Column:
    """Return the reason a vector fails validation, or null if it has exactly `n_dims` finite values."""
    # For a value that is not found, array_contains returns null instead of false only if the array contains a null.
    has_null = array_contains(vec, lit(math.nan).cast("float")).isNull()
    # Spark orders NaN above infinity.
    is_finite = (array_max(vec) < math.inf) & (array_min(vec) > -math.inf)
    return (
        when(vec.isNull() | (size(vec) != n_dims), f"not {n_dims} values")
        .when(has_null, "null value")
        .when(~is_finite, "NaN or infinite value")
    )


def distance(a: Column | str, b: Column | str, metric: Metric = "euclidean") -> Column:
    """Compute the distance between two vector columns."""
    if not callable(metric) and metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")

    @arrow_udf("double")
    def distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(rowwise_distances(to_matrix(left), to_matrix(right), metric))

    return distance_udf(a, b)


def rowwise_distances(a: np.ndarray, b: np.ndarray, metric: Metric) -> np.ndarray:
    """Compute the distances between corresponding rows of two matrices."""
    if callable(metric):
        return np.asarray(metric(a, b), np.float64)
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return lengths(a - b, metric)


def vector_checksums(vec: Column | str) -> Column:
    """Return a struct of a vector's `value_sum`, `weighted_sum` (weighted by 1-based position) and L2 `norm`."""

    @arrow_udf("value_sum double, weighted_sum double, norm double")
    def checksums_udf(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten(vectors)
        values, parent_indices = values.astype(np.float64), get_parent_indices(offsets)
        positions = np.arange(len(values)) - offsets[parent_indices] + 1
        sums, weighted_sums, squared_norms = (
            np.bincount(parent_indices, values * factor, len(vectors))
            for factor in (1, positions, values)
        )
        return pa.StructArray.from_arrays(
            [sums, weighted_sums, np.sqrt(squared_norms)],
            ["value_sum", "weighted_sum", "norm"],
        )

    return checksums_udf(vec)


def dot(a: Column | str, b: Column | str) -> Column:
    """Compute the dot product of two numeric arrays."""
    products = zip_with(a, b, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def angle(a: Column | str, b: Column | str) -> Column:
    """Compute the angle between two vectors in radians: 0 if both are zero vectors, and pi/2 if only one is."""
    cosine = try_divide(dot(a, b), sqrt(dot(a, a) * dot(b, b)))
    safe_cosine = coalesce(cosine, (dot(a, a) == dot(b, b)).cast("double"))
    return acos(greatest(lit(-1.0), least(lit(1.0), safe_cosine)))


def lengths(vectors: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    """Compute the L2 norm, or the L1 norm for 'manhattan', of each vector along the last axis."""
    if metric == "manhattan":
        return np.abs(vectors).sum(axis=-1)
    return np.sqrt(np.square(vectors).sum(axis=-1))


def nearest_rows(
    points: np.ndarray,
    others: np.ndarray,
    k: int,
    metric: str,
    skip_equal: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and exact distances of each point's `k` nearest rows in `others`, breaking ties by index.

    A matrix product gives a lower bound on every distance. Exact distances to the rows with the smallest lower bounds
    then give an upper bound on the `k`-th nearest distance, and rows whose lower bound exceeds it are pruned.
    """

    def find_exact_top_k(
        indices: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = lengths(others[indices] - point, metric)
        if skip_equal:
            indices = indices[distances > 0]
            distances = distances[distances > 0]
        top_k = argsort_smallest_k(distances, k)
        return indices[top_k], distances[top_k]

    for block in _split_into_blocks(points, others):
        for point, lower_bounds in zip(
            block, _distance_lower_bounds(block, others, metric)
        ):
            _, initial_distances = find_exact_top_k(
                argsort_smallest_k(lower_bounds, k + _EXTRA_CANDIDATES), point
            )
            upper_bound = (
                initial_distances[-1] if len(initial_distances) == k else np.inf
            )
            yield find_exact_top_k(np.flatnonzero(lower_bounds <= upper_bound), point)


def find_approx_nearest_rows(
    points: np.ndarray, others: np.ndarray, k: int
) -> np.ndarray:
    """Return the unordered indices of up to `k` nearest rows in `others` per point, exact up to rounding error."""
    kth = min(k, len(others)) - 1
    tie_breaker = 1 + np.arange(len(others)) * 2.0**-50
    distance_blocks = (
        _squared_distances(block, others) * tie_breaker
        for block in _split_into_blocks(points, others)
    )
    return np.vstack(
        [np.argpartition(block, kth)[:, : kth + 1].copy() for block in distance_blocks]
    )


def _split_into_blocks(points: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points, math.ceil(len(points) * len(others) / _MAX_MATRIX_CELLS)
    )


def _squared_distances(
    points: np.ndarray, others: np.ndarray, margin: float = 0.0
) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, minus `margin` times the squared norms."""
    sq_distances = points @ (-2 * others.T)
    sq_distances += (1 - margin) * np.square(points).sum(axis=1)[:, None]
    sq_distances += (1 - margin) * np.square(others).sum(axis=1)
    return sq_distances


def _distance_lower_bounds(
    points: np.ndarray, others: np.ndarray, metric: str
) -> np.ndarray:
    if metric == "euclidean":
        return np.sqrt(_squared_distances(points, others, _ROUNDING_MARGIN).clip(min=0))
    # For any choice of signs, the signed sum of the differences is a lower bound on the L1 distance.
    signs = np.sign(points - others.mean(axis=0))
    point_terms = (signs * points - _ROUNDING_MARGIN * np.abs(points)).sum(axis=1)
    return (
        point_terms[:, None]
        - signs @ others.T
        - _ROUNDING_MARGIN * np.abs(others).sum(axis=1)
    )


class HashFamily(Protocol):
    """Interface for an LSH family, which hashes nearby vectors to the same key with high probability."""

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of 64-bit integer keys with one row per vector and one column per hash table."""


def hash_keys(family: HashFamily, vec: Column | str) -> Column:
    """Compute a vector's array of LSH keys, one per hash table."""

    @arrow_udf("array<bigint>")
    def hash_keys_udf(vectors: pa.Array) -> pa.Array:
        return to_list_array(np.asarray(family.keys_of(to_matrix(vectors)), np.int64))

    return hash_keys_udf(vec)


@dataclass(frozen=True)
class VectorHash:
    """An LSH family that produces `n_tables` keys per vector, each from `key_length` random projections.

    * 'angular' uses the signs of Gaussian projections, treating zero as positive; bit i of a key is projection i.
    * 'euclidean' and 'manhattan' quantize Gaussian or Cauchy projections into cells of `cell_width` with random
      offsets (Datar et al., "Locality-sensitive hashing scheme based on p-stable distributions", 2004). If the width
      is 0, it is estimated from the vectors when the index is built.
    """

    family: str
    n_tables: int
    key_length: int
    cell_width: float = 0.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.family not in HASH_FAMILIES:
            raise ValueError(f"unknown hash family {self.family!r}")
        if min(self.n_tables, self.key_length) < 1 or self.cell_width < 0:
            raise ValueError(
                "n_tables and key_length must be positive, and cell_width not negative"
            )
        if self.family == "angular" and self.key_length > 63:
            raise ValueError("an angular key holds at most 63 bits")

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the LSH keys for each row of a matrix."""
        return np.column_stack(
            [self._table_keys(vectors, band) for band in range(self.n_tables)]
        )

    def _table_keys(self, vectors: np.ndarray, band: int) -> np.ndarray:
        # RandomState output is stable across NumPy versions, so saved indexes remain valid.
        rng = np.random.RandomState([self.seed % 2**32, band])
        sample = (
            rng.standard_cauchy if self.family == "manhattan" else rng.standard_normal
        )
        projections = vectors @ sample((self.key_length, vectors.shape[1])).T
        if self.family == "angular":
            return (projections >= 0) @ (1 << np.arange(self.key_length))
        cells = np.floor(
            projections / self.cell_width + rng.random_sample(self.key_length)
        )
        multipliers = rng.randint(0, 2**63, self.key_length, dtype=np.int64) | 1
        return cells.clip(-(2.0**62), 2.0**62).astype(np.int64) @ multipliers


def same_cell_probability(metric: str, width_to_distance_ratio: float) -> float:
    """Return the collision probability of two points under one projection, given cell width divided by distance."""
    ratio = width_to_distance_ratio
    if metric == "manhattan":
        return 2 * math.atan(ratio) / math.pi - math.log1p(ratio**2) / (math.pi * ratio)
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )
