"""Bags (multisets) and similarity measures between them.

A bag is a struct of three parallel arrays: its distinct `elements` in ascending order, their `counts` and their
`weights`. A set is a bag whose counts and weights are all 1. A score is null if its denominator is zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    arrow_udf,
    col,
    lit,
    size,
    struct,
    try_divide,
)

from kinsift.functions.arrays import (
    flatten,
    get_parent_indices,
    concat_ranges,
    get_run_slices,
)
from kinsift.functions.hashing import content_hash

BAG_TYPE = "struct<elements: array<int>, counts: array<int>, weights: array<double>>"

BagArray = pa.Array | pa.ChunkedArray


def to_set_bag(elements: Column) -> Column:
    """Convert a strictly ascending array to a bag with all counts and weights set to 1."""
    counts, weights = (
        array_repeat(lit(fill_value), size(elements)) for fill_value in (1, 1.0)
    )
    return struct(
        elements.alias("elements"), counts.alias("counts"), weights.alias("weights")
    )


def bag_digest(bag: Column) -> Column:
    """Return a 128-bit hash of a bag's elements and counts. Weights are omitted because they derive from these."""
    return content_hash(bag["elements"], bag["counts"])


def count_shared_elements(a: Column, b: Column) -> Column:
    """Count the distinct elements present in both bags."""
    return size(array_intersect(a["elements"], b["elements"]))


def jaccard(a: Column, b: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two bags, ignoring counts."""
    shared = count_shared_elements(a, b)
    return try_divide(shared, size(a["elements"]) + size(b["elements"]) - shared)


def union_size(
    shared: np.ndarray, own_size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Compute the size of the union of two bags from their overlap and individual sizes."""
    return own_size + other_size - shared


@dataclass(frozen=True)
class SimilarityMeasure:
    """A bag similarity defined as overlap divided by a normalization term. Call it to score two bag columns.

    An element's value is 1, multiplied by its count and weight if the measure uses them. `overlap` maps an element's
    values in the two bags to its contribution, which must be 0 if either value is 0. A bag's size is its overlap with
    itself, and `divisor` takes the total overlap and both sizes. If `is_distance` is set, the score is reported as
    1 - similarity, so lower is better. Similarities tie if they are equal when rounded to `tie_decimals`, which is
    needed to absorb floating-point summation error.

    For example, the Dice coefficient is `SimilarityMeasure("dice", divisor=lambda shared, a, b: (a + b) / 2)`.
    """

    name: str
    overlap: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.minimum
    divisor: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] = union_size
    uses_counts: bool = False
    uses_weights: bool = False
    is_distance: bool = False
    tie_decimals: int | None = None

    def __call__(self, a: Column, b: Column) -> Column:
        """Score pairs in NumPy, which is about 10x faster than zipping two maps with Spark higher-order functions."""

        @arrow_udf("double")
        def score(left_bags: pa.Array, right_bags: pa.Array) -> pa.Array:
            left = BagBatch.of(left_bags, self)
            right = BagBatch.of(right_bags, self)
            packed_keys = [
                (batch.owners << 32) + batch.elements for batch in (left, right)
            ]
            _, left_indices, right_indices = np.intersect1d(
                *packed_keys, assume_unique=True, return_indices=True
            )
            overlaps = self.overlap(
                left.values[left_indices], right.values[right_indices]
            )
            shared = np.bincount(left.owners[left_indices], overlaps, len(left_bags))
            divisor = self.divisor(shared, left.sizes, right.sizes)
            return pa.array(
                shared / np.where(divisor > 0, divisor, 1.0), mask=divisor <= 0
            )

        return self.reported(score(a, b))

    @property
    def is_share_of_union(self) -> bool:
        """Whether this is a generalized Jaccard similarity: the sum of minimums divided by the sum of maximums."""
        return self.overlap is np.minimum and self.divisor is union_size

    @property
    def tie_width(self) -> float:
        """The maximum difference between two tied similarities."""
        return 0.0 if self.tie_decimals is None else 10.0**-self.tie_decimals

    def of_pairs(
        self,
        left_bags: BagArray,
        right_bags: BagArray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
    ) -> np.ndarray:
        """Compute the similarity of each bag pair indexed by `left_rows` and `right_rows`. `left_rows` must be sorted."""
        left = BagBatch.of(left_bags, self)
        right = BagBatch.of(right_bags, self)
        unique_elements, inverse = np.unique(
            np.concatenate((left.elements, right.elements)), return_inverse=True
        )
        left_inverse, right_inverse = np.split(inverse, [len(left.elements)])
        dense_left = np.zeros(len(unique_elements))
        shared = np.zeros(len(left_rows))
        lengths = np.diff(right.bounds)[right_rows]
        for pair_slice in get_run_slices(left_rows):
            left_slice = slice(*left.bounds[left_rows[pair_slice.start] :][:2])
            right_indices = concat_ranges(
                right.bounds[right_rows[pair_slice]], lengths[pair_slice]
            )
            dense_left[left_inverse[left_slice]] = left.values[left_slice]
            overlaps = self.overlap(
                dense_left[right_inverse[right_indices]], right.values[right_indices]
            )
            n_pairs = pair_slice.stop - pair_slice.start
            shared[pair_slice] = np.bincount(
                np.repeat(np.arange(n_pairs), lengths[pair_slice]), overlaps, n_pairs
            )
            dense_left[left_inverse[left_slice]] = 0
        divisor = self.divisor(shared, left.sizes[left_rows], right.sizes[right_rows])
        return np.divide(
            shared, divisor, out=np.zeros(len(left_rows)), where=divisor > 0
        )

    def rounded(self, similarities: np.ndarray) -> np.ndarray:
        """Round similarities to `tie_decimals`, if set, for ranking."""
        return (
            similarities
            if self.tie_decimals is None
            else similarities.round(self.tie_decimals)
        )

    def reported(self, similarity: Column) -> Column:
        """Convert a similarity to the output score: 1 - similarity for distance measures, otherwise unchanged."""
        return 1 - similarity if self.is_distance else similarity


# Multiset Jaccard similarity: the sum of minimum counts divided by the sum of maximum counts.
minmax = SimilarityMeasure("minmax", uses_counts=True)
weighted_minmax = SimilarityMeasure(
    "weighted_minmax", uses_counts=True, uses_weights=True, tie_decimals=9
)
cosine = SimilarityMeasure(
    "cosine",
    np.multiply,
    lambda shared, a, b: np.sqrt(a * b),
    uses_counts=True,
    uses_weights=True,
    tie_decimals=9,
)

MEASURES = {
    measure.name: measure
    for measure in (cosine, SimilarityMeasure("jaccard"), minmax, weighted_minmax)
}


def resolve_measure(measure: SimilarityMeasure | str) -> SimilarityMeasure:
    """Look up a measure by name in `MEASURES`, or return a `SimilarityMeasure` instance unchanged."""
    resolved = MEASURES.get(measure) if isinstance(measure, str) else measure
    if not isinstance(resolved, SimilarityMeasure):
        raise ValueError(f"unknown measure {measure!r}")
    return resolved


def reset_unused_fields(bag: Column, measure: SimilarityMeasure) -> Column:
    """Replace the counts or weights that the measure ignores with ones, which compress well on disk."""
    set_bag = to_set_bag(bag["elements"])
    counts_source, weights_source = (
        bag if is_used else set_bag
        for is_used in (measure.uses_counts, measure.uses_weights)
    )
    return bag.withField("counts", counts_source["counts"]).withField(
        "weights", weights_source["weights"]
    )


def drop_unused_fields(bag_col: str, *measures: SimilarityMeasure) -> Column:
    """Prune the fields of a bag column that none of the measures use."""
    is_used = {
        "elements": True,
        "counts": any(measure.uses_counts for measure in measures),
        "weights": any(measure.uses_weights for measure in measures),
    }
    return struct(
        *(col(bag_col)[name].alias(name) for name in is_used if is_used[name])
    ).alias(bag_col)


def round_for_ranking(
    similarity: Column | str, measure: SimilarityMeasure | str
) -> Column:
    """Round a similarity for ranking, so that floating-point summation order cannot break ties."""
    similarity = col(similarity) if isinstance(similarity, str) else similarity
    decimals = resolve_measure(measure).tie_decimals
    return similarity if decimals is None else F.round(similarity, decimals)


@dataclass(frozen=True)
class BagBatch:
    """A flattened Arrow batch of bags, with element values and bag sizes computed for a given measure."""

    elements: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, bags: BagArray, measure: SimilarityMeasure) -> BagBatch:
        """Build a batch from an Arrow array of bags."""
        elements, offsets = flatten(pc.struct_field(bags, "elements"))
        values = np.ones(len(elements))
        parent_indices = get_parent_indices(offsets)
        if measure.uses_counts:
            values *= flatten(pc.struct_field(bags, "counts"))[0]
        if measure.uses_weights:
            values *= flatten(pc.struct_field(bags, "weights"))[0]
        return cls(
            elements,
            values,
            offsets,
            parent_indices,
            np.bincount(parent_indices, measure.overlap(values, values), len(bags)),
        )
