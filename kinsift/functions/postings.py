"""Finding the best matches of many bags among the bags of one shard, inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np

from kinsift.functions.arrays import find_run_bounds
from kinsift.functions.bags import BagBatch, BagArray, SimilarityMeasure

# The queries that are unpacked at once, and about the most pairs that wait for their exact score.
QUERY_BATCH_SIZE = 1_024
PAIR_BATCH_SIZE = 100_000

# An element in more than this share of a shard's bags is looked up by bag, which is quicker than walking its list.
_FREQUENT_ELEMENT_RATIO = 1 / 24
_MAX_CACHED_OVERLAPS = 6_000_000
# A rough score is never below this share of the exact one.
_APPROX_SCORE_FACTOR = 0.999
_EPSILON = 1e-37


def find_top_matches(
    measure: SimilarityMeasure,
    asked: BagArray,
    stored: BagArray,
    floors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of ascending rows of `asked`, rows of `stored` and their exact similarities, all above 0.

    They include every pair that reaches both its query's floor and its query's `k`-th best score.
    """
    left, right, n_pairs = [], [], 0
    for query, rows in enumerate(
        _PostingLists(measure, stored).contenders(asked, floors, k)
    ):
        if len(rows):
            left.append(query)
            right.append(rows)
            n_pairs += len(rows)
        if left and (
            n_pairs >= PAIR_BATCH_SIZE
            or len(left) == QUERY_BATCH_SIZE
            or query == len(asked) - 1
        ):
            queries = np.array(left)
            owners = np.repeat(np.arange(len(left)), list(map(len, right)))
            found, places = np.unique(np.concatenate(right), return_inverse=True)
            scores = measure.of_pairs(
                asked.take(queries), stored.take(found), owners, places
            )
            yield queries[owners[scores > 0]], found[places[scores > 0]], scores[
                scores > 0
            ]
            left, right, n_pairs = [], [], 0


class _PostingLists:
    """The bags of a shard as one list of rows and values per element."""

    def __init__(self, measure: SimilarityMeasure, bags: BagArray) -> None:
        stored = BagBatch.of(bags, measure)
        order = np.argsort(stored.elements, kind="stable")
        self._elements = stored.elements[order]
        self._rows = stored.owners[order]
        self._values = stored.values[order]
        self._measure = measure
        # Under other measures, overlaps may cancel each other, which single precision would not survive.
        self._sizes = stored.sizes.astype(
            np.float32 if measure.is_share_of_union else np.float64
        )
        by_row = partial(
            _overlaps_by_row, measure, self._rows, self._values, self._sizes
        )
        self._overlaps_by_row = lru_cache(_MAX_CACHED_OVERLAPS // len(bags))(by_row)

    def contenders(
        self, bags: BagArray, floors: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """For each query, the rows whose rough score is too high to rule them out."""
        for first in range(0, len(bags), QUERY_BATCH_SIZE):
            asked = BagBatch.of(bags.slice(first, QUERY_BATCH_SIZE), self._measure)
            starts, ends = find_run_bounds(self._elements, asked.elements)
            owns = map(slice, asked.bounds, asked.bounds[1:])
            for own, size, floor in zip(owns, asked.sizes.tolist(), floors[first:]):
                scores = self._rough_scores(
                    starts[own], ends[own], asked.values[own], size
                )
                rows = np.flatnonzero(scores >= self._lowered(floor))
                if len(rows) > k:
                    scores = scores[rows]
                    rows = rows[scores >= self._lowered(np.partition(scores, -k)[-k])]
                yield rows

    def _rough_scores(
        self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: float
    ) -> np.ndarray:
        """Every row's score but for the last digits, for the query with these lists and values."""
        is_common = ends - starts > _FREQUENT_ELEMENT_RATIO * len(self._sizes)
        rare = starts[~is_common], ends[~is_common]
        overlaps = self._measure.overlap(
            values[~is_common].repeat(rare[1] - rare[0]),
            _concat_slices(self._values, *rare),
        )
        shared = np.bincount(
            _concat_slices(self._rows, *rare), overlaps, len(self._sizes)
        ).astype(self._sizes.dtype)
        for by_row in map(
            self._overlaps_by_row,
            *(own[is_common].tolist() for own in (starts, ends, values)),
        ):
            shared += by_row
        with np.errstate(divide="ignore", invalid="ignore"):
            return shared / self._measure.divisor(shared, size, self._sizes)

    def _lowered(self, score: float) -> float:
        """The least rough score of a pair that may tie with or beat a score."""
        return max(
            float(score) * _APPROX_SCORE_FACTOR - self._measure.tie_width, _EPSILON
        )


def _overlaps_by_row(
    measure: SimilarityMeasure,
    rows: np.ndarray,
    values: np.ndarray,
    sizes: np.ndarray,
    start: int,
    end: int,
    value: float,
) -> np.ndarray:
    """What a query's element with this list and value adds to its overlap with each row."""
    overlaps = np.zeros_like(sizes)
    overlaps[rows[start:end]] = measure.overlap(
        np.full(end - start, value), values[start:end]
    )
    return overlaps


def _concat_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            values[:0],
            *[values[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        ]
    )
