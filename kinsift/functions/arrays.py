"""Helpers for the array columns that tasks work on in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and bounds such that list i is `values[bounds[i]:bounds[i + 1]]`."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), np.concatenate(
        ([0], np.cumsum(lengths))
    )


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flattened value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def get_run_slices(ordered: np.ndarray) -> list[slice]:
    """The runs of equal values."""
    edges = [
        0,
        *(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1).tolist(),
        len(ordered),
    ]
    return list(map(slice, edges, edges[1:])) if len(ordered) else []


def pieces(sizes: np.ndarray, limit: float) -> list[slice]:
    """Consecutive runs of items whose sizes, without that of a run's last item, add up to less than `limit`."""
    return get_run_slices((np.cumsum(sizes) - sizes) // limit)


def find_run_bounds(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the run of each wanted value starts and ends."""
    distinct, places = np.unique(wanted, return_inverse=True)
    return (
        np.searchsorted(ordered, distinct)[places],
        np.searchsorted(ordered, distinct, "right")[places],
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """For each start, so many consecutive numbers from there on, all end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more equally long lists as the rows of a 64-bit matrix."""
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
        .astype(np.float64)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def argsort_smallest_k(values: np.ndarray, k: int) -> np.ndarray:
    """The places of the `k` smallest values in ascending order, ties going to the earlier place."""
    close = (
        np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
        if len(values) > k
        else np.arange(len(values))
    )
    return close[np.argsort(values[close], kind="stable")[:k]]


def kth_largest_per_group(owners: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """For each owner from 0 to the last, the `k`-th highest of its values, or minus infinity if it has fewer."""
    counts = np.bincount(owners)
    found = np.full(len(counts), -np.inf)
    has_enough = counts >= k
    found[has_enough] = values[
        np.lexsort((values, owners))[np.cumsum(counts)[has_enough] - k]
    ]
    return found
