"""Utilities for processing Arrow text batches as flat NumPy arrays, with vectorized tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinsift.functions.arrays import concat_ranges

# Approximate number of bytes a task processes at a time. A single larger value is never split.
CHUNK_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Entry n keeps the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            ([len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1])
        )
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values without sorting. Return each value's code and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[codes] = np.arange(len(values))
    return codes, indices


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.fill_null("") if values.null_count else values
    offset_width = 8 if values.type in (pa.large_string(), pa.large_binary()) else 4
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, f"i{offset_width}", len(values) + 1, offset_width * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def sliding_uint64_view(data: np.ndarray, padding: int = 8) -> np.ndarray:
    """Return a view of the 64-bit word at each byte offset of `data`, after appending `padding` zero bytes."""
    padded = np.concatenate((data, np.zeros(padding, np.uint8)))
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans are read in 8-byte blocks, each salted with its offset."""
    windows = sliding_uint64_view(data)
    hashes = (
        mix64(windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        windows[starts[span_indices] + block_offsets]
        & BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(blocks) + block_offsets.astype(np.uint64)),
        lengths_to_offsets(n_extra_blocks),
    )
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as byte spans of `data`. Text i has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> WordSpans:
        """Split texts on ASCII whitespace, lowercasing A-Z first if `lower` is set. Null texts have no words."""
        data, text_offsets = flatten_bytes(texts)
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
        data = np.insert(data, text_offsets, 0x20)
        is_space = is_ascii_whitespace(data)
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = transitions[::2] + 1
        word_offsets = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        return cls(data, starts, transitions[1::2] - transitions[::2], word_offsets)

    def with_ends(self) -> WordSpans:
        """Return the spans with an empty end-of-text word appended to each text."""
        starts = np.insert(self.starts, self.bounds[1:], 1)
        lengths = np.insert(self.lengths, self.bounds[1:], 0)
        return WordSpans(
            self.data, starts, lengths, self.bounds + np.arange(len(self.bounds))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def iter_chunks(batches: Iterable[pa.Array], n_bytes: int) -> Iterator[pa.Array]:
    """Slice string, binary or list arrays into chunks of about `n_bytes`. Individual values are never split."""
    return (
        values[chunk_slice]
        for values in batches
        for chunk_slice in _iter_chunk_slices(values, n_bytes)
    )


def row_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice record batches into chunks holding about `CHUNK_BYTES` of `column`."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in _iter_chunk_slices(batch[column], CHUNK_BYTES)
    )


def _iter_chunk_slices(values: pa.Array, n_bytes: int) -> Iterator[slice]:
    is_list = pa.types.is_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    chunk_starts = find_run_starts(
        lengths_to_offsets(lengths)[:-1] * (8 if is_list else 1) // n_bytes
    )
    return map(slice, chunk_starts, [*chunk_starts[1:], len(values)])
