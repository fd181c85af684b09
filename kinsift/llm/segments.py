"""A tokenization cache for text segments. Most words in a corpus repeat, so their token ids can be reused."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from kinsift.functions.arrays import concat_ranges
from kinsift.llm.batches import (
    BYTE_MASKS,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
)

# Maps a list of segments to their concatenated token ids and the token count of each segment.
SegmentEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_KEY_WORDS = 3
_MAX_KEY_BYTES = 8 * _KEY_WORDS - 1


class SegmentCache:
    """A fixed-size, direct-mapped cache of token ids for short segments. A new entry evicts the one in its slot.

    Keys hold the segment's raw bytes and length, so there are no false hits. Longer segments are never cached.
    """

    def __init__(
        self, encoder: SegmentEncoder, slot_bits: int = 21, pool_ids: int = 2**23
    ) -> None:
        self._encode = encoder
        self._slot_bits = slot_bits
        self._pool_ids = pool_ids
        # Each slot holds a key and a packed entry: the pool offset in the high 32 bits, the token count in the low 32.
        self._slots = np.zeros((2**slot_bits, _KEY_WORDS + 1), np.uint64)
        self._pool = np.empty(pool_ids, np.uint32)
        self._n_pooled = 0

    def encode(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty spans of `data`, returning the concatenated token ids and each span's offsets into them."""
        if self._n_pooled > 0.9 * self._pool_ids:
            self._slots.fill(0)
            self._pool, self._n_pooled = np.empty(self._pool_ids, np.uint32), 0
        keys = _build_cache_keys(data, starts, lengths)
        slot_ids = (
            mix64(keys[0] + mix64(keys[1] + keys[2] * np.uint64(31)))
            >> np.uint64(64 - self._slot_bits)
        ).view(int)
        cached = self._slots.take(slot_ids, axis=0)
        is_miss = (
            (cached[:, 0] != keys[0])
            | (cached[:, 1] != keys[1])
            | (cached[:, 2] != keys[2])
        )
        entries = cached[:, -1].astype(np.int64)
        misses = np.flatnonzero(is_miss)
        entries[misses] = self._add(data, starts[misses], lengths[misses])

        cacheable = misses[lengths[misses] <= _MAX_KEY_BYTES]
        cacheable = cacheable[np.unique(slot_ids[cacheable], return_index=True)[1]]
        self._slots[slot_ids[cacheable]] = np.stack(
            [*(key[cacheable] for key in keys), entries[cacheable].view(np.uint64)],
            axis=1,
        )
        counts = entries & (2**32 - 1)
        return self._pool.take(
            concat_ranges(entries >> 32, counts)
        ), lengths_to_offsets(counts)

    def _add(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Deduplicate and encode the spans, append their token ids to the pool, and return each span's packed entry."""
        raw_bytes, segment_to_index = data.tobytes(), {}
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        inverse = np.array(
            [
                segment_to_index.setdefault(raw_bytes[start:end], len(segment_to_index))
                for start, end in spans
            ],
            int,
        )
        token_ids, counts = self._encode(list(segment_to_index))
        pool_offset, self._n_pooled = self._n_pooled, self._n_pooled + len(token_ids)
        if self._n_pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._n_pooled)
        self._pool[pool_offset : self._n_pooled] = token_ids
        return ((pool_offset + lengths_to_offsets(counts)[:-1]) << 32 | counts)[inverse]


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack each span's leading bytes into 64-bit words, with its length in the last byte."""
    windows = sliding_uint64_view(data, 8 * _KEY_WORDS)
    capped_lengths = np.minimum(lengths, _MAX_KEY_BYTES + 1)
    prefix_lengths = np.minimum(np.arange(_MAX_KEY_BYTES + 2), _MAX_KEY_BYTES)
    keys = [
        windows[offset:][starts]
        & BYTE_MASKS[np.clip(prefix_lengths - offset, 0, 8)][capped_lengths]
        for offset in range(0, _MAX_KEY_BYTES, 8)
    ]
    keys[-1] |= capped_lengths.astype(np.uint64) << np.uint64(56)
    return keys
