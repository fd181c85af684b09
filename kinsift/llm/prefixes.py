"""Prefix filtering with token combinations (Wang et al., 2016): sets with high Jaccard similarity must share a join key.

All sets sort their tokens in the same global order, rarest first. A rare token is used as a key on its own. A frequent
token would generate too many candidate pairs, so tokens in the k-th frequency class are combined k at a time. Tokens
in a class are hashed into groups and combined only within a group, which keeps the key count linear in the set size.

Two sets with no common key share at most k - 1 tokens per group, so each additional token in a group is a guaranteed
mismatch. The prefix is extended until it contains more mismatches than the similarity threshold allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from kinsift.functions.arrays import concat_ranges
from kinsift.llm.batches import lengths_to_offsets, mix64, find_run_starts

Counts = TypeVar("Counts", np.ndarray, Column)

# Average mismatches per group for the largest sets of a level. Larger groups give shorter prefixes but more keys.
_TOKENS_PER_GROUP = 8


@dataclass(frozen=True)
class JoinParams:
    """Similarity join settings: sets of `shingle_words`-word shingles match at a Jaccard similarity >= `percent` / 100.

    Shingles whose document frequency exceeds the first of `class_limits` are indexed in pairs, those above the second
    in triples, and so on. The limits affect only performance, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: Sequence[int] = (32, 32_768)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie from 1 to 100"
            )
        if list(self.class_limits) != sorted(self.class_limits):
            raise ValueError("class_limits must ascend")

    def is_link(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Return whether two sets with the given overlap and sizes meet the Jaccard threshold."""
        return overlap * 100 >= (size + other_size - overlap) * self.percent

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return (size * self.percent + 99) // 100


def generate_prefix_keys(
    params: JoinParams,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of set indices, their prefix keys, and each key's upper bound on overlap.

    Set i has `sizes[i]` tokens, of which `lengths[i]` also occur in other sets. Only those are passed in `tokens`, in
    the global order. The overlap of two sets is at most the bound of their first shared key in either set.
    """
    set_ids = np.repeat(np.arange(len(sizes)), lengths)
    frequency_classes = np.searchsorted(params.class_limits, frequencies) + 1
    # The group count grows with a set's level (the bit length of its size). Pairs join at the smaller set's level.
    min_overlaps = params.least_overlap(sizes)
    max_levels = np.frexp(sizes)[1].astype(np.int64)
    min_levels = np.frexp(min_overlaps)[1]
    for level_offset in range((max_levels - min_levels).max(initial=-1) + 1):
        levels = np.maximum(max_levels - level_offset, 1)
        n_groups, max_widths = (
            per_set[set_ids]
            for per_set in _plan_token_groups(params, 2 ** (levels - 1))
        )
        widths = np.minimum(frequency_classes, max_widths)
        groups = (tokens % n_groups.astype(np.uint64)).astype(np.int64)
        group_keys = (set_ids * (len(params.class_limits) + 2) + widths) * (
            n_groups.max(initial=0) + 1
        ) + groups
        group_order = np.argsort(group_keys, kind="stable")
        n_preceding = concat_ranges(
            0, np.diff(find_run_starts(group_keys[group_order]), append=len(tokens))
        )

        is_mismatch = np.empty(len(tokens), bool)
        is_mismatch[group_order] = n_preceding >= widths[group_order] - 1
        n_mismatches = lengths_to_offsets(is_mismatch)
        max_overlaps = lengths[set_ids] - (
            n_mismatches[:-1] - n_mismatches[lengths_to_offsets(lengths)[set_ids]]
        )
        # A rare token produces the same key at every level, so emit it only once.
        is_eligible = (max_levels - level_offset >= min_levels)[set_ids] & (
            (frequency_classes > 1) | (level_offset == 0)
        )
        completes_keys = (
            is_eligible & is_mismatch & (max_overlaps >= min_overlaps[set_ids])
        )[group_order]
        for width in np.unique(widths):
            last_indices = np.flatnonzero(
                completes_keys & (widths[group_order] == width)
            )
            token_indices, keys = _hash_combinations(
                tokens[group_order], last_indices, n_preceding[last_indices], width
            )
            key_set_ids = set_ids[group_order[token_indices]]
            # Salt combination keys with the level, since they can recur at another level with a different bound.
            yield key_set_ids, keys + levels[key_set_ids].astype(np.uint64) * (
                width > 1
            ), max_overlaps[group_order[token_indices]]


def _plan_token_groups(
    params: JoinParams, min_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of groups per class and the maximum tokens per key for the level starting at `min_size`.

    The number of tokens never counted as mismatches, summed over all groups, must stay below the required overlap.
    """
    max_mismatches = 2 * min_size * (100 - params.percent) // params.percent
    n_groups = np.maximum(max_mismatches // _TOKENS_PER_GROUP, 1)
    uncounted_per_group = np.cumsum(np.arange(len(params.class_limits) + 1))
    return n_groups, np.searchsorted(
        uncounted_per_group, (params.least_overlap(min_size) - 1) // n_groups, "right"
    )


def _hash_combinations(
    tokens: np.ndarray, last_indices: np.ndarray, n_preceding: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token at `last_indices` with every combination of `width` - 1 of its `n_preceding` predecessors."""
    keys, start_indices = tokens[last_indices], last_indices - n_preceding
    for _ in range(width - 1):
        last_indices, keys, start_indices = (
            np.repeat(values, n_preceding)
            for values in (last_indices, keys, start_indices)
        )
        n_preceding = concat_ranges(0, n_preceding)
        keys = mix64(keys) + tokens[start_indices + n_preceding]
    return last_indices, keys
