"""A binary tree over the words of each subclass, with words as leaves and frequent words near the root.

Word ids are assigned by subclass, then by descending count. The trees are derived from each subclass's histogram of
word counts, which grows only with the square root of the corpus size, so a task needs only a word's id to find its path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kinsift.llm.batches import lengths_to_offsets

# Additive smoothing applied to every word count.
SMOOTHING = 0.1
# Root-to-leaf paths are split into segments of this many tree levels.
LEVELS_PER_SEGMENT = 4


@dataclass(frozen=True)
class TreePaths:
    """Root-to-leaf paths for a batch of words. The segments of word i span `bounds[i]` to `bounds[i + 1]`, exclusive.

    `starts` holds the id of each segment's first node. The remaining arrays have one row per level and one column per
    segment: `nodes` is the 1-based node index within the segment's subtree, `sides` is the branch taken (-1 or 1), and
    `log_odds` is that branch's log-odds from the word counts. Levels past the leaf have side 0 and infinite log-odds.
    """

    bounds: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    log_odds: np.ndarray


class WordTree:
    """Per-subclass trees for a vocabulary in which `n_words[i]` words of `subclasses[i]` each occur `counts[i]` times."""

    def __init__(
        self, subclasses: np.ndarray, counts: np.ndarray, n_words: np.ndarray
    ) -> None:
        order = np.lexsort((-counts, subclasses))
        self._subclasses = subclasses[order]
        self._counts = counts[order]
        masses = n_words * (counts + SMOOTHING)
        self._firsts = lengths_to_offsets(n_words[order]).astype(np.float64)
        self._masses_before = np.append(0.0, np.cumsum(masses[order]))
        self.subclass_masses = np.bincount(subclasses, masses)
        self.subclass_bounds = lengths_to_offsets(
            np.bincount(subclasses, n_words).astype(np.int64)
        )

    def describe(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subclass and count for each word id."""
        run_indices = np.searchsorted(self._firsts, word_ids, "right") - 1
        return self._subclasses.take(run_indices), self._counts.take(run_indices)

    def paths(self, word_ids: np.ndarray) -> TreePaths:
        """Return each word's path; fastest if `word_ids` is sorted. The only word in a subclass has an empty path."""
        subclasses = self.describe(word_ids)[0]
        word_indices = np.arange(len(word_ids))
        segments = []
        low = self.subclass_bounds.take(subclasses)
        high = self.subclass_bounds.take(subclasses + 1)
        while len(active := np.flatnonzero(high - low > 1)) or not segments:
            word_indices = word_indices[active]
            low, high, *segment = self._descend(
                word_ids[word_indices], low[active], high[active]
            )
            segments.append((word_indices, *segment))
        word_indices, *columns = (
            np.concatenate(column, axis=-1) for column in zip(*segments)
        )
        order = np.argsort(word_indices, kind="stable")
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(word_ids)))
        return TreePaths(offsets, *(column.take(order, axis=-1) for column in columns))

    def _descend(
        self, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Descend one segment for each word, returning the narrowed id ranges and the segment's `TreePaths` columns.

        Each node splits its range's mass as evenly as possible and is identified by the first word id in its upper half.
        """
        low_mass, high_mass = (
            np.interp(bound, self._firsts, self._masses_before) for bound in (low, high)
        )
        node, levels = np.ones(len(word_ids), np.int8), []
        for _ in range(LEVELS_PER_SEGMENT):
            is_active = high - low > 1
            midpoint = np.interp(
                (low_mass + high_mass) / 2, self._masses_before, self._firsts
            )
            split = np.minimum(
                np.maximum((midpoint + 0.5).astype(np.int64), low + 1), high - 1
            )
            split_mass = np.interp(split, self._firsts, self._masses_before)
            is_upper = word_ids >= split
            parent_mass = high_mass - low_mass
            low, high = np.where(is_upper, split, low), np.where(is_upper, high, split)
            low_mass = np.where(is_upper, split_mass, low_mass)
            high_mass = np.where(is_upper, high_mass, split_mass)
            child_mass = high_mass - low_mass
            odds = np.divide(
                child_mass,
                parent_mass - child_mass,
                out=np.full(len(word_ids), np.inf),
                where=is_active,
            )
            levels.append(
                (
                    split,
                    node,
                    (2 * is_upper.view(np.int8) - 1) * is_active,
                    np.log(odds.astype(np.float32)),
                )
            )
            node = 2 * node + is_upper
        splits, *columns = zip(*levels)
        return low, high, splits[0], *map(np.stack, columns)
