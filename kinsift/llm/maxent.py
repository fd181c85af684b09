"""Vectorized training and scoring for a hashed maximum-entropy language model (Mikolov et al., 2011).

The model uses a hierarchical softmax: it predicts a class, then a subclass within it, then the word through the branch
decisions on its path in a binary tree. Every prediction is conditioned on word-level n-gram and skip-gram features.
Each feature is hashed to one weight row for the class, one for the subclass and one for each segment of the path.

The most frequent words get singleton subclasses. All others, including unseen words, are assigned a subclass by hashing
their first two bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.llm.batches import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    WordSpans,
    build_binary_array,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    concat_ranges,
)
from kinsift.llm.word_tree import LEVELS_PER_SEGMENT, TreePaths, WordTree

# Number of classes, and of subclasses per class. A weight row of this width also fits the nodes of one path segment.
BRANCHING_FACTOR = 2**LEVELS_PER_SEGMENT
N_SUBCLASSES = BRANCHING_FACTOR**2
N_SINGLETON_SUBCLASSES = 128
# Lookback distances of the context words for each feature: bigram, trigram and skip bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 4_096
_START_OF_TEXT = 2**63
# Pseudo-count for each row's updates, and an upper bound on the loss curvature contributed by one update.
_PRIOR_USES, _CURVATURE = 16.0, 0.5


@dataclass(frozen=True)
class MaxEntParams:
    """Hyperparameters: 2^`table_bits` weight rows per feature, trained for one epoch in `n_steps` mixing steps."""

    table_bits: int = 18
    n_steps: int = 3
    learning_rate: float = 0.25
    seed: int = DEFAULT_SEED

    def blank_weights(self) -> np.ndarray:
        """Return flat zero weights, which ignore context: all weight rows followed by their update counts."""
        return np.zeros(
            (len(FEATURES) << self.table_bits) * (BRANCHING_FACTOR + 1), np.float32
        )


@dataclass(frozen=True)
class Tokens:
    """Token hashes and prefix-based subclasses for a batch of texts, with an end token after each text."""

    hashes: np.ndarray
    spellings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts, lowercasing ASCII letters."""
        words = WordSpans.of(texts).with_ends()
        first_byte, second_byte = (
            words.data.take(words.starts + n, mode="clip") * (words.lengths > n)
            for n in (0, 1)
        )
        subclass_by_prefix = N_SINGLETON_SUBCLASSES + mix64(
            np.arange(2**16, dtype=np.uint64)
        ) % (N_SUBCLASSES - N_SINGLETON_SUBCLASSES)
        return cls(
            words.hashes(),
            subclass_by_prefix.astype(np.int32).take(
                first_byte.astype(np.intp) << 8 | second_byte
            ),
            words.bounds,
        )


@dataclass(frozen=True)
class EncodedTexts:
    """A batch of texts encoded as word IDs. Text i is `numbers[bounds[i]:bounds[i + 1]]`."""

    numbers: np.ndarray
    bounds: np.ndarray

    def packed(self, width: int) -> pa.Array:
        """Serialize each text to one binary value, using `width` bytes per word ID."""
        data = self.numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width]
        return build_binary_array(data.ravel(), self.bounds * width)

    @classmethod
    def unpacked(
        cls, packed: pa.Array, width: int, overrides: pa.Array
    ) -> EncodedTexts:
        """Deserialize packed texts. `overrides` lists each text's additional known words as (position, word ID)."""
        data, bounds = flatten_bytes(packed)
        word_ids = (
            sliding_uint64_view(data)[: len(data) : width] & BYTE_MASKS[width]
        ).view(np.int64)
        bounds //= width
        positions, known_ids = (
            column.to_numpy() for column in overrides.flatten().flatten()
        )
        word_ids[
            np.repeat(
                bounds[:-1], pc.list_value_length(overrides).fill_null(0).to_numpy()
            )
            + positions
        ] = known_ids
        return cls(word_ids, bounds)


class ContextModel:
    """Conditional probability model over the words of `tree`. With zero weights it reduces to the unigram model."""

    def __init__(self, tree: WordTree, table_bits: int) -> None:
        self._tree, self._table_bits = tree, table_bits
        probs = (tree.subclass_masses / tree.subclass_masses.sum()).reshape(
            BRANCHING_FACTOR, BRANCHING_FACTOR
        )
        # Row 0 holds the class priors, and row 1 + c holds the subclass priors for class c.
        self._log_priors = np.log(np.vstack((probs.sum(axis=1), probs))).astype(
            np.float32
        )

    def learn(
        self, learning_rate: float, weights: np.ndarray, texts: EncodedTexts
    ) -> None:
        """Update `weights` in place by mini-batch gradient ascent on the log-likelihood of `texts`."""
        table, update_counts = self._split(weights)
        word_indices, subclasses, _, paths = self._observe(texts)
        all_contexts = self._contexts(texts)
        # Strided mini-batches prevent a single long or repetitive text from dominating an update.
        n_batches = -(-len(word_indices) // _BATCH_TOKENS)
        for offset in range(n_batches):
            batch = word_indices[offset::n_batches].copy()
            contexts = all_contexts[:, offset::n_batches].copy()
            rows, prior_rows, targets = self._choices(subclasses.take(batch), contexts)
            softmax_grads = np.exp(self._logits(table, rows, prior_rows))
            softmax_grads *= (
                -1 / (softmax_grads @ np.ones(BRANCHING_FACTOR, np.float32))
            )[:, None]
            softmax_grads.ravel()[targets] += 1
            self._ascend(table, update_counts, rows, softmax_grads, learning_rate)

            _, rows, slots, signs, log_odds = self._turns(table, paths, batch, contexts)
            branch_grads = signs * (0.5 - 0.5 * np.tanh(0.5 * log_odds))
            for feature_rows, feature_slots in zip(rows, slots):
                np.add.at(
                    table.ravel(),
                    feature_slots.ravel(),
                    (
                        branch_grads
                        * self._steps(update_counts, feature_rows, learning_rate)
                    ).ravel(),
                )

    def assess(
        self, weights: np.ndarray, texts: EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's corpus count and the natural log of its probability given its context."""
        table = self._split(weights)[0]
        contexts = self._contexts(texts)
        word_indices, subclasses, counts, paths = self._observe(texts)
        log_probs = np.zeros(len(word_indices))
        for start in range(0, len(word_indices), _BATCH_TOKENS):
            batch = word_indices[span := slice(start, start + _BATCH_TOKENS)]
            rows, prior_rows, targets = self._choices(
                subclasses.take(batch), contexts[:, span]
            )
            logits = self._logits(table, rows, prior_rows)
            target_log_probs = logits.ravel().take(targets) - np.log(
                np.exp(logits) @ np.ones(BRANCHING_FACTOR, np.float32)
            )
            log_probs[span] += target_log_probs.reshape(2, -1).sum(axis=0)

            token_indices, *_, log_odds = self._turns(
                table, paths, batch, contexts[:, span]
            )
            branch_log_probs = np.minimum(log_odds, 0) - np.log1p(
                np.exp(-np.abs(log_odds))
            )
            log_probs[span] += np.bincount(
                token_indices, branch_log_probs.sum(axis=0), len(batch)
            )
        return counts.take(word_indices), log_probs

    def _observe(
        self, texts: EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, TreePaths]:
        """Return each token's index into the batch's distinct words, and those words' subclasses, counts and paths."""
        word_indices, unique_ids = pd.factorize(texts.numbers, sort=True)
        return (
            word_indices,
            *self._tree.describe(unique_ids),
            self._tree.paths(unique_ids),
        )

    @staticmethod
    def _contexts(texts: EncodedTexts) -> np.ndarray:
        """Compute a 64-bit hash of each token's context words for every feature."""
        contexts = np.zeros((len(FEATURES), len(texts.numbers)), np.uint64)
        for context, distances in zip(contexts, FEATURES):
            for distance in distances:
                lagged_ids = np.roll(texts.numbers.view(np.uint64), distance)
                lagged_ids[
                    concat_ranges(
                        texts.bounds[:-1], np.minimum(np.diff(texts.bounds), distance)
                    )
                ] = _START_OF_TEXT
                context[:] = mix64(context + lagged_ids + GOLDEN_RATIO_64)
        return contexts

    def _choices(
        self, subclasses: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-feature weight rows, prior rows and flat target indices, for all classes then all subclasses."""
        classes, subclass_offsets = np.divmod(subclasses, BRANCHING_FACTOR)
        prior_rows = np.concatenate((np.zeros_like(classes), classes + 1))
        base_rows = (contexts >> np.uint64(64 - self._table_bits)).view(np.int64)
        rows = (np.hstack((base_rows, base_rows)) + prior_rows) & (
            2**self._table_bits - 1
        )
        rows += (np.arange(len(FEATURES)) << self._table_bits)[:, None]
        return (
            rows,
            prior_rows,
            np.concatenate((classes, subclass_offsets))
            + BRANCHING_FACTOR * np.arange(len(prior_rows)),
        )

    def _logits(
        self, table: np.ndarray, rows: np.ndarray, prior_rows: np.ndarray
    ) -> np.ndarray:
        logits = self._log_priors.take(prior_rows, axis=0)
        for feature_rows in rows:
            logits += table.take(feature_rows, axis=0)
        return logits

    def _turns(
        self,
        table: np.ndarray,
        paths: TreePaths,
        word_indices: np.ndarray,
        contexts: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each path segment's token index, per-feature rows and flat slots, signs and conditional log-odds."""
        first_segments = paths.bounds.take(word_indices)
        n_segments = paths.bounds.take(word_indices + 1) - first_segments
        token_indices = np.repeat(np.arange(len(word_indices)), n_segments)
        segments = concat_ranges(first_segments, n_segments)
        nodes, signs, log_odds = (
            values.take(segments, axis=1)
            for values in (paths.nodes, paths.sides, paths.log_odds)
        )
        hashes = (
            contexts.take(token_indices, axis=1)
            ^ paths.starts.take(segments).view(np.uint64)
        ) * GOLDEN_RATIO_64
        base_slots = (
            hashes >> np.uint64(64 - self._table_bits - LEVELS_PER_SEGMENT)
        ).view(np.int64)
        base_slots += (
            np.arange(len(FEATURES)) << self._table_bits + LEVELS_PER_SEGMENT
        )[:, None]
        # XOR with the base slot's low bits permutes the nodes, spreading the heavily used top nodes across the row.
        slots = base_slots[:, None] ^ nodes.astype(np.int64)
        for feature_slots in slots:
            log_odds += signs * table.take(feature_slots)
        return [token_indices, base_slots >> LEVELS_PER_SEGMENT, slots, signs, log_odds]

    @classmethod
    def _ascend(
        cls,
        table: np.ndarray,
        update_counts: np.ndarray,
        rows: np.ndarray,
        gradients: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Scale each gradient by its step size and add it to the corresponding weight rows."""
        # View the weights as complex numbers so that each scatter-add updates two at once.
        weight_pairs = table.view(np.complex64).ravel()
        columns = np.tile(np.arange(BRANCHING_FACTOR // 2), len(gradients))
        for feature_rows in rows:
            deltas = (
                (
                    gradients
                    * cls._steps(update_counts, feature_rows, learning_rate)[:, None]
                )
                .view(np.complex64)
                .ravel()
            )
            np.add.at(
                weight_pairs,
                np.repeat(feature_rows * (BRANCHING_FACTOR // 2), BRANCHING_FACTOR // 2)
                + columns,
                deltas,
            )

    @staticmethod
    def _steps(
        update_counts: np.ndarray, rows: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Increment each row's update count and return its step size, which decays with past and in-batch updates."""
        previous_counts = update_counts.take(rows)
        np.add.at(update_counts, rows, np.float32(1))
        return 1 / (
            np.sqrt(_PRIOR_USES + previous_counts) / learning_rate
            + _CURVATURE * (update_counts.take(rows) - previous_counts)
        )

    @staticmethod
    def _split(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_rows = len(weights) // (BRANCHING_FACTOR + 1)
        return weights[:-n_rows].reshape(n_rows, BRANCHING_FACTOR), weights[-n_rows:]
