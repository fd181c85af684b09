"""A fastText-style subword text classifier (Joulin et al., 2017) for document quality filtering.

Words, word bigrams and character n-grams are hashed into a learned embedding table. The mean embedding is passed
through a linear layer and a softmax. Scores depend only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from kinsift.functions.arrays import concat_ranges
from kinsift.functions.hashing import DEFAULT_SEED, seeded_hash
from kinsift.llm.batches import (
    GOLDEN_RATIO_64,
    WordSpans,
    build_list_array,
    lengths_to_offsets,
    distinct,
    hash_spans,
    mix64,
    row_chunks,
    segment_sums,
)
from kinsift.llm.training import load_weights, run_mixing_step, save_weights
from kinsift.llm.workers import WorkerObject
from kinsift.storage import (
    load_params,
    materialize,
    materialize_counted,
    require_empty_path,
    save_params,
    shuffle_files_released,
)

# Minimum gradient steps per replica per epoch, so that small training sets are fitted as well as large ones.
_MIN_TRAINING_STEPS = 1_500
_EXAMPLES_PER_REPLICA = 1_000


@dataclass(frozen=True)
class SubwordParams:
    """Hyperparameters: `n_buckets` embeddings of size `dimensions`, for `shortest`- to `longest`-character n-grams.

    The model is trained for `n_passes` epochs on a seeded sample of at most `max_examples` labelled rows.
    """

    n_classes: int = 2
    n_buckets: int = 2**17
    dimensions: int = 8
    shortest: int = 2
    longest: int = 4
    max_examples: int = 12_000
    n_passes: int = 3
    learning_rate: float = 0.2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted classifier. `weights` holds one embedding row per bucket, followed by one output row per class."""

    spark: SparkSession
    params: SubwordParams
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, params: SubwordParams = SubwordParams()
    ) -> SubwordClassifier:
        """Train on the `text` and `label` columns using SGD with parameter averaging across tasks.

        Rows with a null or out-of-range label are dropped, and duplicate rows are kept. Null text is treated as empty.
        With no training examples, the model predicts a uniform distribution for every text.
        """
        valid_examples = examples.filter(
            col("label").between(0, params.n_classes - 1)
        ).select("text", "label")
        sample, n_examples = materialize_counted(
            bounded_sample(valid_examples, params.max_examples, params.seed)
        )
        shape = (params.n_buckets + params.n_classes, params.dimensions)
        weights = np.zeros(shape, np.float32)
        output_weights = np.random.default_rng(params.seed).normal(
            size=(params.n_classes, params.dimensions)
        )
        weights[params.n_buckets :] = output_weights / np.linalg.norm(
            output_weights, axis=1, keepdims=True
        )
        for epoch in range(params.n_passes if n_examples else 0):
            n_replicas = math.ceil(n_examples / _EXAMPLES_PER_REPLICA)
            n_repeats = math.ceil(_MIN_TRAINING_STEPS * n_replicas / n_examples)
            train_fn = partial(
                _descend,
                params,
                params.learning_rate * (1 - epoch / params.n_passes),
                n_repeats,
            )
            epoch_df = sample.withColumn(
                "draw", seeded_hash(params.seed + epoch + 1, "text", "label")
            )
            with shuffle_files_released(examples.sparkSession):
                weights = run_mixing_step(epoch_df, n_replicas, weights, train_fn)
        return cls(examples.sparkSession, params, weights)

    def probabilities(self, text: Column | str) -> Column:
        """Return an array of class probabilities for the full text. Null, empty and blank texts score the same."""
        embeddings, output_weights = np.split(self.weights, [self.params.n_buckets])
        # The model is linear up to the softmax, so the logits of each bucket can be precomputed.
        logits = WorkerObject(self.spark, np.asarray, embeddings @ output_weights.T)
        return logits.map(text, partial(_predict, self.params), "array<double>")

    def save(self, path: str) -> None:
        """Save the weights and parameters as tables in a new directory."""
        require_empty_path(self.spark, path)
        save_weights(self.spark, self.weights, f"{path}/weights")
        save_params(self.spark, self.params, f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordClassifier:
        """Load a model written by `save`."""
        params = load_params(spark, SubwordParams, f"{path}/params")
        return cls(
            spark,
            params,
            load_weights(spark, f"{path}/weights").reshape(-1, params.dimensions),
        )


def bounded_sample(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Sample the `n_rows` rows with the lowest seeded hashes. Only the hashes are sorted, since rows may be wide."""
    hashed_df = df.withColumn("_draw", seeded_hash(seed, *df.columns))
    lowest_hashes = (
        hashed_df.select("_draw")
        .orderBy("_draw")
        .limit(n_rows)
        .toArrow()["_draw"]
        .to_numpy()
    )
    if len(lowest_hashes) < n_rows:
        return df
    cutoff = int(lowest_hashes.max())
    ties_df = hashed_df.filter(col("_draw") == cutoff).limit(
        int(np.sum(lowest_hashes == cutoff))
    )
    return hashed_df.filter(col("_draw") < cutoff).union(ties_df).drop("_draw")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, params: SubwordParams = SubwordParams()
) -> SubwordClassifier:
    """Fit a quality classifier on `docs` using `labels`, which has the columns `doc_id` and `quality` (0 or 1).

    Label rows containing nulls are dropped and the rest deduplicated. Labels are sampled before the broadcast join, so
    the corpus is scanned but not shuffled.
    """
    distinct_labels = (
        labels.select("doc_id", col("quality").alias("label")).dropna().distinct()
    )
    sampled_labels = bounded_sample(distinct_labels, params.max_examples, params.seed)
    examples = materialize(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    return SubwordClassifier.fit(examples, params)


def score_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (the probability of class 1) and `predicted` (1 if `score` >= `threshold`, otherwise 0).

    All rows are kept, identical texts get identical scores, and existing columns with these names are overwritten.
    """
    scored_df = docs.withColumn("score", model.probabilities("text")[1])
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, without adding columns."""
    return docs.filter(model.probabilities("text")[1] >= threshold)


@dataclass(frozen=True)
class _SubwordFeatures:
    """Hashed features for a batch of texts, with word-level features stored once per distinct word.

    The buckets of distinct word w are `buckets[bounds[w]:bounds[w + 1]]`. For text t, the slice
    `text_bounds[t]:text_bounds[t + 1]` gives its word ids in `words` and its bigram buckets (each word with the previous
    one) in `pairs`. Every text ends with an empty end-of-text marker, so it always has features.
    """

    buckets: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, params: SubwordParams) -> _SubwordFeatures:
        words = WordSpans.of(texts, lower=False).with_ends()
        hashes = words.hashes()
        word_ids, first_indices = distinct(hashes)
        # A bigram's hash is the difference of its word hashes. A word that repeats the previous one gets only this
        # feature, so all immediate repetitions share one embedding, even for unseen words.
        bigram_hashes = np.diff(hashes, prepend=GOLDEN_RATIO_64)
        bigram_hashes[words.bounds[:-1]] = hashes[words.bounds[:-1]] - GOLDEN_RATIO_64
        word_ids[bigram_hashes == 0] = len(first_indices)

        # Pad each distinct word with a space on both sides, then find the byte offset of each UTF-8 character.
        padded_offsets = lengths_to_offsets(words.lengths[first_indices] + 2)
        padded = words.data[
            concat_ranges(words.starts[first_indices] - 1, np.diff(padded_offsets))
        ]
        padded[padded_offsets[:-1]] = padded[padded_offsets[1:] - 1] = 0x20
        char_offsets = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
        word_char_offsets = np.searchsorted(char_offsets, padded_offsets)

        ngram_sizes = np.arange(params.shortest, params.longest + 1)
        ngram_counts = np.maximum(
            np.diff(word_char_offsets)[:, None] - ngram_sizes + 1, 0
        )
        starts = concat_ranges(
            np.repeat(word_char_offsets[:-1], len(ngram_sizes)), ngram_counts.ravel()
        )
        ends = starts + np.repeat(
            np.tile(ngram_sizes, len(first_indices)), ngram_counts.ravel()
        )
        ngram_hashes = hash_spans(
            padded, char_offsets[starts], char_offsets[ends] - char_offsets[starts]
        )
        ngram_offsets = lengths_to_offsets(ngram_counts.sum(axis=1))
        word_features = np.insert(
            ngram_hashes,
            ngram_offsets[1:],
            mix64(hashes[first_indices] + GOLDEN_RATIO_64),
        )
        buckets, bigram_buckets = (
            (h % np.uint64(params.n_buckets)).view(np.int64)
            for h in (word_features, bigram_hashes)
        )
        bucket_offsets = np.append(
            ngram_offsets + np.arange(len(ngram_offsets)), len(word_features)
        )
        return cls(buckets, bucket_offsets, word_ids, bigram_buckets, words.bounds)

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of `vectors` over each text's features."""
        word_sums = segment_sums(
            vectors.take(self.buckets, axis=0).astype(float), self.bounds
        )
        sums = segment_sums(
            word_sums.take(self.words, axis=0) + vectors.take(self.pairs, axis=0),
            self.text_bounds,
        )
        return (
            sums
            / segment_sums(np.diff(self.bounds)[self.words] + 1, self.text_bounds)[
                :, None
            ]
        )

    def shares(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of the text at index `text` and their relative frequencies."""
        span = slice(*self.text_bounds[text : text + 2])
        starts = self.bounds[self.words[span]]
        word_buckets = self.buckets[
            concat_ranges(starts, self.bounds[self.words[span] + 1] - starts)
        ]
        buckets, counts = np.unique(
            np.concatenate((word_buckets, self.pairs[span])).astype(np.int32),
            return_counts=True,
        )
        return buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict(params: SubwordParams, logits: np.ndarray, texts: pa.Array) -> pa.Array:
    probabilities = _softmax(_SubwordFeatures.of(texts, params).averages(logits))
    return build_list_array(
        probabilities.ravel(), np.arange(len(texts) + 1) * params.n_classes
    )


def _descend(
    params: SubwordParams,
    rate: float,
    n_repeats: int,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> int:
    """Run `n_repeats` in-place SGD steps per example on the cross-entropy loss, and return the example count."""
    (embeddings, output_weights), n_examples = np.split(weights, [params.n_buckets]), 0
    for examples in row_chunks(batches, "text"):
        features = _SubwordFeatures.of(examples["text"], params)
        labelled_features = [
            (*features.shares(i), label)
            for i, label in enumerate(examples["label"].to_pylist())
        ]
        for buckets, freqs, label in labelled_features * n_repeats:
            vectors = embeddings.take(buckets, axis=0)
            hidden = freqs @ vectors
            error = _softmax(output_weights @ hidden)
            error[label] -= 1
            # Normalize each step by its input's squared norm, so long and short texts get equally large updates.
            embeddings[buckets] = vectors - np.outer(
                freqs, (error @ output_weights) * (rate / (freqs @ freqs))
            )
            output_weights -= np.outer(error, hidden * (rate / (1 + hidden @ hidden)))
        n_examples += len(examples)
    return n_examples
