"""Train a hashed maximum-entropy language model on a full corpus and score texts with it.

The context weights have a fixed size and are stored in a shared file. The vocabulary assigns an id to every word and
remains a DataFrame: frequent words are broadcast, and the rest are looked up with a join, where they are too rare to
cause hot keys.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kinsift.functions.hashing import seeded_bucket, seeded_hash
from kinsift.llm.batches import build_list_array, distinct, row_chunks, segment_sums
from kinsift.llm.maxent import (
    N_SINGLETON_SUBCLASSES,
    N_SUBCLASSES,
    ContextModel,
    MaxEntParams,
    EncodedTexts,
    Tokens,
)
from kinsift.llm.training import (
    SharedWeights,
    load_weights,
    run_mixing_step_in_place,
    save_large_weights,
)
from kinsift.llm.word_tree import SMOOTHING, WordTree
from kinsift.llm.workers import WorkerObject
from kinsift.operators.joins import is_broadcastable
from kinsift.operators.ranking import number_rows
from kinsift.storage import (
    load_params,
    materialize_parquet,
    resolve_output_folder,
    require_empty_path,
    save_params,
    save_table,
    scratch_folder,
    shuffle_files_released,
)

TOKENS_PER_REPLICA = 2**21

_COUNTS_SCHEMA = "word bigint, spelling int, count bigint"
_VOCABULARY_SCHEMA = "word bigint, subclass int, count bigint, number bigint"
_CHUNKS_PER_MERGE = 16
_PARTIALLY_ENCODED_TYPE = (
    "struct<numbers: binary, rare: array<struct<place: bigint, word: bigint>>>"
)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass
class LanguageModel:
    """A trained model. `vocabulary` holds each training token's 64-bit hash, subclass, exact count and id (`number`)."""

    vocabulary: DataFrame
    params: MaxEntParams
    weights: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, params: MaxEntParams = MaxEntParams()
    ) -> LanguageModel:
        """Train on the full `text` of every row and save the model to a new directory at `path`.

        Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token. Null texts are
        treated as empty, and duplicate rows are counted each time. Empty input gives a model with an empty vocabulary.
        """
        require_empty_path(docs.sparkSession, path)
        grouped_counts = (
            docs.select("text")
            .mapInArrow(_count_tokens, _COUNTS_SCHEMA)
            .groupBy("word", "spelling")
        )
        with shuffle_files_released(docs.sparkSession), scratch_folder(
            docs.sparkSession
        ) as scratch_dir:
            counts = materialize_parquet(
                grouped_counts.agg(F.sum("count").alias("count")),
                f"{scratch_dir}/counts",
            )
            vocabulary = save_table(_assign_word_ids(counts), f"{path}/vocabulary")
        model = cls(vocabulary, params, params.blank_weights())
        summary = model._summary
        train_fn = partial(
            _train_on_batches,
            ContextModel(summary.tree, params.table_bits),
            summary.width,
            params.learning_rate,
        )
        n_replicas = math.ceil(summary.n_tokens / params.n_steps / TOKENS_PER_REPLICA)
        sampling_key = seeded_hash(params.seed, "doc_id", "text").alias("draw")
        with scratch_folder(docs.sparkSession) as scratch_dir:
            partially_encoded = model._number_frequent(
                docs, sampling_key, f"{scratch_dir}/texts"
            )
            for step in range(params.n_steps):
                step_docs = model._number_rare(
                    partially_encoded.where(
                        seeded_bucket(params.seed, params.n_steps, "draw") == step
                    )
                )
                run_mixing_step_in_place(step_docs, n_replicas, model.weights, train_fn)
        save_large_weights(docs.sparkSession, model.weights, f"{path}/weights")
        save_params(docs.sparkSession, params, f"{path}/params")
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model saved by `train`."""
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        params = load_params(spark, MaxEntParams, f"{path}/params")
        return cls(vocabulary, params, load_weights(spark, f"{path}/weights"))

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self._summary.n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row of `doc_id` and `text`.

        `score` is the log10 probability of the full text, with one unknown word per subclass. `base_score` is the
        log10 probability under a smoothed unigram model with a single unknown word. A null or empty text consists of
        just the end-of-text token. Rows are scored independently, including duplicate rows and null or duplicate ids.
        Other columns are ignored, and empty input gives empty output.
        """
        shared_weights = SharedWeights.write(
            docs.sparkSession,
            self.weights,
            resolve_output_folder(docs.sparkSession, None),
        )
        scorer = WorkerObject(
            docs.sparkSession,
            _Scorer,
            self._summary,
            shared_weights,
            self.params.table_bits,
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with scorer.held() as local_scorer:
                yield from map(local_scorer.score, row_chunks(batches, "numbers"))

        encoded = self._number_rare(self._number_frequent(docs, col("doc_id")))
        return encoded.mapInArrow(
            score_batches, f"doc_id {dict(encoded.dtypes)['doc_id']}, {_SCORES_SCHEMA}"
        )

    def _number_frequent(
        self, docs: DataFrame, key: Column, path: str | None = None
    ) -> DataFrame:
        """Encode frequent words and materialize each text's `key`, unique `row` id and packed word ids (`numbers`).

        All other words are encoded as unknown and listed in `rare` for `_number_rare` to resolve.
        """
        summary = self._summary
        frequent_words = self.vocabulary.where(
            col("count") >= self._summary.least_frequent
        )
        word_hashes, word_ids = (
            column.to_numpy()
            for column in frequent_words.select("word", "number").toArrow()
        )
        unknown_ids = summary.tree.subclass_bounds[1:] - 1
        encoder = WorkerObject(
            docs.sparkSession,
            _WordIdEncoder,
            word_hashes,
            word_ids,
            unknown_ids,
            summary.width,
        )
        partially_encoded = docs.select(
            key,
            encoder.map("text", _WordIdEncoder.number, _PARTIALLY_ENCODED_TYPE).alias(
                "text"
            ),
        )
        partially_encoded = partially_encoded.select("*", "text.*").drop("text")
        return materialize_parquet(
            partially_encoded.withColumn("row", monotonically_increasing_id()), path
        )

    def _number_rare(self, partially_encoded: DataFrame) -> DataFrame:
        """Replace `rare` with `found`: the positions and ids of the rare words in the vocabulary, or null if none."""
        occurrences = partially_encoded.select("row", inline("rare"))
        matched = occurrences.join(
            self.vocabulary.select("word", "number").hint("shuffle_hash"), "word"
        )
        # The join scatters a row's words across partitions, so map-side aggregation would save little. Repartition first.
        matches_by_row = (
            matched.repartition("row")
            .groupBy("row")
            .agg(collect_list(struct("place", "number")).alias("found"))
        )
        return (
            partially_encoded.drop("rare")
            .join(matches_by_row.hint("shuffle_hash"), "row", "left")
            .drop("row")
        )

    @cached_property
    def _summary(self) -> _VocabularySummary:
        return _VocabularySummary.of(self.vocabulary)


@dataclass(frozen=True)
class _VocabularySummary:
    """Vocabulary statistics sent to tasks. Words with a count of at least `least_frequent` can be broadcast."""

    n_tokens: int
    n_words: int
    least_frequent: int
    tree: WordTree

    @classmethod
    def of(cls, vocabulary: DataFrame) -> _VocabularySummary:
        histogram = vocabulary.groupBy("subclass", "count").agg(count("*")).toArrow()
        subclasses, counts, n_words = (column.to_numpy() for column in histogram)
        min_broadcast_count = next(
            2**bits
            for bits in itertools.count()
            if is_broadcastable(n_words[counts >= 2**bits].sum())
        )
        # Every subclass ends with an unknown word, except the singleton subclasses of the most frequent words.
        shared_subclasses = np.arange(
            min(n_words.sum(), N_SINGLETON_SUBCLASSES), N_SUBCLASSES
        )
        unknown_entries = (
            shared_subclasses,
            np.zeros_like(shared_subclasses),
            np.ones_like(shared_subclasses),
        )
        tree = WordTree(*map(np.append, (subclasses, counts, n_words), unknown_entries))
        return cls(int(counts @ n_words), int(n_words.sum()), min_broadcast_count, tree)

    @property
    def width(self) -> int:
        """The number of bytes needed to store the largest word id."""
        return -(-int(self.tree.subclass_bounds[-1] - 1).bit_length() // 8)


class _WordIdEncoder:
    def __init__(
        self,
        word_hashes: np.ndarray,
        numbers: np.ndarray,
        unknown_ids: np.ndarray,
        width: int,
    ) -> None:
        self._places = pd.Index(word_hashes)
        self._numbers = np.append(numbers, 0)
        self._unknown, self._width = unknown_ids, width

    def number(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's packed word ids, along with its rare words and their positions."""
        tokens = Tokens.of(texts)
        word_hashes = tokens.hashes.view(np.int64)
        lookup_indices = self._places.get_indexer(word_hashes)
        word_ids = self._numbers[lookup_indices]
        rare_indices = np.flatnonzero(lookup_indices < 0)
        word_ids[rare_indices] = self._unknown[tokens.spellings[rare_indices]]
        rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
        occurrences = pa.record_batch(
            {
                "place": rare_indices
                - np.repeat(tokens.bounds[:-1], np.diff(rare_offsets)),
                "word": word_hashes[rare_indices],
            }
        )
        columns = {
            "numbers": EncodedTexts(word_ids, tokens.bounds).packed(self._width),
            "rare": build_list_array(occurrences.to_struct_array(), rare_offsets),
        }
        return pa.record_batch(columns).to_struct_array()


class _Scorer:
    def __init__(
        self, summary: _VocabularySummary, weights: SharedWeights, table_bits: int
    ) -> None:
        self._width = summary.width
        self._base_mass = summary.n_tokens + SMOOTHING * (summary.n_words + 1)
        self._weights = weights.read()
        self._context = ContextModel(summary.tree, table_bits)

    def score(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch of encoded texts."""
        texts = EncodedTexts.unpacked(docs["numbers"], self._width, docs["found"])
        counts, log_probs = self._context.assess(self._weights, texts)
        columns = {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(texts.bounds),
            "n_known": segment_sums(np.sign(counts), texts.bounds),
            "base_score": segment_sums(
                np.log10((counts + SMOOTHING) / self._base_mass), texts.bounds
            ),
            "score": segment_sums(log_probs, texts.bounds) / math.log(10),
        }
        return pa.record_batch(columns)


def _train_on_batches(
    model: ContextModel,
    width: int,
    rate: float,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> int:
    """Train on batches of encoded texts and return the number of tokens processed."""
    n_tokens = 0
    for docs in row_chunks(batches, "numbers"):
        texts = EncodedTexts.unpacked(docs["numbers"], width, docs["found"])
        model.learn(rate, weights, texts)
        n_tokens += len(texts.numbers)
    return n_tokens


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign each word a subclass and an id in `WordTree` order, reserving ids for the unknown words."""
    top_words = [
        row.word
        for row in counts.orderBy(desc("count"), "word").take(N_SINGLETON_SUBCLASSES)
    ]
    singleton_subclass = (
        array_position(lit(top_words).cast("array<bigint>"), col("word")) - 1
    )
    subclass = (
        when(col("word").isin(top_words), singleton_subclass)
        .otherwise(col("spelling"))
        .cast("int")
    )
    words = counts.select("word", subclass.alias("subclass"), "count")
    ranked = number_rows(
        words, ["subclass", desc("count"), "word"], rank="number", start=0
    )
    return ranked.withColumn(
        "number", col("number") + greatest(col("subclass") - len(top_words), lit(0))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the tokens in each chunk, pre-aggregating the counts of several chunks before the shuffle."""

    def aggregate_counts(
        word_hashes: np.ndarray, spellings: np.ndarray, counts: np.ndarray | None = None
    ) -> list[np.ndarray]:
        codes, indices = distinct(word_hashes)
        return [
            word_hashes[indices].view(np.int64),
            spellings[indices],
            np.bincount(codes, counts).astype(np.int64),
        ]

    token_chunks = (Tokens.of(docs["text"]) for docs in row_chunks(batches, "text"))
    for partial_counts in itertools.batched(
        (aggregate_counts(chunk.hashes, chunk.spellings) for chunk in token_chunks),
        _CHUNKS_PER_MERGE,
    ):
        yield pa.record_batch(
            aggregate_counts(*map(np.concatenate, zip(*partial_counts))),
            ["word", "spelling", "count"],
        )
