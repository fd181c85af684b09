"""Build shingle sets for the distinct texts of a corpus, materializing them only for near-duplicate candidates.

Each shingle is represented by a 64-bit hash, called a token. Tokens are pre-aggregated on the map side and packed into
one row per task and hash range before the shuffle, so very frequent shingles do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from kinsift.functions.arrays import flatten, get_parent_indices
from kinsift.functions.hashing import content_hash
from kinsift.llm.batches import (
    GOLDEN_RATIO_64,
    WordSpans,
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    row_chunks,
    find_run_starts,
)
from kinsift.llm.prefixes import JoinParams
from kinsift.session import task_count
from kinsift.storage import materialize_with_metrics, shuffle_files_released

# Approximate number of tokens a task holds in memory at a time.
BLOCK_TOKENS = 2**20

# The screening pass samples the shingles whose hash falls in the lowest third of the hash space.
_SCREENING_HASH_THRESHOLD = np.uint64(2**64 // 3)
_TEXT_BYTES_PER_SCREENED_TOKEN = 16
_OCCURRENCE_DTYPE = np.dtype([("token", "<u4"), ("text", "<i8")])
_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u4")])
_PACKED_COUNTS_SCHEMA = "range int, tallies binary"
_MULTIPLE_TEXTS = 0
# A prime larger than any task count, so block ids are unique and evenly distributed modulo any partition count.
_BLOCK_STRIDE = 2**31 - 1


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens as a flat array, along with the per-text offsets.

    A text with fewer than `n_words` words yields a single shingle, and a text with no words yields none.
    """
    words = WordSpans.of(texts)
    word_hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    n_remaining = np.repeat(words.bounds[1:], word_counts) - np.arange(len(word_hashes))
    tokens = word_hashes.copy()
    for shift in range(1, n_words):
        tokens *= GOLDEN_RATIO_64
        tokens[:-shift] += word_hashes[shift:] * (n_remaining[:-shift] > shift)
    is_shingle = n_remaining >= n_words
    is_shingle[words.bounds[:-1][word_counts > 0]] = True
    tokens = mix64(tokens[is_shingle])
    offsets = lengths_to_offsets(np.maximum(word_counts - n_words + 1, word_counts > 0))
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(tokens[1:] == tokens[:-1]) + 1, offsets
    )
    return np.delete(tokens, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def build_distinct_text_sets(
    docs: DataFrame, n_bytes: int, params: JoinParams
) -> tuple[DataFrame, int]:
    """Materialize one row per distinct `text`, and return the result with the number of tokens stored.

    `n_bytes` is the total text size. Each row has the text's `key`, its shingle set `size`, a unique `node` id and a
    `block` id. `tokens` holds the set, or is empty if screening proved that the text has no near duplicate.
    """
    hashed_df = docs.withColumn("text_hash", xxhash64("text"))
    texts_by_hash = hashed_df.groupBy("text_hash").agg(
        collect_set("text").alias("texts")
    )
    joined_df = texts_by_hash.join(
        _estimate_unique_shingles(hashed_df, n_bytes, params).hint("shuffle_hash"),
        "text_hash",
        "left",
    )
    # A hash collision merges the counts of different texts, so fall back to a lower bound of 0.
    n_unique = coalesce(when(size("texts") == 1, col("n_own")), lit(0))
    texts_df = joined_df.select(
        explode("texts").alias("text"), n_unique.alias("n_own")
    ).withColumn("key", content_hash("text"))
    with shuffle_files_released(docs.sparkSession):
        sets_df = texts_df.mapInArrow(
            partial(_build_candidate_sets, params),
            "key binary, size long, block long, tokens array<long>",
        )
        materialized_df, metrics = materialize_with_metrics(
            sets_df.withColumn("node", monotonically_increasing_id()),
            n_tokens=F.sum(size("tokens")),
        )
    return materialized_df, metrics["n_tokens"]


def count_shared_tokens(sets_df: DataFrame, n_tokens: int) -> DataFrame:
    """Return, for each `block`, packed `tallies` with the global frequency of its tokens that occur in multiple sets."""
    n_ranges = task_count(sets_df.sparkSession, n_tokens, BLOCK_TOKENS)
    block_counts = sets_df.select("block", "tokens").mapInArrow(
        partial(_count_block_tokens, n_ranges), f"{_PACKED_COUNTS_SCHEMA}, block bigint"
    )
    return _group_by_range(block_counts, n_ranges).applyInArrow(
        _merge_token_counts, "block bigint, tallies binary"
    )


def look_up_frequencies(tokens: np.ndarray, shared_counts: pa.Table) -> np.ndarray:
    """Look up the frequencies of a block's tokens in its rows from `count_shared_tokens`, defaulting to 1."""
    token_counts = _unpack_records(shared_counts["tallies"], _COUNT_DTYPE)[0]
    indices = (
        pc.index_in(tokens, pa.array(np.ascontiguousarray(token_counts["hash"])))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(token_counts["count"], 1)[indices]


def _estimate_unique_shingles(
    docs: DataFrame, n_bytes: int, params: JoinParams
) -> DataFrame:
    """Compute `n_own` for each `text_hash`: a lower bound on the number of shingles unique to that text.

    Most texts have too many unique shingles to match any other, and sampling a third of them is enough to prove it.
    """
    n_ranges = task_count(
        docs.sparkSession, n_bytes / _TEXT_BYTES_PER_SCREENED_TOKEN, 2 * BLOCK_TOKENS
    )
    occurrences = docs.select("text_hash", "text").mapInArrow(
        partial(_emit_token_occurrences, params, n_ranges),
        "range int, sightings binary",
    )
    partial_counts = _group_by_range(occurrences, n_ranges).applyInArrow(
        lambda rows: _count_unique_tokens(n_ranges, rows), _PACKED_COUNTS_SCHEMA
    )
    return _group_by_range(partial_counts, n_ranges).applyInArrow(
        _sum_unique_counts, "text_hash bigint, n_own bigint"
    )


def _group_by_range(packed_df: DataFrame, n_ranges: int) -> GroupedData:
    return packed_df.repartitionById(n_ranges, "range").groupBy("range")


def _emit_token_occurrences(
    params: JoinParams, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each sampled token once per chunk. The low 32 bits suffice, as a collision only makes it look shared."""
    for chunk in row_chunks(batches, "text"):
        tokens, offsets = build_shingle_sets(chunk["text"], params.shingle_words)
        is_sampled = tokens < _SCREENING_HASH_THRESHOLD
        tokens, text_hashes = _find_single_text_tokens(
            tokens[is_sampled],
            chunk["text_hash"].to_numpy()[get_parent_indices(offsets)[is_sampled]],
        )
        occurrences = np.rec.fromarrays(
            [tokens.astype(np.uint32), text_hashes], dtype=_OCCURRENCE_DTYPE
        )
        yield pa.record_batch(
            _pack_by_range(occurrences, tokens * np.uint64(3), n_ranges),
            ["range", "sightings"],
        )


def _count_unique_tokens(n_ranges: int, rows: pa.Table) -> pa.Table:
    """Count the tokens unique to each text within one token range, and pack the counts by text hash range."""
    occurrences = _unpack_records(rows["sightings"], _OCCURRENCE_DTYPE)[0]
    text_hashes = _find_single_text_tokens(occurrences["token"], occurrences["text"])[1]
    text_hashes, counts = np.unique(
        text_hashes[text_hashes != _MULTIPLE_TEXTS].view(np.uint64), return_counts=True
    )
    return pa.table(
        _pack_by_range(
            np.rec.fromarrays([text_hashes, counts], dtype=_COUNT_DTYPE),
            text_hashes,
            n_ranges,
        ),
        ["range", "tallies"],
    )


def _sum_unique_counts(rows: pa.Table) -> pa.Table:
    partial_counts = _unpack_records(rows["tallies"], _COUNT_DTYPE)[0]
    text_hashes, inverse = np.unique(partial_counts["hash"], return_inverse=True)
    return pa.table(
        {
            "text_hash": text_hashes.view(np.int64),
            "n_own": np.bincount(inverse, partial_counts["count"]).astype(int),
        }
    )


def _find_single_text_tokens(
    tokens: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each one's text hash, or `_MULTIPLE_TEXTS` if it occurs in several texts."""
    order = np.argsort(tokens)
    tokens = tokens[order]
    text_hashes = text_hashes[order]
    run_starts = find_run_starts(tokens)
    owner_hashes = text_hashes[run_starts]
    shared_indices = np.flatnonzero(
        (tokens[1:] == tokens[:-1]) & (text_hashes[1:] != text_hashes[:-1])
    )
    owner_hashes[np.searchsorted(run_starts, shared_indices, "right") - 1] = (
        _MULTIPLE_TEXTS
    )
    return tokens[run_starts], owner_hashes


def _build_candidate_sets(
    params: JoinParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_stored = 0
    for chunk in row_chunks(batches, "text"):
        tokens, offsets = build_shingle_sets(chunk["text"], params.shingle_words)
        sizes = np.diff(offsets)
        is_candidate = sizes - chunk["n_own"].to_numpy() >= params.least_overlap(sizes)
        candidate_offsets = lengths_to_offsets(sizes * is_candidate)
        block_ids = (
            n_stored + candidate_offsets[:-1]
        ) // BLOCK_TOKENS * _BLOCK_STRIDE + TaskContext.get().partitionId()
        n_stored += candidate_offsets[-1]
        candidate_tokens = build_list_array(
            tokens[np.repeat(is_candidate, sizes)].view(np.int64), candidate_offsets
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": sizes,
                "block": block_ids,
                "tokens": candidate_tokens,
            }
        )


def _count_block_tokens(
    n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_starts = find_run_starts(batch["block"].to_numpy())
        for block_rows in (
            batch[start:end]
            for start, end in zip(block_starts, [*block_starts[1:], len(batch)])
        ):
            tokens, counts = np.unique(
                flatten(block_rows["tokens"])[0].view(np.uint64), return_counts=True
            )
            range_ids, packed = _pack_by_range(
                np.rec.fromarrays([tokens, counts], dtype=_COUNT_DTYPE),
                tokens,
                n_ranges,
            )
            block_ids = pa.repeat(block_rows["block"][0], len(packed))
            yield pa.record_batch(
                {"range": range_ids, "tallies": packed, "block": block_ids}
            )


def _merge_token_counts(rows: pa.Table) -> pa.Table:
    partial_counts, offsets = _unpack_records(rows["tallies"], _COUNT_DTYPE)
    inverse = np.unique(partial_counts["hash"], return_inverse=True)[1]
    totals = np.minimum(np.bincount(inverse, partial_counts["count"]), 2**32 - 1)[
        inverse
    ]
    shared_indices = np.flatnonzero(totals > 1)
    shared_counts = np.rec.fromarrays(
        [partial_counts["hash"][shared_indices], totals[shared_indices]],
        dtype=_COUNT_DTYPE,
    )
    return pa.table(
        {
            "block": rows["block"],
            "tallies": build_binary_array(
                shared_counts, np.searchsorted(shared_indices, offsets)
            ),
        }
    )


def _pack_by_range(
    records: np.ndarray, sorted_hashes: np.ndarray, n_ranges: int
) -> list[pa.Array]:
    """Range-partition records by hash, returning the ids of the non-empty ranges and each one's packed bytes."""
    range_ids = (
        (sorted_hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    ).astype(np.int32)
    range_starts = find_run_starts(range_ids)
    return [
        pa.array(range_ids[range_starts]),
        build_binary_array(records, np.append(range_starts, len(records))),
    ]


def _unpack_records(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed.combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize
