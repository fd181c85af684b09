"""Compressed binary storage for a tokenized corpus, with random access to individual documents.

A corpus directory has three parts. `tokens/` contains seekable Zstandard files of little-endian token ids; sorted by
name, they hold all documents in `doc_id` order. The `index` table stores each document's file, offset and length, and
the `files` table stores each file's starting offset in the corpus and its token id dtype.
"""

from __future__ import annotations

import itertools
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, xxhash64
from tokenizers import AddedToken, Tokenizer

from kinsift.llm.batches import (
    WordSpans,
    build_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    row_chunks,
    find_run_starts,
)
from kinsift.llm.expressions import null_to_empty
from kinsift.llm.seekable import SeekableReader, SeekableWriter
from kinsift.llm.segments import SegmentCache
from kinsift.llm.workers import WorkerObject
from kinsift.operators.joins import broadcast_if_small
from kinsift.operators.ranking import add_running_total
from kinsift.session import shuffle_partitions
from kinsift.storage import (
    resolve_arrow_path,
    qualify_path,
    require_empty_path,
    save_table,
)

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_WORDS_PER_TEXT = 16
# Documents in a file that start within the same range of this many tokens are read by one task and batched together.
_TOKENS_PER_READ = 2**19
# The lowest leading byte of any combining mark in UTF-8.
_FIRST_COMBINING_MARK_BYTE = 0xCC


@dataclass(frozen=True)
class TokenFileParams:
    """Tokenization and file layout options.

    `end_id` is appended to every document. Each frame holds `frame_tokens` ids, and files roll over after about
    `file_tokens`.

    Set `wordwise` only if the tokenizer discards whitespace and encodes each whitespace-delimited word independently.
    Each distinct word is then tokenized once, which is several times faster. "Word," and "word" share a cache entry if
    the tokenizer is also `caseless` and splits each ASCII punctuation character in `stops` from a preceding letter.
    """

    end_id: int
    wordwise: bool = False
    frame_tokens: int = 2**15
    file_tokens: int = 2**28
    level: int = 1
    caseless: bool = False
    stops: str = ""

    def __post_init__(self) -> None:
        if not 0 <= self.end_id < 2**32 or min(self.frame_tokens, self.file_tokens) < 1:
            raise ValueError(
                "end_id must fit 32 unsigned bits, and frames and files must hold a token at least"
            )


class TokenFiles:
    """A tokenized corpus stored in a directory accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")
        self.files = spark.read.schema(
            "file string, first bigint, id_type string"
        ).parquet(f"{self.path}/files")

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, tokenizer_path: str, params: TokenFileParams
    ) -> TokenFiles:
        """Tokenize each `text` in full using a local `tokenizers` JSON file, and write the ids in `doc_id` order.

        Null and empty texts are stored as just `end_id`. Null `doc_id` values sort first. Rows with duplicate ids are
        all stored, ordered by text hash. Other columns are ignored, and empty input produces no token files.
        Files are renamed into place only when complete, so task retries are safe. Fails if `path` is not empty.
        """
        spark = docs.sparkSession
        folder = f"{qualify_path(docs.sparkSession, path)}/tokens"
        require_empty_path(spark, path)
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        max_id = max(
            params.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_type = "<u2" if max_id < 2**16 else "<u4"

        texts = docs.select(
            col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        )
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_df = texts.repartitionByRange(
            shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        worker_encoder = WorkerObject(
            spark,
            _Encoder,
            tokenizer_json,
            params.wordwise,
            params.caseless,
            params.stops,
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with worker_encoder.held() as encoder:
                yield from _write_files(encoder, folder, id_type, params, batches)

        index_df = sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA)
        file_lengths = (
            save_table(index_df, f"{path}/index")
            .groupBy("file")
            .agg(F.sum("n_tokens").alias("length"))
        )
        file_ends = add_running_total(file_lengths, ["file"], "length", "end")
        save_table(
            file_ends.selectExpr(
                "file", "end - length AS first", f"'{id_type}' AS id_type"
            ),
            f"{path}/files",
        )
        return cls(spark, path)

    def read(self, doc_filter: DataFrame | Column | None = None) -> DataFrame:
        """Return `doc_id`, `start` (corpus offset), `n_tokens` and `ids` (packed little-endian uint32) per document.

        `doc_filter` is a DataFrame of `doc_id` values or a predicate on that column; only frames containing matching
        documents are decompressed. A frame checksum mismatch fails the read.
        """
        index = self.index
        if doc_filter is not None:
            index = (
                index.filter(doc_filter)
                if isinstance(doc_filter, Column)
                else index.join(doc_filter, "doc_id", "left_semi")
            )
        locations = index.join(broadcast_if_small(self.files), "file").withColumn(
            "start", expr("first + offset")
        )
        partitioned = locations.repartition(
            shuffle_partitions(self.spark), floor(col("start") / _TOKENS_PER_READ)
        )
        return partitioned.sortWithinPartitions("start").mapInArrow(
            partial(_read_documents, f"{self.path}/tokens"),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )


class _Encoder:
    def __init__(
        self, tokenizer_json: str, wordwise: bool, caseless: bool, stops: str
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = SegmentCache(self._encode_words) if wordwise else None
        self._caseless = caseless
        self._is_stop = np.isin(np.arange(256), list(stops.encode("ascii")))
        added_tokens = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_tokens = re.compile(
            b"|".join(map(re.escape, added_tokens)) or b"(?!)"
        )
        if wordwise:
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        # Spark allocates one core per task, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._cache:
            words = WordSpans.of(self._respelt(texts), lower=False)
            ids, offsets = self._cache.encode(words.data, words.starts, words.lengths)
            return ids, offsets[words.bounds]
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets([len(ids) for ids in id_lists])

    def _respelt(self, texts: pa.Array) -> pa.Array:
        """Normalize texts to reduce the number of distinct words without changing their token ids.

        Lowercases ASCII letters if `caseless`, and inserts a space between a letter and a character in `stops`.
        Added tokens are matched verbatim, so a batch that may contain one is returned unchanged. A combining mark may
        compose with a lowercase letter but not its uppercase form, so letters that may precede one keep their case.
        """
        data, offsets = flatten_bytes(texts)
        lowered = data.tobytes().lower()
        if not lowered or self._added_tokens.search(lowered):
            return texts
        lower_data = np.frombuffer(lowered, np.uint8)
        if self._caseless:
            before_marks = np.flatnonzero(data[1:] >= _FIRST_COMBINING_MARK_BYTE)
            data, original = lower_data.copy(), data
            data[before_marks] = original[before_marks]
        splits = (
            np.flatnonzero(
                (lower_data[:-1] - np.uint8(ord("a")) < 26)
                & self._is_stop.take(data[1:])
            )
            + 1
        )
        return build_binary_array(
            np.insert(data, splits, 0x20), offsets + np.searchsorted(splits, offsets)
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in newline-delimited batches, which is much cheaper than one tokenizer call per word."""
        groups = itertools.batched(words, _WORDS_PER_TEXT)
        texts = (b"\n".join((*group, b"")).decode(errors="replace") for group in groups)
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        is_newline = ids == self._tokenizer.token_to_id("\n")
        return ids[~is_newline], np.diff(np.flatnonzero(is_newline), prepend=-1) - 1


def _write_files(
    encoder: _Encoder,
    folder: str,
    id_type: str,
    params: TokenFileParams,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to token files and yield their index rows."""
    file_system, location = resolve_arrow_path(folder)
    chunks = row_chunks(batches, "text")
    for file_index, first_chunk in enumerate(chunks):
        name = f"part-{TaskContext.get().partitionId():07}-{file_index:05}.zst"
        temp_name = f".{uuid.uuid4().hex}.tmp"
        file_system.create_dir(location)
        with file_system.open_output_stream(f"{location}/{temp_name}") as sink:
            writer, offset = (
                SeekableWriter(
                    sink, params.frame_tokens * np.dtype(id_type).itemsize, params.level
                ),
                0,
            )
            for docs in itertools.chain([first_chunk], chunks):
                ids, doc_offsets = encoder.encode(docs["text"])
                writer.write(
                    np.insert(
                        ids.astype(id_type), doc_offsets[1:], params.end_id
                    ).tobytes()
                )
                doc_offsets = offset + doc_offsets + np.arange(len(doc_offsets))
                index_columns = {
                    "file": [name] * len(docs),
                    "offset": doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
                yield pa.record_batch({"doc_id": docs["doc_id"], **index_columns})
                if (offset := doc_offsets[-1]) >= params.file_tokens:
                    break
            writer.finish()
        file_system.move(f"{location}/{temp_name}", f"{location}/{name}")


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, location = resolve_arrow_path(folder)
    for batch in batches:
        read_starts = find_run_starts(batch["start"].to_numpy() // _TOKENS_PER_READ)
        splits = np.union1d(read_starts, find_run_starts(batch["first"].to_numpy()))
        for docs in (
            batch[start:end] for start, end in zip(splits, [*splits[1:], len(batch)])
        ):
            id_type = np.dtype(docs["id_type"][0].as_py())
            starts, sizes = (
                docs[name].to_numpy() * id_type.itemsize
                for name in ("offset", "n_tokens")
            )
            with file_system.open_input_file(f"{location}/{docs['file'][0]}") as source:
                buffers = map(SeekableReader(source).read, starts, starts + sizes)
                ids = [
                    np.frombuffer(data, id_type).astype("<u4").tobytes()
                    for data in buffers
                ]
            yield docs.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", pa.array(ids, pa.binary())
            )
