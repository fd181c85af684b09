"""Byte-level BPE encoding and decoding as column functions, for any vocabulary of ranked byte strings."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from kinsift.llm.batches import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    flatten_bytes,
)
from kinsift.llm.segments import SegmentCache
from kinsift.llm.transducer import MergeTransducer
from kinsift.llm.utf8 import Utf8StreamDecoder
from kinsift.llm.workers import WorkerObject

# The standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAYBE_WHITESPACE_BYTES = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_DECODE_BATCH_SIZE = 4_096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local `.tiktoken` file, which has a Base64-encoded token and its rank on each line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class ByteBpe:
    """A tokenizer without special tokens. Each match of `pattern` is encoded separately, and a token's id is its rank.

    Rows are processed independently without a shuffle, so duplicate rows give identical results, other columns are
    ignored, and empty input gives empty output. Texts are never truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._codec = WorkerObject(spark, _Codec, dict(ranks), pattern)

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode text as an array of token ids or, if `packed`, as little-endian 32-bit integers. Null gives no ids."""
        if packed:
            return self._codec.map(text, _Codec.pack, "binary")
        return self._codec.map(text, _Codec.encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed token ids. Null gives an empty string; unknown ids and invalid UTF-8 become U+FFFD."""
        return self._codec.map(ids, _Codec.decode, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the packed `ids` and their `decoded` text, using one Python worker instead of two."""
        return self._codec.map(text, _Codec.round_trip, "ids binary, decoded string")


class Encoder:
    """Splits texts into segments and encodes them, running the transducer only on cache misses."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        self._cache = SegmentCache(self._encode_segments, slot_bits=20, pool_ids=2**22)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            # The default pattern always starts a match at the space before a word and never looks past it.
            is_boundary[:-2] = (data[:-1] == 0x20) & ~_MAYBE_WHITESPACE_BYTES.take(
                data[1:]
            )
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._cache.encode(
            data, segment_offsets[:-1], np.diff(segment_offsets)
        )
        return ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def _encode_segments(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for segment in segments:
            for match in self._pattern.finditer(segment.decode(errors="replace")):
                ids += self._transducer.encode(match[0].encode())
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(offsets)


class Decoder:
    """Incrementally decodes token ids to text."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(self._unknown + 1)]
        )

    def stream(self, id_batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of ids, then flush any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in id_batches:
            clamped_ids = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), self._unknown
            )
            yield utf8_decoder.feed(
                flatten_bytes(self._tokens.take(clamped_ids))[0].tobytes()
            )
        yield utf8_decoder.close()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids to a string."""
        return "".join(
            self.stream(
                ids[start : start + _DECODE_BATCH_SIZE]
                for start in range(0, len(ids), _DECODE_BATCH_SIZE)
            )
        )


class _Codec:
    """Encodes and decodes Arrow arrays. The encoder and decoder are initialized lazily."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._ranks, self._pattern = ranks, pattern

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._ranks, self._pattern)

    @cached_property
    def _decoder(self) -> Decoder:
        return Decoder(self._ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encoder.encode(texts)
        return build_list_array(ids.view(np.int32), offsets)

    def pack(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encoder.encode(texts)
        return build_binary_array(ids.astype("<u4", copy=False), offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(encoded).fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = flatten_bytes(encoded)
            if np.any(byte_offsets % 4):
                raise ValueError("packed ids take four bytes each")
            ids, offsets = data.view("<u4"), byte_offsets // 4
        return pa.array(
            [
                self._decoder.decode(ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.pack(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])
