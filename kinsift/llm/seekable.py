"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from kinsift.llm.batches import lengths_to_offsets

# Seek table layout from the format specification: a header, one entry per frame, and a footer at the end of the file.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(OSError):
    """Raised when a file is truncated or corrupted."""


class SeekableWriter:
    """Compresses data into frames of `frame_bytes` uncompressed bytes. Call `finish` after the last write."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending, self._entries = b"", []

    def write(self, data: bytes) -> None:
        """Buffer `data` and flush any complete frames."""
        data = memoryview(self._pending + data)
        flush_bytes = len(data) - len(data) % self._frame_bytes
        for start in range(0, flush_bytes, self._frame_bytes):
            self._write_frame(data[start : start + self._frame_bytes])
        self._pending = bytes(data[flush_bytes:])

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._write_frame(self._pending)
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, data: bytes) -> None:
        frame = self._compressor.compress(data)
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(data), _checksum(data))
        )


class SeekableReader:
    """Random-access reader that decompresses and verifies only the frames overlapping the requested byte range."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._tail(struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        seek_table = self._tail(
            n_frames * struct.calcsize(_ENTRY) + struct.calcsize(_FOOTER)
        )
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4", 3 * n_frames).reshape(-1, 3).T
        )
        self._stored_bounds = lengths_to_offsets(compressed_sizes)
        self._bounds = lengths_to_offsets(uncompressed_sizes)
        self._latest: tuple[int, bytes] = (-1, b"")

    def read(self, start: int, end: int) -> bytes:
        """Return the uncompressed bytes in the range [`start`, `end`)."""
        if end > self._bounds[-1]:
            raise CorruptFileError(
                f"the file holds {self._bounds[-1]} bytes, not {end}"
            )
        frame_indices = range(
            self._bounds.searchsorted(start, "right") - 1,
            self._bounds.searchsorted(end),
        )
        return b"".join(
            self._frame(i)[max(start - self._bounds[i], 0) : end - self._bounds[i]]
            for i in frame_indices
        )

    def _frame(self, index: int) -> bytes:
        if self._latest[0] != index:
            start, end = self._stored_bounds[index : index + 2].tolist()
            self._source.seek(start)
            try:
                data = self._decompressor.decompress(self._source.read(end - start))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {index} cannot be decompressed"
                ) from error
            if _checksum(data) != self._checksums[index]:
                raise CorruptFileError(f"frame {index} does not match its checksum")
            self._latest = (index, data)
        return self._latest[1]

    def _tail(self, n_bytes: int) -> bytes:
        file_size = self._source.seek(0, 2)
        if file_size < n_bytes:
            raise CorruptFileError("the file is shorter than its seek table")
        self._source.seek(file_size - n_bytes)
        return self._source.read(n_bytes)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
