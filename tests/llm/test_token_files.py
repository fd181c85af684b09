"""Tests that token files round-trip the IDs from the tokenizers library and support frame-level reads."""

import io
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from kinsift.llm import token_files
from kinsift.llm.queries import get_tokenizer_path
from kinsift.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from kinsift.llm.token_files import TokenFileParams, TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
RANDOM_BYTES = np.random.default_rng(0).bytes(1_000)
DOCS = [(doc_id, generate_text(doc_id, 30), None) for doc_id in range(80)]
PUNCTUATION = ".,;:!?)"
TEXT_FRAGMENTS = [
    *"aAIJsST1' \nÉΣ漢\u0307\u030c\u0591\xa0",
    *PUNCTUATION,
    "Word",
    "<|",
    "endoftext|>",
    "EndOfText|>",
]


def compress_seekable(data, frame_bytes=64):
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes, 1)
    for start in range(0, len(data), 150):
        writer.write(data[start : start + 150])
    writer.finish()
    return sink.getvalue()


def decompress(compressed):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )


def test_seekable_format_supports_range_reads_and_standard_decompression():
    compressed = compress_seekable(RANDOM_BYTES)
    reader = SeekableReader(io.BytesIO(compressed))
    assert (
        struct.unpack("<IBI", compressed[-9:]) == (16, 0x80, 0x8F92EAB1)
        and decompress(compressed) == RANDOM_BYTES
    )
    for start, end in (
        (0, 1_000),
        (63, 65),
        (64, 128),
        (500, 500),
        (999, 1_000),
        (3, 9),
    ):
        assert reader.read(start, end) == RANDOM_BYTES[start:end]
    assert SeekableReader(io.BytesIO(compress_seekable(b""))).read(0, 0) == b""


def test_detects_corruption_only_in_accessed_frames():
    # Deliberately corrupt one byte of the second frame.
    compressed = bytearray(compress_seekable(RANDOM_BYTES))
    compressed[100] ^= 1
    reader = SeekableReader(io.BytesIO(compressed))
    assert (
        reader.read(0, 64) + reader.read(128, 1_000)
        == RANDOM_BYTES[:64] + RANDOM_BYTES[128:]
    )
    with pytest.raises(CorruptFileError, match="frame 1 does not match"):
        reader.read(60, 70)
    for truncated in (compressed[:-1], compressed[:5]):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(WORD_BPE).read_text(encoding="utf-8")
    return token_files._Encoder(
        tokenizer_json, wordwise=True, caseless=True, stops=PUNCTUATION
    ), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(["J\u030c J\u0591\u030c", "Word", ".IT'S,'S"])
@example(["<|EndOfText|> A.", "<|endoftext|>"])
def test_words_with_same_normalized_form_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    ("vocabulary", "params", "id_type"),
    [
        (
            WORD_BPE,
            TokenFileParams(1, wordwise=True, frame_tokens=100, file_tokens=500),
            "<u2",
        ),
        (
            WORD_BPE,
            TokenFileParams(1, wordwise=True, caseless=True, stops=PUNCTUATION),
            "<u2",
        ),
        (BYTE_BPE, TokenFileParams(70_000), "<u4"),
    ],
)
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, tmp_path, monkeypatch, vocabulary, params, id_type
):
    monkeypatch.setattr("kinsift.llm.batches.CHUNK_BYTES", 1_000)
    docs = EDGE_CASE_DOCS + DOCS
    reference = Tokenizer.from_file(vocabulary)
    TokenFiles.write(
        with_conflicting_columns(documents(spark, docs), "file", "ids"),
        str(tmp_path),
        vocabulary,
        params,
    )
    actual = sorted(
        rows(TokenFiles(spark, str(tmp_path)).read()), key=lambda row: row.start
    )
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, params.end_id]
        for _, text, _ in docs
    ]
    expected = [
        (doc[0], len(token_ids), np.array(token_ids, "<u4").tobytes())
        for doc, token_ids in zip(docs, ids)
    ]
    assert_same_rows([(row.doc_id, row.n_tokens, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc[0] for doc in docs if doc[0] is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    decompressed = b"".join(
        decompress(file.read_bytes())
        for file in sorted((tmp_path / "tokens").iterdir())
    )
    assert np.frombuffer(decompressed, id_type).astype("<u4").tobytes() == b"".join(
        row.ids for row in actual
    )


def test_filtered_read_succeeds_when_other_frames_are_corrupt(spark, tmp_path):
    corpus = TokenFiles.write(
        documents(spark, DOCS),
        str(tmp_path),
        WORD_BPE,
        TokenFileParams(1, frame_tokens=50),
    )
    expected = [row for row in rows(corpus.read()) if row.doc_id in (5, 70)]
    # Deliberately corrupt the first frame of the corpus.
    first_file = min((tmp_path / "tokens").iterdir())
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    for doc_filter in (
        col("doc_id").isin(5, 70),
        spark.createDataFrame([(5,), (70,), (70,), (-1,)], "doc_id bigint"),
    ):
        assert_same_rows(rows(corpus.read(doc_filter)), expected)
    with pytest.raises(Exception, match="frame 0 cannot be decompressed"):
        corpus.read().collect()
    with pytest.raises(FileExistsError):
        TokenFiles.write(
            documents(spark, DOCS), str(tmp_path), WORD_BPE, TokenFileParams(1)
        )


def test_failed_write_tasks_leave_no_visible_partial_output(
    spark, tmp_path, monkeypatch
):
    row_chunks = token_files.row_chunks

    def yield_chunks_then_fail(batches, column):
        yield from row_chunks(batches, column)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    clean = TokenFiles.write(
        documents(spark, DOCS), str(tmp_path / "clean"), WORD_BPE, TokenFileParams(1)
    )
    monkeypatch.setattr(token_files, "row_chunks", yield_chunks_then_fail)
    retried = TokenFiles.write(
        documents(spark, DOCS), str(tmp_path / "retried"), WORD_BPE, TokenFileParams(1)
    )
    assert_same_rows(rows(retried.read()), rows(clean.read()))
    assert (
        len(list((tmp_path / "retried/tokens").glob("*.zst"))) == retried.files.count()
    )
