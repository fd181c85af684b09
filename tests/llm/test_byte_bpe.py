"""Test the BPE transducer against tiktoken, and streaming decoding against Python's UTF-8 decoder."""

import codecs
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kinsift.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Decoder, Encoder, read_ranks
from kinsift.llm.queries import get_tokenizer_path
from kinsift.llm.transducer import MergeTransducer
from kinsift.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
RANKS = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoders():
    return Encoder(RANKS), make_tiktoken_encoding(RANKS)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("aest'lr 19.=\n\t  \x85é漢🙂", max_size=30), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encode_texts(encoder, texts) == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_custom_vocabulary_and_pattern_match_tiktoken(pattern):
    ranks = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    expected = make_tiktoken_encoding(ranks, pattern).encode_ordinary_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert encode_texts(Encoder(ranks, pattern), EDGE_CASE_TEXTS) == expected


@pytest.mark.parametrize("seed", range(10))
def test_random_ranks_match_tiktoken_with_state_eviction(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = BYTE_RANKS | {
        token: 256 + index for index, token in enumerate(merged_tokens)
    }
    transducer = MergeTransducer(ranks, max_arcs=50)
    reference = make_tiktoken_encoding(ranks)
    for text in ("".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(200)):
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


def test_lookahead_is_bounded_for_long_input():
    transducer = MergeTransducer(RANKS)
    transducer.encode(
        "".join(
            random.Random(0).choices(["inter", "nation", "al", "aaaa", "ing"], k=20_000)
        ).encode()
    )
    assert 0 < transducer.longest_lookahead() < 40


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"
            ),
            max_size=6,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    reference = codecs.getincrementaldecoder("utf-8")("replace")
    actual = ""
    expected = ""
    for chunk in map(bytes, chunks):
        actual = actual + decoder.feed(chunk)
        expected = expected + reference.decode(chunk)
        assert actual.startswith(expected)
    assert actual + decoder.close() == b"".join(map(bytes, chunks)).decode(
        errors="replace"
    )


def test_character_is_emitted_with_its_last_token():
    chunks = [[byte] for byte in "a🙂é".encode()[:-1]]
    assert list(Decoder(BYTE_RANKS).stream(chunks)) == ["a", "", "", "", "🙂", "", "�"]


def test_edge_cases_round_trip_packed_and_unpacked(spark):
    tokenizer = ByteBpe(spark, RANKS)
    df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS, 2), "ids")
    encoded_df = df.withColumns(
        {
            "ids": tokenizer.encode("text"),
            "packed": tokenizer.encode("text", packed=True),
        }
    )
    actual = rows(
        encoded_df.select(
            "text",
            "ids",
            tokenizer.decode("ids").alias("a"),
            tokenizer.decode("packed").alias("b"),
        )
    )
    assert [row.ids for row in actual] == make_tiktoken_encoding(
        RANKS
    ).encode_ordinary_batch([text or "" for _, text, _ in EDGE_CASE_DOCS])
    assert all(row.a == row.b == (row.text or "") for row in actual)


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([97, None, -1, 999, 0xC3, 98],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row[0] for row in rows(df.select(ByteBpe(spark, BYTE_RANKS).decode("ids")))
    ] == ["", "", f"a{'�' * 4}b"]
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, {b"a": 0})
