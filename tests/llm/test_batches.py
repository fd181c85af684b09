"""Test splitting, hashing and caching on flat byte buffers against pure-Python references."""

import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinsift.llm.batches import WordSpans, lengths_to_offsets, iter_chunks
from kinsift.llm.segments import SegmentCache
from kinsift.llm.workers import WorkerObject
from tests.llm.corpus import split_words

texts = st.lists(
    st.none() | st.text("aAbZ@[é \t\n\r\x00\x08\x0e", max_size=40),
    min_size=2,
    max_size=8,
)


@settings(deadline=None, database=None)
@given(texts)
def test_word_spans_match_regex_split_and_hash_by_content(input_texts):
    spans = WordSpans.of(pa.array(input_texts, pa.string())[1:])
    expected = [split_words(text) for text in input_texts[1:]]
    words = [
        bytes(spans.data[start : start + length]).decode()
        for start, length in zip(spans.starts, spans.lengths)
    ]
    assert [
        words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
    ] == expected
    hashes = spans.hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * index + "b" + "a" * (40 - index) for index in range(41)]
    assert len(set(WordSpans.of(pa.array(variants)).hashes())) == 41


def test_chunks_are_bounded_without_splitting_values():
    values = ["x" * 4, None, "x" * 7, "x" * 50, "", "x"]
    assert [chunk.to_pylist() for chunk in iter_chunks([pa.array(values)], 10)] == [
        values[:3],
        values[3:4],
        values[4:],
    ]


def test_small_cache_is_correct_and_avoids_reencoding():
    cache_misses = []

    def encode(segments):
        cache_misses.extend(segments)
        return np.frombuffer(b"".join(segments), np.uint8), np.array(
            [len(segment) for segment in segments], int
        )

    cache = SegmentCache(encode, slot_bits=4, pool_ids=4_000)
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.choice([1, 1, 1, 2, 8, 23, 24, 40], 60)
        data = (rng.random(lengths.sum()) < 0.03).astype(np.uint8)
        ids, offsets = cache.encode(data, lengths_to_offsets(lengths)[:-1], lengths)
        assert (
            ids.tolist() == data.tolist()
            and offsets.tolist() == lengths_to_offsets(lengths).tolist()
        )
    assert cache_misses.count(b"\x00") < 40


def test_worker_object_is_reused_across_tasks_until_idle_timeout(monkeypatch):
    monkeypatch.setattr("kinsift.llm.workers._IDLE_SECONDS", 0.5)
    fake_context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    worker_object = WorkerObject(SimpleNamespace(sparkContext=fake_context), list)
    instances = []
    for sleep_seconds in (0, 1.5, 0):
        with worker_object.held() as instance:
            instances.append(instance)
        time.sleep(sleep_seconds)
    assert instances[0] is instances[1] is not instances[2]
