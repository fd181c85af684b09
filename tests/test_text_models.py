"""Tests for vocabularies, sparse vectors, MinHash signatures, the speaker classifier and the part-of-speech tagger."""

import hashlib
import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml.feature import MinHashLSHModel
from pyspark.ml.linalg import SparseVector

from kinsift.operators.signature_model import SignatureModel
from kinsift.operators.vocabulary import Vocabulary, read_ml_vectors
from kinsift.plans import dialogue, dialogue_sql
from kinsift.plans.post_text import post_context_lemmas
from kinsift.plans.post_text_sql import LEMMATIZED_TEXT
from tests.support import assert_same_rows, group_rows, rows, sql, write_source


def write_dialogue_source(directory, *lines):
    return write_source(
        directory,
        dialogue=[(i, 1, 1, "", "Hesko", line) for i, line in enumerate(lines)],
    )


def test_vocabulary_size_min_lines_and_binary_are_configurable(spark, tmp_path):
    source = write_dialogue_source(tmp_path, "a b b c", "b c d d d d", "a c")
    output = tmp_path / "out"
    params = dialogue.TranscriptParams(vocabulary_size=2, min_lines=2)
    dialogue.dialogue_term_vectors(spark, source, str(output), params, binary=False)
    vocabulary = Vocabulary.open(spark, str(output / "vocabulary"))
    assert_same_rows(
        rows(vocabulary.terms), [("b", 0, 3, 2, math.log(1.5)), ("c", 1, 3, 3, 0.0)]
    )
    vectors = {
        row.line_id: row.vector
        for row in read_ml_vectors(spark, str(output / "vectors")).collect()
    }
    assert vectors == {
        0: SparseVector(2, {0: 2, 1: 1}),
        1: SparseVector(2, {0: 1, 1: 1}),
        2: SparseVector(2, {1: 1}),
    }


def test_signatures_depend_only_on_line_terms_and_estimate_similarity(
    spark, source, tmp_path
):
    signature_rows = rows(dialogue.dialogue_signatures(spark, source, str(tmp_path)))
    signatures = {
        row.line_id: list(map(int, row.signature.split(" "))) for row in signature_rows
    }
    terms_by_line = group_rows(sql(source, dialogue_sql.TERM_VECTORS), "line_id")
    assert sorted(row.line_id for row in signature_rows) == sorted(terms_by_line)
    signature_by_term_set = {}
    for line_id, terms in terms_by_line.items():
        term_ids = frozenset(row.term_id for row in terms)
        assert len(signatures[line_id]) == 100 and set(signatures[line_id]) <= term_ids
        assert (
            signature_by_term_set.setdefault(term_ids, signatures[line_id])
            == signatures[line_id]
        )
    errors = [
        abs(
            fmean(
                x != y for x, y in zip(signatures[pair.line_a], signatures[pair.line_b])
            )
            - pair.distance
        )
        for pair in sql(source, dialogue_sql.SIMILAR_LINES)
    ]
    assert fmean(errors) <= 0.07

    df = spark.createDataFrame(
        [(0, row.term) for row in terms] + [(0, "never seen")],
        "line_id bigint, term string",
    )
    assert (
        SignatureModel.open(spark, str(tmp_path))
        .sign(df, ["line_id"])
        .first()
        .signature
        == signatures[line_id]
    )


def test_speaker_prediction_beats_majority_class_baseline(
    spark, sample_source, tmp_path
):
    lines = sql(sample_source, dialogue_sql.LINE_TOKENS)
    lines.sort(key=lambda row: hashlib.md5(f"2021:{row.line_id}".encode()).hexdigest())
    train_rows = lines[: 95 * len(lines) // 100]
    test_rows = lines[95 * len(lines) // 100 :]
    predictions = rows(
        dialogue.dialogue_speaker_prediction(spark, sample_source, str(tmp_path))
    )
    assert sorted(row[:2] for row in predictions) == sorted(
        row[:2] for row in test_rows
    )
    ((majority_speaker, _),) = Counter(row.speaker for row in train_rows).most_common(1)
    accuracy = fmean(row.speaker == row.predicted_speaker for row in predictions)
    baseline = fmean(row.speaker == majority_speaker for row in predictions)
    assert accuracy >= baseline + 0.1
    assert_same_rows(
        rows(spark.read.parquet(str(tmp_path / "evaluation"))),
        [(len(test_rows), accuracy, baseline)],
    )


def test_out_of_vocabulary_line_falls_back_to_majority_speaker(spark, tmp_path):
    lines = [
        (i, 1, 1, "", "Odrane" if i % 4 else "Hesko", f"word{i}") for i in range(60)
    ]
    predictions = rows(
        dialogue.dialogue_speaker_prediction(
            spark, write_source(tmp_path, dialogue=lines)
        )
    )
    assert [row.predicted_speaker for row in predictions] == ["Odrane"] * 3


def test_tagger_uses_context_for_ambiguous_and_unknown_words(spark, tmp_path):
    nouns = ["dog", "cat", "box", "tree"]
    verbs = ["lifted", "pushed", "opened", "moved"]
    rng = random.Random(1)
    lexicon = [
        ("saw", "NN", {"verb": "see"}, None),
        *((word, "NN", None, None) for word in nouns),
    ]
    lexicon += [(word, "VBD", {"verb": word[:-2]}, None) for word in verbs]
    texts = ["They saw the saw. They jumped"]
    texts += [f"They {rng.choice(verbs)} the {rng.choice(nouns)}." for _ in range(40)]
    source = write_source(
        tmp_path,
        lexicon=lexicon,
        posts=[(n, text, False) for n, text in enumerate(texts)],
    )
    tagged = sorted(
        rows(
            post_context_lemmas(spark, source).filter(
                "post_id = 0 AND word IN ('saw', 'jumped')"
            )
        )
    )
    assert [row[1:] for row in tagged] == [
        (0, 1, "saw", "verb", "see"),
        (0, 3, "saw", "noun", "saw"),
        (1, 1, "jumped", "verb", "jumped"),
    ]


def test_tagger_avoids_partition_skew_without_broadcast(
    spark, sample_source, monkeypatch
):
    expected = rows(post_context_lemmas(spark, sample_source))
    monkeypatch.setattr("kinsift.operators.joins.BROADCAST_ROWS", 0)
    monkeypatch.setattr("kinsift.operators.joins.TILE_ROWS", 100)
    tagged = rows(
        post_context_lemmas(spark, sample_source).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert sorted(row[:-1] for row in tagged) == sorted(expected)
    assert max(Counter(row.task for row in tagged).values()) < 0.3 * len(tagged)


def test_tagger_beats_majority_class_baseline_on_held_out_words(
    spark, sample_source, tmp_path
):
    lexicon = sql(sample_source, "SELECT * FROM lexicon ORDER BY md5(word)")
    held_out, posts = lexicon[: len(lexicon) // 10], sql(
        sample_source, "SELECT * FROM posts"
    )
    source = write_source(tmp_path, lexicon=lexicon[len(held_out) :], posts=posts)
    tagged = rows(post_context_lemmas(spark, source))
    n_words = {
        row.post_id: row.n_words for row in sql(source, LEMMATIZED_TEXT) if row.n_words
    }
    assert Counter(row.post_id for row in tagged) == n_words

    class_by_tag = {"JJ": "adjective", "VB": "verb", "RB": "adverb"}
    labels = {
        row.word: class_by_tag.get(row.tag[:2], "noun") for row in held_out if row.tag
    }
    predictions = {
        row.word: row.word_class for row in sorted(tagged) if row.word in labels
    }
    ((_, n_majority),) = Counter(labels[word] for word in predictions).most_common(1)
    assert (
        fmean(labels[word] == pred for word, pred in predictions.items())
        > n_majority / len(predictions) + 0.1
    )


@pytest.mark.parametrize(
    ("key_line", "expected"), [(0, [2]), (2, [0, 1]), (3, []), (4, [])]
)
def test_key_line_is_configurable(spark, tmp_path, key_line, expected):
    source = write_dialogue_source(tmp_path, "a b", "B a a", "a c", "z")
    nearest = rows(dialogue.dialogue_nearest_lines(spark, source, key_line=key_line))
    assert [
        row.line_id for row in sorted(nearest, key=lambda row: row.rank)
    ] == expected


def test_mllib_signatures_match_for_equal_sets_and_after_model_reload(
    spark, odd_source, tmp_path
):
    signatures = dict(
        rows(
            dialogue.dialogue_mllib_signatures(spark, odd_source, str(tmp_path)).drop(
                "speaker"
            )
        )
    )
    terms = group_rows(sql(odd_source, dialogue_sql.TERM_VECTORS), "line_id")
    pairs = {
        (frozenset(row.term for row in terms[line_id]), signature)
        for line_id, signature in signatures.items()
    }
    assert signatures.keys() == terms.keys() and len(pairs) == len(dict(pairs)) == len(
        set(signatures.values())
    )
    model = MinHashLSHModel.load(str(tmp_path / "mllib_model"))
    hashed_df = model.transform(read_ml_vectors(spark, str(tmp_path / "vectors")))
    assert {
        row.line_id: " ".join(str(int(h[0])) for h in row.hashes)
        for row in hashed_df.collect()
    } == signatures


def test_lines_without_terms_are_quarantined(spark, tmp_path):
    source = write_dialogue_source(tmp_path, "a b c", None, "a b", "...", "rare")
    output = tmp_path / "out"
    params = dialogue.TranscriptParams(vocabulary_size=3)
    assert rows(
        dialogue.dialogue_speaker_agreement(spark, source, str(output), params)
    ) == [(True, 2)]
    assert sorted(
        row.line_id
        for row in rows(spark.read.parquet(str(output / "lines_without_terms")))
    ) == [1, 3, 4]
