"""Tests for the subword classifier's accuracy on held-out texts. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from kinsift.llm import quality
from kinsift.llm.quality import (
    SubwordClassifier,
    SubwordParams,
    bounded_sample,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

SMALL_SUBWORD_PARAMS = SubwordParams(n_buckets=2**14)
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: f"{text.split()[0]} " * 50,
)


def make_labeled_docs(doc_ids):
    return [
        (
            (n, TEXT_CORRUPTIONS[n % 3](generate_text(n, 40)), 0)
            if n % 4 == 0
            else (n, generate_text(n, 40), 1)
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labeled_docs(range(1_000, 1_400))
    labels = [(n, label) for n, _, label in examples] * 2 + [
        (None, 1),
        (2, None),
        (5, 7),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(n, text, None) for n, text, _ in examples] + EDGE_CASE_DOCS),
        "label",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_EXAMPLES_PER_REPLICA", 150)
        return fit_quality_model(
            docs_df,
            spark.createDataFrame(labels, "doc_id bigint, quality int"),
            SMALL_SUBWORD_PARAMS,
        )


def test_classifies_held_out_texts_before_and_after_reload(spark, model, tmp_path):
    model.save(str(tmp_path))
    held_out_df = spark.createDataFrame(
        make_labeled_docs(range(300)), "doc_id bigint, text string, label int"
    )
    scored = rows(score_quality(held_out_df, model))
    assert np.mean([row.predicted == row.label for row in scored]) >= 0.98
    filtered_df = filter_by_quality(
        held_out_df, SubwordClassifier.load(spark, str(tmp_path))
    )
    assert_same_rows(rows(filtered_df), [row[:3] for row in scored if row.score >= 0.7])


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored = rows(
        score_quality(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_DOCS), "score", "predicted"
            ),
            model,
        )
    )
    assert [row[:3] for row in scored] == EDGE_CASE_DOCS
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert len({(row.text, row.score) for row in scored}) == len(
        {row.text for row in scored}
    )
    assert len({row.score for row in scored if row.text in EDGE_CASE_TEXTS[:3]}) == 1


def test_long_texts_are_not_truncated(spark, model):
    texts = [
        generate_text(1, 5_000),
        f"{generate_text(1, 5_000)} {generate_text(2, 30_000).upper()}",
    ]
    scored_df = score_quality(
        documents(spark, [(0, text, None) for text in texts]), model
    )
    assert [row.predicted for row in rows(scored_df)] == [1, 0]


def test_classifies_unseen_words_by_character_ngrams(spark):
    class_ngrams = [("sch", "ung", "ei"), ("eau", "oi", "ç"), ("ción", "ll", "ñ")]
    examples = [(generate_text(n, 8, class_ngrams[n % 3]), n % 3) for n in range(90)]
    model = SubwordClassifier.fit(
        spark.createDataFrame(examples, "text string, label int"),
        SubwordParams(3, 2**12),
    )
    unseen_df = spark.createDataFrame(
        [("".join(ngrams * 2),) for ngrams in class_ngrams], "text string"
    )
    assert [
        np.argmax(row[0]) for row in rows(unseen_df.select(model.probabilities("text")))
    ] == [0, 1, 2]


def test_scoring_averages_same_features_that_training_updates():
    features = quality._SubwordFeatures.of(
        pa.array(["é🙂 ab ab", None]), SubwordParams(n_buckets=2**20)
    )
    vectors = np.random.default_rng(0).normal(size=(2**20, 1))
    expected = [
        weights @ vectors[buckets] for buckets, weights in map(features.shares, (0, 1))
    ]
    assert np.allclose(features.averages(vectors), expected, atol=1e-6)
    # Two distinct words (six n-grams plus the word itself), the end token and its one n-gram, and four bigrams.
    assert len(features.shares(0)[0]) == 2 * 7 + 2 + 4


def test_bounded_sample_respects_limit_with_duplicate_rows(spark):
    assert (
        bounded_sample(spark.range(900).selectExpr("id % 3 AS id"), 400, 0).count()
        == 400
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = SubwordClassifier.fit(
        spark.createDataFrame([], "text string, label int"), SMALL_SUBWORD_PARAMS
    )
    assert {
        row.score
        for row in rows(score_quality(documents(spark, EDGE_CASE_DOCS), model))
    } == {0.5}
