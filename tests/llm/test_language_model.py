"""Test the language model's counts against brute force, and its probabilities on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from kinsift.llm import language_model
from kinsift.llm.language_model import LanguageModel
from kinsift.llm.maxent import (
    N_SINGLETON_SUBCLASSES,
    N_SUBCLASSES,
    ContextModel,
    MaxEntParams,
    EncodedTexts,
)
from kinsift.llm.word_tree import WordTree
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows


def generate_patterned_text(seed):
    """Generate synthetic text where each noun determines the next verb, and that verb the ending two words later."""
    rng = random.Random(seed)
    nouns = rng.choices(range(12), k=40)
    return " ".join(
        f"noun{n} verb{n % 6} filler{rng.randrange(9)} ending{n % 6}" for n in nouns
    )


TRAINING_DOCS = [
    (doc_id, generate_patterned_text(doc_id), "web") for doc_id in range(200, 800)
] + EDGE_CASE_DOCS


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "TOKENS_PER_REPLICA", 25_000)
        training_df = with_conflicting_columns(documents(spark, TRAINING_DOCS), "word")
        LanguageModel.train(training_df, model_path, MaxEntParams(table_bits=14))
    return model_path


def scores(spark, model_path, texts):
    df = documents(spark, [(index, text, None) for index, text in enumerate(texts)])
    return sorted(rows(LanguageModel.load(spark, model_path).score(df)))


def test_counts_and_base_scores_match_brute_force_regardless_of_broadcast_threshold(
    spark, trained, monkeypatch
):
    counts = Counter(
        token for _, text, _ in TRAINING_DOCS for token in [*split_words(text), None]
    )
    docs = [*EDGE_CASE_DOCS, (5, "noun1 unseen unseen NOUN1", None)]
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, _ in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts),
            )
        )

    df = with_conflicting_columns(documents(spark, docs), "score", "scores", "rare")
    broadcast_scores = rows(LanguageModel.load(spark, trained).score(df))
    monkeypatch.setattr("kinsift.operators.joins.BROADCAST_ROWS", 20)
    model = LanguageModel.load(spark, trained)
    assert model.train_tokens == counts.total()
    assert_same_rows([row[:4] for row in broadcast_scores], expected)
    assert_same_rows(rows(model.score(df)), broadcast_scores)


def test_ngram_and_skip_gram_features_improve_held_out_scores(spark, trained):
    text = generate_patterned_text("held out")
    wrong_endings = " ".join(
        f"ending{(int(word[-1]) + 1) % 6}" if "ending" in word else word
        for word in text.split()
    )
    original, corrupted, reordered = scores(
        spark, trained, [text, wrong_endings, " ".join(sorted(text.split()))]
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert (
        original.score > 0.7 * original.base_score
        and reordered.score < reordered.base_score
    )
    assert corrupted.score < original.score - 10


def test_distinguishes_rare_words_with_same_prefix_and_count_as_context_and_target(
    spark, tmp_path, monkeypatch
):
    # Synthetic corpus: 1,100 words are more frequent than the numbered phrase words, which differ only in their suffixes.
    common_texts = [" ".join(f"common{n}" for n in range(1_100))] * 31
    phrases = [
        phrase
        for n in range(20)
        for phrase in (f"left{n} right{n}", f"opens{n} gap closes{n}")
    ] * 30
    monkeypatch.setattr("kinsift.operators.joins.BROADCAST_ROWS", 20)
    LanguageModel.train(
        documents(
            spark, [(n, text, None) for n, text in enumerate(common_texts + phrases)]
        ),
        str(tmp_path),
    )
    pairs = ((1, 1), (2, 1), (1, 2))
    texts = [
        template.format(*pair)
        for template in ("left{} right{}", "opens{} gap closes{}")
        for pair in pairs
    ]
    results = scores(spark, str(tmp_path), texts)
    for seen, *unseen_rows in (results[:3], results[3:]):
        for unseen in unseen_rows:
            assert unseen.base_score == pytest.approx(seen.base_score)
            assert unseen.score < seen.score - 0.1


def test_next_word_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    params = MaxEntParams(table_bits=8)
    subclasses = np.append(
        np.arange(N_SUBCLASSES), rng.integers(N_SINGLETON_SUBCLASSES, N_SUBCLASSES, 300)
    )
    counts = rng.integers(0, 99, len(subclasses))
    n_words = rng.integers(1, 99, len(subclasses))
    n_words[:N_SUBCLASSES] = 1
    model = ContextModel(WordTree(subclasses, counts, n_words), params.table_bits)
    word_ids = np.array([[5, 200, target] for target in range(n_words.sum())]).ravel()
    texts = EncodedTexts(word_ids, np.arange(n_words.sum() + 1) * 3)
    weights = rng.normal(size=len(params.blank_weights())).astype("f")
    assert np.exp(model.assess(weights, texts)[1][2::3]).sum() == pytest.approx(
        1, abs=1e-5
    )
    token_counts, log_probs = model.assess(params.blank_weights(), texts)
    np.testing.assert_allclose(
        np.exp(log_probs), (token_counts + 0.1) / (n_words @ (counts + 0.1)), rtol=1e-5
    )


def test_score_is_independent_of_adjacent_rows(spark, trained):
    results = scores(
        spark, trained, ["noun1 verb1", "noun2", "noun1 verb1", "", "noun1 verb1"] * 4
    )
    assert len({round(row.score, 5) for row in results}) == 3


def test_model_trained_on_empty_corpus_gives_uniform_scores(spark, tmp_path):
    assert LanguageModel.train(documents(spark, []), str(tmp_path)).train_tokens == 0
    (row,) = scores(spark, str(tmp_path), ["any two"])
    assert row[1:4] == (3, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(N_SUBCLASSES)
    )
