"""Tests that temperature sampling weights meet their targets and that the sampled data follows the weights."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import length

from kinsift.llm.mixing import MixParams, SourceSizes, mix_sources, resample_sources
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, group_rows, rows

TOKEN_TOTALS = np.array([90_000.0, 9_000, 500, 500])
SOURCE_SIZES = SourceSizes(TOKEN_TOTALS[:3], np.array([1.0, 1, 2]))
DOCS = [
    (n, "w " * (n % 19), "web" if n % 10 else "books" if n % 100 else None)
    for n in range(3_000)
]


def compute_expected_weights(params):
    raw_weights = TOKEN_TOTALS ** SOURCE_SIZES.exponent_for(params)
    return raw_weights / raw_weights.sum()


def sum_tokens_by_source(samples):
    return {
        source: sum(row.n_tokens for row in group)
        for source, group in group_rows(samples, "source").items()
    }


def test_exponent_achieves_target_entropy():
    weights = compute_expected_weights(
        MixParams(target_entropy=1.5, max_epochs=math.inf)
    )
    assert -weights @ np.log2(weights) == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_entropy():
    weights = compute_expected_weights(MixParams(flatness=1, max_epochs=6, budget=2))
    assert max(2 * TOKEN_TOTALS.sum() * weights / TOKEN_TOTALS) == pytest.approx(6)


def test_unreachable_targets_clamp_to_proportional_or_uniform_weights():
    assert compute_expected_weights(MixParams(target_entropy=0.0)) == pytest.approx(
        TOKEN_TOTALS / TOKEN_TOTALS.sum()
    )
    assert compute_expected_weights(
        MixParams(target_entropy=9.0, max_epochs=math.inf)
    ) == pytest.approx([0.25] * 4)
    with pytest.raises(ValueError, match="budget"):
        MixParams(budget=5)


def test_edge_case_rows_are_sampled_like_regular_rows(spark):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "n_tokens", "origin", "epoch", "quota"
    )
    two_epoch_params = MixParams(flatness=0, budget=2)
    samples = rows(mix_sources(df, two_epoch_params))
    expected = [
        (*doc, "extra", len(split_words(doc[1])) + 1, epoch)
        for doc in EDGE_CASE_DOCS
        for epoch in (0, 1)
    ]
    assert_same_rows(
        [(*row[:3], row.origin, row.n_tokens, row.epoch) for row in samples], expected
    )
    resampled_df = resample_sources(df, two_epoch_params, n_tokens=length("text"))
    assert resampled_df.columns == df.columns
    assert_same_rows(
        [(*row[:3], row.epoch) for row in rows(resampled_df)],
        [(*doc, "extra") for doc in EDGE_CASE_DOCS * 2],
    )
