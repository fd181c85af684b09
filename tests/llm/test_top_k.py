"""Tests for exact top-k search against a brute-force reference, and for its pruning bounds."""

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from kinsift.llm import top_k
from kinsift.llm.top_k import TopKParams, exact_top_k, segment_statistics
from tests.support import assert_same_rows, rows

EDGE_CASE_VECTORS = [
    (None, [1, 2]),
    (900, None),
    (901, [1, None]),
    (902, []),
    *[(903, [7] * 30)] * 2,
    (904, [0] * 21),
]


def make_clustered_points(n_points, dim=21):
    """Generate integer points clustered around a few centroids. The first third are duplicates of one point."""
    rng = np.random.default_rng(0)
    centroids = rng.integers(-99, 99, (8, dim))
    values = centroids[rng.integers(0, 8, n_points)] + rng.integers(
        -9, 9, (n_points, dim)
    )
    values[: n_points // 3] = values[0]
    return list(zip(rng.permutation(n_points).tolist(), values.tolist()))


def brute_force_top_k(queries, base, params):
    def filter_valid(records):
        non_null = (
            (n, vec) for n, vec in records if None not in (n, vec) and None not in vec
        )
        return [(n, vec) for n, vec in non_null if all(map(math.isfinite, vec))]

    for query_id, query_vec in filter_valid(queries):
        candidates = (
            (n, vec)
            for n, vec in filter_valid(base)
            if n != query_id or not params.exclude_own
        )
        pairs = [
            (n, list(zip_longest(query_vec, vec, fillvalue=0))) for n, vec in candidates
        ]
        if params.metric == "euclidean":
            ranked = sorted(
                (sum((x - y) ** 2 for x, y in values), n) for n, values in pairs
            )
        else:
            ranked = [
                (-cost, n)
                for cost, n in sorted(
                    (-sum(x * y for x, y in values), n) for n, values in pairs
                )
            ]
        yield from (
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(ranked[: params.k], 1)
        )


def search(spark, queries, base, params=TopKParams(), kind="bigint"):
    inputs = {"query_id": queries, "vec_id": base}
    dfs = (
        spark.createDataFrame(records, f"{id_col} bigint, vec array<{kind}>")
        for id_col, records in inputs.items()
    )
    return rows(
        exact_top_k(
            *(df.selectExpr("*", "1 AS id", "2 AS cell", "3 AS score") for df in dfs),
            params,
        )
    )


@pytest.mark.parametrize(
    "params", [TopKParams(), TopKParams(3, "euclidean", (8, 3), exclude_own=False)]
)
def test_matches_brute_force_across_blocks_and_shards(spark, monkeypatch, params):
    monkeypatch.setattr(top_k, "BLOCK_VALUES", 1_500)
    base = make_clustered_points(300) + EDGE_CASE_VECTORS
    queries = base[:300:3] + EDGE_CASE_VECTORS[:5]
    assert_same_rows(
        search(spark, queries, base, params), brute_force_top_k(queries, base, params)
    )


def test_float_vectors_with_fewer_than_k_candidates(spark):
    base = [
        (1, [0.5, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [-math.inf, 0.0]),
        (4, [-1.5, 0.25]),
        (5, [0.5, 1.0]),
    ]
    assert_same_rows(
        search(spark, base, base, kind="float"),
        brute_force_top_k(base, base, TopKParams()),
    )


def test_scores_are_exact_beyond_float_precision_and_saturate_on_overflow(spark):
    base = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**60, 0]), (4, [-(2**60), 0])]
    actual = sorted(search(spark, [(0, [2**30, 1])], base))
    assert actual == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
        (0, 4, 4, 1 - 2**63),
    ]


def test_empty_queries_or_base_return_no_rows(spark):
    assert (
        search(spark, [], make_clustered_points(9))
        == search(spark, make_clustered_points(9), [])
        == []
    )


def test_lower_bounds_tighten_with_finer_segments_and_never_exceed_distance():
    a, b = np.random.default_rng(1).normal(size=(2, 500, 37))
    bounds = [
        np.square(segment_statistics(a, n) - segment_statistics(b, n)).sum(axis=1)
        for n in (16, 4, 2, 1)
    ]
    assert np.all(np.diff(bounds, axis=0) > -1e-9) and np.allclose(
        bounds[-1], np.square(a - b).sum(axis=1)
    )


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    pair_counts, exact_gains = [], top_k._exact_gains
    monkeypatch.setattr(
        top_k,
        "_exact_gains",
        lambda metric, a, b: pair_counts.append(len(a)) or exact_gains(metric, a, b),
    )
    table = pa.table(
        dict(zip(["id", "vec"], zip(*make_clustered_points(6_000, 64)[2_000:])))
    )
    assert len(top_k._search_shard(TopKParams(), table[:50], table)) == 250
    assert sum(pair_counts) < 0.05 * 50 * len(table)
