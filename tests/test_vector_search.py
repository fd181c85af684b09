"""Tests for vector indexes, neighbor graphs and quality reports against a brute-force NumPy reference."""

import os
import re
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pytest

from kinsift.functions.vectors import VectorHash
from kinsift.operators import neighbor_graph
from kinsift.operators.exact_search import find_nearest_vectors
from kinsift.operators.graph_index import GraphIndex
from kinsift.operators.vector_index import (
    VectorIndex,
    CellWidthFitParams,
    fit_cell_width,
)
from kinsift.plans import vector_quality, vectors
from kinsift.plans.vectors_sql import VALID_BASE_VECTORS, VALID_QUERY_VECTORS
from kinsift.sources.vector_files import write_vector_files
from tests.support import assert_same_rows, group_rows, rows, sql

SEARCH_JOBS = {
    "euclidean": vectors.vector_euclidean_search,
    "manhattan": vectors.vector_manhattan_search,
    "angular": vectors.vector_angular_search,
    "graph": vectors.vector_graph_search,
}
REPORT_JOBS = (
    vector_quality.vector_graph_sweep,
    vector_quality.vector_search_accuracy,
    vector_quality.vector_search_throughput,
    vector_quality.vector_search_sweep,
)
OTHER_JOBS = (
    vectors.vector_angular_index,
    vectors.vector_neighbor_graph,
    vectors.vector_ranked_search,
)


@dataclass
class Points:
    """A matrix of vectors sorted by ID, with `place` mapping each ID to its row index."""

    place: dict
    values: np.ndarray

    @classmethod
    def of(cls, records):
        ids, values = zip(*sorted(records))
        return cls({vec_id: i for i, vec_id in enumerate(ids)}, np.array(values))

    def distances(self, other, metric="euclidean"):
        norm_order = 1 if metric == "manhattan" else 2
        return np.array(
            [
                np.linalg.norm(other.values - vec, norm_order, axis=1)
                for vec in self.values
            ]
        )

    def bit_agreement(self, other):
        """Return the sign-bit collision probability, 1 - angle / pi, for all pairs."""
        self_norms, other_norms = (
            np.linalg.norm(points.values, axis=1) for points in (self, other)
        )
        norms = np.outer(self_norms, other_norms)
        both_zero = np.outer(self_norms == 0, other_norms == 0)
        cosines = np.divide(
            self.values @ other.values.T,
            norms,
            out=both_zero.astype(float),
            where=norms > 0,
        )
        return 1 - np.arccos(cosines.clip(-1, 1)) / np.pi


@pytest.fixture(scope="module")
def result(run_all, source):
    futures = run_all([*REPORT_JOBS, *SEARCH_JOBS.values(), *OTHER_JOBS], source)
    return lambda job: futures[job].result().rows


@pytest.fixture(scope="module")
def base(source):
    return Points.of(sql(source, VALID_BASE_VECTORS))


@pytest.fixture(scope="module")
def queries(source):
    return Points.of(sql(source, VALID_QUERY_VECTORS))


def compute_accuracy(matches, queries, base, metric):
    distances = queries.distances(base, metric)
    pairs = [(row, distances[queries.place[row.query_id]]) for row in matches]
    assert len({row.query_id for row in matches}) == len(matches)
    assert [row.distance for row in matches] == pytest.approx(
        [dists[base.place[row.vec_id]] for row, dists in pairs]
    )
    return sum(
        dists[base.place[row.vec_id]] == dists.min() for row, dists in pairs
    ) / len(queries.place)


def compute_edge_precision(edges, points, k):
    distances, n_correct = points.distances(points), 0
    edges_by_vector = group_rows(edges, edges[0].__fields__[0])
    assert edges_by_vector.keys() == points.place.keys()
    for vec_id, neighbors in edges_by_vector.items():
        neighbors.sort(key=lambda row: (row.distance, row.neighbor_id))
        assert [row.rank for row in neighbors] == list(
            range(1, min(k, len(points.place) - 1) + 1)
        )
        assert (
            len({vec_id, *(row.neighbor_id for row in neighbors)}) == len(neighbors) + 1
        )
        exact_distances = distances[points.place[vec_id]]
        neighbor_distances = exact_distances[
            [points.place[row.neighbor_id] for row in neighbors]
        ]
        assert np.allclose([row.distance for row in neighbors], neighbor_distances)
        n_correct += np.sum(
            neighbor_distances <= np.sort(exact_distances)[len(neighbors)]
        )
    return n_correct / len(edges)


def make_clustered_points(seed, n_points, dim=8):
    """Generate integer-valued points around 12 fixed centroids. The first third are duplicates of one point."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).uniform(0, 200, (12, dim))
    values = (
        centroids[rng.integers(0, 12, n_points)] + rng.normal(0, 12, (n_points, dim))
    ).round()
    values[: n_points // 3] = values[0]
    return list(enumerate(values.tolist()))


def create_points_df(spark, points):
    return spark.createDataFrame(points, "id bigint, vec array<float>")


@pytest.mark.parametrize(
    ("method", "largest_share"), [("euclidean", 1 / 4), ("manhattan", 1 / 3)]
)
def test_lsh_search_is_accurate_with_few_candidates(
    result, queries, base, method, largest_share
):
    matches = result(SEARCH_JOBS[method])
    is_large = len(base.place) >= 1000
    assert compute_accuracy(matches, queries, base, method) >= (
        0.8 if is_large else 0.5
    )
    assert not is_large or fmean(
        row.n_candidates for row in matches
    ) <= largest_share * len(base.place)


def test_ranked_search_returns_nearest_candidate_first(result):
    ranked_by_query = group_rows(result(vectors.vector_ranked_search), "query_id")
    for nearest in result(vectors.vector_euclidean_search):
        ranked = sorted(
            ranked_by_query.pop(nearest.query_id),
            key=lambda row: (row.distance, row.vec_id),
        )
        assert ranked[0][:3] == nearest[:3]
        assert [row.rank for row in ranked] == list(
            range(1, min(10, nearest.n_candidates) + 1)
        )
    assert not ranked_by_query


def test_graph_search_returns_match_for_every_query(result, queries, base):
    matches = result(vectors.vector_graph_search)
    assert len(matches) == len(queries.place)
    assert compute_accuracy(matches, queries, base, "euclidean") >= 0.7


def test_sign_bit_agreement_approximates_angular_similarity(result, base):
    buckets = np.full((len(base.place), 20), -1)
    entries = result(vectors.vector_angular_index)
    for row in entries:
        buckets[base.place[row.vec_id], row.band] = row.bucket
    assert len(entries) == buckets.size and 0 <= buckets.min() and buckets.max() < 2**20
    assert (buckets[~base.values.any(axis=1)] == 2**20 - 1).all()
    signs = ((buckets[:, :, None] >> np.arange(20)) & 1).reshape(
        len(buckets), -1
    ) * 2.0 - 1
    assert (
        np.mean(
            np.abs((signs @ signs.T / 400 + 1) / 2 - base.bit_agreement(base)) <= 0.1
        )
        >= 0.98
    )


def test_angular_search_matches_theoretical_collision_probability(
    result, queries, base
):
    matches = result(vectors.vector_angular_search)
    collision_probs = 1 - (1 - queries.bit_agreement(base) ** 20) ** 20
    nearest_probs = collision_probs[
        np.arange(len(collision_probs)), queries.distances(base).argmin(axis=1)
    ]
    assert (
        compute_accuracy(matches, queries, base, "euclidean")
        >= nearest_probs.mean() - 0.15
    )
    assert (
        collision_probs.sum() / 2
        <= sum(row.n_candidates for row in matches)
        <= 2 * collision_probs.sum()
    )


def test_neighbor_graph_covers_all_vectors_with_high_precision(result, base):
    assert (
        compute_edge_precision(result(vectors.vector_neighbor_graph), base, 16) >= 0.8
    )


def test_accuracy_and_throughput_reports_match_search_results(result, queries, base):
    expected, n_queries = [], len(queries.place)
    for method, job in SEARCH_JOBS.items():
        matches = result(job)
        accuracy = float(compute_accuracy(matches, queries, base, method))
        n_candidates = sum(row.n_candidates for row in matches)
        expected.append(
            (
                method,
                n_queries,
                len(base.place),
                len(matches),
                accuracy,
                n_candidates / n_queries,
            )
        )
    assert_same_rows(result(vector_quality.vector_search_accuracy), expected)
    timings = result(vector_quality.vector_search_throughput)
    assert_same_rows(
        [row[:4] for row in timings], [(*row[:3], row[-1]) for row in expected]
    )
    assert all(
        row.seconds * row.queries_per_second == pytest.approx(row.n_queries)
        for row in timings
    )


def test_angular_sweep_matches_expected_accuracy_and_is_monotonic(
    result, queries, base
):
    sweep = {
        (row.n_tables, row.key_length): row
        for row in result(vector_quality.vector_search_sweep)
    }
    agreement = queries.bit_agreement(base)[
        np.arange(len(queries.place)), queries.distances(base).argmin(axis=1)
    ]
    assert len(sweep) == 9
    for (n_tables, key_length), row in sweep.items():
        assert row.expected_accuracy == pytest.approx(
            np.mean(1 - (1 - agreement**key_length) ** n_tables)
        )
        assert (
            len(queries.place) < 100 or abs(row.accuracy - row.expected_accuracy) <= 0.2
        )
        for looser in (
            other
            for (n, length), other in sweep.items()
            if n >= n_tables and length <= key_length
        ):
            assert (
                looser.accuracy >= row.accuracy
                and looser.mean_candidates >= row.mean_candidates
            )
    (default,) = (
        row
        for row in result(vector_quality.vector_search_accuracy)
        if row.method == "angular"
    )
    assert (sweep[20, 20].accuracy, sweep[20, 20].mean_candidates) == (
        default.accuracy,
        default.mean_candidates,
    )


def test_graph_sweep_evaluates_every_query_per_config(result, queries, base):
    sweep = group_rows(result(vector_quality.vector_graph_sweep), "n_links", "beam")
    assert sorted(sweep) == [(8, 10), (8, 40), (16, 10), (16, 40)]
    min_dist = queries.distances(base).min(axis=1)
    for (n_links, _), matches in sweep.items():
        accuracy = compute_accuracy(matches, queries, base, "euclidean")
        assert (
            len(matches) == len(queries.place)
            and accuracy >= {8: 0.5, 16: 0.7}[n_links]
        )
        assert accuracy <= sweep[n_links, 40][0].accuracy + 0.02
        for row in matches:
            assert (row.accuracy, row.true_distance) == pytest.approx(
                (accuracy, min_dist[queries.place[row.query_id]])
            )
            assert row.hit == (row.distance == row.true_distance)
    default_rows = [
        (row.query_id, row.vec_id, row.distance, row.n_candidates)
        for row in sweep[16, 10]
    ]
    assert_same_rows(default_rows, result(vectors.vector_graph_search))


@pytest.mark.parametrize("overlap", [(), (1, 1)])
def test_every_point_has_k_neighbors_with_small_cells(spark, monkeypatch, overlap):
    monkeypatch.setattr(neighbor_graph, "MAX_CELL_POINTS", 30)
    monkeypatch.setattr(neighbor_graph, "TARGET_CELL_POINTS", 5)
    monkeypatch.setattr(neighbor_graph, "OVERLAP", overlap)
    points = make_clustered_points(3, 200)
    edges = rows(
        neighbor_graph.build_neighbor_graph(create_points_df(spark, points), 16)
    )
    assert compute_edge_precision(edges, Points.of(points), 16) >= 0.8


def test_cell_width_scales_with_data_and_ignores_duplicates(spark):
    points = make_clustered_points(6, 120)
    params = VectorHash("euclidean", 10, 4)
    width = fit_cell_width(create_points_df(spark, points), params)
    assert (
        fit_cell_width(
            create_points_df(
                spark, [(n, [8 * x for x in vec]) for n, vec in points[39:]]
            ),
            params,
        )
        == 8 * width
    )


def test_unseen_queries_stay_accurate_with_near_duplicate_base_vectors(spark, tmp_path):
    points = make_clustered_points(9, 1500)[500:]
    query_points = make_clustered_points(10, 300)[100:]
    jittered = [
        (10 * vec_id + i, [vec[0] + i / 128, *vec[1:]])
        for vec_id, vec in points
        for i in range(10)
    ]
    hash_params = VectorHash("euclidean", 10, 4)
    fit_params = CellWidthFitParams(least_sample=100)
    index = VectorIndex.build(
        create_points_df(spark, jittered), str(tmp_path), hash_params, fit=fit_params
    )
    matches = rows(
        index.nearest(create_points_df(spark, query_points)).withColumnRenamed(
            "id", "vec_id"
        )
    )
    assert (
        compute_accuracy(
            matches, Points.of(query_points), Points.of(jittered), "euclidean"
        )
        >= 0.8
    )


def test_benchmark_uses_provided_ground_truth_even_if_incorrect(spark, tmp_path):
    points = make_clustered_points(12, 60)[20:]
    files = {
        "base": (create_points_df(spark, points), "fvecs"),
        "queries": (create_points_df(spark, points[:3]), "fvecs"),
        "truth": (
            spark.createDataFrame(
                [(0, [0, 5, 6]), (1, [5, 6, 1]), (2, [5, 6, 7])], ["id", "vec"]
            ),
            "ivecs",
        ),
    }
    for name, (df, suffix) in files.items():
        write_vector_files(df, "id", "vec", str(tmp_path / name), suffix)
    for n_top, hits in ((1, [True, False, False]), (3, [True, True, False])):
        eval_df = vector_quality.benchmark_vector_files(
            spark, str(tmp_path), width=8, n_top=n_top, methods=["angular"]
        )
        expected = [
            ("angular", n, n, 0.0, rank, hits[n], fmean(hits))
            for n, rank in enumerate([1, 3, None])
        ]
        assert_same_rows(rows(eval_df), expected)
