"""Test that every job handles empty input tables."""

import pytest

from kinsift.jobs import get_table_jobs

JOBS = get_table_jobs()
EXPECTED_TOTALS = {
    "player_export_totals": (0, 0, None, None),
    "stream_distinct_visitors": (0, 0.0),
    "stream_url_filter_growth": (1000, 0, 0, 0, 0.0),
    "visitor_exact_moments": (0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def outcomes(run_all, empty_source):
    return run_all(JOBS.values(), empty_source)


@pytest.mark.parametrize(
    ("name", "values"),
    [
        (
            "key_collision_report",
            {"n_keys": 0, "max_load": 0, "collisions": 0, "p_collision": 0},
        ),
        (
            "vector_search_accuracy",
            {"n_answered": 0, "accuracy": None, "mean_candidates": None},
        ),
        (
            "visitor_bitmap_sketches",
            {"bitmap": 0, "estimate": 0, "combined_estimate": 0},
        ),
    ],
)
def test_report_values_for_empty_input(outcomes, name, values):
    for row in outcomes[JOBS[name]].result().rows:
        assert {column: row[column] for column in values} == values
