"""Streaming jobs over JSON event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinsift.jobs import job
from kinsift.operators.timeline import count_hourly_actions
from kinsift.sources.events import parse_actions
from kinsift.storage import resolve_output_folder
from kinsift.streaming.inputs import open_stream
from kinsift.streaming.runner import Pace, finish, stream_to_table
from kinsift.streaming.tables import UpsertTable

LIVE_ACTIONS_VIEW = "live_action_counts"


def action_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of running hourly counts per action."""
    schema = "action string, window_start timestamp, window_end timestamp, label string, n_actions bigint"
    return UpsertTable(
        spark, f"{output}/action_counts", schema, ["action", "window_start"]
    )


@job
def stream_action_hourly_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain hourly counts per action as JSON event files arrive.

    The counts are available in the `live_action_counts` view while the query runs. Late events are always counted
    unless `max_delay` (e.g. '3 days') sets a watermark, which lets the query evict state for older windows.
    """
    output = resolve_output_folder(spark, output)
    events = parse_actions(
        open_stream(spark, source, "action_lines", f"{output}/inbox", pace)
    )
    if max_delay:
        events = events.withWatermark("event_time", max_delay)
    table = action_counts_table(spark, output)
    finish(
        stream_to_table(count_hourly_actions(events), table, pace, LIVE_ACTIONS_VIEW)
    )
    return table.read()
