"""Batch jobs that process JSON event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinsift.jobs import job
from kinsift.operators.timeline import count_hourly_actions
from kinsift.sources.catalog import read_repartitioned
from kinsift.sources.events import parse_actions
from kinsift.sources.sinks import quarantine
from kinsift.storage import materialize, resolve_output_folder, save_table

ACTION_COUNTS_VIEW = "action_counts"


@job
def action_json_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load JSON event lines into the typed `events` table and write malformed lines to `quarantine`."""
    output = resolve_output_folder(spark, output)
    parsed = parse_actions(read_repartitioned(spark, source, "action_lines"))
    events = quarantine(parsed, ["file_name", "line"], f"{output}/quarantine")
    return save_table(
        events.select("file_name", "event_time", "action"), f"{output}/events"
    )


@job
def action_hourly_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each action per UTC hour, ordered by time, and register the counts as the `action_counts` temp view."""
    counts = materialize(
        count_hourly_actions(
            parse_actions(read_repartitioned(spark, source, "action_lines"))
        )
    )
    counts.createOrReplaceTempView(ACTION_COUNTS_VIEW)
    return counts.orderBy("window_start", "action")
