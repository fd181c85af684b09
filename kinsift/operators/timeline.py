"""Event counts over hourly tumbling windows, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window

from kinsift.functions.times import format_utc_label


def count_hourly_actions(events: DataFrame) -> DataFrame:
    """Count events per `action` and UTC hour of `event_time`.

    Each row has the count `n_actions`, the window bounds and the formatted window end as `label`.
    """
    counts = events.groupBy("action", window("event_time", "1 hour")).agg(
        count("*").alias("n_actions")
    )
    return counts.select(
        "action",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        format_utc_label("window.end").alias("label"),
        "n_actions",
    )
