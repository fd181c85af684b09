"""Streaming jobs over a social feed: publishing messages that mention a hashtag, and ranking hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, length
from pyspark.sql.streaming import StreamingQuery

from kinsift.functions.text import hashtags, contains_tag
from kinsift.functions.times import truncate_to_utc_hour
from kinsift.jobs import job
from kinsift.operators.ranking import number_rows, top_k_per_group
from kinsift.sources.events import parse_messages
from kinsift.sources.sinks import select_rejected
from kinsift.storage import resolve_output_folder
from kinsift.streaming.inputs import open_stream
from kinsift.streaming.runner import (
    Pace,
    stream_to_parquet,
    checkpoint_path,
    finish,
    stream_to_table,
    start,
)
from kinsift.streaming.tables import UpsertTable
from kinsift.streaming.topics import Topic, open_topic

TRACKED_HASHTAG = "#velmorik"
LIVE_HASHTAGS_VIEW = "live_hashtag_counts"


def hashtag_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of running counts per hashtag."""
    return UpsertTable(
        spark,
        f"{output}/hashtag_counts",
        "hashtag string, occurrences bigint",
        ["hashtag"],
    )


def hourly_hashtags_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of running counts per hour and hashtag."""
    schema = "window_start timestamp, hashtag string, occurrences bigint"
    return UpsertTable(
        spark, f"{output}/hourly_hashtags", schema, ["window_start", "hashtag"]
    )


def start_publishing(
    feed: DataFrame, topic: Topic, tracked: str, output: str, pace: Pace
) -> list[StreamingQuery]:
    """Publish each text that mentions `tracked` as UTF-8, keyed by message id, and write invalid payloads to `errors`."""
    messages = parse_messages(feed)
    tracked_messages = messages.filter(contains_tag("text", tracked)).select(
        col("message_id").cast("string").cast("binary").alias("key"),
        col("text").cast("binary").alias("value"),
    )
    return [
        start(
            feed.sparkSession,
            topic.writer(tracked_messages),
            checkpoint_path(f"{output}/topic"),
            pace,
        ),
        stream_to_parquet(
            select_rejected(messages, feed.columns), f"{output}/errors", pace
        ),
    ]


@job
def stream_publish_tracked_text(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    tracked: str = TRACKED_HASHTAG,
    topic: str | None = None,
) -> DataFrame:
    """Publish the text of every feed message that mentions the tracked hashtag, and return the published messages.

    `topic` is a folder or `kafka://servers/name`. Invalid payloads go to the `errors` table with the rejection reason.
    """
    output = resolve_output_folder(spark, output)
    message_topic = open_topic(topic or f"{output}/topic")
    feed = open_stream(spark, source, "feed_messages", f"{output}/inbox", pace)
    finish(*start_publishing(feed, message_topic, tracked, output, pace))
    return message_topic.read(spark).select(
        col("key").cast("string").cast("bigint").alias("message_id"),
        col("value").cast("string").alias("text"),
        length("value").alias("n_bytes"),
    )


@job
def stream_hashtag_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    tracked: str = TRACKED_HASHTAG,
    topic: str | None = None,
) -> DataFrame:
    """Publish tracked messages to a topic, then consume it to maintain a live ranking of their hashtags.

    Counts never expire. They are available in the `live_hashtag_counts` view while the query runs, e.g. for a top 100.
    """
    output = resolve_output_folder(spark, output)
    message_topic = open_topic(topic or f"{output}/topic")
    table = hashtag_counts_table(spark, output)
    feed = open_stream(spark, source, "feed_messages", f"{output}/inbox", pace)
    publishers = start_publishing(feed, message_topic, tracked, output, pace)
    if not pace.follow:
        finish(*publishers)
    tags = message_topic.subscribe(spark, pace).select(
        explode(hashtags(col("value").cast("string"))).alias("hashtag")
    )
    counts = tags.groupBy("hashtag").agg(count("*").alias("occurrences"))
    finish(*publishers, stream_to_table(counts, table, pace, LIVE_HASHTAGS_VIEW))
    return number_rows(table.read(), [desc("occurrences"), "hashtag"])


@job
def stream_hourly_hashtags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    k: int = 10,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain the top `k` hashtags per hour, counting each message once even if it is late or redelivered.

    Duplicates can arrive at any time, so the deduplication state holds every counted message id. Setting `max_delay`
    (e.g. '3 days') adds a watermark that evicts state for older windows and drops late data for them.
    """
    output = resolve_output_folder(spark, output)
    messages = parse_messages(
        open_stream(spark, source, "feed_messages", f"{output}/inbox", pace)
    )
    tagged_messages = messages.filter(
        col("created_at").isNotNull() & col("text").contains("#")
    ).select(
        "message_id",
        truncate_to_utc_hour("created_at").alias("window_start"),
        hashtags("text").alias("hashtags"),
    )
    if max_delay:
        tagged_messages = tagged_messages.withWatermark("window_start", max_delay)
    deduplicated_messages = tagged_messages.dropDuplicates(
        ["message_id", "window_start"]
    )
    tags = deduplicated_messages.select(
        "window_start", explode("hashtags").alias("hashtag")
    )
    table = hourly_hashtags_table(spark, output)
    finish(
        stream_to_table(
            tags.groupBy(*table.keys).agg(count("*").alias("occurrences")), table, pace
        )
    )
    return top_k_per_group(
        table.read(), ["window_start"], [desc("occurrences"), "hashtag"], k
    )
