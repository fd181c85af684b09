"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinsift.session import core_count, is_local
from kinsift.streaming.tables import AppendTable

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    By default, a query processes the available data and terminates. With `follow`, it triggers every
    `refresh_seconds` until stopped. If `files_per_batch` is unset, a backlog is split into a few micro-batches.
    Kafka micro-batches are limited to `messages_per_batch` messages.
    """

    files_per_batch: int | None = None
    follow: bool = False
    refresh_seconds: float = 2.0
    messages_per_batch: int = 1_000_000


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint folder."""
    trigger = (
        {"processingTime": f"{pace.refresh_seconds} seconds"}
        if pace.follow
        else {"availableNow": True}
    )
    with _query_start_lock:
        # A query captures its configuration at startup, so the session settings can be restored immediately.
        overrides = (
            _single_machine_settings(spark)
            if is_local(spark)
            else _cluster_settings(spark)
        )
        previous_settings = {name: spark.conf.get(name, None) for name in overrides}
        _apply_settings(spark, overrides)
        try:
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            _apply_settings(spark, previous_settings)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its id. For aggregations, a batch holds only updated groups."""
    return start(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        pace,
    )


def stream_to_table(
    stream: DataFrame, table: AppendTable, pace: Pace, view_name: str | None = None
) -> StreamingQuery:
    """Write each micro-batch to a table, optionally exposing its current rows as the temporary view `view_name`."""

    def refresh_view() -> None:
        if view_name:
            table.read().createOrReplaceTempView(view_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch_id)
        refresh_view()

    refresh_view()
    return for_each_batch(stream, process_batch, checkpoint_path(table.path), pace)


def stream_to_parquet(stream: DataFrame, path: str, pace: Pace) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics, using Spark's built-in file sink."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start(stream.sparkSession, writer, checkpoint_path(path), pace)


def checkpoint_path(path: str) -> str:
    """Return the checkpoint location for the query that writes to `path`."""
    return f"{path}.checkpoint"


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings. State partitions are capped at the core count, as each writes files in every batch.

    The local file system already checksums those files and renames them atomically.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    return {
        partitions_key: str(
            min(int(spark.conf.get(partitions_key)), core_count(spark))
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def _cluster_settings(spark: SparkSession) -> dict[str, str]:
    """Default to the RocksDB state store on a cluster, since per-hashtag or per-message state outgrows the heap."""
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return {provider_key: spark.conf.get(provider_key, None) or rocksdb_provider}


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
