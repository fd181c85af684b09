"""Sinks for ingested rows, with helpers to quarantine rejected rows and compute control totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from kinsift.storage import materialize, save_table

# A sink is idempotent: it writes each row exactly once, even across repeated calls, and returns the written rows.
Sink = Callable[[DataFrame], DataFrame]


def select_accepted(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from the rows with no rejection `reason`."""
    return parsed.filter(col("reason").isNull()).select(*columns)


def select_rejected(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and `reason` from the rejected rows."""
    return parsed.filter(col("reason").isNotNull()).select(*columns, "reason")


def quarantine(
    parsed: DataFrame, quarantine_columns: Sequence[str], path: str
) -> DataFrame:
    """Write `quarantine_columns` and `reason` for rejected rows to `path`, and return the accepted rows.

    The input is materialized so that parsing runs only once.
    """
    materialized = materialize(parsed)
    save_table(select_rejected(materialized, quarantine_columns), path)
    return materialized.filter(col("reason").isNull()).drop("reason")


@dataclass(frozen=True)
class FolderSink:
    """Sink that writes to a Parquet folder. Only one attempt per task is committed, and reruns overwrite the data."""

    path: str

    def __call__(self, df: DataFrame) -> DataFrame:
        return save_table(df, self.path)


@dataclass(frozen=True)
class CallbackSink:
    """Sink that calls `put` with each partition's rows on the executors.

    Failed tasks are retried with the same rows, so `put` must upsert by key to stay idempotent.
    """

    put: Callable[[Iterator[Row]], None]

    def __call__(self, df: DataFrame) -> DataFrame:
        materialized = materialize(df)
        materialized.foreachPartition(self.put)
        return materialized


def write_to_sink(
    df: DataFrame, sink: Sink, control_totals: Sequence[Column]
) -> DataFrame:
    """Write `df` to `sink` and return one row of control totals for the written rows. Retries are not double-counted."""
    return sink(df).agg(*control_totals)
