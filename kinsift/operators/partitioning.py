"""Repartition DataFrames for parallelism, or split them into ranges for sequential loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinsift.session import core_count
from kinsift.storage import estimate_stored_size

# Minimum stored size that justifies a task, and the size above which a file is always split across tasks.
_MIN_BYTES_PER_TASK = 128 * 1024
_SPLITTABLE_BYTES_PER_TASK = 128 * 1024 * 1024
# Stored bytes per task for rows that will be exploded. Grouping a text's words takes many times the text's size.
TAKEN_APART_SHARE = 4 * 1024 * 1024


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition if the input files would leave cores idle. Larger tables are unchanged, so any shuffle is small."""
    n_tasks = _target_partition_count(df)
    return df.repartition(n_tasks) if n_tasks else df


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key before exploding rows, which is cheaper than shuffling the exploded rows.

    Adaptive query execution would size partitions by the input rows, so the exploded rows would exceed task memory.
    """
    n_tasks_by_size = estimate_stored_size(df)[1] // TAKEN_APART_SHARE
    n_tasks = (
        n_tasks_by_size
        if n_tasks_by_size > core_count(df.sparkSession)
        else _target_partition_count(df)
    )
    return df.repartition(n_tasks, key) if n_tasks else df.repartition(key)


def split_into_ranges(df: DataFrame, order_col: str, n_parts: int) -> list[DataFrame]:
    """Split a DataFrame into ascending, equal-width ranges of an integer column."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return [df]
    step = (high - low) // n_parts + 1
    range_starts = range(low, high + 1, step)
    return [
        df.filter(col(order_col).between(start, min(start + step - 1, high)))
        for start in range_starts
    ]


def _target_partition_count(df: DataFrame) -> int | None:
    """Return the target partition count, or None if the file scan already provides enough parallelism."""
    n_files, n_bytes = estimate_stored_size(df)
    n_tasks = min(core_count(df.sparkSession), n_bytes // _MIN_BYTES_PER_TASK)
    return (
        n_tasks
        if n_tasks > max(n_files, n_bytes // _SPLITTABLE_BYTES_PER_TASK)
        else None
    )
