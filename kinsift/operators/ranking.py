"""Distributed ranking and running totals that avoid sorting an entire table or group in a single task.

Every `order_by` must define a total order, so it usually ends with a unique id.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from kinsift.operators.joins import broadcast_if_small
from kinsift.storage import materialize_parquet, materialize_counted

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank: str = "rank") -> DataFrame:
    """Return the top `k` rows, ranked from 1. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each group to `k` rows per task
    before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k)


def sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort rows, then materialize them to keep the partition boundaries stable.

    Adds `_slice`, the partition id in sort order, and `_place`, the zero-based row index within the partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id stores the row index within the partition in its lower 33 bits.
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id() % 2**33,
    }
    return materialize_parquet(sorted_df.withColumns(position_cols))


def compute_partition_offsets(
    partitioned: DataFrame, *values: Column
) -> tuple[int, list[Column]]:
    """Return the partition count and, for each integer column, its sum over all partitions preceding the row's own."""
    sums = partitioned.groupBy("_slice").agg(
        *(F.sum(value).alias(f"sum{i}") for i, value in enumerate(values))
    )
    sums_by_partition = {row[0]: row for row in sums.collect()}
    n_partitions = max(sums_by_partition, default=0) + 1

    def build_offset_column(col_name: str, sql_type: str) -> Column:
        totals = (
            int(sums_by_partition[i][col_name] or 0) if i in sums_by_partition else 0
            for i in range(n_partitions)
        )
        prefix_sums = from_json(
            lit(json.dumps(list(accumulate(totals, initial=0)))), f"array<{sql_type}>"
        )
        return get(prefix_sums, "_slice")

    return n_partitions, [build_offset_column(*column) for column in sums.dtypes[1:]]


def sum_over_preceding_partitions(value_col: str, by: Sequence[str]) -> Column:
    """Sum `value_col` over each group's preceding partitions. Expects one row per group and partition."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    by: Sequence[str] = (),
    rank: str = "rank",
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers within each group. The `by` columns must be non-null.

    A large group spans many partitions. Only their row counts are combined to compute each partition's offset.
    """
    partitioned = sort_into_partitions(df, [*by, *order_by])
    if by:
        partition_stats = partitioned.groupBy(*by, "_slice").agg(
            count("*").alias("_length"), F.min("_place").alias("_first")
        )
        partitioned = _join_offsets(
            partitioned,
            partition_stats,
            sum_over_preceding_partitions("_length", by) - col("_first"),
            by,
        )
        offset = col("_shift")
    else:
        _, (offset,) = compute_partition_offsets(partitioned, lit(1))
    return partitioned.select(*df.columns, (col("_place") + offset + start).alias(rank))


def add_running_total(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total of the integer `value_col` per group. The `by` columns must be non-null."""
    partitioned = sort_into_partitions(df, [*by, *order_by])
    if by:
        partition_stats = partitioned.groupBy(*by, "_slice").agg(
            F.sum(value_col).alias("_sum")
        )
        partitioned = _join_offsets(
            partitioned, partition_stats, sum_over_preceding_partitions("_sum", by), by
        )
        offset = col("_shift")
    else:
        _, (offset,) = compute_partition_offsets(partitioned, col(value_col))
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns, (offset + F.sum(value_col).over(running_window)).alias(output_col)
    )


def _join_offsets(
    partitioned: DataFrame,
    partition_stats: DataFrame,
    offset: Column,
    by: Sequence[str],
) -> DataFrame:
    """Join each row to the offset for its group and partition, added as `_shift`."""
    offsets = partition_stats.select(*by, "_slice", offset.alias("_shift"))
    return partitioned.join(
        broadcast_if_small(*materialize_counted(offsets)), [*by, "_slice"]
    )
