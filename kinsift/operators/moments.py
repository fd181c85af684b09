"""Frequency moments of a stream, where moment k is the sum of each key's count raised to the power k.

The first moment is the stream length; the second and third measure skew. Input rows have a non-null `key` and, where
order matters, a unique `seq`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.operators.joins import broadcast_if_small
from kinsift.operators.ranking import (
    compute_partition_offsets,
    sort_into_partitions,
    top_k_per_group,
    sum_over_preceding_partitions,
)
from kinsift.operators.sampling import random_sort_order, sample_rows
from kinsift.storage import materialize, materialize_parquet

MOMENT_ORDERS = (1, 2, 3)

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def exact_moments(df: DataFrame) -> DataFrame:
    """Return one row with `n_distinct` and `moment1` to `moment3`, using decimals to stay exact beyond 64 bits."""
    count = col("count").cast(_EXACT_DECIMAL_TYPE)
    moments = [
        coalesce(F.sum(_power(count, k)), lit(0))
        .cast(_EXACT_DECIMAL_TYPE)
        .alias(f"moment{k}")
        for k in MOMENT_ORDERS
    ]
    return df.groupBy("key").count().agg(F.count("*").alias("n_distinct"), *moments)


def running_moments(df: DataFrame) -> DataFrame:
    """Return `seq` and the exact `moment1` to `moment3` of the stream up to and including each row.

    The c-th occurrence of a key adds c^k - (c - 1)^k to moment k. The stream is range-partitioned by `seq`. Counts per
    key and partition provide each partition's initial key counts and moments, so partitions are processed
    independently and a hot key is distributed across tasks like any other.
    """
    partitioned = sort_into_partitions(df.select("seq", "key"), ["seq"])
    counts = partitioned.groupBy("key", "_slice").count()
    counts = materialize_parquet(
        counts.withColumn("before", sum_over_preceding_partitions("count", ["key"]))
    )
    count_before = col("before").cast(_EXACT_DECIMAL_TYPE)
    count_after = (col("before") + col("count")).cast(_EXACT_DECIMAL_TYPE)
    n_partitions, offsets = compute_partition_offsets(
        counts,
        *(_power(count_after, k) - _power(count_before, k) for k in MOMENT_ORDERS),
    )

    # Carry each key's count from preceding partitions in a single row with a null seq, which sorts first.
    initial_counts = counts.filter(col("before") > 0).select(
        "_slice", "key", lit(None).alias("seq"), "before"
    )
    occurrences = partitioned.select(
        "_slice", "key", "seq", lit(1).alias("weight")
    ).union(initial_counts)
    running_window = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)

    def running_moment(k: int, offset: Column) -> Column:
        local_sum = F.sum(
            _moment_increment(col("nth").cast(_EXACT_DECIMAL_TYPE), k)
        ).over(running_window.partitionBy("_slice"))
        return (offset + local_sum).cast(_EXACT_DECIMAL_TYPE).alias(f"moment{k}")

    return (
        occurrences.repartitionById(n_partitions, "_slice")
        .withColumn(
            "nth", F.sum("weight").over(running_window.partitionBy("_slice", "key"))
        )
        .filter(col("seq").isNotNull())
        .select("seq", *map(running_moment, MOMENT_ORDERS, offsets))
    )


def sample_positions(
    df: DataFrame,
    n_samples: int,
    seed: int = DEFAULT_SEED,
    previous_samples: DataFrame | None = None,
) -> DataFrame:
    """Sample rows uniformly and add `tail_count`, the number of occurrences of each row's key from that row onward.

    If `previous_samples` from an earlier part of the stream are given, the result covers both parts.
    """
    candidates = df.select("seq", "key", lit(0).cast("bigint").alias("tail_count"))
    samples = materialize(
        sample_rows(
            (
                candidates
                if previous_samples is None
                else candidates.unionByName(previous_samples)
            ),
            "seq",
            n_samples,
            seed,
        )
    )
    start_positions = broadcast_if_small(
        samples.select(col("seq").alias("start"), "key"), n_samples
    )
    tail_occurrences = (
        df.join(start_positions, "key")
        .filter("seq >= start")
        .selectExpr("start AS seq", "key", "1 AS tail_count")
    )
    return (
        samples.unionByName(tail_occurrences)
        .groupBy("seq", "key")
        .agg(F.sum("tail_count").alias("tail_count"))
    )


def estimate_moments(samples: DataFrame, stream_length: int) -> DataFrame:
    """Add the AMS estimates `moment1` to `moment3` to a small sample from `sample_positions`.

    See Alon, Matias and Szegedy, "The space complexity of approximating the frequency moments" (1996).
    """
    estimates = {
        f"moment{k}": (stream_length * _mean_moment_increment(k)).alias(f"moment{k}")
        for k in MOMENT_ORDERS
    }
    summary = samples.agg(
        collect_list(struct(*samples.columns)).alias("draws"), *estimates.values()
    )
    return summary.select(inline("draws"), *estimates)


def moment_errors(
    df: DataFrame, n_stages: int, n_samples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the `exact` moment and its `estimate` for every order `k` after each `stage` of the stream.

    Input rows must also have the `stage` in which they arrive, numbered from 1 to `n_stages` in `seq` order.
    """

    def replicate_to_later_stages(stage_df: DataFrame) -> DataFrame:
        return stage_df.withColumn("stage", explode(sequence("stage", lit(n_stages))))

    def aggregate_by_order(
        stage_df: DataFrame, value_col: str, agg_exprs: list[Column]
    ) -> DataFrame:
        per_stage = stage_df.groupBy("stage").agg(
            *(expr.alias(str(k)) for k, expr in zip(MOMENT_ORDERS, agg_exprs))
        )
        return per_stage.unpivot("stage", None, "k", value_col).withColumn(
            "k", col("k").cast("int")
        )

    def sample_per_stage(stage_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            stage_df, ["stage"], random_sort_order("seq", seed), n_samples
        ).drop("rank")

    counts = (
        replicate_to_later_stages(df.groupBy("key", "stage").count())
        .groupBy("key", "stage")
        .agg(F.sum("count").alias("count"))
    )
    exact = aggregate_by_order(
        counts,
        "exact",
        [
            F.sum(_power(col("count").cast(_EXACT_DECIMAL_TYPE), k))
            for k in MOMENT_ORDERS
        ],
    )

    samples = materialize(
        sample_per_stage(
            replicate_to_later_stages(sample_per_stage(df))
        ).withColumnRenamed("seq", "start")
    )
    start_positions = broadcast_if_small(
        samples.select("start", "key").distinct(), n_stages * n_samples
    )
    stage_counts = (
        df.join(start_positions, "key")
        .filter(col("seq") >= col("start"))
        .groupBy("start", "stage")
        .count()
    )
    tail_counts = (
        replicate_to_later_stages(stage_counts)
        .groupBy("start", "stage")
        .agg(F.sum("count").alias("tail_count"))
    )
    mean_increments = aggregate_by_order(
        tail_counts.join(samples, ["start", "stage"]),
        "mean_gain",
        [_mean_moment_increment(k) for k in MOMENT_ORDERS],
    )

    stream_length = F.max(when(col("k") == 1, col("exact"))).over(
        Window.partitionBy("stage")
    )
    return (
        exact.join(mean_increments, ["stage", "k"])
        .withColumn("estimate", stream_length * col("mean_gain"))
        .drop("mean_gain")
    )


def _mean_moment_increment(k: int) -> Column:
    """Aggregate samples into an estimate of moment k divided by the stream length."""
    return F.sum(
        _moment_increment(col("tail_count").cast(_EXACT_DECIMAL_TYPE), k)
    ).cast("double") / F.count("*")


def _power(count: Column, k: int) -> Column:
    return count if k == 1 else count * _power(count, k - 1)


def _moment_increment(count: Column, k: int) -> Column:
    """Return count^k - (count - 1)^k."""
    return {1: lit(1), 2: 2 * count - 1, 3: 3 * count * (count - 1) + 1}[k]
