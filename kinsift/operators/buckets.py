"""Bucket load and collision statistics for hash functions applied to a table's keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from kinsift.storage import materialize_counted

# Once n_keys^2 exceeds this multiple of n_buckets, the collision probability rounds to 1 in double precision.
_CERTAIN_COLLISION_THRESHOLD = 100


@dataclass(frozen=True)
class BucketingStrategy:
    """A named strategy that maps a key column to buckets 0 through `n_buckets` - 1."""

    method: str
    n_buckets: int
    bucket_of: Callable[[str], Column]


def compute_bucket_loads(
    keys: DataFrame, strategies: Sequence[BucketingStrategy]
) -> DataFrame:
    """Return `n_keys` and `n_rows` per `method`, `n_buckets` and `bucket`, including empty buckets.

    `keys` has one row per distinct `key`, with its `n_rows`.
    """
    assigned = _assign_buckets(keys, strategies).select(
        "method", "n_buckets", "bucket", lit(1).alias("n_keys"), "n_rows"
    )
    empty_buckets = [
        keys.sparkSession.range(strategy.n_buckets).select(
            lit(strategy.method), lit(strategy.n_buckets), "id", lit(0), lit(0)
        )
        for strategy in strategies
    ]
    by_bucket = reduce(DataFrame.union, empty_buckets, assigned).groupBy(
        "method", "n_buckets", "bucket"
    )
    return by_bucket.agg(
        F.sum("n_keys").alias("n_keys"), F.sum("n_rows").alias("n_rows")
    )


def build_collision_report(
    keys: DataFrame, strategies: Sequence[BucketingStrategy]
) -> DataFrame:
    """Compare observed collisions with an ideal hash, per `method` and `n_buckets`. `keys` has one row per `key`."""
    keys, n_keys = materialize_counted(keys.select("key"))
    loads = (
        _assign_buckets(keys, strategies)
        .groupBy("method", "n_buckets", "bucket")
        .count()
    )
    observed = loads.groupBy("method", "n_buckets").agg(
        count("*").alias("used_buckets"), F.max("count").alias("max_load")
    )
    expected = keys.sparkSession.range(1, numPartitions=1).select(
        inline(
            array(
                *(
                    _expected_collision_stats(strategy, n_keys)
                    for strategy in strategies
                )
            )
        )
    )
    return (
        expected.join(observed, ["method", "n_buckets"], "left")
        .fillna(0, ["used_buckets", "max_load"])
        .withColumn("collisions", col("n_keys") - col("used_buckets"))
        .select(
            "method",
            "n_buckets",
            "n_keys",
            "used_buckets",
            "max_load",
            "collisions",
            "ideal.*",
        )
    )


def expected_collisions(n_buckets: int, n_keys: int) -> float:
    """Return how many of `n_keys` random keys are expected to hash to an already occupied bucket."""
    return max(0.0, n_keys - n_buckets * (1 - ((n_buckets - 1) / n_buckets) ** n_keys))


def collision_probability(n_buckets: int, n_keys: int) -> float:
    """Return the probability of at least one collision among `n_keys` random keys (the birthday problem)."""
    if (
        n_keys > n_buckets
        or n_keys * (n_keys - 1) > _CERTAIN_COLLISION_THRESHOLD * n_buckets
    ):
        return 1.0
    return abs(
        math.expm1(
            math.fsum(
                math.log1p(-n_occupied / n_buckets) for n_occupied in range(n_keys)
            )
        )
    )


def _expected_collision_stats(strategy: BucketingStrategy, n_keys: int) -> Column:
    ideal_stats = struct(
        lit(expected_collisions(strategy.n_buckets, n_keys)).alias(
            "expected_collisions"
        ),
        lit(collision_probability(strategy.n_buckets, n_keys)).alias("p_collision"),
        lit(abs(math.expm1(-(n_keys**2) / (2 * strategy.n_buckets)))).alias(
            "p_collision_approx"
        ),
    )
    return struct(
        *_strategy_columns(strategy),
        lit(n_keys).cast("bigint").alias("n_keys"),
        ideal_stats.alias("ideal"),
    )


def _assign_buckets(
    keys: DataFrame, strategies: Sequence[BucketingStrategy]
) -> DataFrame:
    assignments = (
        struct(
            *_strategy_columns(strategy),
            strategy.bucket_of("key").cast("bigint").alias("bucket"),
        )
        for strategy in strategies
    )
    return keys.select("*", inline(array(*assignments)))


def _strategy_columns(strategy: BucketingStrategy) -> list[Column]:
    return [
        lit(strategy.method).alias("method"),
        lit(strategy.n_buckets).alias("n_buckets"),
    ]
