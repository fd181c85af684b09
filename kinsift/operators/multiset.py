"""Batch updates to a multiset represented as counts per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, least


def apply_multiset_updates(
    updates: DataFrame, key: str, is_insert: Column
) -> DataFrame:
    """Apply all insertions, then all deletions, to an empty multiset. Each row affects one occurrence of `key`.

    Returns `n_inserted`, `n_deleted`, `n_missed` (unmatched deletions), `n_left` and `is_member` for each key.
    """
    counts = updates.groupBy(key).agg(
        count_if(is_insert).alias("n_inserted"), count_if(~is_insert).alias("asked")
    )
    n_deleted = least("n_inserted", "asked")
    return counts.select(
        key,
        "n_inserted",
        n_deleted.alias("n_deleted"),
        (col("asked") - n_deleted).alias("n_missed"),
        (col("n_inserted") - n_deleted).alias("n_left"),
        (col("n_inserted") > n_deleted).alias("is_member"),
    )
