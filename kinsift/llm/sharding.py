"""Uniformly shuffle a table of any size into equal-sized shards, without running Python on the executors.

This is a two-pass external shuffle. The first pass partitions rows by a seeded hash into buckets that fit in memory.
The second permutes each bucket with Fisher-Yates. Concatenating the buckets gives the shuffled table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    posexplode,
    shuffle,
    struct,
    when,
)

from kinsift.functions.hashing import DEFAULT_SEED, seeded_bucket
from kinsift.llm.records import (
    ROW_ID_COLUMNS,
    get_record_field_names,
    assign_row_ids,
    restore_columns,
)
from kinsift.operators.ranking import add_running_total
from kinsift.storage import require_empty_path

BUCKET_BYTES = 16 * 2**20

# Estimated memory overhead per row and per value, excluding variable-length data.
_ROW_BYTES, _VALUE_BYTES = 64, 16


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add `shard` and `slot` (contiguous position within the shard), both 0-based. Shards differ by at most one row.

    The order depends only on the row values and the arguments, not on partitioning or the cluster. Every row appears
    exactly once with its values unchanged; duplicate rows and ids are shuffled like any others. Existing `shard` or
    `slot` columns are overwritten, and an empty input gives an empty output. Each bucket holds about `bucket_bytes`
    and is processed by one task, so scale that with executor memory.
    """
    if min(n_shards, bucket_bytes) < 1:
        raise ValueError("n_shards and bucket_bytes must be positive")
    records, metadata_df = assign_row_ids(df, n_bytes=_estimate_row_bytes(df))
    n_rows, n_bytes = metadata_df.agg(count("*"), F.sum("n_bytes")).first()
    n_buckets = max(n_shards, math.ceil((n_bytes or 0) / bucket_bytes))
    bucket = seeded_bucket(seed, n_buckets, *ROW_ID_COLUMNS).cast("int").alias("bucket")

    end_offsets = add_running_total(
        metadata_df.groupBy(bucket).count(), ["bucket"], "count", "end"
    )
    entry = struct(
        struct(*ROW_ID_COLUMNS).alias("identity"),
        struct(*get_record_field_names(df)).alias("record"),
    ).alias("entry")
    # Union each bucket's start offset in as an extra row to avoid a join.
    start_offsets = end_offsets.selectExpr("bucket", "end - count AS start")
    bucketed_df = records.select(bucket, entry).unionByName(
        start_offsets, allowMissingColumns=True
    )

    # Spark seeds `shuffle` per partition, so give each bucket its own partition and sort it for a deterministic input.
    sorted_entries = array_sort(collect_list("entry"), _compare_by_identity)
    buckets = bucketed_df.repartitionById(n_buckets, "bucket").groupBy("bucket")
    collected_df = buckets.agg(
        F.max("start").alias("start"), sorted_entries["record"].alias("records")
    )
    permuted_df = collected_df.select(
        "start", shuffle("records", seed).alias("records")
    )
    exploded_df = permuted_df.select(
        "start", posexplode("records").alias("place", "record")
    )
    sharded_df = exploded_df.withColumns(
        _assign_shard_and_slot(col("start") + col("place"), n_rows, n_shards)
    )
    return restore_columns(
        sharded_df.select("record.*", "shard", "slot"), df, "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to Parquet partitions `path/shard=N`, and return the written rows.

    Reading a shard's files in part-number order yields its rows in `slot` order. Fails if `path` is not empty.
    """
    require_empty_path(df.sparkSession, path)
    shuffled_df = shuffle_into_shards(df, n_shards, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.mode("append").partitionBy(
        "shard"
    ).parquet(path)
    return df.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def _estimate_row_bytes(df: DataFrame) -> Column:
    def estimate_value_bytes(value: Column, dtype: str) -> Column:
        serialized = value if dtype in ("string", "binary") else value.cast("string")
        return coalesce(octet_length(serialized), lit(0))

    fixed_bytes = lit(_ROW_BYTES + _VALUE_BYTES * len(df.columns)).cast("bigint")
    variable_length_cols = (
        (name, dtype)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    )
    return sum(
        (
            estimate_value_bytes(col(f"`{name.replace('`', '``')}`"), dtype)
            for name, dtype in variable_length_cols
        ),
        fixed_bytes,
    )


def _compare_by_identity(a: Column, b: Column) -> Column:
    return (
        when(a["identity"] < b["identity"], -1)
        .when(a["identity"] > b["identity"], 1)
        .otherwise(0)
    )


def _assign_shard_and_slot(
    position: Column, n_rows: int, n_shards: int
) -> dict[str, Column]:
    """Map a global row position to `shard` and `slot`. Shard s starts at position ceil(s * n_rows / n_shards)."""
    shard = call_function("div", position * n_shards, lit(max(n_rows, 1)))
    shard_start = call_function("div", shard * n_rows + (n_shards - 1), lit(n_shards))
    return {"shard": shard.cast("int"), "slot": position - shard_start}
