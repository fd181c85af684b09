"""Deterministic row ids for any table, so operators can plan on narrow metadata and shuffle full rows only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import AtomicType, StructField, VariantType

from kinsift.functions.hashing import content_hash
from kinsift.operators.joins import broadcast_if_small
from kinsift.session import shuffle_partitions
from kinsift.storage import materialize_with_metrics

ROW_ID_COLUMNS = ["key", "copy"]

# Maximum number of copies of a duplicated row that a task generates at once.
DUPLICATES_PER_CHUNK = 4_096


def to_records(df: DataFrame, **metadata_cols: Column) -> DataFrame:
    """Rename columns by position to avoid name collisions, and add `metadata_cols` and the content hash `key`."""
    renamed_df = df.select("*", *metadata_cols.values()).toDF(
        *get_record_field_names(df), *metadata_cols
    )
    hash_inputs = (
        col
        for name in get_record_field_names(df)
        for col in _to_hashable_columns(renamed_df.schema[name])
    )
    return renamed_df.withColumn("key", content_hash(*hash_inputs))


def get_record_field_names(df: DataFrame) -> list[str]:
    """Return the positional names that `to_records` gives the columns of `df`."""
    return [f"value{i}" for i in range(len(df.columns))]


def restore_columns(
    records: DataFrame, source_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Restore the column names of `source_df` and append `extra_cols`, which replace columns of the same name."""
    name_mapping = {
        field: name
        for field, name in zip(get_record_field_names(source_df), source_df.columns)
        if name.lower() not in extra_cols
    }
    return records.select(*name_mapping, *extra_cols).toDF(
        *name_mapping.values(), *extra_cols
    )


def assign_row_ids(
    df: DataFrame, **metadata_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the records of `df` and a materialized metadata table, both uniquely keyed by `ROW_ID_COLUMNS`.

    `copy` numbers duplicate rows, so row ids depend on neither existing id columns nor partitioning. `df` is evaluated
    separately for each result, so it must be deterministic.
    """
    keyed_df = to_records(df, **metadata_cols)
    counts_df, metrics = materialize_with_metrics(
        keyed_df.groupBy("key", *metadata_cols).agg(count("*").alias("n_copies")),
        n_repeated=count_if(F.col("n_copies") > 1),
    )
    records = keyed_df.drop(*metadata_cols)
    if not metrics["n_repeated"]:
        return _with_zero_copy_index(records), _with_zero_copy_index(counts_df)

    duplicate_counts = counts_df.filter("n_copies > 1")
    duplicate_keys = broadcast_if_small(
        duplicate_counts.select("key", "n_copies"), metrics["n_repeated"]
    )
    deduplicated_df = records.join(duplicate_keys, "key").dropDuplicates(["key"])
    return (
        _with_zero_copy_index(
            records.join(duplicate_keys, "key", "left_anti")
        ).unionByName(_explode_duplicates(deduplicated_df)),
        _with_zero_copy_index(counts_df.filter("n_copies = 1")).unionByName(
            _explode_duplicates(duplicate_counts)
        ),
    )


def _to_hashable_columns(field: StructField) -> list[Column]:
    """Return hash inputs that distinguish any two values. Spark's hash functions skip nulls and reject maps."""
    value = F.col(field.name)
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    ):
        return [value.isNull(), value]
    # Both are needed: JSON has only millisecond timestamp precision, and the cast does not quote strings.
    return [to_json(struct(value)), value.cast("string")]


def _with_zero_copy_index(df: DataFrame) -> DataFrame:
    return df.drop("n_copies").withColumn("copy", lit(0).cast("bigint"))


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times, distributing its copies across tasks to avoid skew."""
    max_index = F.col("n_copies") - 1
    chunks_df = df.withColumn(
        "run", explode(sequence(lit(0), max_index, lit(DUPLICATES_PER_CHUNK)))
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(df.sparkSession), "key", "run"
    )
    copy_indices = sequence(
        "run", least(F.col("run") + (DUPLICATES_PER_CHUNK - 1), max_index)
    )
    return repartitioned_df.withColumn("copy", explode(copy_indices)).drop(
        "run", "n_copies"
    )
