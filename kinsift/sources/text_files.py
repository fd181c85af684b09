"""Read folders of UTF-8 text files into DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    substr,
)

from kinsift.operators.ranking import number_rows
from kinsift.session import task_count
from kinsift.storage import resolve_arrow_path, qualify_path, materialize_with_metrics

_FOLDERS_PER_TASK = 16


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per line with `file_name` and `line`."""
    return spark.read.text(folder).select(
        "_metadata.file_name", col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per line with `line_id` (zero-based, across files in name order), `file_name` and `line`."""
    lines = spark.read.text(folder).select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line"),
    )
    numbered = number_rows(
        lines,
        ["file_path", "file_block_start", "place_in_block"],
        rank="line_id",
        start=0,
    )
    return numbered.select("line_id", "file_name", "line")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively, returning one row per file with `path` (relative to `folder`) and `content`."""
    root = qualify_path(spark, folder)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    non_empty_files = files.select(
        substr("path", lit(len(root) + 2)).alias("path"), col("content").cast("string")
    )
    return non_empty_files.union(
        _list_empty_files(spark, root).withColumn("content", lit(""))
    )


def _list_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """List the `path` of each zero-byte file, which Spark's readers skip, using a distributed breadth-first search."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, location = resolve_arrow_path(root)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = file_system.get_file_info(
                fs.FileSelector(f"{location}/{folder}".rstrip("/"))
            )
            # Keep empty files and subfolders. Skip hidden entries, as Spark's readers do.
            matches = [
                entry
                for entry in entries
                if not entry.size and not entry.base_name.startswith((".", "_"))
            ]
            if matches:
                paths = [entry.path[len(location) + 1 :] for entry in matches]
                yield pa.record_batch(
                    {"path": paths, "is_file": [entry.is_file for entry in matches]}
                )

    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    n_folders = 1
    empty_files = folders.limit(0)
    while n_folders:
        repartitioned = folders.repartition(
            task_count(spark, n_folders, _FOLDERS_PER_TASK)
        )
        listing, metrics = materialize_with_metrics(
            repartitioned.mapInArrow(list_folders, "path string, is_file boolean"),
            n_folders=count_if(~col("is_file")),
        )
        empty_files = empty_files.union(listing.filter("is_file").select("path"))
        folders = listing.filter("NOT is_file").select("path")
        n_folders = metrics["n_folders"]
    return empty_files
