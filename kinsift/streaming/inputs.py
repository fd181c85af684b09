"""Streaming sources for the input tables: folders are streamed in place, and static data is staged and replayed."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, replace, xxhash64

from kinsift.operators.partitioning import split_into_ranges
from kinsift.session import core_count, task_count
from kinsift.sources.catalog import SCHEMAS, raw_path, read_table, table_path
from kinsift.storage import (
    exists,
    is_complete,
    is_folder,
    replace_table,
    estimate_stored_size,
)
from kinsift.streaming.runner import Pace
from kinsift.streaming.tables import AppendTable

# Number of micro-batches per backlog, unless the trigger config overrides it. Backlogs with many files may take more.
BACKLOG_BATCHES = 3
_MAX_FILES_PER_CORE = 16
# Approximate maximum size of a staged replay file. Smaller files are written if cores would otherwise be idle.
_TARGET_FILE_BYTES = 32 * 1024 * 1024
_TEXT_TABLES = ("action_lines",)


def open_stream(
    spark: SparkSession, source: str, table_name: str, staging_path: str, pace: Pace
) -> DataFrame:
    """Open an input table as a stream. A single-file table cannot be watched, so it is replayed via `staging_path`.

    For text tables, only the `line` column is guaranteed to be present.
    """
    path = table_path(source, table_name)
    is_text = table_name in _TEXT_TABLES
    if is_folder(spark, path):
        return watch_folder(spark, path, "parquet", SCHEMAS[table_name], pace)
    if not exists(spark, path):
        return watch_folder(
            spark,
            raw_path(source, table_name),
            "text" if is_text else "json",
            SCHEMAS[table_name],
            pace,
        )
    return replay(read_table(spark, source, table_name), staging_path, pace, is_text)


def watch_folder(
    spark: SparkSession, folder: str, file_format: str, schema: str, pace: Pace
) -> DataFrame:
    """Stream existing and newly arriving files from a folder."""
    schema = "line string" if file_format == "text" else schema
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(lineSep="\n", mode="FAILFAST")
    )
    files_per_batch = pace.files_per_batch
    if files_per_batch is None and not pace.follow:
        n_backlog_files, _ = estimate_stored_size(
            spark.read.format(file_format).schema(schema).load(folder)
        )
        files_per_batch = min(
            math.ceil(n_backlog_files / BACKLOG_BATCHES),
            _MAX_FILES_PER_CORE * core_count(spark),
        )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(folder)


def replay(
    df: DataFrame, staging_path: str, pace: Pace, as_text: bool = False
) -> DataFrame:
    """Replay a static DataFrame as a stream, unchanged and in no particular order, from files in `staging_path`.

    Existing staged files are kept so that a restarted query resumes on the same files, and only new rows are appended.
    Streamed rows cannot be retracted, so this raises `ValueError` if any staged row is no longer in `df`.
    """
    spark = df.sparkSession
    file_format = "text" if as_text else "parquet"
    # JSON treats CR and LF alike, but only LF would split the record across lines.
    source_df = (
        df.select(replace("line", lit("\n"), lit("\r")).alias("line"))
        if as_text
        else df
    )
    if not is_complete(spark, staging_path):
        replace_table(
            source_df.repartition(_target_file_count(df)).write.format(file_format),
            spark,
            staging_path,
        )
    else:
        staged_df = (
            spark.read.format(file_format)
            .schema(source_df.schema)
            .option("lineSep", "\n")
            .load(staging_path)
        )
        if _checksum(staged_df) != _checksum(source_df):
            if not staged_df.exceptAll(source_df).isEmpty():
                raise ValueError(
                    f"rows that were streamed through {staging_path} have since been changed or removed"
                )
            source_df.exceptAll(staged_df).write.format(file_format).mode(
                "append"
            ).save(staging_path)
    return watch_folder(spark, staging_path, file_format, df.schema.toDDL(), pace)


def replay_in_order(
    df: DataFrame, order_col: str, staging_path: str, pace: Pace
) -> Iterator[DataFrame]:
    """Stage the rows not yet in `staging_path` in consecutive ranges of the integer column `order_col`.

    Yields a stream over the staging folder after each range. Running a query to completion on each one processes the
    ranges as ordered micro-batches, without relying on file modification times. The number of ranges is the number of
    batches `pace` would split the table's files into. Raises `ValueError` if the table has changed at or before the
    last staged row.
    """
    table = AppendTable(df.sparkSession, staging_path, df.schema.toDDL())
    if (high_water_mark := table.read().agg(F.max(order_col)).first()[0]) is not None:
        if _checksum(df.filter(col(order_col) <= high_water_mark)) != _checksum(
            table.read()
        ):
            raise ValueError(
                f"rows up to {order_col} {high_water_mark} have arrived or changed since they were streamed"
            )
        df = df.filter(col(order_col) > high_water_mark)
    n_files = max(estimate_stored_size(df)[0], _target_file_count(df))
    n_ranges = (
        math.ceil(n_files / pace.files_per_batch)
        if pace.files_per_batch
        else BACKLOG_BATCHES
    )
    for range_df in split_into_ranges(df, order_col, n_ranges):
        table.write(range_df, table.next_batch_id())
        yield df.sparkSession.readStream.schema(df.schema).parquet(f"{staging_path}/*")


def _target_file_count(df: DataFrame) -> int:
    _, n_bytes = estimate_stored_size(df)
    return BACKLOG_BATCHES * task_count(
        df.sparkSession, n_bytes / BACKLOG_BATCHES, _TARGET_FILE_BYTES
    )


def _checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of the row hashes."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()
