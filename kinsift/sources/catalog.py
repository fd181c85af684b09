"""Input table schemas and path resolution within a source folder.

Table NAME is read from the Parquet file or folder `NAME.parquet`. If that does not exist, the raw files in `NAME/`
are read with the same schema.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from kinsift.operators.partitioning import repartition_if_needed
from kinsift.sources import text_files
from kinsift.sources.csv_files import read_csv_files
from kinsift.sources.vector_files import read_vector_files
from kinsift.storage import exists, materialize

SCHEMAS = {
    "action_lines": "file_name string, line string",
    "base_vectors": "vec_id bigint, vec array<float>",
    "dialogue": "line_id bigint, season int, episode int, episode_name string, speaker string, line string",
    "feed_messages": "message_id bigint, received_at timestamp, payload string",
    "image_files": "path string, content string",
    "lexicon": (
        "word string, tag string, "
        "lemmas struct<noun: string, verb: string, adjective: string, adverb: string>, valence double"
    ),
    "list_lines": "line_id bigint, file_name string, line string",
    "player_lines": "line_id bigint, file_name string, line string",
    "posts": "post_id bigint, text string, withdrawn boolean",
    "query_vectors": "query_id bigint, vec array<float>",
    "review_lines": "line_id bigint, line string",
    "visits": "seq bigint, visited_at timestamp, visitor_id bigint, url string",
}


def table_path(source: str, name: str) -> str:
    """Return the path to a table's Parquet data."""
    return posixpath.join(source, f"{name}.parquet")


def raw_path(source: str, name: str) -> str:
    """Return the path to a table's raw files."""
    return posixpath.join(source, name)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one of the input tables from a source folder."""
    if exists(spark, table_path(source, name)):
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))
    if exists(spark, raw_path(source, name)):
        return _read_raw(spark, raw_path(source, name), name)
    raise FileNotFoundError(
        f"{source} holds neither {name}.parquet nor a folder {name}"
    )


def read_repartitioned(
    spark: SparkSession, source: str, name: str, reused: bool = False
) -> DataFrame:
    """Read a table for expensive per-row work. If it needs repartitioning and `reused` is set, also materialize it."""
    df = read_table(spark, source, name)
    repartitioned = repartition_if_needed(df)
    return (
        materialize(repartitioned)
        if reused and repartitioned is not df
        else repartitioned
    )


def _read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    match name:
        case "action_lines":
            return text_files.read_lines(spark, folder)
        case "list_lines" | "player_lines":
            return text_files.read_numbered_lines(spark, folder)
        case "review_lines":
            return text_files.read_numbered_lines(spark, folder).drop("file_name")
        case "image_files":
            return text_files.read_whole_files(spark, folder)
        case "base_vectors" | "query_vectors":
            # Malformed records have null values, so jobs report them as invalid vectors.
            vectors = read_vector_files(spark, folder).select("record_no", "values")
            return vectors.toDF(
                "vec_id" if name == "base_vectors" else "query_id", "vec"
            )
        case "dialogue":
            return read_csv_files(spark, folder, SCHEMAS[name])
        case _:
            return spark.read.schema(SCHEMAS[name]).json(folder, mode="FAILFAST")
