"""Readers for files with one entry per line, such as stop words and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinsift.functions.text import strip_trailing_whitespace
from kinsift.sources.catalog import read_table

STOP_WORDS_FILE = "stop_words.txt"
POPULAR_URLS_FILE = "popular_urls.txt"
SEARCHES_FILE = "searches.txt"


def parse_list_entries(lines: DataFrame) -> DataFrame:
    """Return `file_name` and `entry` for each line, stripping trailing whitespace and dropping empty entries."""
    return lines.select(
        "file_name", strip_trailing_whitespace("line").alias("entry")
    ).filter(col("entry") != "")


def read_list(spark: SparkSession, source: str, file_name: str) -> DataFrame:
    """Read one list file into an `entry` column, keeping duplicates."""
    lines = read_table(spark, source, "list_lines")
    return parse_list_entries(lines.filter(col("file_name") == file_name)).select(
        "entry"
    )


def read_searches(spark: SparkSession, source: str) -> DataFrame:
    """Read each line of the searches file as `search_id` and `text`."""
    lines = read_table(spark, source, "list_lines").filter(
        col("file_name") == SEARCHES_FILE
    )
    return lines.select(col("line_id").alias("search_id"), col("line").alias("text"))
