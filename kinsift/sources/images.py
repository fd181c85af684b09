"""Parsers for image collections: `words/ID.txt` lists an image's features, `queries/*query.txt*` names an image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    substr,
)

from kinsift.functions.evaluation import with_column_evaluated_once

MAX_WORD_ID = 1_000_000
HEADER_LINES = 2
# An image ID is a collection prefix of this length followed by the photo name.
ID_PREFIX_LENGTH = 5

_WORDS_FOLDER, _WORDS_SUFFIX = "words/", ".txt"
_QUERIES_FOLDER = "queries/"
_QUERY_MARK = "query.txt"
_FIELD_PATTERN = r"[^ \t\r\n]+"


def photo_name(image_id: Column | str) -> Column:
    """Return the photo file name for an image ID."""
    return concat(substr(image_id, lit(ID_PREFIX_LENGTH + 1)), lit(".jpg"))


def filter_feature_files(files: DataFrame) -> DataFrame:
    """Filter to feature files and extract `image_id` from each path."""
    path = col("path")
    image_id = path.substr(
        lit(len(_WORDS_FOLDER) + 1), length(path) - len(_WORDS_FOLDER + _WORDS_SUFFIX)
    )
    return files.filter(
        path.startswith(_WORDS_FOLDER) & path.endswith(_WORDS_SUFFIX)
    ).withColumn("image_id", image_id)


def parse_features(files: DataFrame) -> DataFrame:
    """Return one row per image with `path`, `image_id`, `words` (word IDs in ascending order) and `bad_lines`.

    A line is valid if its first field is a word ID; invalid lines go to `bad_lines`. Blank and header lines are skipped.
    """
    body = regexp_replace("content", rf"\A(?:[^\n]*+(?:\n|\z)){{{HEADER_LINES}}}", "\n")
    word_id_pattern = (
        rf"0*+([1-9][0-9]{{0,{len(str(MAX_WORD_ID)) - 2}}}|{MAX_WORD_ID})(?![^ \t\r\n])"
    )
    words = regexp_extract_all("body", lit(rf"\n[ \t\r]*+{word_id_pattern}"), 1)
    bad_lines = regexp_extract_all(
        "body", lit(rf"\n([ \t\r]*+(?!{word_id_pattern})[^\n]+)"), 1
    )
    return with_column_evaluated_once(filter_feature_files(files), "body", body).select(
        "path",
        "image_id",
        sort_array(words.cast("array<int>")).alias("words"),
        bad_lines.alias("bad_lines"),
    )


def parse_queries(files: DataFrame) -> DataFrame:
    """Return one row per query file with `query_path` and `image_id` (the first token, or null for a blank file)."""
    path = col("path")
    image_id = regexp_substr("content", lit(_FIELD_PATTERN))
    return files.filter(
        path.startswith(_QUERIES_FOLDER) & path.contains(_QUERY_MARK)
    ).select(path.alias("query_path"), image_id.alias("image_id"))
