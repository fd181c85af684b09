"""Text tokenization and cleaning. None of these functions apply Unicode normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def split_on_spaces(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty tokens. Tabs and line breaks are not delimiters."""
    return split(text, " ")


def strip_trailing_whitespace(text: Column | str) -> Column:
    """Remove trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z", ""
    )


def strip_punctuation(text: Column | str) -> Column:
    """Remove the 32 ASCII punctuation characters."""
    return regexp_replace(text, r"\p{Punct}+", "")


def strip_non_alphanumeric(text: Column | str) -> Column:
    """Remove all characters except Unicode letters and numbers."""
    return regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def extract_normalized_words(text: Column | str) -> Column:
    """Split text on whitespace into lowercase words, removing non-alphanumeric characters and empty tokens."""
    cleaned = lower(
        regexp_replace(text, rf"[^a-z \p{{L}}\p{{N}}{_WHITESPACE_PATTERN}]", "")
    )
    return array_remove(split(cleaned, _WHITESPACE_PATTERN), "")


def extract_digitless_tokens(word: Column) -> Column:
    """Remove decimal digits and extract runs of word characters, with a fast path for the common a-z-only case."""
    tokens = regexp_extract_all(
        regexp_replace(word, r"\p{Nd}+", ""), lit(f"{_WORD_CHAR_PATTERN}+"), 0
    )
    return when(word.rlike(r"\A[a-z]++\z"), array(word)).otherwise(tokens)


def sentences(text: Column | str) -> Column:
    """Split text into sentences at blank lines and at whitespace following '.', '?' or '!'."""
    return split(text, rf"(?<=[.?!]){_WHITESPACE_PATTERN}|\n[ \t\r]*+\n")


def count_paragraphs(text: Column | str) -> Column:
    """Count paragraphs (runs of non-blank lines), returning 0 for null."""
    paragraph_start_pattern = r"\n[ \t\r]*+\n[ \t\r]*+[^\n]"
    return coalesce(
        regexp_count(concat(lit("\n\n"), text), lit(paragraph_start_pattern)), lit(0)
    )


def sliding_windows(text: Column | str, min_length: int, max_length: int) -> Column:
    """Extract a window of up to `max_length` code points at each position with at least `min_length` remaining.

    A regex lookahead finds all windows in one pass; `substring` would rescan the UTF-8 text from the start for each.
    """
    return regexp_extract_all(
        text, lit(f"(?s)(?=(.{{{min_length},{max_length}}}))."), 1
    )


def hashtags(text: Column | str) -> Column:
    """Return the space-separated tokens that contain '#' at any position, without normalizing them."""
    return F.filter(split_on_spaces(text), lambda token: token.contains("#"))


def contains_tag(text: Column | str, tag: str) -> Column:
    """Check case-insensitively whether the text contains `tag` not immediately followed by a word character."""
    escaped_tag = "".join(rf"\x{{{ord(char):x}}}" for char in tag.lower())
    return lower(text).rlike(f"{escaped_tag}(?!{_WORD_CHAR_PATTERN})")


def parse_int(field: Column) -> Column:
    """Parse an optional minus sign followed by one to nine ASCII digits as an int; return null otherwise."""
    return when(field.rlike(r"\A-?[0-9]{1,9}\z"), field.try_cast("int"))
