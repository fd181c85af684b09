"""Stop word removal, and two tokenizers that apply it either before or after stripping punctuation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    expr,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.functions.text import split_on_spaces, strip_punctuation

# Lists up to this size are inlined into the query plan as literals; larger lists use a join.
MAX_INLINE_STOP_WORDS = 10_000


class StopWords:
    """A stop word list backed by a DataFrame with a single string column."""

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries.toDF("_stop_word").dropna()
        head = self._entries.limit(MAX_INLINE_STOP_WORDS + 1).collect()
        self._inline = (
            sorted({row[0] for row in head})
            if len(head) <= MAX_INLINE_STOP_WORDS
            else None
        )

    def drop_rows(self, df: DataFrame, word_col: str) -> DataFrame:
        """Drop rows where `word_col` is a stop word."""
        if self._inline is not None:
            return df.filter(self._is_kept(word_col))
        return df.join(self._entries, col(word_col) == col("_stop_word"), "left_anti")

    def drop_items(self, df: DataFrame, words_col: str) -> DataFrame:
        """Remove stop words from the array column `words_col`, preserving order and duplicates.

        The other columns must uniquely identify a row.
        """
        if self._inline is not None:
            return df.withColumn(
                words_col, expr(f"filter({words_col}, word -> {self._is_kept('word')})")
            )
        key_cols = [name for name in df.columns if name != words_col]
        exploded = df.select(
            *key_cols, posexplode_outer(words_col).alias("_position", "_word")
        )
        joined = exploded.join(
            self._entries.distinct(), col("_word") == col("_stop_word"), "left"
        )
        filtered_words = collect_ordered_words(
            "_position", when(col("_stop_word").isNull(), col("_word"))
        )
        return (
            joined.groupBy(*key_cols)
            .agg(filtered_words.alias(words_col))
            .select(*df.columns)
        )

    def _is_kept(self, word_col: str) -> str:
        """Return a SQL predicate that excludes stop words.

        SQL is much faster to build than `Column.isin`, and hex literals avoid the need for escaping.
        """
        literals = ", ".join(
            f"CAST(X'{entry.encode().hex()}' AS STRING)" for entry in self._inline
        )
        return f"{word_col} NOT IN ({literals})" if literals else "true"


def collect_ordered_words(position_col: str, word: Column) -> Column:
    """Aggregate the non-null words of a text into an array ordered by `position_col`."""
    return array_compact(
        sort_array(collect_list(struct(position_col, word.alias("word"))))["word"]
    )


def tokenize_stop_words_first(
    texts: DataFrame, key_cols: Sequence[str], text_col: str, stop_words: StopWords
) -> DataFrame:
    """Lowercase, split on spaces, remove stop words, then strip punctuation.

    Returns `key_cols` and `tokens`. Stop words with attached punctuation are not removed.
    """
    raw_tokens = stop_words.drop_items(
        texts.select(*key_cols, split_on_spaces(lower(text_col)).alias("pieces")),
        "pieces",
    )
    return _add_non_empty_tokens(
        raw_tokens, transform("pieces", lambda token: strip_punctuation(token))
    )


def tokenize_punctuation_first(
    texts: DataFrame, key_cols: Sequence[str], text_col: str, stop_words: StopWords
) -> DataFrame:
    """Lowercase, strip punctuation, split on spaces, then remove stop words.

    Returns `key_cols` and `tokens`. Stop words that contain punctuation never match.
    """
    raw_tokens = texts.select(
        *key_cols, split_on_spaces(strip_punctuation(lower(text_col))).alias("pieces")
    )
    return _add_non_empty_tokens(
        stop_words.drop_items(raw_tokens, "pieces"), col("pieces")
    )


def _add_non_empty_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    return with_column_evaluated_once(
        df, "tokens", coalesce(array_remove(tokens, ""), array())
    ).drop("pieces")
