"""Part-of-speech (POS) tagging from sentence context, used to choose the right lemma for ambiguous words.

No manually labeled data is needed. Words with a single POS in the lexicon serve as training examples, with their
suffixes and neighboring words as features. The trained model then tags ambiguous and out-of-vocabulary words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    right,
    size,
    when,
)

from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.functions.text import extract_normalized_words, sentences
from kinsift.operators.classifier import NaiveBayes, log_odds
from kinsift.operators.joins import lookup_join
from kinsift.operators.lexicon import WORD_CLASSES, get_lemma, word_class

# Prior odds of a word's default POS against any one of its alternatives.
DEFAULT_CLASS_ODDS = 4.0


def extract_word_contexts(
    texts: DataFrame, key_col: str, lexicon: DataFrame
) -> DataFrame:
    """Return one row per normalized `word` in `text`, with its `sentence_no`, `position` and neighbors in the sentence.

    Words found in the lexicon also get their `lemmas`, default POS (`usual_class`) and possible POS tags (`classes`).
    """
    sentences_df = texts.select(
        key_col, posexplode(sentences("text")).alias("sentence_no", "sentence")
    )
    tokenized = with_column_evaluated_once(
        sentences_df, "words", extract_normalized_words("sentence")
    )
    exploded = tokenized.select("*", posexplode("words").alias("position", "word"))
    words = exploded.select(
        key_col,
        "sentence_no",
        "position",
        "word",
        get("words", col("position") - 1).alias("previous"),
        get("words", col("position") + 1).alias("following"),
    )
    default_class = word_class(col("tag"))
    classes = array(
        *(
            when((default_class == name) | col("lemmas")[name].isNotNull(), name)
            for name in WORD_CLASSES
        )
    )
    lookup = lexicon.select(
        "word",
        "lemmas",
        default_class.alias("usual_class"),
        array_compact(classes).alias("classes"),
    )
    return lookup_join(words, lookup, "word", lexicon.count(), "left")


def train_tagger(words: DataFrame, path: str) -> NaiveBayes:
    """Fit a model on the unambiguous words from `extract_word_contexts` and save it to `path`."""
    examples = words.filter(size("classes") == 1)
    examples = examples.select(
        col("usual_class").alias("label"), array(*_feature_columns()).alias("features")
    )
    return NaiveBayes.fit(examples, path, min_count=2)


def tag_words(words: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add `word_class` and `lemma` to the output of `extract_word_contexts`.

    Words found in the lexicon are restricted to the classes listed for them.
    """

    def adjust_score(index: int, label: str) -> Column:
        score = col("scores")[index]
        is_allowed = col("classes").isNull() | array_contains("classes", label)
        return when(
            col("usual_class") == label, score + log_odds(DEFAULT_CLASS_ODDS)
        ).when(is_allowed, score)

    needs_prediction = col("classes").isNull() | (size("classes") > 1)
    scored = model.score_columns(words.filter(needs_prediction), _feature_columns())
    adjusted_scores = array(
        *(adjust_score(index, label) for index, label in enumerate(model.labels))
    ).cast("array<bigint>")
    prediction = coalesce(model.best_label(col("weighed")), "usual_class", lit("noun"))
    predicted = with_column_evaluated_once(scored, "weighed", adjusted_scores).select(
        *words.columns, prediction.alias("word_class")
    )
    tagged = predicted.union(
        words.filter(~needs_prediction).withColumn("word_class", col("usual_class"))
    )
    return tagged.withColumn(
        "lemma", coalesce(get_lemma(col("lemmas"), col("word_class")), "word")
    )


def _feature_columns() -> list[Column]:
    suffixes = {f"ending{length}": right("word", lit(length)) for length in (2, 3)}
    neighbors = {"previous": col("previous"), "following": col("following")}
    return [
        concat_ws("=", lit(name), value)
        for name, value in (suffixes | neighbors).items()
    ]
