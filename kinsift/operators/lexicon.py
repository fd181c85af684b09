"""Lexicon-based lemmatization, index term extraction and word sentiment labelling.

A lexicon has one row per lower-case `word`, with its default part-of-speech `tag`, a struct of its `lemmas` per word
class, and its `valence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnan,
    length,
    lit,
    posexplode_outer,
    when,
)

from kinsift.functions.text import extract_normalized_words, extract_digitless_tokens
from kinsift.operators.joins import lookup_join
from kinsift.operators.partitioning import repartition_by_key
from kinsift.operators.stop_words import StopWords, collect_ordered_words

# Penn Treebank tags for each word class. Any other tag is treated as a noun.
CLASS_TAGS = {
    "adjective": ("JJ", "JJR", "JJS"),
    "verb": ("VB", "VBD", "VBG", "VBN", "VBP", "VBZ"),
    "adverb": ("RB", "RBR", "RBS"),
}
WORD_CLASSES = ("noun", *CLASS_TAGS)

MIN_TERM_LENGTH = 3


def word_class(tag: Column) -> Column:
    """Map a part-of-speech tag to its word class."""
    return coalesce(
        *(when(tag.isin(*tags), name) for name, tags in CLASS_TAGS.items()), lit("noun")
    )


def get_lemma(lemmas: Column, target_class: Column) -> Column:
    """Return a word's lemma for the given word class, or null if it has no lemma other than itself."""
    return coalesce(
        *(when(target_class == name, lemmas[name]) for name in WORD_CLASSES)
    )


def get_default_lemmas(lexicon: DataFrame) -> DataFrame:
    """Return `word` and `lemma` for words that have a lemma in their default word class."""
    lemma = get_lemma(col("lemmas"), word_class(col("tag")))
    return lexicon.select("word", lemma.alias("lemma")).filter(col("lemma").isNotNull())


def lemmatize(texts: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Return `key` and `words`: the normalized words of each `text` in order, replaced by their default lemmas."""
    words = repartition_by_key(texts, key).select(
        key,
        posexplode_outer(extract_normalized_words("text")).alias("position", "word"),
    )
    with_lemmas = lookup_join(
        words, get_default_lemmas(lexicon), "word", lexicon.count(), "left"
    )
    return with_lemmas.groupBy(key).agg(
        collect_ordered_words("position", coalesce("lemma", "word")).alias("words")
    )


class Analyzer:
    """Extracts index terms by normalizing and lemmatizing text, then removing digits, short words and stop words."""

    def __init__(self, lexicon: DataFrame, stop_words: StopWords) -> None:
        self._lemmas = get_default_lemmas(lexicon)
        self._n_words = lexicon.count()
        self._stop_words = stop_words

    def term_counts(self, texts: DataFrame, key: str) -> DataFrame:
        """Return `key`, `term` and the term frequency `tf` for each `text`. `key` must be unique in `texts`."""
        words = repartition_by_key(texts, key).select(
            key, explode(extract_normalized_words("text")).alias("word")
        )
        tokens = extract_digitless_tokens(coalesce("lemma", "word"))
        with_lemmas = lookup_join(words, self._lemmas, "word", self._n_words, "left")
        terms = with_lemmas.select(key, explode(tokens).alias("term"))
        filtered_terms = self._stop_words.drop_rows(
            terms.filter(length("term") >= MIN_TERM_LENGTH), "term"
        )
        return filtered_terms.groupBy(key, "term").agg(
            count("*").cast("int").alias("tf")
        )


def label_sentiment(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a `sentiment` column based on the sign of each word's valence, defaulting to 'Neutral'."""
    valence = col("valence")
    polar_words = lexicon.filter(~isnan(valence) & (valence != 0))
    labels = polar_words.select(
        "word", when(valence > 0, "Positive").otherwise("Negative").alias("sentiment")
    )
    labelled = lookup_join(words, labels, "word", lexicon.count(), "left")
    return labelled.select(
        *words.columns, coalesce("sentiment", lit("Neutral")).alias("sentiment")
    )
