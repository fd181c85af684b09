"""Tokenization, word frequency and sentiment analysis jobs for product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from kinsift.jobs import job
from kinsift.operators.lexicon import label_sentiment
from kinsift.operators.ranking import top_k
from kinsift.operators.stop_words import tokenize_stop_words_first
from kinsift.plans.corpus import read_stop_words
from kinsift.sources.catalog import read_repartitioned, read_table
from kinsift.sources.reviews import parse_reviews
from kinsift.storage import resolve_output_folder, save_table


def read_review_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Return the `line_id`, `product` and normalized `tokens` of each review."""
    reviews = parse_reviews(read_repartitioned(spark, source, "review_lines"))
    return tokenize_stop_words_first(
        reviews, ["line_id", "product"], "text", read_stop_words(spark, source)
    )


@job
def review_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize each review, removing stop words before stripping punctuation."""
    tokens = read_review_tokens(spark, source)
    return tokens.select(
        "line_id",
        array_join("tokens", " ").alias("tokens"),
        size("tokens").alias("n_tokens"),
    )


@job
def review_frequent_words(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent words in the reviews."""
    words = read_review_tokens(spark, source).select(explode("tokens").alias("word"))
    return top_k(
        words.groupBy("word").agg(count("*").alias("occurrences")),
        [desc("occurrences"), "word"],
        k,
    )


@job
def review_word_sentiment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label each review word as 'Positive', 'Neutral' or 'Negative' and write the `word_sentiment` table."""
    words = read_review_tokens(spark, source).select(
        "line_id", posexplode("tokens").alias("position", "word")
    )
    labelled = label_sentiment(words, read_table(spark, source, "lexicon"))
    return save_table(
        labelled, f"{resolve_output_folder(spark, output)}/word_sentiment"
    )


@job
def review_sentiment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count each product's reviews and their positive, neutral and negative words."""
    words = read_review_tokens(spark, source).select(
        "product", posexplode_outer("tokens").alias("position", "word")
    )
    labelled = label_sentiment(words, read_table(spark, source, "lexicon"))
    sentiment_counts = [
        count(when(col("sentiment") == label, col("word"))).alias(f"n_{label.lower()}")
        for label in ("Positive", "Neutral", "Negative")
    ]
    is_first_row = col("position").isNull() | (col("position") == 0)
    return labelled.groupBy("product").agg(
        count_if(is_first_row).alias("n_reviews"), *sentiment_counts
    )
