"""Match quotes in a social feed to their likely source messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinsift.jobs import job
from kinsift.operators.stop_words import tokenize_punctuation_first
from kinsift.operators.token_join import join_by_tokens
from kinsift.plans.corpus import read_stop_words
from kinsift.sources.catalog import read_repartitioned
from kinsift.sources.events import parse_quotes
from kinsift.storage import materialize, resolve_output_folder, save_table


@job
def feed_quote_sources(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_distance: float = 0.5,
) -> DataFrame:
    """Match each quote to other messages whose token sets have a Jaccard distance below `max_distance` from it.

    Redelivered messages are deduplicated. The pairs are written to the `quote_sources` table.
    """
    parsed = parse_quotes(read_repartitioned(spark, source, "feed_messages"))
    texts = materialize(
        parsed.select(col("message_id").alias("id"), "text", "quote").distinct()
    )
    stop_words = read_stop_words(spark, source)
    messages, quotes = (
        tokenize_punctuation_first(texts, ["id"], column, stop_words)
        for column in ("text", "quote")
    )
    pairs = join_by_tokens(messages, quotes, max_distance).filter("left_id != right_id")
    quote_sources = pairs.selectExpr(
        "right_id AS quoting_id", "left_id AS source_id", "distance"
    )
    return save_table(
        quote_sources, f"{resolve_output_folder(spark, output)}/quote_sources"
    )
