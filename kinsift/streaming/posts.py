"""Streaming jobs over forum posts: matching incoming posts against an index, and indexing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from kinsift.jobs import job
from kinsift.plans.corpus import CorpusParams, read_analyzer
from kinsift.plans.post_minhash import PostIndex, SearchParams, index_base_posts
from kinsift.storage import resolve_output_folder
from kinsift.streaming.inputs import open_stream, replay
from kinsift.streaming.runner import Pace, checkpoint_path, finish, for_each_batch
from kinsift.streaming.tables import CompactingTable, SnapshotTable, UpsertTable


def matches_table(spark: SparkSession, output: str) -> CompactingTable:
    """Return the table of matches found so far."""
    return CompactingTable(
        spark, f"{output}/matches", "query_id bigint, post_id bigint, score double"
    )


def postings_table(spark: SparkSession, output: str) -> CompactingTable:
    """Return the inverted index table for the posts ingested so far."""
    return CompactingTable(
        spark, f"{output}/postings", "term string, post_id bigint, tf int"
    )


def term_statistics_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of running statistics per term."""
    schema = "term string, occurrences bigint, n_posts bigint, first_post_id bigint, last_post_id bigint"
    return UpsertTable(spark, f"{output}/term_statistics", schema, ["term"])


def record_matches(
    posts: DataFrame, index: PostIndex, threshold: float, output: str, pace: Pace
) -> DataFrame:
    """Match a stream of `post_id` and `text` against an index, appending matches at or above `threshold` to a table."""
    table = matches_table(posts.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            index.matches(batch_df, threshold).withColumnRenamed("id", "post_id"),
            batch_id,
        )

    finish(for_each_batch(posts, process_batch, checkpoint_path(table.path), pace))
    return table.read()


@job
def stream_post_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    corpus: CorpusParams = CorpusParams(),
    search: SearchParams = SearchParams(key_length=3),
    threshold: float = 0.5,
) -> DataFrame:
    """Index the base posts, stream the held-out posts against the index, and record matches at or above `threshold`."""
    output = resolve_output_folder(spark, output)
    hashing = search.hashing("jaccard", corpus.seed)
    index, held_out = index_base_posts(
        spark, source, output, corpus, hashing, reuse=True
    )
    incoming_posts = replay(held_out.select("post_id", "text"), f"{output}/inbox", pace)
    return record_matches(
        incoming_posts, index, threshold, output, pace
    ).withColumnRenamed("score", "jaccard")


@job
def stream_saved_post_matching(
    spark: SparkSession,
    source: str,
    saved: str,
    output: str | None = None,
    pace: Pace = Pace(),
    threshold: float = 0.5,
) -> DataFrame:
    """Match incoming posts from `source` against the MinHash index that a previous job wrote to `saved`."""
    output = resolve_output_folder(spark, output)
    incoming_posts = open_stream(spark, source, "posts", f"{output}/inbox", pace)
    return record_matches(
        incoming_posts, PostIndex.open(spark, source, saved), threshold, output, pace
    )


@job
def stream_inverted_index(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain an inverted index of all terms as posts arrive, and return each term's statistics."""
    output = resolve_output_folder(spark, output)
    analyzer = read_analyzer(spark, source)
    postings = postings_table(spark, output)
    statistics = term_statistics_table(spark, output)
    corpus_size = SnapshotTable(spark, f"{output}/corpus_size", "n_posts bigint")
    agg_exprs = [
        F.sum("occurrences").alias("occurrences"),
        F.sum("n_posts").alias("n_posts"),
        F.min("first_post_id").alias("first_post_id"),
        F.max("last_post_id").alias("last_post_id"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        postings.write(
            analyzer.term_counts(batch_df, "post_id").sortWithinPartitions("term"),
            batch_id,
        )
        term_updates = postings.read_batch(batch_id).selectExpr(
            "term",
            "tf AS occurrences",
            "1 AS n_posts",
            "post_id AS first_post_id",
            "post_id AS last_post_id",
        )
        statistics.merge(term_updates, batch_id, agg_exprs)
        post_counts = corpus_size.read(before=batch_id).union(batch_df.select(lit(1)))
        corpus_size.write(post_counts.agg(F.sum("n_posts").alias("n_posts")), batch_id)

    posts = open_stream(spark, source, "posts", f"{output}/inbox", pace)
    finish(for_each_batch(posts, process_batch, checkpoint_path(postings.path), pace))
    size_row = corpus_size.read().first()
    return statistics.read().withColumn(
        "idf", log(lit(size_row.n_posts if size_row else None) / col("n_posts"))
    )
