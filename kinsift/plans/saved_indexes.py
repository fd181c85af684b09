"""Jobs that query or update saved indexes. `saved` is an earlier job's output folder; `source` holds the new input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinsift.jobs import job
from kinsift.operators.graph_index import GraphIndex
from kinsift.operators.inverted_index import InvertedIndex
from kinsift.operators.vector_index import VectorIndex
from kinsift.plans.corpus import load_encoder
from kinsift.plans.post_minhash import PostIndex
from kinsift.plans.post_text import (
    EXAMPLE_SEARCHES,
    search_posts,
    top_k_by_cosine,
    match_searches,
)
from kinsift.plans.vectors import VECTOR_DIM, read_vectors
from kinsift.sources.catalog import read_repartitioned
from kinsift.sources.lists import read_searches
from kinsift.storage import exists, resolve_output_folder


@job
def search_saved_posts(
    spark: SparkSession, source: str, saved: str, k: int = 3
) -> DataFrame:
    """Find the `k` most similar posts in a saved MinHash index for each source post."""
    neighbors = PostIndex.open(spark, source, saved).nearest(
        read_repartitioned(spark, source, "posts"), k
    )
    return neighbors.select("query_id", col("id").alias("post_id"), "score", "rank")


@job
def update_saved_posts(
    spark: SparkSession, source: str, saved: str, compact: bool = False
) -> DataFrame:
    """Upsert the source posts into a saved MinHash index, delete withdrawn posts, and return the indexed post IDs.

    If `compact` is set, deleted posts and superseded versions are then purged from the index.
    """
    posts = read_repartitioned(spark, source, "posts")
    post_index = PostIndex.open(spark, source, saved)
    post_index.update(posts.filter("withdrawn"), posts.filter("withdrawn IS NOT TRUE"))
    return (
        (post_index.compact() if compact else post_index)
        .index.members()
        .select(col("id").alias("post_id"))
    )


@job
def search_saved_texts(
    spark: SparkSession,
    source: str,
    saved: str,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Run text queries against a saved inverted index, and join each hit to its text in the source posts."""
    index = InvertedIndex.open(spark, f"{saved}/postings")
    return search_posts(
        spark, source, index, load_encoder(spark, source, saved), searches
    )


@job
def search_saved_keywords(
    spark: SparkSession, source: str, saved: str, k: int = 10
) -> DataFrame:
    """Return the top `k` posts in a saved inverted index for each source keyword query, by TF-IDF cosine similarity."""
    index = InvertedIndex.open(spark, f"{saved}/postings")
    return top_k_by_cosine(
        match_searches(
            read_searches(spark, source), index, load_encoder(spark, source, saved)
        ),
        k,
    )


@job
def search_saved_vectors(
    spark: SparkSession,
    source: str,
    saved: str,
    output: str | None = None,
    width: int = VECTOR_DIM,
    k: int = 10,
) -> DataFrame:
    """Find the `k` approximate nearest neighbors of each source query vector in a saved LSH or graph index."""
    (queries,) = read_vectors(
        spark, source, resolve_output_folder(spark, output), width, "query_vectors"
    )
    is_graph = exists(spark, f"{saved}/graph")
    index = (
        GraphIndex.open(spark, f"{saved}/graph")
        if is_graph
        else VectorIndex.open(spark, f"{saved}/index")
    )
    return index.top(queries, k).withColumnRenamed("id", "vec_id")
