"""An inverted index that maps each vocabulary term to the documents containing it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from kinsift.operators.joins import skew_join
from kinsift.storage import materialize_counted, save_table

# With up to this many query terms in total, push down a term filter so the scan can skip other terms' postings.
MAX_PUSHDOWN_TERMS = 1_000


@dataclass(frozen=True)
class InvertedIndex:
    """Saved postings: `term_id`, `id`, `tf` and `unit_weight`, the term's L2-normalized TF-IDF weight in the document.

    Each file covers a subset of the documents and is sorted by term. A lookup can skip most of each file, while the
    long posting list of a common term is spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(cls, encoded: DataFrame, path: str) -> InvertedIndex:
        """Build the index from rows of `id`, `term_id`, `tf` and `idf`, overwriting `path`."""
        postings = encoded.select(
            "term_id", "id", "tf", _normalized_tfidf_weight("id").alias("unit_weight")
        )
        return cls(save_table(postings.sortWithinPartitions("term_id", "id"), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Load a saved index."""
        return cls(spark.read.parquet(path))

    def search(self, queries: DataFrame) -> DataFrame:
        """Match encoded queries (rows of `query_id`, `term_id`, `tf` and `idf`) to all documents that share a term.

        Returns `query_id`, `id`, the number of distinct `matched_terms`, and the `cosine` similarity of the full TF-IDF
        vectors, which is null if either vector is zero.
        """
        query_terms, n_terms = materialize_counted(
            queries.select(
                "query_id",
                "term_id",
                _normalized_tfidf_weight("query_id").alias("query_weight"),
            )
        )
        postings = self.postings
        if n_terms <= MAX_PUSHDOWN_TERMS:
            postings = postings.filter(
                col("term_id").isin({row.term_id for row in query_terms.collect()})
            )
        return (
            skew_join(postings, query_terms, "term_id", n_terms)
            .groupBy("query_id", "id")
            .agg(
                count("*").cast("int").alias("matched_terms"),
                F.sum(col("query_weight") * col("unit_weight")).alias("cosine"),
            )
        )


def _normalized_tfidf_weight(id_col: str) -> Column:
    weight = col("tf") * col("idf")
    return try_divide(
        weight, sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
    )
