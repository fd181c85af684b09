"""Build a vocabulary of the most frequent terms in a corpus, and encode texts as bags of words or sparse vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from kinsift.operators.counting import collect_bags
from kinsift.operators.joins import BROADCAST_ROWS, lookup_join
from kinsift.operators.lexicon import Analyzer
from kinsift.operators.ranking import number_rows, top_k
from kinsift.storage import save_table


@dataclass(frozen=True)
class Vocabulary:
    """A saved table of `term`, `term_id`, `occurrences`, `n_texts` and `idf`, with at most `max_size` rows.

    Ids start at 0 and are ordered by descending occurrences, then by term, so a higher id means a rarer term.
    """

    terms: DataFrame
    max_size: int

    @classmethod
    def fit(
        cls,
        term_counts: DataFrame,
        n_texts: int,
        path: str,
        max_size: int,
        min_doc_freq: int = 1,
    ) -> Vocabulary:
        """Select the most frequent terms that appear in at least `min_doc_freq` texts and save them to `path`.

        `term_counts` has one row per text and `term`, with its `tf`. `n_texts` is the numerator of the unsmoothed
        IDF and includes texts with no terms.
        """
        totals = term_counts.groupBy("term").agg(
            F.sum("tf").alias("occurrences"), count("*").alias("n_texts")
        )
        totals = totals.filter(col("n_texts") >= min_doc_freq)
        order = [desc("occurrences"), "term"]
        if max_size <= BROADCAST_ROWS:
            ranked = top_k(totals, order, max_size)
        else:
            ranked = number_rows(totals, order).filter(col("rank") <= max_size)
        term_id = (col("rank") - 1).cast("int")
        idf = log(lit(n_texts) / col("n_texts"))
        terms = ranked.select(
            "term", term_id.alias("term_id"), "occurrences", "n_texts", idf.alias("idf")
        )
        return cls(save_table(terms, path), max_size)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a saved vocabulary."""
        terms = spark.read.parquet(path)
        return cls(terms, terms.count())

    def encode(self, term_counts: DataFrame) -> DataFrame:
        """Add `term_id` and `idf` by joining on `term`, dropping out-of-vocabulary terms."""
        return lookup_join(
            term_counts,
            self.terms.select("term", "term_id", "idf"),
            "term",
            self.max_size,
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given vocabulary columns by joining on `term_id`."""
        return lookup_join(
            df, self.terms.select("term_id", *columns), "term_id", self.max_size
        )


@dataclass(frozen=True)
class Encoder:
    """Encodes new raw texts with the same preprocessing that was used to fit the vocabulary."""

    analyzer: Analyzer
    vocabulary: Vocabulary

    def terms(self, texts: DataFrame, key_col: str) -> DataFrame:
        """Return `key_col`, `term`, `term_id`, `tf` and `idf` for the terms in each `text`."""
        return self.vocabulary.encode(self.analyzer.term_counts(texts, key_col))

    def bags(self, texts: DataFrame, key_col: str, binary: bool = False) -> DataFrame:
        """Return `id` and `bag` for each `text` with at least one in-vocabulary term."""
        return to_bags(self.terms(texts, key_col), [key_col], binary)


def to_bags(
    encoded: DataFrame, key_cols: Sequence[str], binary: bool = False
) -> DataFrame:
    """Aggregate encoded terms into one IDF-weighted `bag` per text, or a plain set if `binary` is true.

    The first key column must uniquely identify the text and is renamed to `id`.
    """
    return collect_bags(
        encoded, key_cols, "term_id", None if binary else "tf", "idf"
    ).withColumnRenamed(key_cols[0], "id")


def expand_counts(encoded: DataFrame) -> DataFrame:
    """Repeat each row `tf` times with a 1-based `copy_no`.

    Jaccard similarity on the expanded elements equals MinMax similarity on the original bags.
    """
    return encoded.withColumn("copy_no", explode(sequence(lit(1), "tf")))


def to_sparse_vectors(
    encoded: DataFrame, key_cols: Sequence[str], n_features: int, binary: bool = False
) -> DataFrame:
    """Return one sparse `vector` of term counts per text (ones if `binary`), using MLlib's storage schema."""
    bag = col("bag")
    vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(n_features).alias("size"),
        bag["elements"].alias("indices"),
        bag["counts"].cast("array<double>").alias("values"),
    )
    return collect_bags(encoded, key_cols, "term_id", None if binary else "tf").select(
        *key_cols, vector.alias("vector")
    )


def from_sparse_vectors(vectors: DataFrame) -> DataFrame:
    """Explode each sparse vector into rows of `term_id` and `tf`. This is the inverse of `to_sparse_vectors`."""
    entries = arrays_zip("vector.indices", col("vector.values").cast("array<int>"))
    return vectors.select("*", inline(entries).alias("term_id", "tf")).drop("vector")


def read_ml_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read saved sparse vectors with `vector` as an MLlib vector column, ready for `pyspark.ml`."""
    key_fields = [
        field for field in spark.read.parquet(path).schema if field.name != "vector"
    ]
    return spark.read.schema(StructType(key_fields).add("vector", VectorUDT())).parquet(
        path
    )
