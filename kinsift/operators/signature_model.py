"""A reusable MinHash model: a saved vocabulary and hash parameters that give consistent signatures for new texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from kinsift.functions import minhash
from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.operators.vocabulary import Vocabulary, to_bags
from kinsift.storage import load_params, save_params


@dataclass(frozen=True)
class SignatureParams:
    """The number of random permutations of the vocabulary and the seed used to generate them."""

    n_values: int = 100
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SignatureModel:
    """A MinHash model stored as the `vocabulary` and `signature_params` tables in one folder."""

    vocabulary: Vocabulary
    params: SignatureParams

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SignatureModel:
        """Load a saved model."""
        params = load_params(spark, SignatureParams, f"{folder}/signature_params")
        return cls(Vocabulary.open(spark, f"{folder}/vocabulary"), params)

    def save(self, folder: str) -> None:
        """Save the hash parameters to `folder`, which must already contain the fitted vocabulary."""
        save_params(
            self.vocabulary.terms.sparkSession,
            self.params,
            f"{folder}/signature_params",
        )

    def sign(self, terms: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Compute MinHash signatures from one row per text and `term`.

        Returns `key_cols` and `signature`, which holds the text's first `term_id` under each permutation.
        """
        sets = to_bags(
            self.vocabulary.encode(terms), key_cols, binary=True
        ).withColumnRenamed("id", key_cols[0])
        minhashes = minhash.signature(
            col("bag"), "jaccard", self.params.n_values, self.params.seed
        )
        return sets.select(
            *key_cols, transform(minhashes, minhash.element_of).alias("signature")
        )
