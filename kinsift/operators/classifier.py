"""A multinomial naive Bayes classifier, persisted as two tables: `labels` and `weights`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    log1p,
    posexplode_outer,
    when,
)

from kinsift.operators.joins import lookup_join
from kinsift.storage import materialize, save_table

MAX_LABELS = 1_000

# Log probabilities are stored as fixed-point integers so that their sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000


def log_odds(odds: float) -> int:
    """Convert a multiplier on a label's probability to the fixed-point log scale used for scores."""
    return round(math.log(odds) * _FIXED_POINT_SCALE)


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: `labels` in descending order of frequency, their `priors`, and per-feature `weights`."""

    labels: list[str]
    priors: list[int]
    weights: DataFrame
    n_features: int

    @classmethod
    def fit(
        cls, examples: DataFrame, path: str, min_count: int = 1, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Train on rows with a string `label` and a string array of `features`, and save the model to `path`.

        Features that occur fewer than `min_count` times are ignored. The rest are smoothed towards the overall label
        distribution with an average of `smoothing` pseudocounts per label, so rare features have little influence.
        """
        spark = examples.sparkSession
        occurrences = examples.select(
            "label", posexplode_outer("features").alias("place", "feature")
        )
        is_example_start = col("place").isNull() | (col("place") == 0)
        count_aggs = count("feature").alias("n"), count_if(is_example_start).alias(
            "n_opened"
        )
        counts = materialize(occurrences.groupBy("label", "feature").agg(*count_aggs))
        totals = counts.groupBy("label").agg(
            F.sum("n_opened").alias("n_examples"), F.sum("n").alias("n_sightings")
        )
        save_table(totals, f"{path}/labels")

        labels = _read_labels(spark, path)
        total_occurrences = sum(label.n_sightings + 1 for label in labels)

        def compute_weight(label: Row) -> Column:
            pseudocount = (
                smoothing * len(labels) * (label.n_sightings + 1) / total_occurrences
            )
            observed_count = F.sum(
                when(col("label") == label.label, col("n")).otherwise(0)
            )
            return F.round(log1p(observed_count / pseudocount) * _FIXED_POINT_SCALE)

        scores = array(*map(compute_weight, labels)).cast("array<bigint>")
        features = (
            counts.dropna(subset="feature")
            .groupBy("feature")
            .agg(scores.alias("scores"), F.sum("n").alias("n"))
        )
        save_table(features.filter(col("n") >= min_count).drop("n"), f"{path}/weights")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load a saved model."""
        labels = _read_labels(spark, path)
        weights = spark.read.schema("feature string, scores array<bigint>").parquet(
            f"{path}/weights"
        )
        priors = [log_odds(row.n_examples) for row in labels]
        return cls([row.label for row in labels], priors, weights, weights.count())

    def score_lists(
        self, df: DataFrame, keys: Sequence[str], features_col: str
    ) -> DataFrame:
        """Score rows whose features are in one array column. Returns `keys` and `scores`, with one score per label."""
        exploded = df.select(*keys, explode_outer(features_col).alias("feature"))
        joined = lookup_join(exploded, self.weights, "feature", self.n_features, "left")
        log_likelihoods = [
            F.sum(_get_label_weight("scores", i)) for i in range(len(self.labels))
        ]
        return joined.groupBy(*keys).agg(self._with_priors(log_likelihoods))

    def score_columns(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        """Add `scores` to rows with a fixed number of features, using only lookup joins and no aggregation."""
        score_cols = [f"_scores{i}" for i in range(len(features))]
        joined = df
        for name, feature in zip(score_cols, features):
            keyed = joined.withColumn("_feature", feature)
            weights = self.weights.toDF("_feature", name)
            joined = lookup_join(keyed, weights, "_feature", self.n_features, "left")
        log_likelihoods = [
            sum(_get_label_weight(name, i) for name in score_cols)
            for i in range(len(self.labels))
        ]
        return joined.select(*df.columns, self._with_priors(log_likelihoods))

    def best_label(self, scores: Column) -> Column:
        """Return the label with the highest non-null score, breaking ties by the most frequent label."""
        labels = lit(self.labels).cast("array<string>")
        return get(labels, (array_position(scores, array_max(scores)) - 1).cast("int"))

    def _with_priors(self, log_likelihoods: Sequence[Column]) -> Column:
        scores = (
            log_likelihood + prior
            for log_likelihood, prior in zip(log_likelihoods, self.priors)
        )
        return array(*scores).cast("array<bigint>").alias("scores")


def _get_label_weight(scores_col: str, label_index: int) -> Column:
    """Return a feature's weight for one label, or 0 if the feature is unknown."""
    return coalesce(col(scores_col)[label_index], lit(0))


def _read_labels(spark: SparkSession, path: str) -> list[Row]:
    totals = spark.read.schema(
        "label string, n_examples bigint, n_sightings bigint"
    ).parquet(f"{path}/labels")
    labels = totals.orderBy(desc("n_examples"), "label").take(MAX_LABELS + 1)
    if len(labels) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    return labels
