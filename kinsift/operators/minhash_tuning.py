"""Tune MinHash LSH index parameters with a grid search over a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit, sequence, try_divide, when

from kinsift.functions import minhash
from kinsift.functions.hashing import DEFAULT_SEED, candidate_probability
from kinsift.operators.copies import deduplicate_bags, with_bag_key
from kinsift.operators.set_join import jaccard_join
from kinsift.operators.settings import expand_param_grid
from kinsift.session import run_in_parallel, task_count
from kinsift.storage import materialize_counted

_KEYS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class MinHashSweep:
    """Parameter grid for Jaccard search. All settings share one signature to reduce random variation between them."""

    table_counts: Sequence[int]
    key_lengths: Sequence[int]
    seed: int = DEFAULT_SEED

    def evaluate(
        self, queries: DataFrame, base: DataFrame, threshold: float
    ) -> DataFrame:
        """Return one row of metrics per `n_tables` and `key_length`. Both inputs have `id` and a non-empty `bag`.

        `n_true` counts the pairs that meet `threshold`, `n_found` counts the true pairs that share a bucket, and
        `expected_recall` is the theoretical recall. `n_collisions` counts all colliding pairs, once per hash table.
        """
        (queries, n_queries), (base, n_base) = run_in_parallel(
            base.sparkSession,
            lambda: materialize_counted(deduplicate_bags(with_bag_key(queries))),
            lambda: materialize_counted(deduplicate_bags(with_bag_key(base))),
        )

        def sum_or_zero(col_name: str) -> Column:
            return coalesce(F.sum(col_name), lit(0)).alias(col_name)

        expected_recall = try_divide(F.sum("n_expected"), F.sum("n_true")).alias(
            "expected_recall"
        )
        return (
            self._each_setting(base.sparkSession.range(1, numPartitions=1))
            .unionByName(
                self._true_pairs(queries, base, threshold), allowMissingColumns=True
            )
            .unionByName(
                self._collisions(queries, base, n_queries + n_base),
                allowMissingColumns=True,
            )
            .groupBy("n_tables", "key_length")
            .agg(
                sum_or_zero("n_true"),
                sum_or_zero("n_found"),
                expected_recall,
                sum_or_zero("n_collisions"),
            )
        )

    def _true_pairs(
        self, queries: DataFrame, base: DataFrame, threshold: float
    ) -> DataFrame:
        """Count true, found and expected record pairs for each setting and similar pair of deduplicated bags."""
        pair_signatures = jaccard_join(base, queries, threshold, pair_keys=True).select(
            "jaccard",
            (col("a.n_copies") * col("b.n_copies")).alias("n_true"),
            self._values("a.bag").alias("values_a"),
            self._values("b.bag").alias("values_b"),
        )
        bands = sequence(lit(0), col("n_tables") - 1)
        is_found = exists(
            bands,
            lambda band: self._key("values_a", band) == self._key("values_b", band),
        )
        probability = candidate_probability(
            col("jaccard"), col("n_tables"), col("key_length")
        )
        return self._each_setting(pair_signatures).select(
            "n_tables",
            "key_length",
            "n_true",
            when(is_found, col("n_true")).alias("n_found"),
            (col("n_true") * probability).alias("n_expected"),
        )

    def _collisions(
        self, queries: DataFrame, base: DataFrame, n_bags: int
    ) -> DataFrame:
        """Count collisions per setting and hash table from bucket sizes, without generating the pairs."""
        n_bands = max(self.table_counts)
        bags = queries.selectExpr(
            "bag_key", "bag", "n_copies AS n_queries", "0 AS n_base"
        ).union(
            base.selectExpr("bag_key", "bag", "0 AS n_queries", "n_copies AS n_base")
        )
        n_tasks = task_count(
            bags.sparkSession, n_bags * n_bands * len(self.key_lengths), _KEYS_PER_TASK
        )
        signatures = bags.repartition(n_tasks, "bag_key").withColumn(
            "values", self._values("bag")
        )
        min_length = min(self.key_lengths)
        max_length = max(self.key_lengths)
        value_cols = [f"value{i}" for i in range(max_length)]
        value_exprs = (
            f"values[band * {max_length} + {i}] AS {name}"
            for i, name in enumerate(value_cols)
        )
        entries = expand_param_grid(signatures, band=range(n_bands)).selectExpr(
            "band", "n_queries", "n_base", *value_exprs
        )
        key_suffix = (
            when(col("key_length") > i, col(value_cols[i]))
            for i in range(min_length, max_length)
        )
        # Longer keys only subdivide the buckets of the shortest key, so one shuffle covers all key lengths.
        band_collisions = (
            expand_param_grid(
                entries.repartition(n_tasks, "band", *value_cols[:min_length]),
                key_length=self.key_lengths,
            )
            .groupBy("key_length", "band", *value_cols[:min_length], *key_suffix)
            .agg((F.sum("n_queries") * F.sum("n_base")).alias("n_mates"))
            .groupBy("key_length", "band")
            .agg(F.sum("n_mates").alias("n_collisions"))
        )
        return expand_param_grid(band_collisions, n_tables=self.table_counts).filter(
            col("band") < col("n_tables")
        )

    def _each_setting(self, df: DataFrame) -> DataFrame:
        return expand_param_grid(
            df, n_tables=self.table_counts, key_length=self.key_lengths
        )

    def _values(self, bag_col: str) -> Column:
        signature_length = max(self.table_counts) * max(self.key_lengths)
        return minhash.signature(col(bag_col), "jaccard", signature_length, self.seed)

    def _key(self, signature_col: str, band: Column) -> Column:
        return F.slice(
            signature_col, band * max(self.key_lengths) + 1, col("key_length")
        )
