"""Deduplicate bags before comparing them, so that duplicate texts add no extra comparisons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, struct, when

from kinsift.functions.bags import bag_digest
from kinsift.operators.joins import skew_join
from kinsift.session import task_count
from kinsift.storage import materialize_counted, materialize_with_metrics

_ROWS_PER_TASK = 5_000_000


def with_bag_key(records: DataFrame) -> DataFrame:
    """Add `bag_key`, a digest shared by records with identical bags."""
    return records.withColumn("bag_key", bag_digest(col("bag")))


def deduplicate_bags(keyed: DataFrame) -> DataFrame:
    """Return one row per `bag_key`, with its `bag`, smallest `id` and record count `n_copies`."""
    return keyed.groupBy("bag_key").agg(
        F.min("id").alias("id"),
        any_value("bag").alias("bag"),
        count("*").alias("n_copies"),
    )


@dataclass(frozen=True)
class DeduplicatedBags:
    """Records split into their `distinct` bags and a `members` table that maps each record to its bag."""

    distinct: DataFrame
    members: DataFrame
    n_members: int

    @classmethod
    def collapse(cls, records: DataFrame) -> DeduplicatedBags:
        """Deduplicate records with `id` and `bag` columns. Any other columns are kept in `members`."""
        keyed, n_members = materialize_counted(with_bag_key(records))
        return cls(deduplicate_bags(keyed), keyed.drop("bag"), n_members)

    def expand(self, pairs: DataFrame) -> DataFrame:
        """Expand unordered pairs of distinct bags into all unordered pairs of their records.

        `a` and `b` hold rows of `distinct` in the input and rows of `members` in the output, where `a.id` < `b.id`.
        Other columns are passed through. A bag paired with itself yields the pairs among its duplicates.
        """
        is_ordered = col("a.id") < col("b.id")
        member_pairs = self.expand_with(
            self, pairs.withColumn("_bags_differ", col("a.bag_key") != col("b.bag_key"))
        )
        ordered_cols = {
            "a": when(is_ordered, col("a")).otherwise(col("b")),
            "b": when(is_ordered, col("b")).otherwise(col("a")),
        }
        return (
            member_pairs.filter(is_ordered | col("_bags_differ"))
            .withColumns(ordered_cols)
            .drop("_bags_differ")
        )

    def expand_with(self, other: DeduplicatedBags, pairs: DataFrame) -> DataFrame:
        """Expand pairs of distinct bags, `a` from `self` and `b` from `other`, into all pairs of their members."""
        score_cols = [name for name in pairs.columns if name not in ("a", "b")]
        n_rows = col("a.n_copies").cast("double") * col("b.n_copies")
        keyed = pairs.select(
            col("a.bag_key").alias("key_a"),
            col("b.bag_key").alias("key_b"),
            n_rows.alias("n_rows"),
            *score_cols,
        )
        keyed, metrics = materialize_with_metrics(keyed, n_rows=F.sum("n_rows"))
        # Repartition by record after the first join to spread a large duplicate group's pairs across all tasks.
        left_expanded = skew_join(
            keyed, self._side("a"), "key_a", self.n_members
        ).repartition(
            task_count(pairs.sparkSession, metrics["n_rows"], _ROWS_PER_TASK),
            "a.id",
            "key_b",
        )
        return skew_join(
            left_expanded, other._side("b"), "key_b", other.n_members
        ).select("a", "b", *score_cols)

    def _side(self, name: str) -> DataFrame:
        member = struct(
            *(column for column in self.members.columns if column != "bag_key")
        )
        return self.members.select(
            col("bag_key").alias(f"key_{name}"), member.alias(name)
        )
