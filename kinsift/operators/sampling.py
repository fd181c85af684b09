"""Deterministic samples and splits based on hashing a unique id, independent of row order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, struct, substring, when

from kinsift.functions.hashing import DEFAULT_SEED, seeded_hash
from kinsift.operators.ranking import top_k_per_group

# The split boundary search narrows the hash range by three hex digits per pass until at most this many rows remain.
MAX_BOUNDARY_RANGE_ROWS = 50_000
_DIGITS_PER_PASS = 3


def random_sort_order(id_col: str, seed: int) -> list[Column]:
    """Return sort columns for a pseudorandom row order determined by the seed."""
    return [seeded_hash(seed, id_col), col(id_col)]


def sample_rows(
    df: DataFrame, id_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    The result is a mergeable reservoir sample: sampling a union of samples equals sampling the union of their inputs.
    """
    return df.orderBy(*random_sort_order(id_col, seed)).limit(size)


def sample_groups(
    df: DataFrame, by: Sequence[str], id_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `size` rows uniformly from each group, adding the group's total row count as `n_seen`."""
    group_sizes = (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_seen"))
        .select(struct(*by).alias("_group"), "n_seen")
    )
    sampled = top_k_per_group(
        df, by, random_sort_order(id_col, seed), size, rank="_draw"
    )
    return sampled.join(group_sizes, struct(*by) == col("_group")).select(
        *df.columns, "n_seen"
    )


@dataclass(frozen=True)
class Holdout:
    """A holdout split: rows labelled with a `side` of 'base' or 'query', and the row count of each side."""

    rows: DataFrame
    n_base: int
    n_query: int

    def side(self, name: str) -> DataFrame:
        """Return the rows on the given side of the split."""
        return self.rows.filter(col("side") == name).drop("side")


def split_holdout(
    df: DataFrame, id_col: str, base_percent: int = 95, seed: int = DEFAULT_SEED
) -> Holdout:
    """Assign exactly the first floor(base_percent * n / 100) rows, ordered by the MD5 of 'seed:id', to the base set.

    Avoids a global sort: hash prefix histograms locate the first held-out row, and comparing against it gives `side`.
    """
    if not 0 <= base_percent <= 100:
        raise ValueError("base_percent must lie between 0 and 100")
    digest = md5(concat(lit(f"{seed}:"), col(id_col).cast("string")))
    keys = df.select(digest.alias("digest"), col(id_col).alias("id"))
    histogram = _prefix_histogram(keys, _DIGITS_PER_PASS)
    n_rows = sum(count for _, count in histogram)
    n_base = base_percent * n_rows // 100
    in_base = lit(True)
    if n_base < n_rows:
        boundary = _find_key_at_position(keys, histogram, n_base)
        in_base = (digest < boundary.digest) | (
            (digest == boundary.digest) & (col(id_col) < boundary.id)
        )
    return Holdout(
        df.withColumn("side", when(in_base, "base").otherwise("query")),
        n_base,
        n_rows - n_base,
    )


def _prefix_histogram(keys: DataFrame, prefix_length: int) -> list[Row]:
    """Return sorted digest prefixes and their counts. The prefixes must differ only in their last three digits."""
    return sorted(keys.groupBy(substring("digest", 1, prefix_length)).count().collect())


def _find_key_at_position(keys: DataFrame, histogram: list[Row], position: int) -> Row:
    """Return the key at the zero-based `position` in (`digest`, `id`) order."""
    for prefix, count in histogram:
        if position < count:
            break
        position -= count
    keys = keys.filter(col("digest").startswith(prefix))
    if count > MAX_BOUNDARY_RANGE_ROWS and len(prefix) < 32:
        return _find_key_at_position(
            keys, _prefix_histogram(keys, len(prefix) + _DIGITS_PER_PASS), position
        )
    return keys.orderBy("digest", "id").offset(position).first()
