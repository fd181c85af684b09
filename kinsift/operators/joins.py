"""Join strategies for small tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kinsift.session import shuffle_partitions, task_count
from kinsift.storage import materialize_counted, materialize_with_metrics

# Maximum number of narrow rows to broadcast.
BROADCAST_ROWS = 500_000
# A join key with more rows than this on either side is salted into tiles of about this many rows per side.
TILE_ROWS = 4_096

_FILTER_WORDS = 500_000
_ROWS_PER_TASK = 500_000
_PAIRS_PER_TASK = 200_000_000


def is_broadcastable(n_rows: int) -> bool:
    """Return whether `n_rows` narrow rows, or that many values in wide rows, fit within the broadcast limit."""
    return n_rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, and a sort-merge join hint otherwise.

    `n_rows` is the row count or an upper bound on it. If omitted, rows are counted until they exceed the limit.
    """
    if n_rows is None:
        n_rows = df.limit(BROADCAST_ROWS + 1).count()
    return broadcast(df) if is_broadcastable(n_rows) else df.hint("merge")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key`, a 64-bit hash, is in `keys_df`, plus some false positives, without shuffling `df`.

    Each key sets two bits in one word of a broadcast Bloom filter, whose size is bounded regardless of the key count.
    """
    word_index = f"pmod({key} >> 12, {_FILTER_WORDS})"
    bit_mask = f"(shiftleft(1L, {key} & 63) | shiftleft(1L, {key} >> 6 & 63))"
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = df.withColumn("_word", expr(word_index)).join(
        broadcast(bloom_filter), "_word"
    )
    return joined.filter(f"(_bits & {bit_mask}) = {bit_mask}").select(*df.columns)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    n_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a lookup table that is unique on `key` and has at most `n_lookup_rows` rows.

    A small lookup table is broadcast. Otherwise skewed keys, including null, are salted and the matching lookup row
    is replicated for each salt value. Salting reads `df` twice, so it should be cheap to recompute.
    """
    if is_broadcastable(n_lookup_rows):
        return df.join(broadcast(lookup_df), key, how)

    salt_counts = df.groupBy(key).agg(ceil(count("*") / TILE_ROWS).alias("_n_parts"))
    skewed_keys = broadcast_if_small(
        *materialize_counted(salt_counts.filter("_n_parts > 1"))
    )
    n_salts = coalesce("_n_parts", lit(1))
    row_hash = xxhash64(*df.columns)
    salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, n_salts))
    salted = (
        df.join(skewed_keys, key, "left").withColumn("_part", salt).drop("_n_parts")
    )
    replicated = lookup_df.join(skewed_keys, key, "left").withColumn(
        "_part", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(
        replicated.drop("_n_parts").hint("merge"), [key, "_part"], how
    ).drop("_part")


def skew_join(left: DataFrame, right: DataFrame, key: str, n_right: int) -> DataFrame:
    """Run a many-to-many inner join on `key`, distributing skewed keys across tasks.

    If `right`, which has at most `n_right` rows, is small, it is broadcast and `left` is not shuffled. Otherwise skewed
    keys are salted on both sides, and each pair of salt values (a tile) is joined separately. Salting reads the inputs
    twice, so they should be cheap to recompute. Filters applied to the result are pushed down into the join.
    """
    if is_broadcastable(n_right):
        return left.join(broadcast(right), key)

    skewed_keys, metrics = materialize_with_metrics(
        _find_skewed_keys(left, right, key),
        n_keys=count("*"),
        n_tiles=F.sum(col("_n_left") * col("_n_right")),
    )
    join_keys = [key]
    if metrics["n_keys"]:
        skewed_keys = broadcast_if_small(skewed_keys, metrics["n_keys"])
        left = _salt_and_replicate(left, skewed_keys, key, "left", "right")
        right = _salt_and_replicate(right, skewed_keys, key, "right", "left")
        join_keys += ["_left", "_right"]
    spark = left.sparkSession
    n_tasks = max(
        shuffle_partitions(spark),
        task_count(spark, n_right, _ROWS_PER_TASK),
        task_count(spark, metrics["n_tiles"] * TILE_ROWS**2, _PAIRS_PER_TASK),
    )
    joined = left.repartition(n_tasks, *join_keys).join(
        right.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_left", "_right")


def _find_skewed_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the keys that need more than one salt value on either side, with the salt count for each side."""
    tagged_keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    salt_counts = tagged_keys.groupBy(key).agg(
        ceil(count_if("_is_left") / TILE_ROWS).alias("_n_left"),
        ceil(count_if(~col("_is_left")) / TILE_ROWS).alias("_n_right"),
    )
    return salt_counts.filter(greatest("_n_left", "_n_right") > 1)


def _salt_and_replicate(
    df: DataFrame, skewed_keys: DataFrame, key: str, this: str, other: str
) -> DataFrame:
    """Assign each row a salt for `this` side of the join and replicate it for each salt on the `other` side."""
    n_salts, n_other_salts = (
        coalesce(col(f"_n_{side}"), lit(1)) for side in (this, other)
    )
    return (
        df.join(skewed_keys, key, "left")
        .filter(n_other_salts > 0)
        .select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_salts).alias(f"_{this}"),
            explode(sequence(lit(0), n_other_salts - 1)).alias(f"_{other}"),
        )
    )
