"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

The bit array is split into blocks, and all bits for a key fall in one block (Putze et al., "Cache-, hash- and
space-efficient Bloom filters", 2007). A membership test is then a single equi-join with no aggregation, so it also
works on streaming DataFrames. A single-block filter is a classic Bloom filter; with more blocks, false positives are a
few percent more frequent.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
    shiftright,
)

from kinsift.functions.hashing import DEFAULT_SEED, seeded_bucket, seeded_hash
from kinsift.operators.joins import broadcast_if_small, lookup_join
from kinsift.storage import load_params, save_params, save_table

BLOCK_WORDS = 16
BLOCK_BITS = 64 * BLOCK_WORDS
BLOCKS_SCHEMA = "block bigint, words array<bigint>, n_registered bigint"


@dataclass(frozen=True)
class BloomParams:
    """Bloom filter size and hash settings. Filters with equal parameters can be merged with a bitwise OR."""

    n_bits: int = 1_000
    n_hashes: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.n_bits, self.n_hashes) < 1:
            raise ValueError("a filter needs at least one bit and one hash")

    def set_bits(self, df: DataFrame, key: str) -> DataFrame:
        """Insert the non-null keys of a batch or streaming DataFrame, returning a `BLOCKS_SCHEMA` row per affected block."""
        keyed_df = self._with_block(df.filter(col(key).isNotNull()), key)
        bits_df = keyed_df.select(
            col("_block").alias("block"), explode(array(*self._bits())).alias("bit")
        )
        words_sql = ", ".join(
            f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit), 0L))"
            for word in range(BLOCK_WORDS)
        )
        return bits_df.groupBy("block").agg(
            expr(f"array({words_sql})").alias("words"),
            expr(f"count(*) DIV {self.n_hashes}").alias("n_registered"),
        )

    def test_bits(self, df: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
        """Add `passes` to a batch or streaming DataFrame: true if all of the key's bits are set, false for null keys."""
        lookup_df = blocks.select(
            col("block").alias("_block"), col("words").alias("_words")
        )
        keyed_df = self._with_block(df, key)
        n_blocks = math.ceil(self.n_bits / BLOCK_BITS)
        if df.isStreaming:
            # Hot keys in a stream cannot be counted in advance, but its micro-batches are bounded in size.
            joined_df = keyed_df.join(
                broadcast_if_small(lookup_df, n_blocks), "_block", "left"
            )
        else:
            joined_df = lookup_join(keyed_df, lookup_df, "_block", n_blocks, "left")
        is_set = [
            getbit(get("_words", shiftright(bit, 6)), bit % 64) == 1
            for bit in self._bits()
        ]
        passes = reduce(
            operator.and_, [col(key).isNotNull(), col("_words").isNotNull(), *is_set]
        )
        return joined_df.select(*df.columns, passes.alias("passes"))

    def _with_block(self, df: DataFrame, key: str) -> DataFrame:
        """Add `_hash` and `_block`. The block comes from a uniform bit index, so a partial last block gets fewer keys."""
        hashed_df = df.withColumn("_hash", seeded_hash(self.seed, key))
        return hashed_df.withColumn(
            "_block", expr(f"pmod(_hash, {self.n_bits}L) DIV {BLOCK_BITS}")
        )

    def _bits(self) -> list[Column]:
        block_bits = least(lit(BLOCK_BITS), self.n_bits - col("_block") * BLOCK_BITS)
        return [
            seeded_bucket(hash_index, block_bits, "_hash").cast("int")
            for hash_index in range(self.n_hashes)
        ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter's parameters and non-empty `blocks`. Lookups never return false negatives."""

    params: BloomParams
    blocks: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, key: str, path: str, params: BloomParams = BloomParams()
    ) -> BloomFilter:
        """Build a filter from the `key` column and save it to `path`, overwriting any existing filter."""
        blocks = save_table(params.set_bits(df, key), f"{path}/blocks")
        save_params(df.sparkSession, params, f"{path}/params")
        return cls(params, blocks)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load a saved filter."""
        params = load_params(spark, BloomParams, f"{path}/params")
        return cls(params, spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks"))

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add `passes` to a batch or streaming DataFrame: true if the key might be in the filter."""
        return self.params.test_bits(df, key, self.blocks)

    def totals(self) -> tuple[int, int]:
        """Return the number of set bits and the number of inserted keys, including duplicates."""
        block_popcount = aggregate(
            "words", lit(0), lambda acc, word: acc + bit_count(word)
        )
        bits_set, n_inserted = self.blocks.agg(
            F.sum(block_popcount), F.sum("n_registered")
        ).first()
        return bits_set or 0, n_inserted or 0

    def fill_ratio(self) -> float:
        """Return the fraction of set bits. Raising it to the power `n_hashes` estimates the false positive rate."""
        return self.totals()[0] / self.params.n_bits
