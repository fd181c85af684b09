"""Order MinHash: fingerprints whose similarity decreases as the edit distance between two texts grows.

Plain MinHash treats a text as a set, so it cannot detect repeated or reordered passages. Order
MinHash (Marçais et al., 2019) numbers the occurrences of each k-mer, selects the first few under a random permutation,
and hashes them in their original text order. Everything here is a native column expression, with no UDFs or shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinsift.functions.hashing import DEFAULT_SEED, seeded_hash
from kinsift.llm.expressions import WORD_PATTERN, count_below, let, null_to_empty

CHARACTER_PATTERN = "(?s)."

# A sort key packs 32 hash bits above the k-mer's 31-bit position in the text.
_POSITION_MASK = 2**31 - 1
_HASH_MASK = 2**63 - 2**31


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `n_hashes` values, each the hash of `tuple_length` k-mers of `k` tokens.

    Tokens are the matches of `token_pattern`: words by default, or code points with `CHARACTER_PATTERN`. K-mers may
    extend past either end of the text, so even the shortest texts have some. Null is treated as empty, and all texts
    without tokens share one signature. Identical texts have identical signatures. The cost is O(n log n) for n tokens.
    """

    k: int = 5
    tuple_length: int = 2
    n_hashes: int = 64
    token_pattern: str = WORD_PATTERN
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_length, self.n_hashes) < 1:
            raise ValueError("k, tuple_length and n_hashes must be positive")

    def signature(self, text: Column | str) -> Column:
        """Compute the signature of a text as an array of 32-bit integers."""
        tokens = regexp_extract_all(null_to_empty(text), lit(self.token_pattern), 0)
        kmers = let(transform(tokens, lambda token: xxhash64(token)), self._kmers)
        return let(
            kmers,
            lambda hashes: let(
                self._ring(hashes), lambda ring: self._tuple_hashes(hashes, ring)
            ),
        )

    def _kmers(self, tokens: Column) -> Column:
        first_start = lit(1 - self.k)
        starts = sequence(first_start, greatest(size(tokens) - 1, first_start))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(self.k))
            ),
        )

    def _ring(self, kmers: Column) -> Column:
        """Build the hash ring: the sort keys of all (k-mer, occurrence number) pairs, ordered by hash."""

        def rehash_keys(sorted_keys: Column) -> Column:
            def hash_with_occurrence(key: Column, index: Column) -> Column:
                kmer = key.bitwiseAND(_HASH_MASK)
                occurrence = when(
                    get(sorted_keys, index - 1) >= kmer,
                    index - count_below(sorted_keys, kmer),
                ).otherwise(0)
                return _sort_key(
                    seeded_hash(self.seed, kmer, occurrence),
                    key.bitwiseAND(_POSITION_MASK),
                )

            return transform(sorted_keys, hash_with_occurrence)

        return sort_array(let(sort_array(transform(kmers, _sort_key)), rehash_keys))

    def _tuple_hashes(self, kmers: Column, ring: Column) -> Column:
        """Hash one k-mer tuple per permutation. Each starts at a different point on the ring, so one sort suffices."""

        def hash_tuple(start: Column) -> Column:
            keys = (
                get(ring, (start + offset) % size(ring))
                for offset in range(self.tuple_length)
            )
            positions = sort_array(
                array(*(key.bitwiseAND(_POSITION_MASK).cast("int") for key in keys))
            )
            return F.hash(transform(positions, lambda place: get(kmers, place)))

        spacing = _HASH_MASK // self.n_hashes
        start_hashes = sequence(
            lit(0), lit(spacing * (self.n_hashes - 1)), lit(spacing)
        )
        return transform(
            transform(start_hashes, lambda start_hash: count_below(ring, start_hash)),
            hash_tuple,
        )


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""
    return size(
        array_remove(zip_with(signature, other, lambda a, b: a == b), False)
    ) / size(signature)


def to_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per value."""
    hex_values = transform(
        signature, lambda value: lpad(F.hex(value.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(hex_values, ""))


def _sort_key(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(place)
