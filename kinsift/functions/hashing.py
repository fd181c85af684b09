"""Hash functions for table keys. All are exact for any 64-bit key and deterministic across runs and machines."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    floor,
    lit,
    lpad,
    nanvl,
    pmod,
    reverse,
    shiftrightunsigned,
    split,
    transform,
    unhex,
    xxhash64,
)

DEFAULT_SEED = 2021

# The largest prime below 2^32.
LARGE_PRIME = 4294967291
# The fractional part of the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2


def seeded_hash(seed: int | Column, *keys: Column | str) -> Column:
    """Compute a 64-bit hash of the keys. Different seeds give independent hashes."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def seeded_bucket(
    seed: int | Column, n_buckets: int | Column, *keys: Column | str
) -> Column:
    """Hash keys of any type to a uniformly distributed bucket in [0, `n_buckets`)."""
    return pmod(seeded_hash(seed, *keys), lit(n_buckets))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the keys."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def content_hash(*values: Column | str) -> Column:
    """Compute a 16-byte hash of the values, with negligible collision probability at realistic table sizes."""
    return unhex(
        concat(*(lpad(F.hex(seeded_hash(seed, *values)), 16, "0") for seed in (0, 1)))
    )


def division_bucket(key: str, n_buckets: int) -> Column:
    """Assign a bucket using the division method: key mod m."""
    return pmod(key, lit(n_buckets))


def multiplication_bucket(
    key: str, n_buckets: int, factor: float = GOLDEN_FRACTION
) -> Column:
    """Assign a bucket using the multiplication method: floor(m * frac(factor * key)), in double precision."""
    return floor(pmod(col(key).cast("double") * factor, lit(1.0)) * n_buckets)


@dataclass(frozen=True)
class UniversalHash:
    """A universal hash function of the form (a * x + b) mod prime."""

    a: int
    b: int
    prime: int = LARGE_PRIME

    def __post_init__(self) -> None:
        if not 1 < self.prime < 2**32:
            raise ValueError("the prime must lie below 2^32")

    @classmethod
    def draw(cls, seed: int, index: int, prime: int = LARGE_PRIME) -> UniversalHash:
        """Deterministically select a hash function from the family by seed and index."""
        digest = int.from_bytes(
            hashlib.sha256(f"{seed}:{index}".encode()).digest(), "big"
        )
        return cls(a=1 + (digest >> 128) % (prime - 1), b=digest % prime, prime=prime)

    def __call__(self, key: str) -> Column:
        """Hash the integer column named `key`."""
        return expr(self.sql(key))

    def sql(self, key: str) -> str:
        """Return the hash as a SQL expression. The key is multiplied in 16-bit halves to avoid overflow."""
        reduced = f"pmod({key}, {self.prime}L)"
        high = f"shiftright({reduced}, 16) * {(self.a << 16) % self.prime}L"
        low = f"({reduced} & 65535) * {self.a % self.prime}L"
        return f"(({high} + {low} + {self.b % self.prime}L) % {self.prime}L)"


# Default bucket count and universal hash function for hash tables.
DEFAULT_N_BUCKETS = 281
DEFAULT_UNIVERSAL_HASH = UniversalHash(a=48271, b=11213, prime=104729)


def polynomial_hash(text: Column | str, base: float, prime: int) -> Column:
    """Compute the polynomial hash sum(code_point[i] * base^i) mod `prime`.

    With an integer base, the result is exact for text of any length. With a fractional base, the sum is computed in
    double precision and the result is floored, or null if the text is long enough for the sum to overflow.
    """
    chars = split(text, "")
    if base == int(base):
        zero = lit(0).cast("bigint")
        return aggregate(
            reverse(chars),
            zero,
            lambda acc, char: (acc * int(base) + F.ascii(char)) % prime,
        )
    terms = transform(chars, lambda char, i: F.ascii(char) * F.pow(base, i))
    remainder = aggregate(terms, lit(0.0), lambda acc, term: acc + term) % prime
    return floor(nanvl(remainder, lit(None).cast("double")))


def candidate_probability(
    collision_prob: Column, n_tables: Column | int, key_length: Column | int
) -> Column:
    """Return the probability that a pair collides in at least one LSH table, given its per-hash `collision_prob`."""
    return 1 - F.pow(1 - F.pow(collision_prob, key_length), n_tables)
