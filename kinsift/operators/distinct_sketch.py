"""Flajolet-Martin sketches for approximate distinct counts in a small, fixed amount of memory.

Each bitmap is the bitwise OR of the lowest set bit of every key's hash. Partial sketches merge with OR, so they are
built before any shuffle and can be kept as streaming state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    col,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from kinsift.functions.hashing import DEFAULT_SEED, UniversalHash

# The correction factor of Flajolet and Martin, "Probabilistic counting algorithms for data base applications" (1985).
BIAS_CORRECTION = 0.77351


def bitmap_estimate(bitmap: Column) -> Column:
    """Return 2^R / 0.77351, where R is the index of the lowest unset bit, or 0 for an empty bitmap."""
    lowest_unset = bitwise_not(bitmap).bitwiseAND(bitmap + 1)
    return when(bitmap == 0, 0.0).otherwise(lowest_unset / BIAS_CORRECTION)


@dataclass(frozen=True)
class DistinctSketch:
    """A sketch with `n_groups` groups of `group_size` bitmaps, stored consecutively in one flat array."""

    n_groups: int = 5
    group_size: int = 5
    seed: int = DEFAULT_SEED

    @property
    def hashes(self) -> list[UniversalHash]:
        """The hash function of each bitmap."""
        return [
            UniversalHash.draw(self.seed, i)
            for i in range(self.n_groups * self.group_size)
        ]

    def of(self, key_col: str) -> Column:
        """Aggregate a column of integer keys into bitmaps. Nulls are ignored."""
        hash_exprs = (hash_fn.sql(key_col) for hash_fn in self.hashes)
        return F.expr(
            f"array({', '.join(f'coalesce(bit_or({expr} & -{expr}), 0)' for expr in hash_exprs)})"
        )

    def merge(self, bitmaps: str, window: WindowSpec | None = None) -> Column:
        """Merge sketches, within a group or over a window, into a sketch of the union of their keys."""
        merged = [F.expr(f"bit_or({bitmaps}[{i}])") for i in range(len(self.hashes))]
        return array(*(bitmap.over(window) if window else bitmap for bitmap in merged))

    def estimate(self, bitmaps: Column | str) -> Column:
        """Average the group medians. Medians are robust to outliers; the mean interpolates between powers of two."""

        def group_median(group: Column) -> Column:
            group_bitmaps = F.slice(
                bitmaps, group * self.group_size + 1, self.group_size
            )
            estimates = sort_array(transform(group_bitmaps, bitmap_estimate))
            return (
                estimates[(self.group_size - 1) // 2] + estimates[self.group_size // 2]
            ) / 2

        groups = sequence(lit(0), lit(self.n_groups - 1))
        return (
            aggregate(groups, lit(0.0), lambda acc, group: acc + group_median(group))
            / self.n_groups
        )

    def itemize(self, sketches: DataFrame, bitmaps: str = "bitmaps") -> DataFrame:
        """Return one row per bitmap with its position, hash coefficients, `estimate` and the `combined_estimate`."""
        structs_sql = ", ".join(
            f"named_struct('group_no', {i // self.group_size}, 'sketch_no', {i % self.group_size}, "
            f"'a', {hash_fn.a}L, 'b', {hash_fn.b}L, 'bitmap', {bitmaps}[{i}])"
            for i, hash_fn in enumerate(self.hashes)
        )
        df = sketches.select(
            F.expr(f"inline(array({structs_sql}))"),
            self.estimate(bitmaps).alias("combined_estimate"),
        )
        return df.select(
            *df.columns[:-1],
            bitmap_estimate(col("bitmap")).alias("estimate"),
            "combined_estimate",
        )
