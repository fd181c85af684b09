"""Exact Jaccard set similarity joins that avoid an all-pairs comparison.

Sets of sizes x and y reach similarity t only if their overlap is at least t / (1 + t) * (x + y). With each set ordered
rarest element first, their prefixes must therefore overlap. Only these prefixes are joined (prefix filter), and only
between sets of compatible sizes (length filter), so frequent elements count toward every score but are rarely used as
join keys. Two more filters prune most candidates before the full sets are fetched, with no false negatives:

* Bitmap filter. Each element toggles one bit, so the Hamming distance between two bitmaps is at most the size of the
  sets' symmetric difference.
* Count filter. Large sets, which saturate the bitmap, use a slightly longer prefix and require correspondingly more
  prefix matches.

With a small vocabulary, no element is rare. Element pairs can then be used as join keys instead: with the elements
hashed into g groups, any g + 1 shared elements include two from the same group, so prefixes are extended by g and
pairs are formed only within groups. This generates a few times more keys but far fewer candidates.

The result does not depend on how element ids are assigned. The join is fastest when higher ids are rarer, as with term
ids; `assign_ids_by_frequency` provides that ordering for other elements.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), Wang et al., "Can we beat the
prefix filtering?" (2012), and Sandes et al., "Bitmap filter" (2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from kinsift.functions.bags import count_shared_elements
from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.operators.joins import broadcast_if_small, skew_join
from kinsift.operators.ranking import top_k
from kinsift.session import run_in_parallel, task_count
from kinsift.storage import materialize_with_metrics

# Number of elements ranked by `assign_ids_by_frequency`; the rest are treated as equally rare.
NUM_FREQUENT_ELEMENTS = 50_000

_BITMAP_COLUMNS = [f"bits{i}" for i in range(8)]
# Require one extra prefix match per this many elements of required overlap.
_OVERLAP_PER_PREFIX_MATCH = 24
# Sets are bucketed into size classes that grow by this factor. The class of an int size never exceeds 63.
_SIZE_CLASS_RATIO = 1.5
# Pair keys use one group per this many elements of required overlap.
_OVERLAP_PER_GROUP = 4
_ELEMENTS_PER_TASK = 2_000_000


def assign_ids_by_frequency(
    df: DataFrame, element_col: str, output_col: str
) -> DataFrame:
    """Add a new id for each non-negative int in `element_col`, with lower ids for more frequent elements."""
    counts = df.groupBy(element_col).count().filter(col("count") > 1)
    frequent = top_k(
        counts, [desc("count"), element_col], NUM_FREQUENT_ELEMENTS, "_rank"
    ).select(element_col, "_rank")
    element_id = coalesce(col("_rank") - NUM_FREQUENT_ELEMENTS - 1, col(element_col))
    ranked = df.join(
        broadcast_if_small(frequent, NUM_FREQUENT_ELEMENTS), element_col, "left"
    )
    return ranked.select(*df.columns, element_id.alias(output_col))


def jaccard_self_join(
    sets: DataFrame,
    threshold: float,
    with_self: Column | None = None,
    pair_keys: bool = False,
) -> DataFrame:
    """Return all unordered pairs of rows with a Jaccard similarity of at least `threshold`.

    `sets` must have a unique `id` and a `bag`. The result holds the two rows as structs `a` and `b`, plus `n_shared`,
    `n_either` and `jaccard`. Rows matching the `with_self` condition are also paired with themselves. Deduplicate the
    sets first, or every duplicate is compared. `pair_keys` is an optimization for vocabularies of a few thousand
    elements and does not affect the result.
    """
    ratio = _to_fraction(threshold)
    materialized = _MaterializedSets.of(sets)
    pairs = _similarity_join(materialized, materialized, ratio, pair_keys)
    if with_self is not None:
        row = struct(*sets.columns)
        size = F.size("bag.elements")
        pairs = pairs.union(
            materialized.rows.filter(with_self).select(row, row, size, size, lit(1.0))
        )
    return pairs


def jaccard_join(
    left: DataFrame, right: DataFrame, threshold: float, pair_keys: bool = False
) -> DataFrame:
    """Like `jaccard_self_join`, with `a` from `left` and `b` from `right`, which should be the smaller table."""
    ratio = _to_fraction(threshold)
    sides = run_in_parallel(
        left.sparkSession,
        lambda: _MaterializedSets.of(left),
        lambda: _MaterializedSets.of(right),
    )
    return _similarity_join(*sides, ratio, pair_keys)


def filter_by_distance(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Return `a`, `b` and `distance` for pairs whose Jaccard distance is strictly less than `max_distance`."""
    distance = (col("n_either") - col("n_shared")) / col("n_either")
    return pairs.filter(distance < max_distance).select(
        "a", "b", (1 - col("jaccard")).alias("distance")
    )


@dataclass(frozen=True)
class _MaterializedSets:
    """Materialized non-empty sets with their parity bitmaps."""

    rows: DataFrame
    n_sets: int
    n_elements: int

    @classmethod
    def of(cls, sets: DataFrame) -> _MaterializedSets:
        def bitmap_word_sql(index: int) -> str:
            toggle_bit = f"if(pmod(element, {len(_BITMAP_COLUMNS)}) = {index}, bits ^ shiftleft(1L, hash(element)), bits)"
            return f"aggregate(bag.elements, 0L, (bits, element) -> {toggle_bit}) AS {_BITMAP_COLUMNS[index]}"

        size = F.size("bag.elements")
        with_bitmaps = sets.filter(size > 0).selectExpr(
            "*", *map(bitmap_word_sql, range(len(_BITMAP_COLUMNS)))
        )
        rows, metrics = materialize_with_metrics(
            with_bitmaps, n_sets=count("*"), n_elements=F.sum(size)
        )
        return cls(rows, **metrics)

    def keys(
        self,
        ratio: Fraction,
        min_size_ratio: Fraction,
        classes_sql: str,
        pair_keys: bool,
    ) -> DataFrame:
        """Return one row per set and prefix join `key`.

        `reach` is the size of the largest set whose first match can occur at that key. Each key includes a size
        `class` from the SQL array `classes_sql`.
        """
        n_tasks = task_count(
            self.rows.sparkSession, self.n_elements, _ELEMENTS_PER_TASK
        )
        sets = self.rows.repartition(n_tasks, "id").selectExpr(
            "*", "bag.elements", "size(bag.elements) AS size"
        )
        # The smallest sets in a class limit its group count, which is zero if an overlap of one element can suffice.
        class_overlap = _ceil_product_sql(
            ratio, f"floor(pow({_SIZE_CLASS_RATIO}D, class))"
        )
        n_groups = (
            f"least(ceil({class_overlap} / {_OVERLAP_PER_GROUP}), {class_overlap} - 1)"
            if pair_keys
            else "0"
        )
        min_overlap = _ceil_product_sql(
            ratio / (1 + ratio) * (1 + min_size_ratio), "size"
        )
        prefix_length = f"int(size - {min_overlap} + {min_overlap} DIV {_OVERLAP_PER_PREFIX_MATCH} + n_groups + 1)"
        exploded = (
            sets.selectExpr("*", f"explode({classes_sql}) AS class")
            .selectExpr("*", f"{n_groups} AS n_groups")
            .selectExpr("*", f"slice(reverse(elements), 1, {prefix_length}) AS prefix")
            .selectExpr("*", "posexplode_outer(prefix) AS (place, element)")
        )
        max_overlap = f"(size - place + n_groups + (size - place + n_groups) DIV {_OVERLAP_PER_PREFIX_MATCH - 1})"
        max_match_size = f"{max_overlap} * {ratio.numerator + ratio.denominator} DIV {ratio.numerator} - size AS reach"
        join_key = "element * 64L + class"
        if pair_keys:
            exploded = exploded.selectExpr(
                "*", "explode(slice(prefix, 1, place + 1)) AS earlier"
            ).filter(
                "if(n_groups = 0, earlier = element, earlier != element AND pmod(earlier - 0L - element, n_groups) = 0)"
            )
            join_key = "xxhash64(class, earlier, element)"
        return exploded.selectExpr(
            "id",
            *_BITMAP_COLUMNS,
            "size",
            "class",
            max_match_size,
            f"{join_key} AS key",
        )

    def payloads(self, side: str) -> DataFrame:
        row = struct(
            *(name for name in self.rows.columns if name not in _BITMAP_COLUMNS)
        )
        return broadcast_if_small(
            self.rows.select(col("id").alias(f"id_{side}"), row.alias(side)),
            self.n_elements,
        )


def _similarity_join(
    left: _MaterializedSets, right: _MaterializedSets, ratio: Fraction, pair_keys: bool
) -> DataFrame:
    matches_by_pair = _generate_candidates(left, right, ratio, pair_keys).groupBy(
        "id_a", "id_b"
    )
    min_matches = f"max({_ceil_product_sql(ratio / (1 + ratio), 'size_a + size_b')} DIV {_OVERLAP_PER_PREFIX_MATCH}) + 1"
    candidates = matches_by_pair.agg(
        F.expr(f"count(*) >= {min_matches}").alias("met_enough")
    ).filter("met_enough")
    with_payloads = candidates.join(left.payloads("a"), "id_a").join(
        right.payloads("b"), "id_b"
    )
    n_shared = col("n_shared")
    union_size = F.size("a.bag.elements") + F.size("b.bag.elements") - n_shared
    return (
        with_column_evaluated_once(
            with_payloads, "n_shared", count_shared_elements(col("a.bag"), col("b.bag"))
        )
        .filter(
            n_shared.cast("bigint") * ratio.denominator
            >= union_size.cast("bigint") * ratio.numerator
        )
        .select(
            "a",
            "b",
            n_shared,
            union_size.alias("n_either"),
            (n_shared / union_size).alias("jaccard"),
        )
    )


def _generate_candidates(
    left: _MaterializedSets, right: _MaterializedSets, ratio: Fraction, pair_keys: bool
) -> DataFrame:
    """Return one row per pair of sets and shared prefix key, after applying the length and bitmap filters."""

    def size_class_sql(size: str) -> str:
        return f"floor(log({_SIZE_CLASS_RATIO}D, least({size}, {2**31})))"

    def add_suffix(keys: DataFrame, side: str) -> DataFrame:
        return keys.selectExpr(
            "key",
            *(
                f"{name} AS {name}_{side}"
                for name in ("id", "size", "reach", *_BITMAP_COLUMNS)
            ),
        )

    # In a self-join, `a` is never the smaller set. This yields each pair once and shortens the prefix of `b`.
    min_ratio_a = Fraction(1) if left is right else ratio
    a = add_suffix(
        left.keys(ratio, ratio, f"array({size_class_sql('size')})", pair_keys), "a"
    )
    size_classes_a = f"sequence({size_class_sql(_ceil_product_sql(min_ratio_a, 'size'))}, {size_class_sql(_ceil_product_sql(1 / ratio, 'size'))})"
    b = add_suffix(
        right.keys(ratio, min_ratio_a, size_classes_a, pair_keys).filter(
            f"class <= {size_class_sql('reach')}"
        ),
        "b",
    )

    suffix_fraction = (
        ratio
        / (1 + ratio)
        * (1 + min_ratio_a)
        * (1 - Fraction(1, _OVERLAP_PER_PREFIX_MATCH))
    )
    n_classes = math.ceil(math.log(1 / (ratio * min_ratio_a), _SIZE_CLASS_RATIO)) + 1
    n_keys = (
        b.count()
        if pair_keys
        else math.ceil(right.n_sets + right.n_elements * (1 - suffix_fraction))
        * n_classes
    )
    matches = skew_join(a, b, "key", n_keys)
    if left is right:
        matches = matches.filter("size_b < size_a OR (size_b = size_a AND id_b < id_a)")
    max_diff_ratio = (1 - ratio) / (1 + ratio)
    hamming_distance = " + ".join(
        f"bit_count({word}_a ^ {word}_b)" for word in _BITMAP_COLUMNS
    )
    return matches.filter("size_a <= reach_b AND size_b <= reach_a").filter(
        f"({hamming_distance}) * {max_diff_ratio.denominator}L <= (size_a + size_b) * {max_diff_ratio.numerator}L"
    )


def _to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so that boundary cases are decided with exact integer arithmetic."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < ratio <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    return ratio


def _ceil_product_sql(factor: Fraction, expr: str) -> str:
    return f"((({expr}) * {factor.numerator}L + {factor.denominator - 1}) DIV {factor.denominator})"
