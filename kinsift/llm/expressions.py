"""Column expression helpers for operators built from native Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    lit,
    log2,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if the body or a nested lambda reuses it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are less than `limit`, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(
            try_element_at(sorted_array, candidate) < limit, candidate
        ).otherwise(count)

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
