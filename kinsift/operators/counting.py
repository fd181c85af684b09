"""Explode arrays into per-item counts, and aggregate counts into bags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from kinsift.functions.bags import to_set_bag
from kinsift.functions.evaluation import with_column_evaluated_once


def count_items(
    df: DataFrame, array_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Explode `array_col` into one row per distinct item, with `item_col` and `count_col`. Items must not be null.

    Counts come from run-length encoding the sorted array, which avoids an aggregation and a shuffle.
    """
    sorted_df = with_column_evaluated_once(df, "_sorted", sort_array(array_col)).filter(
        size("_sorted") > 0
    )
    run_bounds = expr(
        "filter(sequence(0, size(_sorted)), i -> NOT get(_sorted, i) <=> get(_sorted, i - 1))"
    )
    runs = with_column_evaluated_once(sorted_df, "_edges", run_bounds).select(
        "*", posexplode("_edges").alias("_run", "_end")
    )
    return runs.filter("_run > 0").select(
        *(name for name in df.columns if name != array_col),
        expr("_sorted[_end - 1]").alias(item_col),
        expr("_end - _edges[_run - 1]").alias(count_col),
    )


def collect_bags(
    df: DataFrame,
    keys: Sequence[str],
    element_col: str,
    count_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Aggregate one row per record and distinct element into `keys` and `bag`. Without `count_col`, bags are sets."""
    element = col(element_col).cast("int")
    entries = col("entries")
    if count_col is None:
        entry, bag = element, to_set_bag(entries)
    else:
        value_fields = col(count_col).cast("int").alias("counts"), (
            col(weight_col) if weight_col else lit(1.0)
        ).alias("weights")
        entry = struct(element.alias("elements"), *value_fields)
        bag = struct(
            *(entries[name].alias(name) for name in ("elements", "counts", "weights"))
        )
    return (
        df.groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(*keys, bag.alias("bag"))
    )
