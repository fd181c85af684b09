"""Helpers for controlling when Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With `withColumn`, predicate pushdown would inline the expression into every downstream filter on the column.
    Spark never inlines across a generator, so exploding a single-element array acts as an optimization barrier.
    """
    return df.select("*", explode(array(expr)).alias(name))
