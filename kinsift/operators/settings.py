"""Evaluate a parameter grid in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit


def expand_param_grid(df: DataFrame, **param_grid: Sequence[int]) -> DataFrame:
    """Repeat each row for every combination of parameter values, adding one column per parameter."""
    for name, values in param_grid.items():
        df = df.withColumn(name, explode(lit(sorted(set(values)))))
    return df
