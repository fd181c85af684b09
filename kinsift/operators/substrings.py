"""Count all substrings (character n-grams) within a range of lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    left,
    length,
    lit,
    octet_length,
    sequence,
    substring,
)

from kinsift.functions.text import sliding_windows
from kinsift.session import task_count

# Nearly every character starts new substrings, so tasks are sized to keep their counts in memory.
_COUNTS_PER_TASK = 1_500_000


def count_substrings(
    texts: DataFrame, cleaned_text: Column, min_length: int, max_length: int
) -> DataFrame:
    """Count the substrings of `cleaned_text`, an expression over the `text` column.

    Returns each distinct `fragment` with its `n_chars` and `occurrences`. Only the longest substring at each offset is
    counted and shuffled. These are partitioned by prefix, so each task can derive and count the shorter substrings
    without another shuffle.
    """
    if not 1 <= min_length <= max_length:
        raise ValueError("lengths must be positive and in ascending order")
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    window_counts = (
        texts.repartition(task_count(spark, n_bytes, _COUNTS_PER_TASK))
        .select(
            explode(sliding_windows(cleaned_text, min_length, max_length)).alias(
                "window"
            )
        )
        .groupBy("window")
        .count()
    )
    return (
        window_counts.withColumn(
            "beginning", F.hash(substring("window", 1, min_length))
        )
        .repartition(
            task_count(
                spark, n_bytes * (max_length - min_length + 1), _COUNTS_PER_TASK
            ),
            "beginning",
        )
        .withColumn("n_chars", explode(sequence(lit(min_length), length("window"))))
        .groupBy("beginning", left("window", "n_chars").alias("fragment"))
        .agg(F.sum("count").alias("occurrences"))
        .select("fragment", length("fragment").alias("n_chars"), "occurrences")
    )
