"""Score every record against one query bag on all similarity measures in a single pass."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from kinsift.operators.joins import broadcast_if_small
from kinsift.storage import materialize_with_metrics


def score_all(query: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Return `key` and the `cosine`, `jaccard`, `minmax` and `weighted_minmax` scores for each record.

    A score is null if its denominator is zero. Both inputs have one row per `term_id`, with its `tf` and `idf`. An
    empty record is represented by a single row with nulls in those columns.
    """
    tf = col("tf")
    query_tf = col("query_tf")
    idf = col("idf")
    query, query_metrics = materialize_with_metrics(
        query, **_sizes(tf), square=F.sum(F.pow(tf * idf, 2))
    )
    query = broadcast_if_small(
        query.select("term_id", tf.alias("query_tf")), query_metrics["jaccard"]
    )
    record_sizes = _sizes(tf)
    intersections = _sizes(when(query_tf.isNotNull(), least(tf, query_tf)))
    norm_product = sqrt(F.sum(F.pow(tf * idf, 2))) * math.sqrt(query_metrics["square"])
    scores = {
        "cosine": try_divide(_sum_or_zero(tf * idf * query_tf * idf), norm_product)
    }
    scores |= {
        name: try_divide(
            intersections[name],
            record_sizes[name] + query_metrics[name] - intersections[name],
        )
        for name in record_sizes
    }
    grouped = records.join(query, "term_id", "left").groupBy(key)
    return grouped.agg(
        *(
            when(score > 1, 1.0).otherwise(score).alias(name)
            for name, score in scores.items()
        )
    )


def _sizes(tf: Column) -> dict[str, Column]:
    """Return aggregate expressions for the size of a bag under each overlap measure, given its term frequencies."""
    return {
        "jaccard": count(tf),
        "minmax": _sum_or_zero(tf),
        "weighted_minmax": _sum_or_zero(tf * col("idf")),
    }


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))
