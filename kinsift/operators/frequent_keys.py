"""Track a stream's heavy hitters with a fixed number of counters, using the mergeable Misra-Gries summary.

See Agarwal et al., "Mergeable summaries" (2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from kinsift.operators.ranking import top_k


def merge_counters(counters: DataFrame, key: str, n_counters: int) -> DataFrame:
    """Merge rows of `key` and `estimate`, either existing counters or single events, into at most `n_counters` rows.

    The largest evicted count is subtracted from the remaining counters. Regardless of how the input is split and
    merged, after n events an estimate undercounts by at most n / (`n_counters` + 1) and never overcounts. A key
    without a counter has an estimate of 0.
    """
    totals = counters.groupBy(key).agg(F.sum("estimate").alias("estimate"))
    top_counters = top_k(totals, [desc("estimate"), key], n_counters + 1)
    is_retained = col("rank") <= n_counters
    evicted_count = F.max(when(is_retained, 0).otherwise(col("estimate"))).over(
        Window.partitionBy()
    )
    return (
        top_counters.withColumn("estimate", col("estimate") - evicted_count)
        .filter(is_retained)
        .drop("rank")
    )
