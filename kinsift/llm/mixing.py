"""Temperature sampling: build a training stream that upsamples small sources and downsamples large ones.

A source's weight is proportional to its token share raised to an exponent between 0 (uniform weights) and 1 (the
original proportions). The exponent is found by bisection. Each source is then sampled in a new random order every
epoch until its token quota is reached. The stream is split into blocks that each contain every source in its target
proportion, and the rows within each block are randomly permuted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    regexp_count,
    row_number,
    sequence,
)

from kinsift.functions.hashing import (
    DEFAULT_SEED,
    content_hash,
    seeded_hash,
    seeded_uniform,
)
from kinsift.llm.expressions import WORD_PATTERN, null_to_empty
from kinsift.llm.records import ROW_ID_COLUMNS, assign_row_ids, restore_columns
from kinsift.operators.joins import broadcast_if_small
from kinsift.operators.ranking import add_running_total
from kinsift.storage import materialize_counted

_ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "block")
_BISECTION_STEPS = 60
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixParams:
    """Configuration for source mixing.

    `target_entropy` is the desired entropy of the weights in bits. If unset, `flatness` interpolates the target between
    the corpus entropy (0) and that of uniform weights (1). `max_epochs` caps the passes over any source and takes
    precedence. The stream contains `budget` times the corpus token count, in blocks of about `block_tokens` tokens.
    """

    target_entropy: float | None = None
    flatness: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 2**18
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and cannot be spent in fewer epochs than itself"
            )
        if not 0 <= self.flatness <= 1 or self.block_tokens < 1:
            raise ValueError(
                "flatness must lie from 0 to 1, and block_tokens must be positive"
            )


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: the distinct token totals and the number of sources with each total.

    A corpus of T tokens has fewer than sqrt(2 T) distinct totals, regardless of the number of sources.
    """

    totals: np.ndarray
    n_sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the sum of total^exponent over all sources."""
        return float(self.n_sources @ self.totals**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits. It decreases as the exponent increases."""
        weights = self.totals**exponent / self.normaliser(exponent)
        return float(-self.n_sources @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float) -> float:
        """Return the smallest source's epoch count at a budget of 1. It decreases as the exponent increases."""
        return (
            self.normaliser(1.0)
            * self.totals.min() ** (exponent - 1)
            / self.normaliser(exponent)
        )

    def exponent_for(self, params: MixParams) -> float:
        """Find the exponent that comes closest to the target entropy without exceeding `max_epochs`."""
        if not len(self.totals):
            return 1.0
        target = params.target_entropy
        if target is None:
            target = (1 - params.flatness) * self.entropy(
                1.0
            ) + params.flatness * self.entropy(0.0)
        return _find_min_exponent(
            lambda exponent: self.entropy(exponent) <= target + _TOLERANCE
            and params.budget * self.most_epochs(exponent) <= params.max_epochs
        )


def mix_sources(
    docs: DataFrame,
    params: MixParams = MixParams(),
    source: str = "source",
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sample, with the document's columns plus `n_tokens`, `weight`, `epoch`, `block` and `slot`.

    Order by `block` and `slot` to get the training stream. `weight` is the source's sampling weight, and `epoch` is the
    number of times the document was sampled before. Each source's token count differs from its quota by less than one
    document and matches it in expectation.

    `n_tokens` defaults to the word count plus an end token. Every document counts as at least one token, so null and
    empty texts are sampled like any other. Texts are never split. Null is treated as a separate source. Duplicate rows
    and duplicate IDs are treated as separate documents. Added columns replace existing ones of the same name, and empty
    input gives empty output. The result depends only on the row values and the arguments.
    """
    return restore_columns(
        _build_mixed_records(docs, params, source, n_tokens),
        docs,
        *_ADDED_COLUMNS,
        "slot",
    )


def resample_sources(
    docs: DataFrame,
    params: MixParams = MixParams(),
    source: str = "source",
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return the same rows as `mix_sources` with only the input columns, preserved regardless of their names."""
    return restore_columns(_build_mixed_records(docs, params, source, n_tokens), docs)


def _build_mixed_records(
    docs: DataFrame, params: MixParams, source: str, n_tokens: Column | None
) -> DataFrame:
    """Compute the sampling schedule from per-document metadata, then join it back to the full documents."""
    if n_tokens is None:
        n_tokens = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)) + 1
    source_key = content_hash(isnull(source), source)
    records, metadata = assign_row_ids(
        docs, origin=source_key, n_tokens=greatest(n_tokens.cast("bigint"), lit(1))
    )
    source_totals, n_sources = materialize_counted(
        metadata.groupBy("origin").agg(F.sum("n_tokens").alias("total"))
    )
    sizes = SourceSizes(
        *(
            column.to_numpy().astype(float)
            for column in source_totals.groupBy("total").count().toArrow()
        )
    )

    exponent = sizes.exponent_for(params)
    token_budget = params.budget * sizes.normaliser(1.0)
    weight = F.pow("total", exponent) / sizes.normaliser(exponent)
    quotas = source_totals.withColumns(
        {"weight": weight, "quota": F.round(weight * token_budget)}
    ).filter("quota > 0")
    samples = _draw(
        metadata.join(broadcast_if_small(quotas, n_sources), "origin"), params.seed
    )

    blocks = samples.withColumn(
        "block", floor(col("progress") * math.ceil(token_budget / params.block_tokens))
    )
    block_window = Window.partitionBy("block").orderBy(
        seeded_hash(params.seed + 2, "epoch", *ROW_ID_COLUMNS), *ROW_ID_COLUMNS
    )
    schedule = blocks.select(
        *ROW_ID_COLUMNS,
        *_ADDED_COLUMNS,
        (row_number().over(block_window) - 1).alias("slot"),
    )
    return records.join(schedule.hint("shuffle_hash"), ROW_ID_COLUMNS)


def _draw(metadata: DataFrame, seed: int) -> DataFrame:
    """Sample each source up to its quota, in a new random order per epoch. `progress` (< 1) is the fraction used."""
    last_epoch = ceil(col("quota") / col("total")).cast("int") - 1
    candidates = metadata.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    sort_keys = ["epoch", seeded_hash(seed, "epoch", *ROW_ID_COLUMNS), *ROW_ID_COLUMNS]
    running_totals = add_running_total(
        candidates, sort_keys, "n_tokens", "spent", by=["origin"]
    )
    # Position each document at a random token, so the one crossing the quota is kept with proportional probability.
    position = col("spent") - (
        1 - seeded_uniform(seed + 1, "epoch", *ROW_ID_COLUMNS)
    ) * col("n_tokens")
    return running_totals.withColumn("progress", position / col("quota")).filter(
        "progress < 1"
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies a monotonic predicate. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
