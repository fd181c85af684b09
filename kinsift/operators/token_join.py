"""An exact similarity join between two tables of token arrays."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode

from kinsift.operators.copies import DeduplicatedBags
from kinsift.operators.counting import collect_bags
from kinsift.operators.joins import lookup_join
from kinsift.operators.ranking import number_rows
from kinsift.operators.set_join import filter_by_distance, jaccard_join
from kinsift.session import run_in_parallel
from kinsift.storage import materialize, materialize_counted


def join_by_tokens(left: DataFrame, right: DataFrame, max_distance: float) -> DataFrame:
    """Return `left_id`, `right_id` and Jaccard `distance` for all pairs of token sets closer than `max_distance`.

    Both tables must have a unique `id` and a `tokens` array; `right` should be the smaller one. No minimum token
    frequency is applied. Identical sets are deduplicated before comparison and match at distance 0. Empty sets never
    match.
    """
    token = explode(array_distinct("tokens")).alias("token")
    sides = [materialize(side.select("id", token)) for side in (left, right)]
    counts, n_tokens = materialize_counted(
        sides[0].drop("id").union(sides[1].drop("id")).groupBy("token").count()
    )
    token_ranks = number_rows(counts, [desc("count"), "token"]).select("token", "rank")

    def build_deduplicated_sets(side: DataFrame) -> DeduplicatedBags:
        return DeduplicatedBags.collapse(
            collect_bags(
                lookup_join(side, token_ranks, "token", n_tokens), ["id"], "rank"
            )
        )

    left_sets, right_sets = run_in_parallel(
        left.sparkSession, *(partial(build_deduplicated_sets, side) for side in sides)
    )
    matches = filter_by_distance(
        jaccard_join(left_sets.distinct, right_sets.distinct, 1 - max_distance),
        max_distance,
    )
    return left_sets.expand_with(right_sets, matches).selectExpr(
        "a.id AS left_id", "b.id AS right_id", "distance"
    )
