"""Test similarity measures, signatures, exact joins and indexes on small bags against their definitions."""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col
from kinsift.functions.bags import MEASURES
from kinsift.operators.exact_search import find_most_similar
from kinsift.operators.set_join import jaccard_self_join
from tests.support import assert_same_rows, create_bags_df, rows, reference_similarity

BAGS = {
    0: [0, 1, 1, 4, 6, 8],
    1: [2, 3, 4, 4, 4, 7, 8],
    2: [1, 4, 6, 6, 7],
    3: [0, 5, 6, 8],
    4: [5, 5],
    5: [],
}
WEIGHTS = [0.5, 2, 6, 1, 3, 0, 1.5, 4, 0.1]


def make_near_duplicate_bags(seed, n_clusters, universe, sizes):
    """Generate clusters of exact and near duplicates, each derived from one random bag."""
    rng, bags = random.Random(seed), []
    for _ in range(n_clusters):
        base_bag = rng.choices(universe, k=rng.choice(sizes))
        for keep_prob in (1, 1, 0.9, 0.7, 0.5, 0.3):
            noise = rng.choices(
                universe, k=int(len(base_bag) * (1 - keep_prob) * rng.random())
            )
            bags.append(
                [element for element in base_bag if rng.random() < keep_prob] + noise
            )
    rng.shuffle(bags)
    return dict(enumerate(bags))


@pytest.mark.parametrize("measure", MEASURES)
def test_similarity_measures_match_reference(spark, measure):
    bags_df = create_bags_df(spark, BAGS, WEIGHTS)
    pairs = [(*a, *b) for a, b in product(bags_df.collect(), repeat=2)]
    bag_type = bags_df.schema["bag"].dataType.simpleString()
    pairs_df = spark.createDataFrame(
        pairs, f"x bigint, a {bag_type}, y bigint, b {bag_type}"
    )
    scored_df = pairs_df.select(
        "x", "y", MEASURES[measure](col("a"), col("b")).alias("score")
    )
    assert_same_rows(
        rows(scored_df),
        [
            (x, y, reference_similarity(measure, BAGS[x], BAGS[y], WEIGHTS))
            for x in BAGS
            for y in BAGS
        ],
    )


def test_jaccard_self_join_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_self_join(create_bags_df(spark, BAGS), 0)
