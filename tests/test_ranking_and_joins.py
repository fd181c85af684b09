"""Test ranking, running totals and joins on skewed data."""

from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import spark_partition_id

from kinsift.operators import joins
from kinsift.operators.counting import count_items
from kinsift.operators.ranking import (
    add_running_total,
    sort_into_partitions,
    top_k_per_group,
)
from tests.support import assert_same_rows, group_rows, get_executed_plan, rows


def create_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) AS key", "hash(id) % 5 AS score"
    )


def test_large_group_is_split_across_partitions(spark):
    partition_sizes = Counter(
        row["_slice"]
        for row in rows(
            sort_into_partitions(create_skewed_df(spark, 4000), ["key", "id"])
        )
    )
    assert max(partition_sizes.values()) < 1400


def test_running_total_accumulates_across_partitions(spark):
    totals = sorted(
        rows(add_running_total(create_skewed_df(spark, 300), ["id"], "score", "total"))
    )
    assert [row.total for row in totals] == list(
        accumulate(row.score for row in totals)
    )


def test_non_broadcast_lookup_join_distributes_hot_key_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    skewed_df = spark.range(2_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN id END AS key"
    )
    lookup_df = spark.range(1_000).selectExpr("id AS key", "-id AS value")
    joined_rows = rows(
        joins.lookup_join(skewed_df, lookup_df, "key", 1_000, "left").withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:3] for row in joined_rows], rows(skewed_df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 0.36 * len(
        joined_rows
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_executed_plan(
        top_k_per_group(create_skewed_df(spark, 10), ["key"], ["id"], 3)
    )


def test_broadcast_if_small_respects_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    plans = [
        get_executed_plan(
            spark.range(100).join(joins.broadcast_if_small(spark.range(n)), "id")
        )
        for n in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_skew_join_returns_all_matches_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    left_df = create_skewed_df(spark, 400).selectExpr(
        "id AS a", "if(key = 1, 100, key) AS key"
    )
    right_df = create_skewed_df(spark, 300).selectExpr(
        "id AS b", "if(key = 2, 200, key) AS key"
    )
    joined_rows = rows(
        joins.skew_join(left_df, right_df, "key", 300).withColumn(
            "task", spark_partition_id()
        )
    )
    right_by_key = group_rows(rows(right_df), "key")
    expected = [(x.a, y.b) for x in rows(left_df) for y in right_by_key.get(x.key, [])]
    assert sorted((row.a, row.b) for row in joined_rows) == sorted(expected)
    assert max(Counter(row.task for row in joined_rows).values()) < 0.4 * len(
        joined_rows
    )


def test_items_are_counted_without_a_shuffle(spark):
    records = [(1, ["b", "a", "b", "", "b"]), (2, ["a"]), (3, []), (4, None)]
    counts_df = count_items(
        spark.createDataFrame(records, "id int, xs array<string>"), "xs", "x", "n"
    )
    assert sorted(rows(counts_df)) == [
        (1, "", 1),
        (1, "a", 1),
        (1, "b", 3),
        (2, "a", 1),
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
