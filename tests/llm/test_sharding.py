"""Tests that the external shuffle preserves every row, is uniform, and depends only on row values and the seed."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from kinsift.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_conflicting_columns
from tests.support import assert_same_rows, group_rows, get_executed_plan, rows
from tests.test_failures import fail_first_task_attempt


def collect_ordered_ids(shuffled_df):
    return [
        row[0]
        for row in sorted(rows(shuffled_df), key=lambda row: (row.shard, row.slot))
    ]


def assert_shards_balanced_and_contiguous(shard_rows, n_shards):
    shards = group_rows(shard_rows, "shard")
    sizes = [len(shards.get(shard, [])) for shard in range(n_shards)]
    assert sum(sizes) == len(shard_rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in shards.values()
    )


@pytest.mark.parametrize("n_shards", [1, 4, 40])
def test_preserves_edge_case_rows_in_balanced_shards(spark, n_shards):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "Shard", "slot", "start"
    )
    shuffled_df = shuffle_into_shards(df, n_shards, bucket_bytes=50_000)
    actual = rows(shuffled_df)
    assert shuffled_df.columns == [*df.drop("shard", "slot").columns, "shard", "slot"]
    expected = [(*doc, "extra", ("k", doc[0])) for doc in EDGE_CASE_DOCS]
    assert_same_rows([(*row[:3], row.start, *row.tags) for row in actual], expected)
    assert_shards_balanced_and_contiguous(actual, n_shards)
    assert not re.search("Python|Arrow", get_executed_plan(shuffled_df))


def test_order_is_uniform_and_depends_only_on_values_and_seed(spark):
    order = collect_ordered_ids(
        shuffle_into_shards(spark.range(4_000), 3, bucket_bytes=30_000)
    )
    retried_df = fail_first_task_attempt(
        shuffle_into_shards(spark.range(4_000).repartition(7), 3, bucket_bytes=30_000)
    )
    reseeded_order = collect_ordered_ids(
        shuffle_into_shards(spark.range(4_000), 3, seed=1, bucket_bytes=30_000)
    )
    assert order == collect_ordered_ids(retried_df) and sorted(order) == list(
        range(4_000)
    )
    for a, b in (
        (order, range(4_000)),
        (order, reseeded_order),
        (order[1:], order[:-1]),
    ):
        bin_counts = np.histogram2d(a, b, 10)[0]
        assert np.square(bin_counts - bin_counts.mean()).sum() / bin_counts.mean() < 130


def test_rows_differing_only_in_null_position_remain_distinct(spark):
    values = [
        ("a", None, [None, "b"]),
        (None, "a", [None, "b"]),
        (None, "a", ["b", None]),
    ]
    actual = rows(
        shuffle_into_shards(
            spark.createDataFrame(values, "x string, y string, z array<string>"), 2
        )
    )
    assert sorted((row[:3] for row in actual), key=repr) == sorted(values, key=repr)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    assert (
        write_shards(spark.range(500), str(tmp_path), 2, bucket_bytes=8_000).count()
        == 500
    )
    files = sorted((tmp_path / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(250))
    with pytest.raises(FileExistsError):
        write_shards(spark.range(5), str(tmp_path), 2)
