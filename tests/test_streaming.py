"""Tests that streaming jobs produce the same rows regardless of batching and recover from crashes."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kinsift.jobs import get_table_jobs
from kinsift.operators.distinct_sketch import DistinctSketch
from kinsift.plans.visitors import visitor_daily_distinct
from kinsift.streaming import actions, feed, feed_sql, visits
from kinsift.streaming.runner import Pace
from kinsift.streaming.tables import (
    AppendTable,
    CompactingTable,
    SnapshotTable,
    UpsertTable,
)
from kinsift.streaming.topics import FolderTopic, KafkaTopic, open_topic
from tests import odd_rows
from tests.support import assert_same_rows, rows, sql, utc, write_rows

STREAMING_JOBS = {
    name: job for name, job in get_table_jobs().items() if name.startswith("stream_")
}


def crash_and_resume(job, output, spark, source):
    """Run a job, delete its last checkpoint commit to force a replay, and rerun it. Return the union of both runs."""
    first_run_df = (
        job(spark, source, str(output)).withColumn("run", lit(1)).checkpoint()
    )
    for commit_log in output.rglob("commits"):
        assert len(commits := sorted(commit_log.glob("[0-9]*"))) > 1
        commits[-1].unlink()
    return first_run_df.union(job(spark, source, str(output)).withColumn("run", lit(2)))


@pytest.fixture(scope="module")
def resumed(run_all, odd_source, tmp_path_factory):
    runs = {
        name: partial(crash_and_resume, job, tmp_path_factory.mktemp(name))
        for name, job in STREAMING_JOBS.items()
    }
    futures = run_all(runs.values(), odd_source)
    return {name: futures[run] for name, run in runs.items()}


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def write_json_lines_atomically(directory, name, *records):
    """Write a JSON Lines file atomically by renaming a hidden temporary file."""
    directory.mkdir(exist_ok=True)
    (directory / ".draft").write_text("\n".join(map(json.dumps, records)))
    (directory / ".draft").rename(directory / name)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_is_idempotent(resumed, name):
    first, second = (
        [row[:-1] for row in resumed[name].result().rows if row.run == run]
        for run in (1, 2)
    )
    assert first
    assert_same_rows(second, first)


def test_incremental_runs_match_single_run(run_all, odd_source, tmp_path):
    jobs = [
        visits.stream_visit_sample,
        visits.stream_moment_estimates,
        visits.stream_distinct_visitors,
        visits.stream_hourly_distinct_visitors,
        visitor_daily_distinct,
    ]
    incremental_jobs = {
        job: partial(job, output=str(tmp_path / job.__name__)) for job in jobs
    }
    input_dir = tmp_path / "visits.parquet"
    sorted_visits = sorted(odd_rows.VISITS, key=lambda row: row[0])
    input_dir.mkdir()
    for name, chunk in {
        "early": sorted_visits[:30],
        "late": sorted_visits[30:],
    }.items():
        write_rows(input_dir / f"{name}.parquet", "visits", chunk)
        incremental_runs = run_all(incremental_jobs.values(), str(tmp_path))
    for job, single_run in run_all(jobs, odd_source).items():
        assert_same_rows(
            incremental_runs[incremental_jobs[job]].result().rows,
            single_run.result().rows,
        )


def make_visit_rows(seqs):
    return [(seq, utc(2024, 3, 25), seq % 7, f"/{seq % 5}") for seq in seqs]


def test_resuming_state_with_different_params_fails(run_all, odd_source, tmp_path):
    overrides = {
        visitor_daily_distinct: {"sketch": DistinctSketch(seed=1)},
        visits.stream_visit_sample: {"seed": 1},
        visits.stream_moment_estimates: {"n_draws": 60},
        visits.stream_url_filter_growth: {"n_hashes": 3},
        visits.stream_frequent_urls: {"summary": visits.FrequentParams(5)},
    }
    first_runs = [
        partial(job, output=str(tmp_path / job.__name__), pace=Pace(99))
        for job in overrides
    ]
    assert all(
        future.result().rows for future in run_all(first_runs, odd_source).values()
    )
    reruns = [
        partial(job, **kwargs) for job, kwargs in zip(first_runs, overrides.values())
    ]
    assert all(
        "was begun with" in str(future.exception())
        for future in run_all(reruns, odd_source).values()
    )


def test_late_arriving_file_is_merged_or_rejected(spark, tmp_path):
    jobs = (visitor_daily_distinct, visits.stream_moment_estimates)
    run_daily, run_moments = (
        partial(job, spark, str(tmp_path), str(tmp_path / job.__name__)) for job in jobs
    )
    (tmp_path / "visits.parquet").mkdir()
    write_rows(
        tmp_path / "visits.parquet/a.parquet",
        "visits",
        make_visit_rows(range(100, 200)),
    )
    assert run_daily().first().n_visits == run_moments().first().n_visits == 100
    write_rows(
        tmp_path / "visits.parquet/b.parquet", "visits", make_visit_rows(range(100))
    )
    assert run_daily().first().n_visits == 200
    with pytest.raises(ValueError, match="up to seq 199"):
        run_moments()


def test_single_file_source_must_be_append_only(spark, tmp_path):
    def write_and_run(seqs):
        write_rows(tmp_path / "visits.parquet", "visits", make_visit_rows(seqs))
        return (
            visits.stream_distinct_visitors(spark, str(tmp_path), str(tmp_path / "out"))
            .first()
            .n_visits
        )

    assert [write_and_run(range(100)), write_and_run([*range(200), 5])] == [100, 201]
    with pytest.raises(ValueError, match="changed or removed"):
        write_and_run(range(1, 300))


def test_ordered_replay_respects_files_per_batch(spark, tmp_path):
    (tmp_path / "visits.parquet").mkdir()
    for i in range(4):
        write_rows(
            tmp_path / f"visits.parquet/{i}.parquet",
            "visits",
            make_visit_rows(range(i, 40, 4)),
        )
    for files_per_batch, n_batches in ((1, 4), (4, 1)):
        output = str(tmp_path / f"out{files_per_batch}")
        assert (
            visits.stream_moment_estimates(
                spark, str(tmp_path), output, Pace(files_per_batch)
            ).count()
            == 40
        )
        assert visits.moments_table(spark, output).next_batch_id() == n_batches


@pytest.mark.parametrize("n_counters", [8, 1_000])
def test_frequent_urls_meet_error_bounds_with_bounded_state(
    spark, source, tmp_path, n_counters
):
    counts = Counter(
        row.url for row in sql(source, "SELECT url FROM visits WHERE url IS NOT NULL")
    )
    params = visits.FrequentParams(n_counters)
    max_error = counts.total() / n_counters
    top_urls = rows(
        visits.stream_frequent_urls(
            spark, source, str(tmp_path), summary=params
        ).orderBy("rank")
    )
    assert {url for url, n in counts.items() if n >= 2 * max_error} <= {
        row.url for row in top_urls
    }
    assert all(
        max(max_error, counts[row.url] - max_error) <= row.estimate <= counts[row.url]
        for row in top_urls
    )
    assert [row[2:] for row in top_urls] == [
        (counts.total(), rank + 1) for rank in range(len(top_urls))
    ]
    assert top_urls == sorted(top_urls, key=lambda row: (-row.estimate, row.url))
    assert all(
        spark.read.parquet(str(slot)).count() <= n_counters
        for slot in (tmp_path / "url_counters").iterdir()
    )


def test_moment_estimates_reject_out_of_order_visits(spark, tmp_path):
    run = partial(
        visits.stream_moment_estimates, spark, str(tmp_path), str(tmp_path / "out")
    )
    write_json_lines_atomically(
        tmp_path / "visits", "a.json", {"seq": 5, "visitor_id": 1}
    )
    assert run().count() == 1
    write_json_lines_atomically(tmp_path / "visits", "b.json", {"seq": 6})
    assert run().first().n_visits == 1
    write_json_lines_atomically(
        tmp_path / "visits", "c.json", {"seq": 4, "visitor_id": 1}
    )
    with pytest.raises(StreamingQueryException, match="visit 4 arrived after visit 5"):
        run()


def test_files_per_batch_and_watermark_delay_are_configurable(spark, tmp_path):
    run = partial(
        actions.stream_action_hourly_counts, spark, str(tmp_path), str(tmp_path / "out")
    )
    for i in range(4):
        write_json_lines_atomically(
            tmp_path / "action_lines",
            f"{i}.json",
            {"time": 1_000_000, "action": "Open"},
        )
    run(Pace(files_per_batch=1), max_delay="1 hour")
    table = actions.action_counts_table(spark, str(tmp_path / "out"))
    assert [
        table.read(before=batch_id).first().n_actions for batch_id in range(1, 5)
    ] == [1, 2, 3, 4]
    write_json_lines_atomically(
        tmp_path / "action_lines",
        "late.json",
        {"time": 1_000, "action": "Open"},
        {"time": 999_000},
    )
    assert {row.action: row.n_actions for row in rows(run(max_delay="1 hour"))} == {
        "Open": 4,
        None: 1,
    }


def test_live_hashtag_view_updates_while_stream_runs(spark, tmp_path):
    def publish_message(message_id, text):
        message = {"message_id": message_id, "payload": json.dumps({"text": text})}
        write_json_lines_atomically(
            tmp_path / "feed_messages", f"{message_id}.json", message
        )

    def view_matches(*expected):
        assert not future.done(), future.exception()
        query = f"SELECT * FROM {feed.LIVE_HASHTAGS_VIEW} ORDER BY occurrences DESC, hashtag LIMIT 100"
        return spark.catalog.tableExists(feed.LIVE_HASHTAGS_VIEW) and rows(
            spark.sql(query)
        ) == list(expected)

    publish_message(1, "#C++ #x")
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(follow=True, refresh_seconds=0.2)
        future = pool.submit(
            feed.stream_hashtag_counts,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            trigger,
            "#c++",
        )
        try:
            wait_until(lambda: view_matches(("#C++", 1), ("#x", 1)))
            publish_message(2, "#velmorik #x")
            publish_message(3, "#x #C++ #x")
            wait_until(lambda: view_matches(("#x", 3), ("#C++", 2)))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(rows(future.result())) == [("#C++", 2, 2), ("#x", 3, 1)]


def test_invalid_payloads_are_logged_with_reason(spark, odd_source, tmp_path):
    feed.stream_publish_tracked_text(spark, odd_source, str(tmp_path))
    reasons = {
        row.payload: row.reason
        for row in rows(spark.read.parquet(str(tmp_path / "errors")))
    }
    missing_text = dict.fromkeys(odd_rows.PAYLOADS[7:9], "no top-level text")
    assert reasons == missing_text | dict.fromkeys(
        odd_rows.PAYLOADS[10:], "not one complete JSON object"
    )


def test_upsert_table_is_idempotent_and_reuses_directories(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int, n bigint", ["key"], cycle=2)
    expected = {}
    for batch_id, key in enumerate([None, 1, 2, 1, 3, None, 1]):
        expected[key] = expected.get(key, 0) + 1
        for _ in range(1 + (batch_id in (3, 4))):
            updates_df = spark.range(1).select(
                lit(key).cast("int").alias("key"), lit(1).alias("n")
            )
            table.merge(updates_df, batch_id, [F.sum("n").alias("n")])
        assert dict(rows(table.read())) == expected
    assert len(list(tmp_path.iterdir())) == 4


def test_compacting_table_merges_batches_and_is_idempotent(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path), "id bigint", fan_in=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
        assert sorted(row.id for row in rows(table.read())) == list(range(batch_id + 1))
    assert len(list(tmp_path.glob("slot-*"))) == 4
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4


def test_snapshot_retention_is_bounded(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(5):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert (rows(table.read()), rows(table.read(before=4))) == ([(4,)], [(3,)])
    assert len(list(tmp_path.iterdir())) == 3


def test_restart_retains_replaced_snapshots_only_from_previous_run(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_ids in (range(2), range(1, 8)):
        monkeypatch.setattr("kinsift.storage._own_files", {})
        for batch_id in batch_ids:
            table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert (rows(table.read()), rows(table.read(before=7))) == ([(7,)], [(6,)])
    assert sorted(
        marker.name for marker in tmp_path.glob("*/_replaced-*/_BATCH_*")
    ) == ["_BATCH_0", "_BATCH_1"]


def test_partially_written_batch_is_not_visible(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            spark.range(8).filter("id < 7 OR raise_error('made-up failure') IS NULL"), 1
        )
    assert sorted(rows(table.read())) == [(0,), (1,)] and table.next_batch_id() == 1


def test_open_topic_parses_uri():
    assert open_topic("kafka://a:9092,b:9092/texts") == KafkaTopic(
        "a:9092,b:9092", "texts"
    )
    assert open_topic("/data/texts") == FolderTopic("/data/texts")
    with pytest.raises(ValueError, match="topic"):
        open_topic("kafka://a:9092")


def test_cluster_config_preserves_results_and_session_conf(
    spark, odd_source, tmp_path, monkeypatch
):
    monkeypatch.setattr("kinsift.streaming.runner.is_local", lambda session: False)
    original_conf = spark.conf.getAll
    result_df = feed.stream_hourly_hashtags(spark, odd_source, str(tmp_path))
    assert_same_rows(rows(result_df), sql(odd_source, feed_sql.HOURLY_HASHTAGS))
    assert "RocksDB" in (tmp_path / "hourly_hashtags.checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_hourly_hashtags_drop_events_older_than_watermark(spark, tmp_path):
    def publish_and_run(name, *days):
        payloads = {
            day: json.dumps(
                {"created_at": f"2024-04-0{day}T10:00:00Z", "text": f"#day{day}"}
            )
            for day in days
        }
        write_json_lines_atomically(
            tmp_path / "feed_messages",
            name,
            *({"message_id": day, "payload": payloads[day]} for day in days),
        )
        return feed.stream_hourly_hashtags(
            spark, str(tmp_path), str(tmp_path / "out"), max_delay="2 days"
        )

    publish_and_run("first.json", 5)
    assert dict(
        rows(publish_and_run("second.json", 1, 4, 5).select("hashtag", "occurrences"))
    ) == {"#day4": 1, "#day5": 1}
