"""Test hashing, sampling, Bloom filters, distinct counts and frequency moments in batch and streaming jobs."""

import math
from collections import Counter
from functools import reduce
from itertools import combinations
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kinsift.functions.hashing import LARGE_PRIME, UniversalHash, polynomial_hash
from kinsift.operators.bloom import BloomFilter, BloomParams
from kinsift.operators.buckets import collision_probability, expected_collisions
from kinsift.operators.distinct_sketch import DistinctSketch
from kinsift.operators.moments import sample_positions, estimate_moments, exact_moments
from kinsift.operators.sampling import sample_groups
from kinsift.plans import players, urls, visitors
from kinsift.plans.files_sql import LIST_ENTRIES
from kinsift.plans.players_sql import LOADED_PLAYERS
from kinsift.sources.catalog import read_table
from kinsift.streaming import visits as streams
from tests.odd_rows import LARGEST, PLAYER_LINES, SMALLEST
from tests.support import assert_same_rows, group_rows, rows, sql, utc, write_source

JOBS = (
    streams.stream_moment_estimates,
    streams.stream_visit_sample,
    streams.stream_distinct_visitors,
    streams.stream_hourly_distinct_visitors,
    streams.stream_popular_url_check,
    streams.stream_url_filter_growth,
    urls.url_seeded_buckets,
    urls.popular_url_filter,
    urls.url_seen_before_filter,
    players.player_name_collisions,
    visitors.visit_sample,
    visitors.visit_daily_sample,
    visitors.visitor_distinct_accuracy,
    visitors.visitor_moment_accuracy,
    visitors.visitor_bitmap_sketches,
    visitors.visitor_daily_distinct,
    visitors.visitor_moment_estimates,
)


@pytest.fixture(scope="module")
def result(run_all, source):
    futures = run_all(JOBS, source)
    return lambda job: futures[job].result().rows


@pytest.fixture(scope="module")
def visits(source):
    time_columns = "make_timestamp(epoch_us(visited_at)) AS time, time::DATE AS day, date_trunc('hour', time) AS hour"
    return sql(source, f"SELECT *, {time_columns} FROM visits ORDER BY seq")


def get_visitor_ids(visits):
    return [row.visitor_id for row in visits if row.visitor_id is not None]


def get_distinct_urls(visits):
    return {row.url for row in visits if row.url is not None}


def compute_bitmap(keys, hash_params):
    hashes = ((hash_params.a * key + hash_params.b) % LARGE_PRIME for key in set(keys))
    return reduce(lambda bitmap, value: bitmap | (value & -value), hashes, 0)


def estimate_cardinality(bitmap):
    return 2 ** f"0{bitmap:b}"[::-1].index("0") / 0.77351


def compute_combined_estimate(keys):
    estimates = [
        estimate_cardinality(compute_bitmap(keys, hash_fn))
        for hash_fn in DistinctSketch().hashes
    ]
    return fmean(median(estimates[start : start + 5]) for start in range(0, 25, 5))


def compute_error_factor(estimate, keys):
    return max(estimate / len(set(keys)), len(set(keys)) / estimate)


def assert_behaves_like_a_bloom_filter(probe_rows, members, n_bits):
    (fill_ratio,) = {row.fill_ratio for row in probe_rows}
    assert fill_ratio == pytest.approx(
        1 - math.exp(-5 * len(members) / n_bits), abs=0.04
    )
    assert all(
        row[1] == (row.url in members) and (row.passes or not row[1])
        for row in probe_rows
    )
    non_member_passes = [row.passes for row in probe_rows if row.url not in members]
    expected_false_positives = len(non_member_passes) * fill_ratio**5
    assert (
        expected_false_positives / 2 - 5
        <= sum(non_member_passes)
        <= 2 * expected_false_positives + 5
    )


def test_seeded_buckets_are_uniform_and_independent(result, visits):
    buckets = {
        (row.url, row.seed): row.bucket for row in result(urls.url_seeded_buckets)
    }
    keys = get_distinct_urls(visits)
    assert len(buckets) == len(result(urls.url_seeded_buckets)) == 5 * len(keys)
    loads = [Counter(buckets[url, seed] for url in keys) for seed in range(5)]
    assert all(0 <= bucket <= 280 for bucket in buckets.values())
    counts = [load[bucket] for load in loads for bucket in range(281)]
    counts += [
        sum(buckets[url, a] == buckets[url, b] for url in keys)
        for a, b in combinations(range(5), 2)
    ]
    assert all(
        abs(count - len(keys) / 281) <= 6 * math.sqrt(len(keys) / 281) + 4
        for count in counts
    )


def test_popular_url_filter_matches_in_batch_and_streaming(result, source, visits):
    members = {
        row.entry
        for row in sql(source, LIST_ENTRIES)
        if row.file_name == "popular_urls.txt"
    }
    probe_rows = result(urls.popular_url_filter)
    assert sorted(row.url for row in probe_rows) == sorted(get_distinct_urls(visits))
    assert_behaves_like_a_bloom_filter(probe_rows, members, 1000)
    passing_urls = {row.url for row in probe_rows if row.passes}
    expected = [
        (row.seq, row.visitor_id, row.url) for row in visits if row.url in passing_urls
    ]
    assert_same_rows(result(streams.stream_popular_url_check), expected)


def test_urls_after_cutoff_are_checked_against_earlier_urls(result, visits):
    timestamped_visits = [row for row in visits if row.time]
    cutoff = utc(2024, 4, 1).replace(tzinfo=None)
    probe_rows = result(urls.url_seen_before_filter)
    members = get_distinct_urls(row for row in timestamped_visits if row.time < cutoff)
    assert sorted(row.url for row in probe_rows) == sorted(
        get_distinct_urls(row for row in timestamped_visits if row.time >= cutoff)
    )
    assert {row.n_bits for row in probe_rows} == {max(1000, 10 * len(members))}
    assert_behaves_like_a_bloom_filter(probe_rows, members, probe_rows[0].n_bits)


def test_incremental_bloom_filter_matches_batch_build(
    spark, result, source, visits, tmp_path
):
    params = BloomParams(max(1000, 2 * len(visits)))
    bits_set, _ = BloomFilter.build(
        read_table(spark, source, "visits"), "url", str(tmp_path), params
    ).totals()
    n_urls = len(get_distinct_urls(visits))
    fill_ratio = bits_set / params.n_bits
    n_inserted = sum(row.url is not None for row in visits)
    assert result(streams.stream_url_filter_growth) == [
        (params.n_bits, n_inserted, n_urls, bits_set, fill_ratio)
    ]
    assert fill_ratio == pytest.approx(
        1 - math.exp(-5 * n_urls / params.n_bits), abs=0.04
    )


def test_daily_sample_is_uniform_within_each_day(result, visits):
    visits_by_day = group_rows(visits, "day")
    samples_by_day = group_rows(result(visitors.visit_daily_sample), "visit_date")
    relative_positions = []
    assert samples_by_day.keys() == visits_by_day.keys()
    for day, sample in samples_by_day.items():
        position_by_row = {
            (row.seq, day, row.visitor_id, row.url, len(visits_by_day[day])): n
            for n, row in enumerate(visits_by_day[day], 1)
        }
        assert (
            len(set(sample)) == len(sample) == min(10, len(position_by_row))
            and set(sample) <= position_by_row.keys()
        )
        relative_positions += [
            position_by_row[row] / len(position_by_row)
            for row in sample
            if len(position_by_row) >= 50
        ]
    assert len(relative_positions) < 100 or 0.38 <= fmean(relative_positions) <= 0.62


def test_streaming_sample_has_ten_input_visits_and_matches_batch(result, visits):
    position_by_row = {
        (*row[:4], len(visits)): position for position, row in enumerate(visits)
    }
    positions = {position_by_row[row] for row in result(streams.stream_visit_sample)}
    assert len(positions) == 10 and 0.15 <= fmean(positions) / len(visits) <= 0.85
    assert_same_rows(result(visitors.visit_sample), result(streams.stream_visit_sample))


def test_sketch_bitmaps_and_estimates_match_reference(result, visits):
    sketches = sorted(result(visitors.visitor_bitmap_sketches))
    keys = get_visitor_ids(visits)
    assert [row[:2] for row in sketches] == [
        (group, hash_index) for group in range(5) for hash_index in range(5)
    ]
    assert len({row.a for row in sketches}) == 25
    expected_combined = pytest.approx(compute_combined_estimate(keys))
    for row in sketches:
        assert (
            1 <= row.a < LARGE_PRIME
            and 0 <= row.b < LARGE_PRIME
            and row.bitmap == compute_bitmap(keys, row)
        )
        assert (row.estimate, row.combined_estimate) == (
            pytest.approx(estimate_cardinality(row.bitmap)),
            expected_combined,
        )
    assert compute_error_factor(sketches[0].combined_estimate, keys) <= 2.5
    assert result(streams.stream_distinct_visitors) == [(len(keys), expected_combined)]


def test_daily_sketches_merge_into_cumulative_estimates(result, visits):
    visits_by_day = group_rows(
        (row for row in visits if row.day and row.visitor_id is not None), "day"
    )
    cumulative_keys = []
    estimates = sorted(result(visitors.visitor_daily_distinct))
    assert [row.visit_date for row in estimates] == sorted(visits_by_day)
    for row in estimates:
        keys = get_visitor_ids(visits_by_day[row.visit_date])
        cumulative_keys += keys
        assert row[1:] == pytest.approx(
            (
                len(keys),
                compute_combined_estimate(keys),
                compute_combined_estimate(cumulative_keys),
            )
        )
        assert (
            max(
                compute_error_factor(row.estimate, keys),
                compute_error_factor(row.estimate_to_date, cumulative_keys),
            )
            <= 3
        )


def test_hourly_estimates_are_within_error_bounds(result, visits):
    visits_by_hour = group_rows(
        (row for row in visits if row.hour and row.visitor_id is not None), "hour"
    )
    estimates = result(streams.stream_hourly_distinct_visitors)
    expected = [
        (
            hour,
            len(hour_visits),
            compute_combined_estimate(get_visitor_ids(hour_visits)),
        )
        for hour, hour_visits in visits_by_hour.items()
    ]
    assert_same_rows(estimates, expected)
    error_factors = [
        compute_error_factor(
            row.estimate, get_visitor_ids(visits_by_hour[row.window_start])
        )
        for row in estimates
    ]
    assert (
        fmean(factor <= 2.5 for factor in error_factors) >= 0.9
        and max(error_factors) <= 5
    )


def test_moment_estimates_use_exact_tail_counts_and_match_streaming(result, visits):
    visit_counts, tail_counts = Counter(), {}
    for row in (row for row in reversed(visits) if row.visitor_id is not None):
        visit_counts[row.visitor_id] += 1
        tail_counts[row.seq, row.visitor_id] = visit_counts[row.visitor_id]
    samples = result(visitors.visitor_moment_estimates)
    n = len(tail_counts)
    assert len({row.seq for row in samples}) == len(samples) == 50
    assert all(
        row.tail_count == tail_counts[row.seq, row.visitor_id] and row.n_visits == n
        for row in samples
    )
    for k in (1, 2, 3):
        (estimate,) = {row[f"moment{k}"] for row in samples}
        assert estimate == pytest.approx(
            fmean(
                n * (row.tail_count**k - (row.tail_count - 1) ** k) for row in samples
            )
        )
        standard_error = pstdev(
            n * (tail**k - (tail - 1) ** k) for tail in tail_counts.values()
        ) / math.sqrt(50)
        assert (
            abs(estimate - sum(count**k for count in visit_counts.values()))
            <= 5 * standard_error
        )
    assert_same_rows(result(streams.stream_moment_estimates), samples)


def test_distinct_accuracy_report_compares_estimates_with_exact_count(result, visits):
    report = {row.method: row for row in result(visitors.visitor_distinct_accuracy)}
    keys = set(get_visitor_ids(visits))
    assert report["flajolet_martin"].estimate == pytest.approx(
        compute_combined_estimate(keys)
    )
    assert abs(report["hyperloglog"].relative_error) < 0.2
    assert all(
        row[1::2] == (len(keys), row.estimate / len(keys) - 1)
        for row in report.values()
    )


def test_moment_accuracy_is_computed_per_stream_prefix(spark, result, visits):
    stream = [(row.seq, row.visitor_id) for row in visits if row.visitor_id is not None]
    (first_seq, _), (last_seq, _), report = (
        stream[0],
        stream[-1],
        group_rows(result(visitors.visitor_moment_accuracy), "stage"),
    )
    assert sorted(report) == list(range(1, 11))
    for stage in (1, 6, 10):
        prefix = [
            row
            for row in stream
            if (row[0] - first_seq) * 10 // (last_seq - first_seq + 1) < stage
        ]
        samples_df = sample_positions(
            spark.createDataFrame(prefix, "seq bigint, key bigint"), 50
        )
        estimates, counts = visitors.summarize_samples(
            samples_df, len(prefix)
        ).first(), Counter(key for _, key in prefix)
        expected = [
            (k, sum(count**k for count in counts.values()), estimates[f"moment{k}"])
            for k in (1, 2, 3)
        ]
        assert_same_rows(
            [(row.k, int(row.exact), row.estimate) for row in report[stage]], expected
        )


def test_name_collisions_match_brute_force(result, source):
    names = {row.short_name for row in sql(source, LOADED_PLAYERS)} - {None}
    expected = []
    for base in (1, 1.13, 11):
        hashes = (
            int(sum(ord(c) * base**position for position, c in enumerate(name)))
            for name in names
        )
        loads = Counter(
            (48271 * hash_value + 11213) % LARGE_PRIME % 10**6 for hash_value in hashes
        )
        expected.append(
            (
                f"base {base}",
                10**6,
                len(names),
                len(loads),
                max(loads.values()),
                len(names) - len(loads),
            )
        )
    assert_same_rows(
        [row[:6] for row in result(players.player_name_collisions)], expected
    )


def test_fractional_base_overflows_are_reported_separately_from_collisions(
    spark, tmp_path
):
    names = ["Ana", "a" * 9_000, "b" * 9_000]
    lines = [
        (line_number, "roster.csv", PLAYER_LINES[1].replace("A. Ana", name))
        for line_number, name in enumerate(names, 1)
    ]
    report = rows(
        players.player_name_collisions(
            spark, write_source(tmp_path, player_lines=lines)
        )
    )
    assert {(row.n_keys, row.collisions, row.n_overflowing) for row in report} == {
        (1, 0, 2)
    }


def test_sampling_every_position_gives_exact_moments(spark):
    stream_df = spark.range(100).selectExpr("id AS seq", "id * id % 10 AS key")
    estimates_df = estimate_moments(sample_positions(stream_df, 100), 100)
    assert estimates_df.first()[-3:] == pytest.approx(
        tuple(map(float, exact_moments(stream_df).first()[1:]))
    )


def test_estimates_do_not_overflow_on_very_long_streams(spark):
    samples_df = spark.createDataFrame([(10**12,)], "tail_count bigint")
    assert estimate_moments(samples_df, 3 * 10**12).first().moment3 == pytest.approx(
        9e36
    )


def test_sampling_is_uniform_across_seeds(spark):
    df = spark.range(20).withColumn("group", lit(None).cast("int"))
    samples_df = reduce(
        DataFrame.union,
        (sample_groups(df, ["group"], "id", 10, seed) for seed in range(40)),
    )
    counts = Counter(row.id for row in rows(samples_df))
    assert sum(counts.values()) == 400 and all(
        8 <= counts[row_id] <= 32 for row_id in range(20)
    )


def test_universal_hash_is_exact_for_boundary_keys(spark):
    hash_fn = UniversalHash(LARGE_PRIME - 1, LARGE_PRIME - 1)
    keys = [SMALLEST, -1, 0, LARGE_PRIME - 1, LARGEST]
    hashed_df = spark.createDataFrame(
        [(key,) for key in keys], "key bigint"
    ).withColumn("hash", hash_fn("key"))
    assert dict(rows(hashed_df)) == {
        key: (hash_fn.a * key + hash_fn.b) % LARGE_PRIME for key in keys
    }


def test_polynomial_hash_distinguishes_anagrams(spark):
    texts = ["listen", "silent", "", "é😀\n" * 500]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = {
        text: sum(ord(c) * 11**position for position, c in enumerate(text))
        % LARGE_PRIME
        for text in texts
    }
    assert (
        dict(
            rows(texts_df.withColumn("hash", polynomial_hash("text", 11, LARGE_PRIME)))
        )
        == expected
    )
    assert expected["listen"] != expected["silent"]


def test_collision_formulas():
    assert collision_probability(365, 23) == pytest.approx(0.507297, abs=1e-6)
    assert [collision_probability(5, n_keys) for n_keys in (0, 1, 6)] == [0, 0, 1]
    assert expected_collisions(11, 18) == pytest.approx(8.978447)
    assert expected_collisions(1, 18) == 17
