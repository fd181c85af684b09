"""Bounded-state streaming summaries of page visits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit
from pyspark.sql.streaming import StreamingQuery

from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.functions.times import truncate_to_utc_hour
from kinsift.jobs import job
from kinsift.operators.bloom import BLOCKS_SCHEMA, BloomFilter, BloomParams
from kinsift.operators.distinct_sketch import DistinctSketch
from kinsift.operators.frequent_keys import merge_counters
from kinsift.operators.moments import sample_positions
from kinsift.operators.ranking import top_k
from kinsift.operators.sampling import sample_rows
from kinsift.plans.urls import MIN_FILTER_BITS, build_popular_filter, distinct_urls
from kinsift.plans.visitors import N_SAMPLES, summarize_samples, to_visitor_stream
from kinsift.sources.catalog import SCHEMAS, read_table, table_path
from kinsift.storage import (
    exists,
    is_complete,
    load_params,
    resolve_output_folder,
    save_or_validate_params,
)
from kinsift.streaming.inputs import open_stream, replay_in_order
from kinsift.streaming.runner import (
    Pace,
    stream_to_parquet,
    checkpoint_path,
    finish,
    for_each_batch,
    stream_to_table,
)
from kinsift.streaming.tables import SnapshotTable, UpsertTable

_ESTIMATE_SCHEMA = "n_visits bigint, estimate double"


@dataclass(frozen=True)
class _SamplingParams:
    """Sampling parameters, which must not change for the lifetime of a stored sample."""

    size: int
    seed: int


@dataclass(frozen=True)
class FrequentParams:
    """Number of counters to maintain. After n visits, any URL with at least 2n / `n_counters` visits is reported."""

    n_counters: int = 1_000


def sample_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table holding the current visit sample."""
    return SnapshotTable(
        spark, f"{output}/sample", f"{SCHEMAS['visits']}, n_seen bigint"
    )


def moments_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table holding the current samples, moment estimates and last processed `seq`."""
    moment_fields = "moment1 double, moment2 double, moment3 double"
    schema = f"seq bigint, visitor_id bigint, tail_count bigint, n_visits bigint, {moment_fields}, last_seq bigint"
    return SnapshotTable(spark, f"{output}/moments", schema)


def distinct_visitors_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table holding the overall distinct visitor estimate."""
    return SnapshotTable(spark, f"{output}/distinct_visitors", _ESTIMATE_SCHEMA)


def hourly_visitors_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table holding the hourly distinct visitor estimates."""
    return UpsertTable(
        spark,
        f"{output}/hourly_visitors",
        f"window_start timestamp, {_ESTIMATE_SCHEMA}",
        ["window_start"],
    )


def read_frequent_urls(spark: SparkSession, output: str) -> DataFrame:
    """Read the ranking maintained by `stream_frequent_urls` as of its last completed batch."""
    n_counters = load_params(
        spark, FrequentParams, f"{output}/counter_params"
    ).n_counters
    frequent_df = (
        _url_counters_table(spark, output)
        .read()
        .filter(col("estimate") * n_counters >= col("n_visits"))
    )
    return top_k(frequent_df, [desc("estimate"), "url"], n_counters)


def read_url_filter(spark: SparkSession, output: str) -> BloomFilter:
    """Read the Bloom filter maintained by `stream_url_filter_growth` as of its last completed batch."""
    return BloomFilter(
        load_params(spark, BloomParams, f"{output}/filter/params"),
        _filter_blocks_table(spark, output).read(),
    )


@job
def stream_visit_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    size: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Maintain a uniform sample of `size` visits from a stream of unknown length.

    Each micro-batch is unioned with the previous sample and resampled, yielding a sample of all visits so far.
    """
    output = resolve_output_folder(spark, output)
    save_or_validate_params(
        spark, _SamplingParams(size, seed), f"{output}/sample_params"
    )
    table = sample_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = table.read(before=batch_id)
        previous_row = previous_df.first()
        n_seen = batch_df.count() + (previous_row.n_seen if previous_row else 0)
        sample_df = sample_rows(
            batch_df.unionByName(previous_df.drop("n_seen")), "seq", size, seed
        )
        table.write(
            sample_df.withColumn("n_seen", lit(n_seen).cast("bigint")), batch_id
        )

    visits = open_stream(spark, source, "visits", f"{output}/inbox", pace)
    finish(for_each_batch(visits, process_batch, checkpoint_path(table.path), pace))
    return table.read()


def start_moment_estimates(
    visits: DataFrame, table: SnapshotTable, pace: Pace, n_draws: int, seed: int
) -> StreamingQuery:
    """Start a query that merges each batch into the samples. Batches out of `seq` order fail it to avoid miscounting."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visitors_df = to_visitor_stream(batch_df)
        previous_df = table.read(before=batch_id)
        n_new, first_seq, last_seq = visitors_df.agg(
            count("*"), F.min("seq"), F.max("seq")
        ).first()
        if not n_new:
            table.write(previous_df, batch_id)
            return
        previous_row = previous_df.first()
        if previous_row and first_seq <= previous_row.last_seq:
            raise ValueError(
                f"visit {first_seq} arrived after visit {previous_row.last_seq}"
            )
        previous_samples_df = previous_df.select(
            "seq", col("visitor_id").alias("key"), "tail_count"
        )
        samples_df = sample_positions(visitors_df, n_draws, seed, previous_samples_df)
        estimates_df = summarize_samples(
            samples_df, n_new + (previous_row.n_visits if previous_row else 0)
        )
        table.write(
            estimates_df.withColumn("last_seq", lit(last_seq).cast("bigint")), batch_id
        )

    return for_each_batch(visits, process_batch, checkpoint_path(table.path), pace)


@job
def stream_moment_estimates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    n_draws: int = N_SAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Maintain estimates of the first three visitor frequency moments from `n_draws` sampled visits.

    A stored table is unordered, so it is replayed in `seq` order. Raw or followed files must arrive in that order.
    A visit that arrives after later ones have been counted cannot be merged retroactively and fails the job.
    """
    output = resolve_output_folder(spark, output)
    save_or_validate_params(
        spark, _SamplingParams(n_draws, seed), f"{output}/moment_params"
    )
    table = moments_table(spark, output)
    inbox_path = f"{output}/inbox"
    if exists(spark, table_path(source, "visits")) and not pace.follow:
        stored_df = read_table(spark, source, "visits").select("seq", "visitor_id")
        for visits in replay_in_order(stored_df, "seq", inbox_path, pace):
            finish(start_moment_estimates(visits, table, pace, n_draws, seed))
    else:
        finish(
            start_moment_estimates(
                open_stream(spark, source, "visits", inbox_path, pace),
                table,
                pace,
                n_draws,
                seed,
            )
        )
    return table.read().drop("last_seq")


@job
def stream_distinct_visitors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    sketch: DistinctSketch = DistinctSketch(),
) -> DataFrame:
    """Maintain a running estimate of the number of distinct visitors. The state is a few bitmaps and a count."""
    output = resolve_output_folder(spark, output)
    save_or_validate_params(spark, sketch, f"{output}/sketch_params")
    table = distinct_visitors_table(spark, output)
    visits = open_stream(spark, source, "visits", f"{output}/inbox", pace)
    finish(stream_to_table(_estimate_visitors(visits, [], sketch), table, pace))
    return (
        table.read()
        .agg(F.max("n_visits").alias("n_visits"), F.max("estimate").alias("estimate"))
        .fillna(0)
    )


@job
def stream_hourly_distinct_visitors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    sketch: DistinctSketch = DistinctSketch(),
) -> DataFrame:
    """Estimate distinct visitors per UTC hour with one small sketch per hour. Late-arriving visits are included."""
    output = resolve_output_folder(spark, output)
    save_or_validate_params(spark, sketch, f"{output}/sketch_params")
    table = hourly_visitors_table(spark, output)
    visits = open_stream(spark, source, "visits", f"{output}/inbox", pace).filter(
        col("visited_at").isNotNull()
    )
    hourly_df = _estimate_visitors(
        visits.withColumn("window_start", truncate_to_utc_hour("visited_at")),
        ["window_start"],
        sketch,
    )
    finish(stream_to_table(hourly_df, table, pace))
    return table.read()


@job
def stream_popular_url_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    bloom: BloomParams = BloomParams(),
) -> DataFrame:
    """Filter a stream of visits down to those whose URL may be on the popular list, using a saved Bloom filter."""
    output = resolve_output_folder(spark, output)
    save_or_validate_params(spark, bloom, f"{output}/filter/params")
    popular_filter = build_popular_filter(spark, source, f"{output}/filter", bloom)
    visits = open_stream(spark, source, "visits", f"{output}/inbox", pace).select(
        "seq", "visitor_id", "url"
    )
    finish(
        stream_to_parquet(
            popular_filter.probe(visits, "url").filter("passes").drop("passes"),
            f"{output}/passing_visits",
            pace,
        )
    )
    return spark.read.schema(visits.schema).parquet(f"{output}/passing_visits")


@job
def stream_url_filter_growth(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    n_bits: int | None = None,
    n_hashes: int = 5,
) -> DataFrame:
    """Add URLs to a Bloom filter as they arrive, then report its fill ratio and how many pass (all should).

    The size is fixed on the first run and defaults to two bits per visit. `read_url_filter` can load it at any time.
    """
    output = resolve_output_folder(spark, output)
    params_path = f"{output}/filter/params"
    if is_complete(spark, params_path):
        n_bits = n_bits or load_params(spark, BloomParams, params_path).n_bits
    params = BloomParams(
        n_bits or max(MIN_FILTER_BITS, 2 * read_table(spark, source, "visits").count()),
        n_hashes,
    )
    save_or_validate_params(spark, params, params_path)
    table = _filter_blocks_table(spark, output)
    visits = open_stream(spark, source, "visits", f"{output}/inbox", pace)
    finish(stream_to_table(params.set_bits(visits, "url"), table, pace))

    url_filter = BloomFilter(params, table.read())
    bits_set, n_registered = url_filter.totals()
    return url_filter.probe(
        distinct_urls(read_table(spark, source, "visits")), "url"
    ).agg(
        lit(params.n_bits).cast("bigint").alias("n_bits"),
        lit(n_registered).cast("bigint").alias("n_registered"),
        count_if("passes").alias("n_passing"),
        lit(bits_set).cast("bigint").alias("bits_set"),
        lit(bits_set / params.n_bits).alias("fill_ratio"),
    )


@job
def stream_frequent_urls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    summary: FrequentParams = FrequentParams(),
) -> DataFrame:
    """Track the most frequent URLs and their approximate counts using a fixed number of counters.

    After n visits, estimates undercount by at most n / `n_counters`, and no URL with fewer visits than that is reported.
    """
    output = resolve_output_folder(spark, output)
    save_or_validate_params(spark, summary, f"{output}/counter_params")
    table = _url_counters_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = table.read(before=batch_id)
        previous_row = previous_df.first()
        n_visits = batch_df.count() + (previous_row.n_visits if previous_row else 0)
        combined_df = previous_df.drop("n_visits").union(batch_df.select("url", lit(1)))
        counters_df = merge_counters(combined_df, "url", summary.n_counters)
        table.write(
            counters_df.withColumn("n_visits", lit(n_visits).cast("bigint")), batch_id
        )

    visits = (
        open_stream(spark, source, "visits", f"{output}/inbox", pace)
        .select("url")
        .dropna()
    )
    finish(for_each_batch(visits, process_batch, checkpoint_path(table.path), pace))
    return read_frequent_urls(spark, output)


def _url_counters_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(
        spark, f"{output}/url_counters", "url string, estimate bigint, n_visits bigint"
    )


def _filter_blocks_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/filter/blocks", BLOCKS_SCHEMA, ["block"])


def _estimate_visitors(
    visits: DataFrame, group_cols: list[str], sketch: DistinctSketch
) -> DataFrame:
    grouped = visits.filter(col("visitor_id").isNotNull()).groupBy(*group_cols)
    sketches_df = grouped.agg(
        count("*").alias("n_visits"), sketch.of("visitor_id").alias("bitmaps")
    )
    return sketches_df.select(
        *group_cols, "n_visits", sketch.estimate("bitmaps").alias("estimate")
    )
