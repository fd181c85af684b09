"""Jobs over a stored log of page visits: counts, samples, hash buckets, distinct visitors and frequency moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    lit,
    try_divide,
)

from kinsift.functions.hashing import (
    DEFAULT_SEED,
    LARGE_PRIME,
    DEFAULT_N_BUCKETS,
    DEFAULT_UNIVERSAL_HASH,
    UniversalHash,
    division_bucket,
    multiplication_bucket,
)
from kinsift.functions.times import to_utc_date, utc_timestamp_literal
from kinsift.jobs import job
from kinsift.operators.buckets import (
    BucketingStrategy,
    compute_bucket_loads,
    build_collision_report,
)
from kinsift.operators.distinct_sketch import DistinctSketch
from kinsift.operators.moments import (
    sample_positions,
    estimate_moments,
    exact_moments,
    moment_errors,
    running_moments,
)
from kinsift.operators.multiset import apply_multiset_updates
from kinsift.operators.sampling import sample_groups, sample_rows
from kinsift.sources.catalog import read_table
from kinsift.storage import resolve_output_folder, save_or_validate_params, save_table
from kinsift.streaming.inputs import open_stream
from kinsift.streaming.runner import Pace, checkpoint_path, finish, for_each_batch
from kinsift.streaming.tables import UpsertTable

# Default UTC timestamp for splitting visits into multiset inserts and deletes.
CUTOFF = "2024-04-01 00:00:00"
N_SAMPLES = 50


def to_visitor_stream(visits: DataFrame) -> DataFrame:
    """Select `seq` and `visitor_id` (as `key`), dropping visits with a null visitor ID."""
    return visits.select("seq", col("visitor_id").alias("key")).filter(
        col("key").isNotNull()
    )


def summarize_samples(samples: DataFrame, n_visits: int) -> DataFrame:
    """Add the total visit count and the frequency moment estimates to the sampled visits."""
    samples_with_count = samples.withColumnRenamed("key", "visitor_id").withColumn(
        "n_visits", lit(n_visits).cast("bigint")
    )
    return estimate_moments(samples_with_count, n_visits)


@job
def visitor_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count visits per visitor, treating null visitor IDs as one group."""
    return (
        read_table(spark, source, "visits")
        .groupBy("visitor_id")
        .agg(count("*").alias("n_visits"))
    )


@job
def visit_sample(
    spark: SparkSession, source: str, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a uniform sample of `size` visits in one pass. Matches the final sample of `stream_visit_sample`."""
    visits = read_table(spark, source, "visits")
    return sample_rows(visits, "seq", size, seed).withColumn(
        "n_seen", lit(visits.count()).cast("bigint")
    )


@job
def visit_daily_sample(
    spark: SparkSession, source: str, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a uniform sample of `size` visits per UTC day."""
    visits = read_table(spark, source, "visits").withColumn(
        "visit_date", to_utc_date("visited_at")
    )
    return sample_groups(
        visits.select("seq", "visit_date", "visitor_id", "url"),
        ["visit_date"],
        "seq",
        size,
        seed,
    )


@job
def visitor_multiset_update(
    spark: SparkSession, source: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Insert the visitor of every visit before `cutoff` into a multiset, and delete one occurrence per later visit."""
    visits = read_table(spark, source, "visits").filter(
        "visitor_id IS NOT NULL AND visited_at IS NOT NULL"
    )
    return apply_multiset_updates(
        visits, "visitor_id", col("visited_at") < utc_timestamp_literal(cutoff)
    )


@job
def key_bucket_loads(
    spark: SparkSession,
    source: str,
    n_buckets: int = DEFAULT_N_BUCKETS,
    universal: UniversalHash = DEFAULT_UNIVERSAL_HASH,
) -> DataFrame:
    """Count visitors and visits per bucket for three hash methods, including empty buckets."""
    key_counts = (
        to_visitor_stream(read_table(spark, source, "visits"))
        .groupBy("key")
        .agg(count("*").alias("n_rows"))
    )
    loads = compute_bucket_loads(
        key_counts, _classic_hash_methods(n_buckets, universal)
    )
    return loads.select("method", col("bucket").cast("int"), "n_keys", "n_rows")


@job
def key_collision_report(
    spark: SparkSession,
    source: str,
    bucket_counts: Sequence[int] = (DEFAULT_N_BUCKETS, 1_000_000),
    primes: Sequence[int] = (DEFAULT_UNIVERSAL_HASH.prime, LARGE_PRIME),
) -> DataFrame:
    """Compare observed and expected visitor ID collisions for three hash methods, per bucket count and prime."""
    methods = [
        method
        for n_buckets, prime in zip(bucket_counts, primes, strict=True)
        for method in _classic_hash_methods(
            n_buckets,
            UniversalHash(DEFAULT_UNIVERSAL_HASH.a, DEFAULT_UNIVERSAL_HASH.b, prime),
        )
    ]
    return build_collision_report(
        to_visitor_stream(read_table(spark, source, "visits")).select("key").distinct(),
        methods,
    )


@job
def visitor_bitmap_sketches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sketch: DistinctSketch = DistinctSketch(),
) -> DataFrame:
    """Build mergeable bitmap sketches of visitor IDs, save them to `sketches`, and estimate the distinct count."""
    bitmaps = read_table(spark, source, "visits").agg(
        sketch.of("visitor_id").alias("bitmaps")
    )
    return save_table(
        sketch.itemize(bitmaps), f"{resolve_output_folder(spark, output)}/sketches"
    )


@job
def visitor_distinct_accuracy(
    spark: SparkSession, source: str, sketch: DistinctSketch = DistinctSketch()
) -> DataFrame:
    """Compare the Flajolet-Martin and Spark HyperLogLog estimates with the exact distinct visitor count."""
    visitors = (
        to_visitor_stream(read_table(spark, source, "visits")).select("key").distinct()
    )
    totals = visitors.agg(
        count("*").alias("n_distinct"),
        sketch.of("key").alias("bitmaps"),
        approx_count_distinct("key").cast("double").alias("hyperloglog"),
    )
    estimates = totals.withColumn("flajolet_martin", sketch.estimate("bitmaps")).drop(
        "bitmaps"
    )
    by_method = estimates.unpivot("n_distinct", None, "method", "estimate").select(
        "method", "n_distinct", "estimate"
    )
    return by_method.withColumn(
        "relative_error", try_divide("estimate", "n_distinct") - 1
    )


@job
def visitor_daily_distinct(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sketch: DistinctSketch = DistinctSketch(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert one sketch per UTC day into `daily_sketches`, and estimate daily and cumulative distinct visitors.

    The job is incremental: it reads only files not yet processed for this `output`. Each visit is merged into the
    stored sketch for its event date, no matter how late it arrives.
    """
    output = resolve_output_folder(spark, output)
    save_or_validate_params(spark, sketch, f"{output}/sketch_params")
    schema = "visit_date date, n_visits bigint, bitmaps array<bigint>"
    table = UpsertTable(spark, f"{output}/daily_sketches", schema, ["visit_date"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        daily_sketches = batch.groupBy(
            to_utc_date("visited_at").alias("visit_date")
        ).agg(count("*").alias("n_visits"), sketch.of("visitor_id").alias("bitmaps"))
        table.merge(
            daily_sketches,
            batch_id,
            [
                F.sum("n_visits").alias("n_visits"),
                sketch.merge("bitmaps").alias("bitmaps"),
            ],
        )

    visits = open_stream(spark, source, "visits", f"{output}/inbox", pace).dropna(
        subset=["visitor_id", "visited_at"]
    )
    finish(for_each_batch(visits, upsert_batch, checkpoint_path(table.path), pace))

    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("visit_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    daily_sketches = table.read().withColumn(
        "so_far", sketch.merge("bitmaps", cumulative_window)
    )
    estimates = sketch.estimate("bitmaps").alias("estimate"), sketch.estimate(
        "so_far"
    ).alias("estimate_to_date")
    return daily_sketches.select("visit_date", "n_visits", *estimates)


@job
def visitor_exact_moments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact number of distinct visitors and the first three frequency moments of their visits."""
    return exact_moments(to_visitor_stream(read_table(spark, source, "visits")))


@job
def visitor_running_moments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact first three frequency moments for every prefix of the visit stream."""
    return running_moments(to_visitor_stream(read_table(spark, source, "visits")))


@job
def visitor_moment_estimates(
    spark: SparkSession, source: str, n_draws: int = N_SAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the first three frequency moments from `n_draws` sampled visits to measure visitor skew."""
    stream = to_visitor_stream(read_table(spark, source, "visits"))
    return summarize_samples(sample_positions(stream, n_draws, seed), stream.count())


@job
def visitor_moment_accuracy(
    spark: SparkSession,
    source: str,
    n_stages: int = 10,
    n_draws: int = N_SAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare estimated and exact frequency moments after each of `n_stages` equal-width `seq` ranges."""
    stream = to_visitor_stream(read_table(spark, source, "visits"))
    min_seq, max_seq = (
        bound or 0 for bound in stream.agg(F.min("seq"), F.max("seq")).first()
    )
    stage = expr(
        f"int((seq - {min_seq}BD) * {n_stages} DIV {max_seq - min_seq + 1}BD) + 1"
    )
    errors = moment_errors(stream.withColumn("stage", stage), n_stages, n_draws, seed)
    return errors.withColumn("relative_error", col("estimate") / col("exact") - 1)


def _classic_hash_methods(
    n_buckets: int, universal: UniversalHash
) -> list[BucketingStrategy]:
    return [
        BucketingStrategy(
            "division", n_buckets, lambda key: division_bucket(key, n_buckets)
        ),
        BucketingStrategy(
            "multiplication",
            n_buckets,
            lambda key: multiplication_bucket(key, n_buckets),
        ),
        BucketingStrategy(
            "universal", n_buckets, lambda key: universal(key) % n_buckets
        ),
    ]
