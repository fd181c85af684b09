"""Jobs that hash visited URLs into buckets and test them against Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from kinsift.functions.hashing import (
    DEFAULT_N_BUCKETS,
    DEFAULT_UNIVERSAL_HASH,
    UniversalHash,
    polynomial_hash,
    seeded_bucket,
)
from kinsift.functions.times import utc_timestamp_literal
from kinsift.jobs import job
from kinsift.operators.bloom import BloomFilter, BloomParams
from kinsift.operators.joins import broadcast_if_small
from kinsift.operators.settings import expand_param_grid
from kinsift.plans.visitors import CUTOFF
from kinsift.sources.catalog import read_table
from kinsift.sources.lists import POPULAR_URLS_FILE, read_list
from kinsift.storage import materialize, materialize_with_metrics, resolve_output_folder

MIN_FILTER_BITS = 1_000


def distinct_urls(visits: DataFrame) -> DataFrame:
    """Return the distinct non-null `url` values in `visits`."""
    return visits.select("url").filter(col("url").isNotNull()).distinct()


def build_popular_filter(
    spark: SparkSession, source: str, path: str, params: BloomParams
) -> BloomFilter:
    """Build a Bloom filter from the list of popular URLs and save it to `path`."""
    return BloomFilter.build(
        read_list(spark, source, POPULAR_URLS_FILE), "entry", path, params
    )


@job
def url_string_buckets(
    spark: SparkSession,
    source: str,
    base: float = 11,
    n_buckets: int = DEFAULT_N_BUCKETS,
    universal: UniversalHash = DEFAULT_UNIVERSAL_HASH,
) -> DataFrame:
    """Assign each URL to a bucket using a polynomial hash, and include the number of URLs in that bucket."""
    urls = distinct_urls(read_table(spark, source, "visits"))
    hashed = urls.withColumn("number", polynomial_hash("url", base, universal.prime))
    bucketed = materialize(
        hashed.select(
            "url", (universal("number") % n_buckets).cast("int").alias("bucket")
        )
    )
    bucket_loads = bucketed.groupBy("bucket").agg(count("*").alias("bucket_load"))
    return bucketed.join(broadcast_if_small(bucket_loads, n_buckets), "bucket").select(
        "url", "bucket", "bucket_load"
    )


@job
def url_seeded_buckets(
    spark: SparkSession,
    source: str,
    n_seeds: int = 5,
    n_buckets: int = DEFAULT_N_BUCKETS,
) -> DataFrame:
    """Hash each URL into one bucket per seed, uniformly and independently across seeds."""
    url_seeds = expand_param_grid(
        distinct_urls(read_table(spark, source, "visits")), seed=range(n_seeds)
    )
    return url_seeds.withColumn(
        "bucket", seeded_bucket(col("seed"), n_buckets, "url").cast("int")
    )


@job
def popular_url_filter(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bloom: BloomParams = BloomParams(),
) -> DataFrame:
    """Save a Bloom `filter` of the popular URLs, and return each visited URL's predicted and actual membership."""
    popular_filter = build_popular_filter(
        spark, source, f"{resolve_output_folder(spark, output)}/filter", bloom
    )
    visited = (
        read_table(spark, source, "visits")
        .select("url", lit(False).alias("listed"))
        .dropna()
    )
    all_urls = visited.union(
        read_list(spark, source, POPULAR_URLS_FILE).withColumn("listed", lit(True))
    )
    urls = all_urls.groupBy("url").agg(
        F.max("listed").alias("listed"), F.min("listed").alias("only_listed")
    )
    probed = popular_filter.probe(
        urls.filter(~col("only_listed")).drop("only_listed"), "url"
    )
    return probed.withColumn("fill_ratio", lit(popular_filter.fill_ratio()))


@job
def url_seen_before_filter(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = CUTOFF,
    bits_per_url: int = 10,
    n_hashes: int = 5,
) -> DataFrame:
    """Save a Bloom `filter` of all URLs visited before `cutoff`, and test later URLs for membership."""
    visits = read_table(spark, source, "visits").filter(
        "url IS NOT NULL AND visited_at IS NOT NULL"
    )
    before_cutoff = col("visited_at") < utc_timestamp_literal(cutoff)
    urls = visits.groupBy("url").agg(
        F.max(before_cutoff).alias("seen_before"),
        F.max(~before_cutoff).alias("seen_later"),
    )
    urls, metrics = materialize_with_metrics(urls, n_members=count_if("seen_before"))
    params = BloomParams(
        max(MIN_FILTER_BITS, bits_per_url * metrics["n_members"]), n_hashes
    )
    seen_filter = BloomFilter.build(
        urls.filter("seen_before"),
        "url",
        f"{resolve_output_folder(spark, output)}/filter",
        params,
    )
    return seen_filter.probe(
        urls.filter("seen_later").drop("seen_later"), "url"
    ).withColumns(
        {
            "n_bits": lit(params.n_bits).cast("bigint"),
            "fill_ratio": lit(seen_filter.fill_ratio()),
        }
    )
