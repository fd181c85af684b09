"""Jobs that load, filter, transform, rank and export football player CSV data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    exists,
    explode,
    isnull,
    lit,
    when,
)

from kinsift.functions.hashing import (
    LARGE_PRIME,
    DEFAULT_UNIVERSAL_HASH,
    UniversalHash,
    polynomial_hash,
)
from kinsift.jobs import job
from kinsift.operators.buckets import BucketingStrategy, build_collision_report
from kinsift.operators.ranking import number_rows, top_k
from kinsift.sources.catalog import read_repartitioned
from kinsift.sources.players import RECORD_COLUMNS, parse_plain_lines, parse_records
from kinsift.sources.sinks import (
    FolderSink,
    Sink,
    select_accepted,
    write_to_sink,
    quarantine,
)
from kinsift.storage import materialize_with_metrics, resolve_output_folder, save_table

PLAYERS_VIEW = "players"

_PLAYER_COLUMNS = ("line_id", *RECORD_COLUMNS)
_PROFILE_COLUMNS = ("line_id", "short_name", "age", "nationality", "club", "value_eur")
_QUARANTINE_COLUMNS = ("line_id", "line")


def read_players(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid records from the player files. Duplicate lines are treated as separate players."""
    return select_accepted(
        parse_records(read_repartitioned(spark, source, "player_lines")),
        _PLAYER_COLUMNS,
    )


@job
def player_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load player CSV lines into the typed `players` table, writing malformed lines to `quarantine` with a reason."""
    output = resolve_output_folder(spark, output)
    players = quarantine(
        parse_records(read_repartitioned(spark, source, "player_lines")),
        _QUARANTINE_COLUMNS,
        f"{output}/quarantine",
    )
    return save_table(players.select(*_PLAYER_COLUMNS), f"{output}/players")


@job
def player_nationality_ranking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank countries by player count, parsing each line as plain text with positional fields."""
    parsed = parse_plain_lines(read_repartitioned(spark, source, "player_lines"))
    players = quarantine(
        parsed,
        _QUARANTINE_COLUMNS,
        f"{resolve_output_folder(spark, output)}/quarantine",
    )
    country_counts = players.groupBy("nationality").agg(count("*").alias("n_players"))
    return number_rows(country_counts, [desc("n_players"), "nationality"])


@job
def club_value_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank clubs by total player value and report their mean age. Also registers the `players` temp view."""
    players = read_players(spark, source)
    players.createOrReplaceTempView(PLAYERS_VIEW)
    club_stats = players.groupBy("club").agg(
        count("*").alias("n_players"),
        F.sum("value_eur").alias("total_value"),
        avg("age").alias("mean_age"),
    )
    return number_rows(
        club_stats, [desc_nulls_last("total_value"), asc_nulls_last("club")]
    )


def most_valuable_clubs(spark: SparkSession, k: int = 5) -> DataFrame:
    """Return the top `k` clubs by total value, using SQL on the temp view registered by `club_value_ranking`."""
    query = f"""
        SELECT club, count(*) AS n_players, sum(value_eur) AS total_value, avg(age) AS mean_age
        FROM {PLAYERS_VIEW} GROUP BY club ORDER BY total_value DESC NULLS LAST, club NULLS LAST LIMIT :k
    """
    return spark.sql(query, args={"k": k})


@job
def player_top_valued(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Return the `k` most valuable players."""
    return top_k(
        read_players(spark, source).select(*_PROFILE_COLUMNS),
        [desc_nulls_last("value_eur"), "line_id"],
        k,
    )


@job
def player_veterans(
    spark: SparkSession,
    source: str,
    club: str = "Varnhold Rovers",
    age: int = 35,
    club_age: int = 30,
) -> DataFrame:
    """Select players older than `age` and players at `club` older than `club_age`. A player may appear in both."""
    selection_labels = array(
        when(col("age") > age, f"over_{age}"),
        when((col("age") > club_age) & (col("club") == club), f"club_over_{club_age}"),
    )
    labeled = read_players(spark, source).select(
        explode(selection_labels).alias("selection"), *_PROFILE_COLUMNS
    )
    return labeled.filter(col("selection").isNotNull())


@job
def player_derived_columns(
    spark: SparkSession, source: str, pesos_per_euro: int = 20
) -> DataFrame:
    """Derive each player's value in euros and pesos, age in months and days, and age squared and cubed."""
    age = col("age").cast("bigint")
    return read_players(spark, source).select(
        "line_id",
        "short_name",
        "age",
        col("value_eur").alias("value_euros"),
        (col("value_eur") * pesos_per_euro).alias("value_pesos"),
        (age * 12).alias("age_months"),
        (age * 365).alias("age_days"),
        (age * age).alias("age_squared"),
        ((age * age).cast("decimal(38, 0)") * age).alias("age_cubed"),
    )


@job
def player_name_collisions(
    spark: SparkSession,
    source: str,
    bases: Sequence[float] = (1, 1.13, 11),
    n_buckets: int = 1_000_000,
    universal: UniversalHash = replace(DEFAULT_UNIVERSAL_HASH, prime=LARGE_PRIME),
) -> DataFrame:
    """Compare polynomial hash bases by their collisions on player names. Base 1 ignores character order.

    Names long enough to overflow with a fractional base hash to null. They are excluded from the comparison and
    counted in `n_overflowing`.
    """
    names = read_players(spark, source).select("short_name").dropna().distinct()
    name_hashes = array(
        *(polynomial_hash("short_name", base, universal.prime) for base in bases)
    )

    def build_strategy(index: int, base: float) -> BucketingStrategy:
        return BucketingStrategy(
            f"base {base:g}",
            n_buckets,
            lambda key: universal(f"{key}[{index}]") % n_buckets,
        )

    has_overflow = exists("key", isnull)
    keys, metrics = materialize_with_metrics(
        names.select(name_hashes.alias("key")), n_overflowing=count_if(has_overflow)
    )
    report = build_collision_report(
        keys.filter(~has_overflow), [build_strategy(*args) for args in enumerate(bases)]
    )
    return report.withColumn(
        "n_overflowing", lit(metrics["n_overflowing"]).cast("bigint")
    )


def export_players(players: DataFrame, sink: Sink) -> DataFrame:
    """Write players to `sink` and return control totals for the exported rows."""
    control_totals = [
        count("*").alias("n_rows"),
        count("value_eur").alias("n_valued"),
        F.sum("value_eur").alias("total_value"),
        F.max("value_eur").alias("max_value"),
    ]
    return write_to_sink(players, sink, control_totals)


@job
def player_export_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all players to the `export` folder and return control totals for the rows written."""
    return export_players(
        read_players(spark, source),
        FolderSink(f"{resolve_output_folder(spark, output)}/export"),
    )
