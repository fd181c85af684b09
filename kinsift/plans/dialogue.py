"""Jobs that analyze the main speakers' lines in a series transcript and check whether similar lines share a speaker."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import MinHashLSH
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    stack,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)

from kinsift.functions.bags import jaccard, to_set_bag
from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.jobs import job
from kinsift.operators.classifier import NaiveBayes
from kinsift.operators.copies import DeduplicatedBags
from kinsift.operators.counting import count_items
from kinsift.operators.joins import broadcast_if_small
from kinsift.operators.partitioning import repartition_if_needed
from kinsift.operators.ranking import top_k
from kinsift.operators.sampling import split_holdout
from kinsift.operators.set_join import filter_by_distance, jaccard_self_join
from kinsift.operators.signature_model import SignatureModel, SignatureParams
from kinsift.operators.stop_words import tokenize_punctuation_first
from kinsift.operators.vocabulary import (
    Vocabulary,
    from_sparse_vectors,
    read_ml_vectors,
    to_bags,
    to_sparse_vectors,
)
from kinsift.plans.corpus import read_stop_words
from kinsift.sources.catalog import read_table
from kinsift.storage import (
    exists,
    materialize,
    materialize_counted,
    resolve_output_folder,
    save_table,
    move_to_backup,
)

log = logging.getLogger(__name__)

MAIN_SPEAKERS = ("Zorvik", "Plimmet", "Odrane", "Hesko", "Tavrila")


@dataclass(frozen=True)
class TranscriptParams:
    """Speaker filter and vocabulary settings. Keeps the most frequent tokens found in at least `min_lines` lines."""

    speakers: Sequence[str] = MAIN_SPEAKERS
    vocabulary_size: int = 3_000
    min_lines: int = 1


def read_lines(spark: SparkSession, source: str, speakers: Sequence[str]) -> DataFrame:
    """Read the transcript rows whose speaker exactly matches one of `speakers`."""
    return read_table(spark, source, "dialogue").filter(col("speaker").isin(*speakers))


def read_line_tokens(
    spark: SparkSession, source: str, speakers: Sequence[str]
) -> DataFrame:
    """Return `line_id`, `speaker` and `tokens` for the speakers' lines, dropping lines with no tokens."""
    lines = repartition_if_needed(read_lines(spark, source, speakers))
    tokenized = tokenize_punctuation_first(
        lines, ["line_id", "speaker"], "line", read_stop_words(spark, source)
    )
    return tokenized.filter(size("tokens") > 0)


def fit_line_vocabulary(
    spark: SparkSession, source: str, output: str | None, params: TranscriptParams
) -> tuple[DataFrame, Vocabulary]:
    """Fit a vocabulary on the lines from `read_line_tokens`, save it as `vocabulary`, and return both."""
    lines, n_lines = materialize_counted(
        read_line_tokens(spark, source, params.speakers)
    )
    path = f"{resolve_output_folder(spark, output)}/vocabulary"
    return lines, Vocabulary.fit(
        _count_terms(lines), n_lines, path, params.vocabulary_size, params.min_lines
    )


def read_line_sets(
    spark: SparkSession, source: str, output: str | None, params: TranscriptParams
) -> DataFrame:
    """Return `id`, `speaker` and `bag` (the set of vocabulary terms) for each line with at least one such term."""
    lines, vocabulary = fit_line_vocabulary(spark, source, output, params)
    return to_bags(
        vocabulary.encode(_distinct_terms(lines)), ["line_id", "speaker"], binary=True
    )


@job
def dialogue_speaker_counts(
    spark: SparkSession, source: str, speakers: Sequence[str] = MAIN_SPEAKERS
) -> DataFrame:
    """Count the lines of each main speaker."""
    return (
        read_lines(spark, source, speakers)
        .groupBy("speaker")
        .agg(count("*").alias("n_lines"))
    )


@job
def dialogue_tokens(
    spark: SparkSession, source: str, speakers: Sequence[str] = MAIN_SPEAKERS
) -> DataFrame:
    """Tokenize the main speakers' lines, removing punctuation first and then stop words."""
    return read_line_tokens(spark, source, speakers).select(
        "line_id",
        "speaker",
        array_join("tokens", " ").alias("tokens"),
        size("tokens").alias("n_tokens"),
    )


@job
def dialogue_term_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    binary: bool = True,
) -> DataFrame:
    """Fit a `vocabulary`, save each line as a sparse binary or count vector in `vectors`, and return its terms."""
    output = resolve_output_folder(spark, output)
    lines, vocabulary = fit_line_vocabulary(spark, source, output, transcript)
    encoded = vocabulary.encode(
        _distinct_terms(lines) if binary else _count_terms(lines)
    )
    vectors = to_sparse_vectors(
        encoded, ["line_id", "speaker"], vocabulary.terms.count(), binary
    )
    terms = vocabulary.describe(
        from_sparse_vectors(save_table(vectors, f"{output}/vectors")), "term"
    )
    return terms.select("line_id", "term_id", "term", "speaker")


@job
def dialogue_signatures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    hashes: SignatureParams = SignatureParams(),
) -> DataFrame:
    """Save a reusable MinHash model to `output`, then reload it and compute each line's signature."""
    output = resolve_output_folder(spark, output)
    lines, vocabulary = fit_line_vocabulary(spark, source, output, transcript)
    SignatureModel(vocabulary, hashes).save(output)
    signatures = SignatureModel.open(spark, output).sign(
        _distinct_terms(lines), ["line_id", "speaker"]
    )
    return signatures.withColumn(
        "signature", array_join(col("signature").cast("array<string>"), " ")
    )


@job
def dialogue_mllib_signatures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    hashes: SignatureParams = SignatureParams(),
) -> DataFrame:
    """Fit an MLlib MinHash model on the line `vectors`, save it as `mllib_model`, and return each line's signature.

    The model can be used in `pyspark.ml` workflows. Its signature values are term hashes, not the terms themselves.
    """
    output = resolve_output_folder(spark, output)
    terms = dialogue_term_vectors(spark, source, output, transcript)
    if terms.isEmpty():
        return terms.select("line_id", "speaker", lit("").alias("signature"))
    vectors = read_ml_vectors(spark, f"{output}/vectors")
    estimator = MinHashLSH(
        inputCol="vector",
        outputCol="hashes",
        seed=hashes.seed,
        numHashTables=hashes.n_values,
    )
    model = estimator.fit(vectors)
    if exists(spark, f"{output}/mllib_model"):
        move_to_backup(spark, output, ["mllib_model"])
    model.save(f"{output}/mllib_model")
    hash_values = transform(
        "hashes",
        lambda vector: unwrap_udt(vector)["values"][0].cast("int").cast("string"),
    )
    return model.transform(vectors).select(
        "line_id", "speaker", array_join(hash_values, " ").alias("signature")
    )


@job
def dialogue_similar_pairs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    max_distance: float = 0.5,
) -> DataFrame:
    """Find all line pairs with Jaccard distance strictly between 0 and `max_distance`, as both (a, b) and (b, a)."""
    deduplicated = DeduplicatedBags.collapse(
        read_line_sets(spark, source, output, transcript)
    )
    pairs = deduplicated.expand(
        _find_similar_pairs(deduplicated.distinct, max_distance)
    )
    both_orders = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    symmetric_pairs = pairs.select(both_orders, "distance").select(
        "a.id", "b.id", "a.speaker", "b.speaker", "distance"
    )
    return symmetric_pairs.toDF(
        "line_a", "line_b", "speaker_a", "speaker_b", "distance"
    )


@job
def dialogue_speaker_agreement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    max_distance: float = 0.5,
) -> DataFrame:
    """Count the pairs from `dialogue_similar_pairs`, grouped by whether both lines have the same speaker.

    Each distinct term set stores its line count per speaker, so pair counts are computed by multiplication without
    expanding duplicates. Lines with no vocabulary terms cannot be compared and are saved to `lines_without_terms`.
    """
    output = resolve_output_folder(spark, output)
    lines = materialize(read_line_sets(spark, source, output, transcript))
    all_lines = read_lines(spark, source, transcript.speakers).select(
        "line_id", "speaker"
    )
    save_table(
        all_lines.join(lines, col("line_id") == col("id"), "left_anti"),
        f"{output}/lines_without_terms",
    )

    speaker_counts = array(
        *(count_if(col("speaker") == name) for name in sorted(set(transcript.speakers)))
    )
    term_sets = lines.groupBy("bag.elements").agg(
        F.min("id").alias("id"),
        count("*").alias("n"),
        speaker_counts.alias("per_speaker"),
    )
    term_sets = term_sets.withColumn("bag", to_set_bag(col("elements"))).drop(
        "elements"
    )
    pairs_per_speaker = zip_with("a.per_speaker", "b.per_speaker", lambda x, y: x * y)
    n_same = aggregate(pairs_per_speaker, lit(0).cast("bigint"), lambda acc, x: acc + x)
    stacked = stack(
        lit(2), lit(True), n_same, lit(False), col("a.n") * col("b.n") - n_same
    )
    counts = (
        _find_similar_pairs(term_sets, max_distance)
        .select(stacked.alias("same_speaker", "n"))
        .filter(col("n") > 0)
    )
    return counts.groupBy("same_speaker").agg((2 * F.sum("n")).alias("n_pairs"))


@job
def dialogue_nearest_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    key_line: int = 170,
    k: int = 50,
) -> DataFrame:
    """Find the `k` nearest neighbors of a query line, then drop those with an identical or disjoint term set.

    The query is the first line at or after `key_line` that has vocabulary terms.
    """
    lines = materialize(read_line_sets(spark, source, output, transcript))
    query_row = (
        lines.filter(col("id") >= key_line).orderBy("id").select("bag.elements").first()
    )
    query_set = struct(
        lit(query_row.elements if query_row else [])
        .cast("array<int>")
        .alias("elements")
    )
    scored = lines.select(
        col("id").alias("line_id"),
        (1 - jaccard(col("bag"), query_set)).alias("distance"),
    )
    order_by = ["distance", "line_id"]
    nearest = (
        scored.orderBy(*order_by)
        .limit(k)
        .filter((col("distance") > 0) & (col("distance") < 1))
    )
    neighbors = read_table(spark, source, "dialogue").join(
        broadcast_if_small(top_k(nearest, order_by, k), k), "line_id"
    )
    return neighbors.select("line_id", "speaker", "line", "distance", "rank")


@job
def dialogue_neighbor_speakers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    transcript: TranscriptParams = TranscriptParams(),
    key_line: int = 170,
    k: int = 50,
) -> DataFrame:
    """Count the lines from `dialogue_nearest_lines` by speaker."""
    nearest = dialogue_nearest_lines(spark, source, output, transcript, key_line, k)
    return nearest.groupBy("speaker").agg(count("*").alias("n_lines"))


@job
def dialogue_speaker_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    speakers: Sequence[str] = MAIN_SPEAKERS,
    training_percent: int = 95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a naive Bayes classifier, save it as `model`, and predict the speaker of each holdout line.

    The `evaluation` table compares its accuracy with a baseline that always predicts the most frequent speaker.
    """
    output = resolve_output_folder(spark, output)
    lines = (
        read_line_tokens(spark, source, speakers)
        .withColumn("features", array_distinct("tokens"))
        .drop("tokens")
    )
    split = split_holdout(materialize(lines), "line_id", training_percent, seed)
    model = NaiveBayes.fit(
        split.side("base").withColumnRenamed("speaker", "label"), f"{output}/model"
    )
    scored = model.score_lists(split.side("query"), ["line_id", "speaker"], "features")
    predictions = materialize(
        scored.withColumn("predicted_speaker", model.best_label(col("scores"))).drop(
            "scores"
        )
    )
    evaluation = predictions.agg(
        count("*").alias("n_lines"),
        avg((col("speaker") == col("predicted_speaker")).cast("int")).alias("accuracy"),
        avg(col("speaker").isin(model.labels[:1]).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    log.info(
        "held-out lines: %s",
        save_table(evaluation, f"{output}/evaluation").first().asDict(),
    )
    return predictions


def _count_terms(lines: DataFrame) -> DataFrame:
    return count_items(lines, "tokens", "term", "tf")


def _distinct_terms(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id", "speaker", explode(array_distinct("tokens")).alias("term")
    )


def _find_similar_pairs(term_sets: DataFrame, max_distance: float) -> DataFrame:
    """Return unordered pairs (`a`, `b`) of distinct term sets whose Jaccard `distance` is below `max_distance`."""
    return filter_by_distance(
        jaccard_self_join(term_sets, 1 - max_distance, pair_keys=True), max_distance
    )
