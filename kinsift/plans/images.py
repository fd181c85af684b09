"""Jobs for an image collection in which each image is represented as a bag of visual words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    size,
    when,
)

from kinsift.functions.bags import minmax, to_set_bag
from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.jobs import job
from kinsift.operators.copies import DeduplicatedBags
from kinsift.operators.counting import collect_bags, count_items
from kinsift.operators.minhash_index import MinHashIndex, MinHashParams
from kinsift.operators.ranking import number_rows
from kinsift.operators.set_join import (
    assign_ids_by_frequency,
    jaccard_join,
    jaccard_self_join,
)
from kinsift.session import run_in_parallel
from kinsift.sources.catalog import read_repartitioned, read_table
from kinsift.sources.images import (
    filter_feature_files,
    parse_features,
    parse_queries,
    photo_name,
)
from kinsift.storage import materialize, resolve_output_folder, save_table


def read_images(spark: SparkSession, source: str) -> DataFrame:
    """Return `image_id` and `words` (sorted ascending) for each image, including images with no words."""
    return parse_features(read_repartitioned(spark, source, "image_files")).select(
        "image_id", "words"
    )


def read_queries(spark: SparkSession, source: str) -> DataFrame:
    """Return `query_path`, `image_id` and `words` for each query file. `words` is null if the image is missing."""
    files = read_table(spark, source, "image_files")
    queries = parse_queries(files)
    queried_files = filter_feature_files(files).join(
        queries.select("image_id").distinct(), "image_id", "left_semi"
    )
    return queries.join(parse_features(queried_files), "image_id", "left").select(
        "query_path", "image_id", "words"
    )


@job
def image_feature_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the feature files into the `image_words` table, writing lines without a word ID to `quarantine`."""
    output = resolve_output_folder(spark, output)
    images = materialize(
        parse_features(read_repartitioned(spark, source, "image_files"))
    )
    bad_lines = images.select(
        "path", explode("bad_lines").alias("line"), lit("no word id").alias("reason")
    )
    save_table(bad_lines, f"{output}/quarantine")
    word_counts = _count_words(images).withColumn("photo_name", photo_name("image_id"))
    return save_table(word_counts, f"{output}/image_words")


@job
def image_query_load(spark: SparkSession, source: str) -> DataFrame:
    """Read the query files and report whether each referenced image exists and how many distinct words it has."""
    has_image = col("words").isNotNull()
    n_words = when(has_image, size(array_distinct("words"))).otherwise(0)
    return (
        read_queries(spark, source)
        .withColumns({"has_image": has_image, "n_words": n_words})
        .drop("words")
    )


@job
def image_word_universe(spark: SparkSession, source: str) -> DataFrame:
    """Count the images and features for each visual word in the collection."""
    grouped = _count_words(read_images(spark, source)).groupBy("word_id")
    return grouped.agg(
        count("*").alias("n_images"), F.sum("n_features").alias("n_features")
    )


@job
def image_similar_pairs(
    spark: SparkSession, source: str, threshold: float = 0.25
) -> DataFrame:
    """Find all image pairs with a Jaccard similarity of at least `threshold`, and add their MinMax similarity."""
    deduplicated = DeduplicatedBags.collapse(
        _to_frequency_ordered_bags(read_images(spark, source))
    )
    pairs = jaccard_self_join(
        deduplicated.distinct, threshold, with_self=col("n_copies") > 1
    )
    pairs = deduplicated.expand(
        pairs.withColumn("minmax", minmax(col("a.bag"), col("b.bag")))
    )
    return pairs.select(
        col("a.id").alias("image_a"), col("b.id").alias("image_b"), *pairs.columns[2:]
    )


@job
def image_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_tables: int = 100,
    key_length: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and save a MinHash `index` of all images, then rank all retrieved images for each query file.

    Query files that do not reference an image in the collection are reported in `missing_queries`.
    """
    output = resolve_output_folder(spark, output)
    images = _to_word_sets(read_images(spark, source), "image_id")
    index, queries = run_in_parallel(
        spark,
        lambda: MinHashIndex.build(
            images,
            f"{output}/index",
            MinHashParams("jaccard", n_tables, key_length, seed),
        ),
        lambda: materialize(read_queries(spark, source)),
    )
    save_table(
        queries.filter(col("words").isNull()).drop("words"), f"{output}/missing_queries"
    )
    matches = index.matches(_to_word_sets(queries.dropna(), "query_path"))
    return _rank_photos(matches.toDF("query_path", "image_id", "jaccard"))


@job
def image_busiest_query(
    spark: SparkSession, source: str, threshold: float = 0.25
) -> DataFrame:
    """Find the query file with the most matches at a Jaccard similarity of at least `threshold`, and rank them."""
    deduplicated = DeduplicatedBags.collapse(
        _to_frequency_ordered_bags(read_images(spark, source), binary=True)
    )
    queries = parse_queries(read_table(spark, source, "image_files")).withColumnRenamed(
        "image_id", "id"
    )
    first_paths = (
        queries.join(deduplicated.members, "id")
        .groupBy("bag_key")
        .agg(F.min("query_path").alias("query_path"))
    )
    matches = jaccard_join(
        deduplicated.distinct,
        deduplicated.distinct.join(first_paths, "bag_key"),
        threshold,
    )
    matches = materialize(
        matches.select("b.query_path", "a.bag_key", "a.n_copies", "jaccard")
    )
    match_counts = matches.groupBy("query_path").agg(
        F.sum("n_copies").alias("n_matches")
    )
    top_query = match_counts.orderBy(desc("n_matches"), "query_path").limit(1)
    photos = matches.join(broadcast(top_query), "query_path").join(
        deduplicated.members, "bag_key"
    )
    return _rank_photos(
        photos.select("query_path", col("id").alias("image_id"), "jaccard")
    )


def _count_words(images: DataFrame) -> DataFrame:
    return count_items(
        images.select("image_id", "words"), "words", "word_id", "n_features"
    )


def _to_word_sets(df: DataFrame, id_col: str) -> DataFrame:
    with_distinct_words = with_column_evaluated_once(
        df, "distinct_words", array_distinct("words")
    )
    return with_distinct_words.select(
        col(id_col).alias("id"), to_set_bag(col("distinct_words")).alias("bag")
    )


def _to_frequency_ordered_bags(images: DataFrame, binary: bool = False) -> DataFrame:
    """Return `id` and `bag` for each non-empty image, with word IDs reassigned so joins start from the rarest words."""
    word_counts = assign_ids_by_frequency(
        _count_words(materialize(images)), "word_id", "element"
    )
    return collect_bags(
        word_counts, ["image_id"], "element", None if binary else "n_features"
    ).toDF("id", "bag")


def _rank_photos(matches: DataFrame) -> DataFrame:
    ranked = number_rows(matches, [desc("jaccard"), "image_id"], ["query_path"])
    return ranked.select(
        "query_path",
        "image_id",
        photo_name("image_id").alias("photo_name"),
        "jaccard",
        col("rank").cast("int"),
    )
