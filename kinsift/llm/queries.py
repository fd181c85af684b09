"""Queries that run each operator on a source's `documents`, `embeddings` or `labels` and return a compact report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from kinsift.llm.byte_bpe import ByteBpe, read_ranks
from kinsift.llm.expressions import null_to_empty
from kinsift.llm.fingerprints import OrderMinHash, to_hex
from kinsift.llm.jaccard_join import find_near_duplicate_groups
from kinsift.llm.language_model import LanguageModel
from kinsift.llm.licenses import UNKNOWN, scan_licenses
from kinsift.llm.maxent import MaxEntParams
from kinsift.llm.mixing import MixParams, mix_sources
from kinsift.llm.prefixes import JoinParams
from kinsift.llm.quality import SubwordParams, fit_quality_model, score_quality
from kinsift.llm.sharding import write_shards
from kinsift.llm.token_files import TokenFileParams, TokenFiles
from kinsift.llm.top_k import TopKParams, exact_top_k
from kinsift.operators.partitioning import repartition_if_needed
from kinsift.sources.catalog import table_path
from kinsift.storage import resolve_output_folder


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if there are too few files to use all cores."""
    return repartition_if_needed(spark.read.parquet(table_path(source, "documents")))


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the `labels` table."""
    return spark.read.parquet(table_path(source, "labels"))


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. Null ids are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def document_fingerprints(
    spark: SparkSession, source: str, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    return read_documents(spark, source).select(
        "doc_id", to_hex(scheme.signature("text")).alias("fingerprint")
    )


def document_copy_groups(
    spark: SparkSession, source: str, join: JoinParams = JoinParams()
) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, source), join)


def with_tokenizer_round_trip(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Add packed `token_ids`, `n_tokens`, and SHA-256 digests of the ids and of the decoded text."""
    tokenizer = ByteBpe(
        docs.sparkSession,
        read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_folder)),
    )
    return docs.withColumn("token_ids", tokenizer.round_trip("text")).withColumns(
        {
            "token_ids": col("token_ids.ids"),
            "n_tokens": expr("octet_length(token_ids.ids) div 4"),
            "ids_sha256": sha2("token_ids.ids", 256),
            "decoded_sha256": sha2("token_ids.decoded", 256),
        }
    )


def document_token_digests(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests of the token ids and the decoded text."""
    encoded_df = with_tokenizer_round_trip(
        read_documents(spark, source), tokenizer_folder
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def embedding_neighbors(
    spark: SparkSession,
    source: str,
    query_every: int = 50,
    search: TopKParams = TopKParams(),
) -> DataFrame:
    """Find the exact top-k neighbors of embeddings whose id is a multiple of `query_every`, quantized to 1/256."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * 256))

    embeddings = spark.read.parquet(table_path(source, "embeddings"))
    vectors = embeddings.select("vec_id", transform("embedding", quantize).alias("vec"))
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return exact_top_k(queries, vectors, search)


def document_likelihoods(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: MaxEntParams = MaxEntParams(),
) -> DataFrame:
    """Train a maximum-entropy language model on 90% of the documents and score all of them."""
    docs = read_documents(spark, source)
    is_held_out = is_in_fold(0, 10)
    language_model = LanguageModel.train(
        docs.filter(~is_held_out),
        f"{resolve_output_folder(spark, output)}/language_model",
        model,
    )
    train_tokens = lit(language_model.train_tokens).cast("bigint").alias("train_tokens")
    columns = (
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return language_model.score(docs).select(*columns)


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document (null if none) and the identifiers of the matching sentences."""
    identifiers = col("license_sentences.identifier")
    return scan_licenses(read_documents(spark, source)).select(
        "doc_id",
        nullif(array_join("licenses", ","), lit("")).alias("licenses"),
        size("findings").alias("n_findings"),
        array_join(identifiers, " ").alias("sentence_ids"),
        (size(identifiers) - size(array_remove(identifiers, UNKNOWN))).alias(
            "n_unknown"
        ),
    )


def document_shards(
    spark: SparkSession, source: str, output: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Shuffle the documents into shard directories balanced by row count, and return a manifest of the written rows."""
    sharded_df = write_shards(
        read_documents(spark, source),
        f"{resolve_output_folder(spark, output)}/shards",
        n_shards,
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("bigint") + 1).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_mixture(
    spark: SparkSession, source: str, mixture: MixParams = MixParams()
) -> DataFrame:
    """Sample a training stream that rebalances the document sources using temperature sampling."""
    mixed_df = mix_sources(read_documents(spark, source), mixture)
    return mixed_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "slot"
    )


def document_quality(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: SubwordParams = SubwordParams(),
) -> DataFrame:
    """Fit a quality classifier on 75% of the labels, save it, and score every document."""
    docs = read_documents(spark, source)
    is_held_out = is_in_fold(2, 4)
    classifier = fit_quality_model(
        docs, read_labels(spark, source).filter(~is_held_out), model
    )
    classifier.save(f"{resolve_output_folder(spark, output)}/quality_model")
    return score_quality(docs, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token ids to seekable Zstandard files, then read back each document's offset and checksum."""
    token_files = TokenFiles.write(
        spark.read.parquet(table_path(source, "documents")),
        f"{resolve_output_folder(spark, output)}/corpus",
        get_tokenizer_path("word_bpe_49k.json", tokenizer_folder),
        TokenFileParams(end_id=1, wordwise=True, caseless=True, stops=".,;:!?)"),
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
