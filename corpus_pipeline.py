"""Build a tokenized training mixture from raw documents: quality filtering, deduplication, mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinsift.llm.jaccard_join import drop_near_duplicates
from kinsift.llm.mixing import resample_sources
from kinsift.llm.quality import fit_quality_model, filter_by_quality
from kinsift.llm.queries import read_documents, read_labels, with_tokenizer_round_trip
from kinsift.operators.partitioning import repartition_if_needed
from kinsift.sources.catalog import table_path
from kinsift.storage import resolve_output_folder, require_empty_path, save_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labeled documents in `sf_dir`.

    Null text is treated as empty. If there are no usable labels, all documents are dropped.
    """
    return filter_by_quality(
        repartition_if_needed(docs),
        fit_quality_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return drop_near_duplicates(repartition_if_needed(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the token count. Null counts as its own source."""
    return resample_sources(repartition_if_needed(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with byte-level BPE token ids and digests of the ids and the decoded text.

    Null text is treated as empty.
    """
    return with_tokenizer_round_trip(repartition_if_needed(docs)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_copies", deduplicate),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, saving each stage under its name in a new `output` directory.

    Text is not truncated, extra columns are passed through, and empty input produces an empty result.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    output_dir = resolve_output_folder(spark, output)
    require_empty_path(spark, output_dir)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
