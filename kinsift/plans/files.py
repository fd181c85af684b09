"""Ingestion jobs for generic file formats: word lists, CSV exports, and binary vector and neighbor files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode
from pyspark.sql.types import StringType, StructType

from kinsift.functions.vectors import vector_checksums
from kinsift.jobs import file_job, job
from kinsift.sources.catalog import read_table
from kinsift.sources.csv_files import read_indexed_csv
from kinsift.sources.lists import parse_list_entries
from kinsift.sources.sinks import quarantine
from kinsift.sources.vector_files import read_vector_files
from kinsift.storage import resolve_output_folder, save_table


@job
def list_file_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load files with one entry per line into the `entries` lookup table, counting the occurrences of each entry."""
    grouped = parse_list_entries(read_table(spark, source, "list_lines")).groupBy(
        "file_name", "entry"
    )
    return save_table(
        grouped.agg(count("*").alias("n_lines")),
        f"{resolve_output_folder(spark, output)}/entries",
    )


@file_job
def load_indexed_csv(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Load the CSV exports in `source`, inferring the schema and dropping the unnamed index column.

    Inference picks the narrowest type that fits. Pass a DDL `schema` such as 'id bigint, name string' to select
    columns and widen their types, so that the output schema does not depend on the data.
    """
    if schema is None:
        return read_indexed_csv(spark, source)
    target_schema = StructType.fromDDL(schema)
    df = read_indexed_csv(
        spark,
        source,
        [field.name for field in target_schema if field.dataType == StringType()],
    )
    return df.select(*(col(field.name).cast(field.dataType) for field in target_schema))


@file_job
def load_vector_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the `.fvecs` files in `source` into the `vectors` table and return checksums for each record.

    Truncated records and records with a mismatched dimension are reported in `quarantine`.
    """
    output = resolve_output_folder(spark, output)
    records = _read_valid_records(spark, source, "fvecs", output)
    vectors = save_table(
        records.select("record_no", "width", col("values").alias("vec")),
        f"{output}/vectors",
    )
    return vectors.withColumn("sums", vector_checksums("vec")).select(
        "record_no", "width", "sums.*"
    )


@file_job
def load_neighbor_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the `.ivecs` nearest-neighbor lists in `source` into the `ground_truth` table, preserving their order."""
    output = resolve_output_folder(spark, output)
    neighbors = _read_valid_records(spark, source, "ivecs", output).select(
        "record_no", posexplode("values")
    )
    ground_truth = neighbors.select(
        col("record_no").alias("query_no"),
        (col("pos") + 1).alias("rank"),
        col("col").cast("bigint").alias("neighbor_no"),
    )
    return save_table(ground_truth, f"{output}/ground_truth")


def _read_valid_records(
    spark: SparkSession, folder: str, extension: str, output: str
) -> DataFrame:
    records = read_vector_files(spark, folder, extension)
    return quarantine(
        records, ["path", "byte_offset", "record_no", "width"], f"{output}/quarantine"
    )
