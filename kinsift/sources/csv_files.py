"""Read and write CSV files with a header, in the dialect DataFrame libraries export. Text round-trips losslessly."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from kinsift.storage import replace_table

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default name for a first column with an empty header.
_UNNAMED_INDEX_COLUMN = "_c0"


def write_indexed_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV files with an unnamed row index as the first column."""
    indexed = df.select(monotonically_increasing_id().alias(""), "*")
    replace_table(
        indexed.write.format("csv").options(**_CSV_OPTIONS, emptyValue=""),
        df.sparkSession,
        folder,
    )


def read_csv_files(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with multiline fields. If `schema` is omitted, it is inferred in an extra pass."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, inferSchema=schema is None
    ).csv(folder, schema=schema)


def read_indexed_csv(
    spark: SparkSession,
    folder: str,
    string_columns: Collection[str] = (),
    preview_rows: int = 5,
) -> DataFrame:
    """Read exported CSV files with inferred types, drop their unnamed index, and log the schema and a preview.

    `string_columns` are read as strings even if every value looks like a number or a date.
    """
    inferred_schema = read_csv_files(spark, folder).schema
    fields = [
        StructField(field.name, StringType()) if field.name in string_columns else field
        for field in inferred_schema
    ]
    df = read_csv_files(spark, folder, StructType(fields)).drop(_UNNAMED_INDEX_COLUMN)
    log.info("%s has the schema %s", folder, df.schema.simpleString())
    for row in df.take(preview_rows):
        log.info("%s", row)
    return df
