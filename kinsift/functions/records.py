"""Strict parsing of single-line JSON and CSV records, so that malformed lines can be detected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    schema_of_variant,
    sha2,
    size,
    when,
)

from kinsift.functions.evaluation import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse the top-level fields in `schema` into a struct column; null unless the input is exactly one JSON object.

    `from_json` ignores trailing content after an object. To detect it, the input is wrapped in an array with a
    sentinel element, and is valid only if parsing succeeds and the sentinel directly follows it. The sentinel contains
    the input's own SHA-256, so the input cannot spoof it.
    """
    wrapped = concat(
        lit('{"items":['), json_col, lit(',{"_closing":"'), col("_seal"), lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{schema}, _closing: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    items = col("_parsed.items")
    has_sentinel = get(items, 1)["_closing"] == col("_seal")
    is_valid = col("_parsed.corrupt").isNull() & (size(items) == 2) & has_sentinel
    record = when(is_valid, get(items, 0).dropFields("_closing"))
    parsed_df = with_column_evaluated_once(
        with_column_evaluated_once(df, "_seal", sha2(json_col, 256)), "_parsed", parsed
    )
    return parsed_df.withColumn(output_col, record).drop("_seal", "_parsed")


def extract_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def extract_json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV record into fields, preserving quotes and stopping at the first improperly closed quoted field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def is_complete_csv_record(line: Column | str, fields: Column | str) -> Column:
    """Check whether `split_csv_fields` consumed the entire line."""
    return octet_length(array_join(fields, ",")) == octet_length(line)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
