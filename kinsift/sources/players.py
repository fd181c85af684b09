"""Parsers that read player CSV lines either as CSV records or as plain comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, split, when

from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.functions.records import (
    split_csv_fields,
    is_complete_csv_record,
    unquote_csv_field,
)
from kinsift.functions.text import parse_int

# CSV field names, in file order.
FIELDS = (
    "player_id",
    "player_url",
    "short_name",
    "long_name",
    "age",
    "dob",
    "height_cm",
    "weight_kg",
    "nationality",
    "club",
    "overall",
    "potential",
    "value_eur",
    "wage_eur",
    "player_positions",
    "preferred_foot",
)
NUMBER_TYPES = {
    "age": "int",
    "height_cm": "int",
    "weight_kg": "int",
    "overall": "int",
    "value_eur": "bigint",
}

RECORD_COLUMNS = (
    "short_name",
    "age",
    "height_cm",
    "weight_kg",
    "nationality",
    "club",
    "value_eur",
    "preferred_foot",
)
PLAIN_COLUMNS = (
    "short_name",
    "age",
    "height_cm",
    "weight_kg",
    "nationality",
    "club",
    "overall",
)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines as CSV records into `line_id` and `RECORD_COLUMNS`, skipping header rows at any position.

    Empty fields and invalid numbers become null. Malformed records retain the raw `line` and get a rejection `reason`.
    """
    with_fields = with_column_evaluated_once(lines, "fields", split_csv_fields("line"))
    values = {
        name: unquote_csv_field(get("fields", FIELDS.index(name)))
        for name in (FIELDS[0], *RECORD_COLUMNS)
    }
    reason = when(~is_complete_csv_record("line", "fields"), "unclosed quote").when(
        size("fields") != len(FIELDS), f"not {len(FIELDS)} fields"
    )
    records = with_fields.filter(~values[FIELDS[0]].eqNullSafe(FIELDS[0]))
    return _with_rejection_reason(
        records, [_cast_field(values[name], name) for name in RECORD_COLUMNS], reason
    )


def parse_plain_lines(lines: DataFrame) -> DataFrame:
    """Split lines on every comma, ignoring quoting, into `line_id` and `PLAIN_COLUMNS`.

    The first line is treated as the header, and all lines equal to it are skipped. Lines with too few fields or an
    invalid number retain the raw `line` and get a rejection `reason`.
    """
    header = lines.select("line_id", "line").orderBy("line_id").first()
    data_lines = lines.filter(col("line") != header.line) if header else lines
    values = {
        name: _cast_field(get("fields", FIELDS.index(name)), name)
        for name in PLAIN_COLUMNS
    }
    reason = when(
        size("fields") <= max(map(FIELDS.index, PLAIN_COLUMNS)), "too few fields"
    )
    for name in PLAIN_COLUMNS:
        if name in NUMBER_TYPES:
            reason = reason.when(values[name].isNull(), f"{name} is not a whole number")
    return _with_rejection_reason(
        with_column_evaluated_once(data_lines, "fields", split("line", ",")),
        list(values.values()),
        reason,
    )


def _cast_field(value: Column, name: str) -> Column:
    return (
        parse_int(value).cast(NUMBER_TYPES[name]) if name in NUMBER_TYPES else value
    ).alias(name)


def _with_rejection_reason(
    lines: DataFrame, columns: list[Column], reason: Column
) -> DataFrame:
    validated = lines.select("line_id", *columns, "line", reason.alias("reason"))
    return validated.withColumn("line", when(col("reason").isNotNull(), col("line")))
