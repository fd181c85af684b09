"""Parsers for JSON events in action files and feed message payloads. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, try_variant_get, when

from kinsift.functions.records import (
    extract_json_integer,
    extract_json_string,
    with_json_object,
)
from kinsift.functions.times import from_epoch_seconds, parse_iso_timestamp

# Fields are declared as variants to preserve their JSON type: a timestamp may be a number or a string.
ACTION_SCHEMA = "time: variant, action: variant"
MESSAGE_SCHEMA = "created_at: variant, text: variant"
QUOTING_SCHEMA = "text: variant, quoted: variant"

REASON_INVALID_JSON = "not one complete JSON object"
REASON_MISSING_TEXT = "no top-level text"


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse `event_time` and `action` from each line, using null for missing or invalid values.

    Lines that are not valid JSON objects get a rejection `reason` and retain the raw `line`, which is otherwise null.
    """
    record = col("record")
    event_time = coalesce(
        from_epoch_seconds(extract_json_integer(record["time"])),
        parse_iso_timestamp(extract_json_string(record["time"])),
    )
    columns = {
        "event_time": event_time,
        "action": extract_json_string(record["action"]),
        "reason": when(record.isNull(), REASON_INVALID_JSON),
        "line": when(record.isNull(), col("line")),
    }
    return (
        with_json_object(lines, "line", ACTION_SCHEMA, "record")
        .withColumns(columns)
        .drop("record")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse top-level `text` and `created_at` from each payload. Invalid JSON or missing text gets a `reason`."""
    record = col("record")
    parsed = with_json_object(
        messages, "payload", MESSAGE_SCHEMA, "record"
    ).withColumns(
        {
            "text": extract_json_string(record["text"]),
            "created_at": parse_iso_timestamp(
                extract_json_string(record["created_at"])
            ),
        }
    )
    reason = when(record.isNull(), REASON_INVALID_JSON).when(
        col("text").isNull(), REASON_MISSING_TEXT
    )
    return parsed.withColumn("reason", reason).drop("record")


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Parse top-level `text` and nested `quoted.text` (as `quote`) from each payload. Either may be null."""
    record = col("record")
    quote = try_variant_get(record["quoted"], "$.text", "variant")
    columns = {
        "text": extract_json_string(record["text"]),
        "quote": extract_json_string(quote),
    }
    return (
        with_json_object(messages, "payload", QUOTING_SCHEMA, "record")
        .withColumns(columns)
        .drop("record")
    )
