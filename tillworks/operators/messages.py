"""Serialize and deserialize transactions as JSON, in both batch and streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tillworks.functions.evaluation import with_column_computed_once
from tillworks.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    may_contain,
    parse_json_object,
    typed_field_exprs,
    decode_utf8,
    with_corrupt_record_field,
    to_json_object,
)
from tillworks.functions.rules import COMPLETED, has_status
from tillworks.schemas import PAYLOAD, TRANSACTION


def parse_column(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a string or binary JSON column and prepend its fields to the existing columns."""
    parsed = df.withColumn(
        "parsed",
        parse_json_object(decode_utf8(column), with_corrupt_record_field(schema)),
    )
    corrupt_record = expr(f"parsed.{CORRUPT_RECORD_COLUMN}")
    valid_record = when(
        corrupt_record.isNull() | is_json_object(corrupt_record), expr("parsed")
    )
    return with_column_computed_once(parsed, "parsed", valid_record).selectExpr(
        *typed_field_exprs("parsed", f"string({column})", schema), *df.columns
    )


def decode(
    records: DataFrame, fields: Sequence[str] = tuple(PAYLOAD.names)
) -> DataFrame:
    """Add payload fields to topic records. Only the requested fields are parsed."""
    return parse_column(
        records, "value", StructType([PAYLOAD[name] for name in dict.fromkeys(fields)])
    )


def prefilter_completed(records: DataFrame) -> DataFrame:
    """Prefilter for completed messages without parsing. Allows false positives, not false negatives."""
    return records.filter(may_contain("value", COMPLETED))


def completed(
    records: DataFrame, fields: Sequence[str] = tuple(PAYLOAD.names)
) -> DataFrame:
    """Return the decoded messages for completed payments.

    The streaming path checks only the status, so unlike curated sales these may have a negative
    amount or no customer. Malformed records have no status and are dropped.
    """
    decoded = decode(prefilter_completed(records), [*fields, "status"])
    return decoded.filter(has_status(COMPLETED)).drop("value")


def is_non_blank() -> Column:
    """Return whether the `line` column contains a non-whitespace character."""
    return col("line").rlike(r"\S")


def decode_lines(
    lines: DataFrame, fields: Sequence[str] = tuple(TRANSACTION.names)
) -> DataFrame:
    """Parse stored JSON lines and add the requested transaction fields as columns."""
    return parse_column(
        lines, "line", StructType([TRANSACTION[name] for name in fields])
    )


def encode(events: DataFrame) -> DataFrame:
    """Serialize each row as a keyless message whose `value` holds all columns as UTF-8 JSON."""
    return events.select(to_json_object(events.schema).cast("binary").alias("value"))
