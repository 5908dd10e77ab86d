"""Dead-letter table for records that decoding would drop or corrupt, kept for repair and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, isnull, length, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructType

from tillworks.functions.evaluation import with_column_computed_once
from tillworks.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    is_quoted,
    parse_json_object,
    decode_utf8,
    with_corrupt_record_field,
)
from tillworks.functions.rules import STATUSES
from tillworks.registry import query
from tillworks.schemas import PAYLOAD, RECORD, extend
from tillworks.sources import tables
from tillworks.sources.parquet import read_table
from tillworks.streaming.sinks import Destination, start_append_sink, await_termination

DEAD_LETTER_SCHEMA = extend(RECORD, reason=StringType(), value_bytes=IntegerType())

_VALIDATED_FIELDS = (
    "status",
    "quantity",
    "unit_price",
    "total_amount",
    "is_flash_sale",
)
_VALIDATION_SCHEMA = with_corrupt_record_field(
    StructType([PAYLOAD[name] for name in _VALIDATED_FIELDS])
)


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return invalid records unchanged, with the first matching reason and the payload size."""
    is_corrupt = isnotnull(f"parsed.{CORRUPT_RECORD_COLUMN}")
    has_quoted_number = " OR ".join(
        is_quoted("parsed", name, "string(value)")
        for name in ("unit_price", "total_amount")
    )
    reason = (
        when(expr("value IS NULL OR btrim(value, X'20') = X''"), "empty")
        .when(
            (isnull("parsed") | is_corrupt) & ~is_json_object(decode_utf8("value")),
            "malformed",
        )
        .when(expr(f"(parsed.status IN {STATUSES}) IS NOT TRUE"), "unknown_status")
        .when(is_corrupt | expr(has_quoted_number), "mistyped")
    )
    return (
        with_column_computed_once(
            records,
            "parsed",
            parse_json_object(decode_utf8("value"), _VALIDATION_SCHEMA),
        )
        .select(
            *RECORD.names, reason.alias("reason"), length("value").alias("value_bytes")
        )
        .filter("reason IS NOT NULL")
    )


def start_dead_letters(records: DataFrame, destination: Destination) -> StreamingQuery:
    """Append invalid records, with their raw payloads, to the dead-letter table."""
    return start_append_sink(find_invalid_records(records), destination)


@query
def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's records that are empty, malformed, mistyped or have an unknown status."""
    destination = Destination.scratch(spark, "dead-letters")
    await_termination(
        start_dead_letters(tables.topic(data_dir).stream(spark), destination)
    )
    return read_table(spark, destination.table, DEAD_LETTER_SCHEMA).drop("value")
