"""Stateful per-customer streams: running spend, sessionization and payment failure alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, session_window
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import orders, revenue, spend_segment, sum_where
from tillworks.functions.rules import (
    COMPLETED,
    FAILED,
    SALE_FIELDS,
    has_status,
    is_valid_sale,
)
from tillworks.operators import messages
from tillworks.operators.windows import (
    WATERMARK_DELAY,
    TimeWindowSpec,
    with_window_bounds,
)
from tillworks.registry import query
from tillworks.sources import deliveries, tables
from tillworks.sources.parquet import read_table
from tillworks.sources.upserts import MergeOnReadTable, make_replace_merge
from tillworks.streaming.sinks import (
    Destination,
    start_append_sink,
    start_foreach_batch_sink,
    start_window_upsert_sink,
    read_hourly_table,
    await_termination,
)

_SEGMENTS_SCHEMA = (
    "customer_id string, total_orders bigint, total_spent double, first_seen timestamp, "
    "last_seen timestamp, customer_segment string"
)
_SESSIONS_SCHEMA = (
    "customer_id string, first_seen timestamp, last_seen timestamp, message_count bigint, "
    "completed_count bigint, revenue double"
)
_BURSTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, customer_id string, message_count bigint, "
    "failed_count bigint, failed_amount double, is_active boolean"
)


def start_segments(records: DataFrame, destination: Destination) -> StreamingQuery:
    """Upsert each customer's lifetime totals and segment, including late messages.

    The totals are kept in streaming state and overwrite the stored row, so replaying a batch is
    idempotent.
    """
    sales = messages.completed(records, ["transaction_id", *SALE_FIELDS]).filter(
        is_valid_sale()
    )
    totals = sales.groupBy("customer_id").agg(
        orders().alias("total_orders"),
        revenue().alias("total_spent"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    customers = totals.withColumn("customer_segment", spend_segment("total_spent"))
    table = _get_segments_table(destination.table)
    return start_foreach_batch_sink(
        customers, destination, partial(table.write, records.sparkSession)
    )


def read_segments(spark: SparkSession, table: str) -> DataFrame:
    """Read each customer's current totals and segment."""
    return _get_segments_table(table).read(spark)


def start_sessions(
    records: DataFrame,
    destination: Destination,
    gap: str = "10 minutes",
    lateness: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each customer session once it closes after `gap` of inactivity, and evict its state."""
    sessions = (
        _decode_payment_attempts(records)
        .withWatermark("timestamp", lateness)
        .groupBy("customer_id", session_window("timestamp", gap))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("message_count"),
            count_if(has_status(COMPLETED)).alias("completed_count"),
            sum_where(has_status(COMPLETED)).alias("revenue"),
        )
    )
    return start_append_sink(sessions.drop("session_window"), destination)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read the closed sessions."""
    return read_table(spark, table, _SESSIONS_SCHEMA)


def start_failure_alerts(
    records: DataFrame,
    destination: Destination,
    window_spec: TimeWindowSpec = TimeWindowSpec("10 minutes", "5 minutes"),
    min_failures: int = 5,
) -> StreamingQuery:
    """Alert on windows in which most of a customer's payments, and at least `min_failures`, fail.

    If later successes lower the failure rate to 50% or less, the alert is kept but marked inactive.
    """
    counts = (
        window_spec.assign(_decode_payment_attempts(records))
        .groupBy("window", "customer_id")
        .agg(
            count("*").alias("message_count"),
            count_if(has_status(FAILED)).alias("failed_count"),
            sum_where(has_status(FAILED)).alias("failed_amount"),
        )
    )
    alerts = counts.filter(col("failed_count") >= min_failures).withColumn(
        "is_active", expr("2 * failed_count > message_count")
    )
    merge = make_replace_merge(["window_start", "customer_id"])
    return start_window_upsert_sink(with_window_bounds(alerts), destination, merge)


def read_failure_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read the active alerts."""
    return (
        read_hourly_table(spark, table, _BURSTS_SCHEMA)
        .filter("is_active")
        .drop("is_active")
    )


def _get_segments_table(path: str) -> MergeOnReadTable:
    return MergeOnReadTable(path, ["customer_id"], _SEGMENTS_SCHEMA)


def _decode_payment_attempts(records: DataFrame) -> DataFrame:
    decoded = messages.decode(records, ["customer_id", "status", "total_amount"])
    return decoded.filter("customer_id IS NOT NULL")


@query
def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and segment, restarting the stream halfway through the topic."""
    destination = Destination.scratch(spark, "segments")
    for topic in deliveries.replay_in_halves(tables.topic(data_dir).replay(spark)):
        await_termination(start_segments(topic.stream(spark), destination))
    return read_segments(spark, destination.table)


@query
def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic and return the closed shopping sessions."""
    destination = Destination.scratch(spark, "sessions")
    await_termination(start_sessions(tables.topic(data_dir).stream(spark), destination))
    return read_sessions(spark, destination.table)


@query
def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-customer failure bursts, e.g. from card testing or a broken payment method."""
    destination = Destination.scratch(spark, "failure-alerts")
    await_termination(
        start_failure_alerts(tables.topic(data_dir).stream(spark), destination)
    )
    return read_failure_alerts(spark, destination.table)
