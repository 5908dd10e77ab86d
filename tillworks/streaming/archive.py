"""Streaming jobs that archive completed messages, with or without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    current_timestamp,
    sha2,
    unhex,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import orders, revenue
from tillworks.operators.copies import drop_nearby_duplicates
from tillworks.operators.messages import prefilter_completed
from tillworks.registry import query
from tillworks.sources import deliveries, tables
from tillworks.sources.archive import (
    DATE_COLUMN,
    RECORD_KEY,
    read_archive,
    to_archive_rows,
)
from tillworks.sources.scratch import materialize
from tillworks.streaming.sinks import Destination, start_append_sink, await_termination

ARCHIVE_TRIGGER_INTERVAL = "30 seconds"

# Maximum expected delay between a message's first arrival and a duplicate.
DEDUP_WATERMARK_DELAY = "24 hours"


def start_archive(records: DataFrame, destination: Destination) -> StreamingQuery:
    """Append every completed message to the archive, including late messages and duplicates."""
    return start_append_sink(
        to_archive_rows(records),
        destination,
        DATE_COLUMN,
        interval=ARCHIVE_TRIGGER_INTERVAL,
    )


def start_deduplicated_archive(
    records: DataFrame, destination: Destination, horizon: str = DEDUP_WATERMARK_DELAY
) -> StreamingQuery:
    """Archive completed messages, dropping duplicates caused by producer retries.

    Duplicates have the same payload bytes and record timestamp. The state holds only a digest of
    each message, for `horizon` after it first arrives. The watermark uses processing time, so old
    or future timestamps cannot cause data loss; at worst, a duplicate that arrives after `horizon`
    is archived too. Nearby duplicates are dropped before the shuffle, so that a retry storm cannot
    overload a single task.
    """
    prededuplicated = drop_nearby_duplicates(
        prefilter_completed(records), ["timestamp", "value"]
    )
    hashed = prededuplicated.withColumn("digest", unhex(sha2("value", 256)))
    deduplicated = (
        to_archive_rows(hashed)
        .withColumn("arrived_at", current_timestamp())
        .withWatermark("arrived_at", horizon)
        .dropDuplicatesWithinWatermark(["digest", "timestamp"])
        .drop("digest", "arrived_at")
    )
    return start_append_sink(
        deduplicated, destination, DATE_COLUMN, interval=ARCHIVE_TRIGGER_INTERVAL
    )


def summarize_archived_offsets(archive: DataFrame) -> DataFrame:
    """Summarize the archive by topic partition. More rows than offsets indicates duplicates."""
    return archive.groupBy("topic_partition").agg(
        count("*").alias("archived_rows"),
        count_distinct("record_offset").alias("distinct_offsets"),
        F.max("record_offset").alias("last_offset"),
        orders().alias("total_transaction"),
        revenue().alias("revenue"),
    )


@query
def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive stream over the retained topic and return the archived rows."""
    destination = Destination.scratch(spark, "archive")
    await_termination(start_archive(tables.topic(data_dir).stream(spark), destination))
    return read_archive(spark, destination.table).drop(*RECORD_KEY)


@query
def stream_archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive totals after two checkpoint restarts: one halfway, one with no new data."""
    destination = Destination.scratch(spark, "archive")
    halves = deliveries.replay_in_halves(tables.topic(data_dir).replay(spark))

    await_termination(start_archive(next(halves).stream(spark), destination))
    first_run_counts = (
        read_archive(spark, destination.table).groupBy("topic_partition").count()
    )
    first_run_counts = materialize(first_run_counts)

    full_topic = next(halves)
    await_termination(start_archive(full_topic.stream(spark), destination))
    await_termination(start_archive(full_topic.stream(spark), destination))
    summary = summarize_archived_offsets(read_archive(spark, destination.table))
    return summary.join(first_run_counts, "topic_partition", "left").select(
        "topic_partition",
        zeroifnull("count").alias("first_run_rows"),
        *summary.columns[1:]
    )


@query
def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's completed messages without duplicates from producer retries."""
    destination = Destination.scratch(spark, "deduplicated")
    await_termination(
        start_deduplicated_archive(tables.topic(data_dir).stream(spark), destination)
    )
    return read_archive(spark, destination.table).select(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount",
        "event_timestamp",
        "timestamp",
    )
