"""The live dashboard: the archive and the sliding-window category metrics, run as one job."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import messages
from tillworks.operators.windows import METRIC_FIELDS, TimeWindowSpec, category_metrics
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.archive import read_archive
from tillworks.sources.scratch import persisted
from tillworks.sources.topics import Topic
from tillworks.sources.upserts import make_replace_merge
from tillworks.streaming.archive import start_archive
from tillworks.streaming.metrics import METRICS_KEY, read_metrics
from tillworks.streaming.sinks import (
    Destination,
    start_foreach_batch_sink,
    upsert_by_hour,
)

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 10

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Dashboard:
    """The two running streams. Each tracks its own offsets, so neither blocks the other."""

    archive: StreamingQuery
    metrics: StreamingQuery

    def wait(self) -> None:
        """Block until both streams terminate. If one fails, stop the other and raise the error."""
        try:
            running = [self.archive, self.metrics]
            while running:
                running = [
                    stream
                    for stream in running
                    if not stream.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both streams."""
        try:
            self.archive.stop()
        finally:
            self.metrics.stop()


def log_changes(changes: DataFrame) -> None:
    """Log up to `MAX_DISPLAY_ROWS` groups changed in a micro-batch."""
    for row in changes.take(MAX_DISPLAY_ROWS):
        log.info("Changed: %s", row.asDict())


def print_changes(changes: DataFrame) -> None:
    """Print a table of up to `MAX_DISPLAY_ROWS` groups changed in a micro-batch."""
    changes.show(MAX_DISPLAY_ROWS, truncate=False)


def start_dashboard(
    spark: SparkSession,
    topic: Topic,
    archive: Destination,
    metrics: Destination,
    window_spec: TimeWindowSpec = TimeWindowSpec(),
    display: Callable[[DataFrame], None] = log_changes,
) -> Dashboard:
    """Start both streams. If startup fails, stop any stream already started and re-raise."""

    def process_batch(changes: DataFrame, _: int) -> None:
        with persisted(changes):
            upsert_by_hour(
                spark, changes, metrics.table, make_replace_merge(METRICS_KEY)
            )
            display(changes)

    try:
        with ExitStack() as cleanup:
            records = topic.stream(spark)
            archive_query = start_archive(records, archive)
            cleanup.callback(archive_query.stop)
            aggregates = category_metrics(
                messages.completed(records, METRIC_FIELDS), window_spec
            )
            dashboard = Dashboard(
                archive_query,
                start_foreach_batch_sink(aggregates, metrics, process_batch),
            )
            cleanup.pop_all()
    except Exception:
        log.exception("The dashboard could not start")
        raise
    return dashboard


def with_archive_row_counts(
    metrics: DataFrame,
    archive: DataFrame,
    window_spec: TimeWindowSpec = TimeWindowSpec(),
) -> DataFrame:
    """Add the archive's row count per window and category to the metrics, for reconciliation."""
    archive_counts = (
        window_spec.assign(archive)
        .groupBy(expr("struct(window.start AS window_start, product_category) AS key"))
        .count()
    )
    return metrics.join(
        archive_counts, struct(*METRICS_KEY) == col("key"), "left"
    ).select(*metrics.columns, zeroifnull("count").alias("archived_rows"))


@query
def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's final metrics for the retained topic, with archive row counts."""
    archive = Destination.scratch(spark, "archive")
    metrics = Destination.scratch(spark, "metrics")
    start_dashboard(spark, tables.topic(data_dir), archive, metrics).wait()
    archived = read_archive(spark, archive.table)
    return with_archive_row_counts(read_metrics(spark, metrics.table), archived)
