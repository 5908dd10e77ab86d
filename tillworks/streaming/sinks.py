"""Streaming sinks: output tables, triggers, checkpoints and state store configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.functions.times import hour_label
from tillworks.session import local_defaults, using_defaults
from tillworks.sources.parquet import PARTITIONED_WRITE_DEFAULTS, read_table
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.upserts import MergeFunction, upsert

DEFAULT_TRIGGER_INTERVAL = "10 seconds"

# Tables keyed by a time window are partitioned by hour to limit how much an upsert rewrites.
_HOUR_PARTITION_COLUMN = "hour"

_STATE_STORE_DEFAULTS = {
    # RocksDB lets state exceed the heap size, and changelog checkpointing keeps commits fast.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle to reduce skew from high-volume customers.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Destination:
    """Output table, checkpoint location and trigger settings for a streaming query.

    A long-running query triggers at `interval`, or at the job's default if unset. With
    `until_drained`, the query processes all available input and then stops.
    """

    table: str
    checkpoint: str
    interval: str | None = None
    until_drained: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Destination":
        """Create a destination in the shared scratch directory for an `availableNow` run."""
        scratch_dir = create_scratch_dir(spark, purpose)
        return cls(
            f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", until_drained=True
        )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        interval: str = DEFAULT_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start a query with this checkpoint and trigger. Session config overrides the defaults.

        The query is named after its table, so the session rejects a second writer to that table.
        """
        writer = writer.queryName(self.table).option(
            "checkpointLocation", self.checkpoint
        )
        if self.until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval or interval)
        # The query copies the session config at startup, so the defaults can be reverted afterwards.
        defaults = {
            **_STATE_STORE_DEFAULTS,
            **PARTITIONED_WRITE_DEFAULTS,
            **local_defaults(spark),
        }
        with using_defaults(spark, defaults):
            return writer.start()


def start_append_sink(
    df: DataFrame,
    destination: Destination,
    *partition_columns: str,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once. Readers see only committed files."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy(*partition_columns)
    )
    return destination.start(
        df.sparkSession, writer.option("path", destination.table), interval
    )


def start_foreach_batch_sink(
    df: DataFrame,
    destination: Destination,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch's new or updated rows and its batch ID.

    A failed batch is retried with the same rows and ID, so `write_batch` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return destination.start(df.sparkSession, writer)


def upsert_by_hour(
    spark: SparkSession,
    updates_df: DataFrame,
    table: str,
    merge: MergeFunction,
    time: str = "window_start",
) -> None:
    """Upsert rows into a table partitioned by the hour of the `time` column."""
    upsert(
        spark,
        updates_df.withColumn(_HOUR_PARTITION_COLUMN, hour_label(time)),
        table,
        _HOUR_PARTITION_COLUMN,
        merge,
    )


def start_window_upsert_sink(
    df: DataFrame, destination: Destination, merge: MergeFunction
) -> StreamingQuery:
    """Start a query that upserts updated window aggregates into the destination table."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_by_hour(df.sparkSession, batch_df, destination.table, merge)

    return start_foreach_batch_sink(df, destination, upsert_batch)


def read_hourly_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a table partitioned by hour and drop the partition column."""
    return read_table(spark, table, schema).drop(_HOUR_PARTITION_COLUMN)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates. Raise if it fails, and stop it if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
