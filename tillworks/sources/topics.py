"""Message topics backed by Kafka or by a Parquet table of records.

Both produce `schemas.RECORD` rows, so downstream jobs run unchanged on either.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillworks.schemas import RECORD
from tillworks.sources.parquet import read_table

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# A topic has far fewer partitions than a cluster has cores, so split large offset ranges.
_RECORDS_PER_KAFKA_TASK = 250_000


class Topic(Protocol):
    """A log of keyless messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a streaming DataFrame."""

    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all retained records as a batch DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Append the binary `value` of each row as a record."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The `spark-sql-kafka-0-10` package must be on Spark's classpath.

    `options` are passed through to the connector, e.g. credentials, or `maxOffsetsPerTrigger` to
    limit the micro-batch size.
    """

    brokers: str = "localhost:9093"
    name: str = "transactions"
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": str(_RECORDS_PER_KAFKA_TASK),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options, defaulting to `acks=all` and three retries."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(self.starting_offsets)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def replay(self, spark: SparkSession) -> DataFrame:
        options = self.read_options("earliest")
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()


def from_kafka(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to `schemas.RECORD` rows."""
    return rows.selectExpr(
        "CAST(partition AS BIGINT) AS topic_partition",
        "offset AS record_offset",
        "timestamp",
        "value",
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or directory, for snapshots or running without a broker."""

    path: str
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(RECORD)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # The streaming file source accepts a single file only as a glob pattern.
        parent, name = posixpath.split(self.path.rstrip("/"))
        return reader.parquet(posixpath.join(parent, f"{{{name}}}"))

    def replay(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages after the highest existing offset, with one topic partition per task."""
        last_offset = read_table(messages.sparkSession, self.path, RECORD).agg(
            coalesce(F.max("record_offset"), lit(-1))
        )
        first_offset = last_offset.first()[0] + 1
        offset = monotonically_increasing_id() % _ROWS_PER_TASK + first_offset
        records = messages.select(
            spark_partition_id().cast("bigint").alias("topic_partition"),
            offset.alias("record_offset"),
            date_trunc("millisecond", current_timestamp()).alias("timestamp"),
            "value",
        )
        records.write.mode("append").parquet(self.path)
