"""Merge-on-read ledger with one current row per transaction, upserted from messages.

Each row tracks its source record and is replaced only by a later one, so merges are idempotent and
independent of message order.

A merge writes only its own messages, as a delta version. Readers apply the deltas to the latest
base snapshot, and periodic compaction merges them into a new snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.operators import messages
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.skew import fits_broadcast
from tillworks.registry import query
from tillworks.sources import files, tables
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.versions import new_version, list_published_versions

MERGES_PER_COMPACTION = 100

_ID_COLUMN = "transaction_id"
_FIELDS = ("customer_id", "total_amount", "status", "transaction_date")
_HISTORY_PRECEDENCE = ("transaction_date", "status", "total_amount", "customer_id")
_RECORD_PRECEDENCE = ("updated_at", "topic_partition", "record_offset")
_SCHEMA = (
    "transaction_id string, customer_id string, total_amount double, status string, "
    "transaction_date string, updated_at timestamp, topic_partition bigint, record_offset bigint, "
    "in_history boolean"
)


def start_ledger(transactions: DataFrame, path: str) -> None:
    """Initialize or reset the ledger from the history, keeping each transaction's latest row."""
    deduplicated = _deduplicate_by_id(
        transactions.select("transaction_id", *_FIELDS), _HISTORY_PRECEDENCE
    )
    with new_version(transactions.sparkSession, path) as version_dir:
        deduplicated.withColumn("in_history", lit(True)).write.parquet(
            f"{version_dir}/whole"
        )


def upsert_messages(
    records: DataFrame, path: str, merges_per_fold: int = MERGES_PER_COMPACTION
) -> None:
    """Upsert each transaction's latest message, including nulls, unless a later one is stored."""
    spark = records.sparkSession
    _, delta_paths = _get_base_and_delta_paths(spark, path)
    decoded = messages.decode(records, [_ID_COLUMN, *_FIELDS]).withColumnRenamed(
        "timestamp", "updated_at"
    )
    updates = decoded.select(_ID_COLUMN, *_FIELDS, *_RECORD_PRECEDENCE)
    with new_version(spark, path) as version_dir:
        _deduplicate_by_id(updates, _RECORD_PRECEDENCE).write.parquet(
            f"{version_dir}/changes"
        )
    if len(delta_paths) + 1 >= merges_per_fold:
        compact_ledger(spark, path)


def compact_ledger(spark: SparkSession, path: str) -> None:
    """Write the current rows as a new base snapshot. All earlier versions can then be expired."""
    with new_version(spark, path) as version_dir:
        _read_merged(spark, path).write.parquet(f"{version_dir}/whole")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows, marked as kept from the history or updated/inserted by a message."""
    merge_action = (
        when(isnull("updated_at"), "kept")
        .when(col("in_history"), "updated")
        .otherwise("inserted")
    )
    return _read_merged(spark, path).select(
        "transaction_id", *_FIELDS, "updated_at", merge_action.alias("merge_action")
    )


def _get_base_and_delta_paths(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the paths of the latest base snapshot and the deltas written after it."""
    delta_paths = []
    for version_dir in reversed(list_published_versions(spark, path)):
        if files.exists(spark, f"{version_dir}/whole"):
            return f"{version_dir}/whole", delta_paths
        delta_paths.append(f"{version_dir}/changes")
    raise FileNotFoundError(f"no ledger has been started under {path}")


def _read_merged(spark: SparkSession, path: str) -> DataFrame:
    base_path, delta_paths = _get_base_and_delta_paths(spark, path)
    base = spark.read.schema(_SCHEMA).parquet(base_path)
    if not delta_paths:
        return base
    deltas = spark.read.schema(_SCHEMA).parquet(*delta_paths)
    latest_updates = (
        _deduplicate_by_id(deltas, _RECORD_PRECEDENCE) if delta_paths[1:] else deltas
    )

    # Structs compare field by field, nulls first, so any message supersedes a history row.
    row_version = struct(*_RECORD_PRECEDENCE, *_FIELDS)
    existing = base.select(_ID_COLUMN, "in_history", row_version.alias("stored"))
    incoming = latest_updates.select(_ID_COLUMN, row_version.alias("offered"))
    if fits_broadcast(deltas):
        # A full outer join cannot use a broadcast hash join. Split it into a left join and an
        # anti join to avoid shuffling the base snapshot.
        matched_ids = existing.select(_ID_COLUMN).join(
            broadcast(incoming), _ID_COLUMN, "left_semi"
        )
        joined = existing.join(broadcast(incoming), _ID_COLUMN, "left").unionByName(
            incoming.join(broadcast(matched_ids), _ID_COLUMN, "left_anti"),
            allowMissingColumns=True,
        )
    else:
        joined = existing.join(incoming, _ID_COLUMN, "full")
    return joined.withColumn("current", greatest("stored", "offered")).selectExpr(
        _ID_COLUMN, "current.*", "in_history IS TRUE AS in_history"
    )


def _deduplicate_by_id(df: DataFrame, precedence: tuple[str, ...]) -> DataFrame:
    rows_with_id = df.filter("transaction_id IS NOT NULL")
    order_by = [desc(column) for column in precedence]
    return top_n_per_group(rows_with_id, ["transaction_id"], order_by, 1).drop(
        "position"
    )


@query
def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages over the history and return each transaction's current state."""
    path = create_scratch_dir(spark, "ledger")
    start_ledger(tables.transactions(spark, data_dir), path)
    upsert_messages(tables.topic(data_dir).replay(spark), path)
    return read_ledger(spark, path)
