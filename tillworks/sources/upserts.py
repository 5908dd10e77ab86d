"""Upsert rows into Parquet tables. Each table supports only one writer at a time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, max_by, pmod

from tillworks.operators.ranking import top_n_per_group
from tillworks.sources import files
from tillworks.sources.parquet import (
    build_partition_filter,
    overwrite_table,
    read_table,
    write_folders,
)
from tillworks.sources.scratch import persisted

# Takes the affected partitions' existing rows and the changes, and returns their new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Holds the ID of the micro-batch that last updated a row.
LAST_BATCH_COLUMN = "last_batch"


def make_replace_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that replaces rows with matching keys and inserts the rest."""
    return lambda existing, changes: _anti_join_on_keys(
        existing, changes, keys
    ).unionByName(changes)


def make_additive_merge(
    keys: Sequence[str], additive_columns: Sequence[str]
) -> MergeFunction:
    """Like `make_replace_merge`, but `additive_columns` hold increments to the existing values.

    Rows must have `LAST_BATCH_COLUMN`, so that a replayed batch skips rows it has already updated.
    """

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        unapplied = _anti_join_on_keys(changes, existing, [*keys, LAST_BATCH_COLUMN])
        agg_exprs = [
            (
                F.sum(column)
                if column in additive_columns
                else max_by(column, LAST_BATCH_COLUMN)
            ).alias(column)
            for column in changes.columns
            if column not in keys
        ]
        return existing.unionByName(unapplied).groupBy(*keys).agg(*agg_exprs)

    return merge


def with_batch_id(changes: DataFrame, number: int) -> DataFrame:
    """Tag changes with the ID of the batch that produced them."""
    return changes.withColumn(LAST_BATCH_COLUMN, lit(number).cast("bigint"))


def upsert(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    partition_column: str,
    merge: MergeFunction,
) -> None:
    """Merge `changes` into a table, rewriting only the affected partitions.

    Spark cannot replace a directory atomically, so the merged rows are staged first. If the job is
    interrupted during the commit, the next call completes it.
    """
    staging_dir = f"{path}/_staged/rows"

    def overwrite_partitions(rows: DataFrame) -> None:
        write_folders(
            rows,
            path,
            partition_column,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def commit_staged(staged: DataFrame) -> None:
        overwrite_partitions(staged)
        files.move(spark, f"{staging_dir}/_PENDING", f"{staging_dir}/_APPLIED")

    if not files.exists(spark, path):
        overwrite_partitions(merge(read_table(spark, path, changes.schema), changes))
        return
    if files.exists(spark, f"{staging_dir}/_PENDING"):
        commit_staged(spark.read.parquet(staging_dir))
    with persisted(changes):
        partition_filter = build_partition_filter(changes, partition_column)
        if partition_filter is None:
            return
        existing = read_table(spark, path, changes.schema).filter(partition_filter)
        staged = overwrite_table(merge(existing, changes), staging_dir)
    files.create_marker_file(spark, f"{staging_dir}/_PENDING")
    commit_staged(staged)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table for streaming updates spread across the whole key space.

    Merging each batch would rewrite the whole table every time. Instead, each batch writes its rows
    to one of `slots` delta directories in round-robin order, and readers merge those with the base
    table. Deltas are compacted into the base table just before the first slot is reused. `slots`
    and `buckets` must not change for the lifetime of the table.
    """

    path: str
    keys: Sequence[str]
    schema: str
    slots: int = 100
    buckets: int = 16

    def write(self, spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Batch IDs start at 0, and batches may be replayed."""
        overwrite_table(
            with_batch_id(changes, batch_id),
            f"{self.path}/recent/slot={batch_id % self.slots}",
        )
        if (batch_id + 1) % self.slots == 0:
            bucket = pmod(F.hash(*self.keys), lit(self.buckets))
            deltas = self._recent(spark).withColumn("bucket", bucket)
            upsert(
                spark,
                deltas,
                f"{self.path}/merged",
                "bucket",
                make_replace_merge(self.keys),
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        base = read_table(spark, f"{self.path}/merged", self.schema).drop("bucket")
        return make_replace_merge(self.keys)(base, self._recent(spark))

    def _recent(self, spark: SparkSession) -> DataFrame:
        deltas = read_table(
            spark, f"{self.path}/recent", f"{self.schema}, {LAST_BATCH_COLUMN} bigint"
        )
        latest = top_n_per_group(deltas, self.keys, [desc(LAST_BATCH_COLUMN)], 1)
        return latest.drop("slot", "position", LAST_BATCH_COLUMN)


def _anti_join_on_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_condition = reduce(and_, (rows[key].eqNullSafe(others[key]) for key in keys))
    return rows.join(others, join_condition, "left_anti")
