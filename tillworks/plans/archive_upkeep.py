"""Message archive maintenance: backfill records the stream missed and compact small files."""

import datetime
import math
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, pmod

from tillworks.functions.money import orders, revenue
from tillworks.operators.messages import prefilter_completed
from tillworks.sources.archive import (
    DATE_COLUMN,
    ARCHIVE_DEDUP_KEY,
    RECORD_KEY,
    read_archive,
    read_archive_with_files,
    recover_archive,
    replace_date_partitions,
    to_archive_rows,
)
from tillworks.sources.scratch import materialize

# About 64 MB of compressed archive rows.
ROWS_PER_FILE = 1_000_000


def backfill(records: DataFrame, archive_path: str) -> DataFrame:
    """Rebuild only the date partitions that are missing any of the replayed `records`.

    Archived rows that the topic no longer retains are preserved. Returns one row per date and
    category with a rebuilt flag, the previous row count and the current totals.
    """
    spark = records.sparkSession
    recover_archive(spark, archive_path)
    archive = read_archive_with_files(spark, archive_path)
    # Only keys are compared, so archived messages are neither shuffled nor decoded again.
    join_key = ARCHIVE_DEDUP_KEY
    missing_keys = materialize(
        prefilter_completed(records)
        .select(join_key)
        .join(archive, join_key, "left_anti")
    )
    missing_rows = materialize(
        to_archive_rows(records.join(missing_keys, join_key, "left_semi"))
    )
    affected_dates = [
        row[DATE_COLUMN]
        for row in missing_rows.select(DATE_COLUMN).distinct().collect()
    ]
    is_rebuilt = col(DATE_COLUMN).isin(affected_dates)
    if affected_dates:
        rebuilt = archive.filter(is_rebuilt).unionByName(
            missing_rows, allowMissingColumns=True
        )
        replace_date_partitions(
            rebuilt, archive_path, dict(rebuilt.groupBy(DATE_COLUMN).count().collect())
        )

    group_keys = (DATE_COLUMN, "product_category")
    return (
        read_archive(spark, archive_path)
        .unionByName(
            missing_rows.selectExpr(*group_keys, "true AS was_missed"),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(
            is_rebuilt.alias("rebuilt"),
            expr("count(record_offset) - count(was_missed) AS rows_before"),
            count("record_offset").alias("archived_rows"),
            orders().alias("total_transaction"),
            revenue().alias("revenue"),
        )
    )


def compact(
    spark: SparkSession, archive_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact date partitions with too many files into files of about `rows_per_file` rows.

    Readers switch over only after the new files are written and their row counts validated, so the
    archive stays readable if this is interrupted. Returns totals and file counts per date.
    """
    recover_archive(spark, archive_path)
    archive = read_archive_with_files(spark, archive_path)
    count_exprs = (count("*").alias("rows"), count_distinct("file").alias("files"))
    partition_stats = archive.groupBy(DATE_COLUMN).agg(*count_exprs).collect()
    row_counts_to_compact = {
        p[DATE_COLUMN]: p.rows
        for p in partition_stats
        if p.files > math.ceil(p.rows / rows_per_file)
    }
    if row_counts_to_compact:
        target_file_counts = {
            date: math.ceil(row_count / rows_per_file)
            for date, row_count in row_counts_to_compact.items()
        }
        repartition_fn = partial(_repartition_by_file_count, files=target_file_counts)
        replace_date_partitions(
            archive.filter(col(DATE_COLUMN).isin(list(row_counts_to_compact))),
            archive_path,
            row_counts_to_compact,
            repartition_fn,
        )
    return (
        read_archive_with_files(spark, archive_path)
        .groupBy(DATE_COLUMN)
        .agg(
            count("*").alias("archived_rows"),
            orders().alias("total_transaction"),
            revenue().alias("revenue"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            _lookup_by_date({p[DATE_COLUMN]: p.files for p in partition_stats})
            .cast("bigint")
            .alias("files_before"),
            count_distinct("file").alias("files_after"),
        )
    )


def _repartition_by_file_count(
    archive: DataFrame, files: dict[datetime.date, int]
) -> DataFrame:
    """Hash each date's rows evenly into `files[date]` Spark partitions, one per output file."""
    start_partition_ids = dict(
        zip(files, accumulate(files.values(), initial=0), strict=False)
    )
    partition_id = _lookup_by_date(start_partition_ids) + pmod(
        F.hash(*RECORD_KEY), _lookup_by_date(files)
    )
    return archive.repartitionById(sum(files.values()), partition_id)


def _lookup_by_date(values_by_date: dict[datetime.date, int]) -> Column:
    entries = ", ".join(
        f"DATE'{date}', {value}" for date, value in values_by_date.items()
    )
    return expr(f"CAST(map({entries}) AS MAP<DATE, INT>)[{DATE_COLUMN}]")
