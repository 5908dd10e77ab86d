"""Parquet archive of completed messages, partitioned by processing date.

Maintenance jobs replace whole date partitions. In a batch-written archive, partitions are
overwritten in place, so any Parquet reader sees the result.

A streaming sink tracks its files in Spark's commit log, which no other writer may modify. In that
case, new partitions are published under `_rewrites`, along with the names of the files they replace
and the keys of the records they add. `read_archive` merges them with the committed files on read,
so the stream can keep running.
"""

import datetime
import posixpath
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.times import utc_date
from tillworks.operators import messages
from tillworks.schemas import ARCHIVE
from tillworks.sources import files
from tillworks.sources.parquet import read_table
from tillworks.sources.staging import StagingArea
from tillworks.sources.versions import new_version, list_published_versions

DATE_COLUMN = "processing_date"
RECORD_KEY = ("topic_partition", "record_offset")
# A recreated topic reuses offsets, so the deduplication key includes the timestamp.
ARCHIVE_DEDUP_KEY = [*RECORD_KEY, "timestamp"]

RowCounts = Mapping[datetime.date, int]
LayoutTransform = Callable[[DataFrame], DataFrame]


def to_archive_rows(records: DataFrame) -> DataFrame:
    """Convert records to archive rows, dated by record timestamp so replays are deterministic."""
    return messages.completed(records).withColumn(DATE_COLUMN, utc_date("timestamp"))


def create_archive(rows: DataFrame, path: str) -> None:
    """Write archive rows to a new archive in one batch."""
    rows.write.partitionBy(DATE_COLUMN).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each archived record exactly once, from committed files only."""
    return read_archive_with_files(spark, path).select(ARCHIVE.names)


def read_archive_with_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive with a `file` column of the form `<partition directory>/<file name>`."""
    existing = _with_file_column(read_table(spark, path, ARCHIVE))
    if staging_dir := _create_staging_area(spark, path).pending():
        staged = _with_file_column(read_table(spark, f"{staging_dir}/rows", ARCHIVE))
        return existing.filter(
            ~col(DATE_COLUMN).isin(list(_count_rows_by_date(staged)))
        ).union(staged)
    versions = list_published_versions(spark, _get_rewrites_path(path))
    return _apply_partition_rewrites(existing, path, versions) if versions else existing


def recover_archive(spark: SparkSession, path: str) -> None:
    """Complete an interrupted partition replacement, if any."""
    _create_staging_area(spark, path).recover()


def replace_date_partitions(
    rows: DataFrame,
    path: str,
    expected_counts: RowCounts,
    layout: LayoutTransform = lambda df: df,
) -> None:
    """Replace the date partitions in `rows` if the written row counts match `expected_counts`.

    `rows` must come from `read_archive_with_files`, with a null `file` for newly added rows.
    `layout` distributes the rows across write tasks.
    """
    spark = rows.sparkSession

    def write_and_validate(df: DataFrame, directory: str) -> None:
        create_archive(df.select(ARCHIVE.names), directory)
        _validate_row_counts(spark, directory, expected_counts)

    if files.exists(spark, f"{path}/_spark_metadata"):
        with new_version(spark, _get_rewrites_path(path)) as directory:
            write_and_validate(layout(rows), directory)
            rows.select("file").dropna().distinct().write.parquet(
                f"{directory}/absorbed"
            )
            rows.filter("file IS NULL").select(ARCHIVE_DEDUP_KEY).write.parquet(
                f"{directory}/added"
            )
    else:
        with _create_staging_area(spark, path, layout).replacing() as directory:
            write_and_validate(rows, f"{directory}/rows")


def _create_staging_area(
    spark: SparkSession, path: str, layout: LayoutTransform = lambda df: df
) -> StagingArea:
    def commit_staged(staging_dir: str) -> None:
        staged = read_table(spark, f"{staging_dir}/rows", ARCHIVE)
        writer = layout(staged).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, mode="overwrite", partitionBy=DATE_COLUMN)
        _validate_row_counts(spark, path, _count_rows_by_date(staged))

    return StagingArea(spark, f"{path}/_staged", commit_staged)


def _apply_partition_rewrites(
    committed: DataFrame, path: str, versions: list[str]
) -> DataFrame:
    """Union the latest rewrite of each partition with the streamed rows that no rewrite covers.

    Only file names are collected to the driver, and Spark already lists those for any scan.
    """
    spark = committed.sparkSession

    def read_manifest(name: str, *columns: str) -> DataFrame:
        reader = spark.read.schema(committed.select(*columns).schema)
        return reader.parquet(*(f"{version}/{name}" for version in versions))

    def read_paths(paths: list[str], base_path: str) -> DataFrame:
        reader = spark.read.schema(ARCHIVE).option("basePath", base_path)
        return (
            _with_file_column(reader.parquet(*paths)) if paths else committed.limit(0)
        )

    latest_partitions = {
        posixpath.basename(partition_dir): partition_dir
        for version in versions
        for partition_dir in files.glob_paths(spark, f"{version}/{DATE_COLUMN}=*")
    }
    replaced_files = {row.file for row in read_manifest("absorbed", "file").collect()}
    active_files = [
        file
        for file in committed.inputFiles()
        if "/".join(file.split("/")[-2:]) not in replaced_files
    ]
    appended = read_paths(list(map(unquote, active_files)), path)
    new_rows = appended.join(
        read_manifest("added", *ARCHIVE_DEDUP_KEY), ARCHIVE_DEDUP_KEY, "left_anti"
    )
    return read_paths(
        list(latest_partitions.values()), _get_rewrites_path(path)
    ).unionByName(new_rows)


def _with_file_column(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *ARCHIVE.names, "substring_index(_metadata.file_path, '/', -2) AS file"
    )


def _count_rows_by_date(rows: DataFrame) -> RowCounts:
    return dict(rows.groupBy(DATE_COLUMN).count().collect())


def _validate_row_counts(
    spark: SparkSession, path: str, expected_counts: RowCounts
) -> None:
    actual_counts = _count_rows_by_date(
        read_table(spark, path, ARCHIVE).filter(
            col(DATE_COLUMN).isin(list(expected_counts))
        )
    )
    if actual_counts != expected_counts:
        raise RuntimeError(
            f"wrote {actual_counts} rows to {path} instead of {dict(expected_counts)}"
        )


def _get_rewrites_path(path: str) -> str:
    return f"{path}/_rewrites"
