"""Curation job that builds the curated table from JSON Lines files."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc, expr

from tillworks.operators.curation import clean, curate
from tillworks.quality.history import count_statuses
from tillworks.registry import query
from tillworks.sources import files, jsonl, tables
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

# The approx_top_k sketch computed during the write is exact below this many distinct statuses.
_MAX_OBSERVED_STATUSES = 100


@dataclass(frozen=True)
class CurationResult:
    """The stored curated table, row counts before and after cleaning, and raw counts by status."""

    table: DataFrame
    raw_rows: int
    clean_rows: int
    statuses: DataFrame


def run_curation(
    spark: SparkSession, input_path: str, curated_path: str
) -> CurationResult:
    """Overwrite the curated table from the JSON Lines files at `input_path`.

    Raw row counts by status are stored with the table. They are collected during the write, so the
    files are parsed once. A second pass is needed only if bad data inflates the status cardinality.
    """
    files.require_non_overlapping_paths(spark, input_path, curated_path)
    raw = jsonl.read_transactions(spark, input_path)
    raw_observation = Observation()
    clean_observation = Observation()
    status_counts_expr = expr(
        f"approx_top_k(status, {_MAX_OBSERVED_STATUSES}) AS statuses"
    )
    curated = curate(
        raw.observe(raw_observation, count("*").alias("rows"), status_counts_expr)
    )
    table = overwrite_table(
        curated.observe(clean_observation, count("*").alias("rows")), curated_path
    )

    raw_count = raw_observation.get["rows"]
    clean_count = clean_observation.get["rows"]
    observed_counts = dict(raw_observation.get["statuses"])
    if (
        len(observed_counts) < _MAX_OBSERVED_STATUSES
        and sum(observed_counts.values()) == raw_count
    ):
        columns = [
            pa.array(list(observed_counts), "string"),
            pa.array(observed_counts.values(), "int64"),
        ]
        status_counts = spark.createDataFrame(
            pa.table(columns, ["status", "count"])
        ).coalesce(1)
    else:
        status_counts = count_statuses(raw)
    log.info("Curated %d of %d raw rows", clean_count, raw_count)
    return CurationResult(
        table,
        raw_count,
        clean_count,
        overwrite_table(status_counts, _status_counts_path(curated_path)),
    )


def read_status_counts(spark: SparkSession, curated_path: str) -> DataFrame:
    """Read the raw status counts stored with the curated table, most frequent first."""
    return spark.read.parquet(_status_counts_path(curated_path)).orderBy(
        desc("count"), "status"
    )


def _status_counts_path(curated_path: str) -> str:
    return f"{curated_path}/_counts/statuses"


def export_landed_files(spark: SparkSession, data_dir: str) -> str:
    """Export the landed lines table to a directory of JSON Lines files and return its path."""
    path = f"{create_scratch_dir(spark, 'landed')}/files"
    jsonl.export_lines(tables.read_landed_lines(spark, data_dir), path)
    return path


@query
def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed JSON lines into typed rows, with nulls for malformed lines."""
    return jsonl.read_transactions(spark, export_landed_files(spark, data_dir))


@query
def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job on the landed files and return the curated table."""
    curated_path = f"{create_scratch_dir(spark, 'curation')}/curated"
    return run_curation(spark, export_landed_files(spark, data_dir), curated_path).table


@query
def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales from the transaction history with parsed timestamps."""
    return clean(tables.transactions(spark, data_dir))


@query
def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales from the transaction history with calendar and order-size features."""
    return tables.sales(spark, data_dir)
