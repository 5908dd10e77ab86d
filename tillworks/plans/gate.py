"""Data quality gate for landed files: each file is either published or quarantined in full.

Curation alone keeps only the parseable lines of a corrupt file, which silently understates daily
revenue. The gate audits each file first, so that a corrupt file can be redelivered instead.
"""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tillworks.functions.money import revenue
from tillworks.functions.rules import SALE_FIELDS, is_valid_sale
from tillworks.operators.curation import curate
from tillworks.operators.messages import decode_lines, is_non_blank
from tillworks.operators.skew import join_dimension
from tillworks.quality.landing import is_malformed
from tillworks.registry import query
from tillworks.schemas import TRANSACTION
from tillworks.session import run_concurrently
from tillworks.sources import files, jsonl, tables
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.scratch import materialize_with_metrics, create_scratch_dir

log = logging.getLogger(__name__)

MAX_MALFORMED_SHARE = 0.01
DAMAGED = "damaged"
NO_SALES = "no_sales"
PUBLISHED = "published"


def audit_files(
    lines: DataFrame, max_malformed_share: float = MAX_MALFORMED_SHARE
) -> DataFrame:
    """Count non-blank, malformed and valid sale lines per file, and decide whether to publish it.

    A file exactly at `max_malformed_share` is within the threshold.
    """
    counts = (
        decode_lines(lines, SALE_FIELDS)
        .groupBy("file_name")
        .agg(
            count_if(is_non_blank()).alias("line_count"),
            count_if(is_non_blank() & is_malformed()).alias("malformed_lines"),
            count_if(is_valid_sale()).alias("sale_lines"),
        )
    )
    max_malformed_lines = col("line_count") * Decimal(str(max_malformed_share))
    decision = (
        when(col("malformed_lines") > max_malformed_lines, DAMAGED)
        .when(col("sale_lines") == 0, NO_SALES)
        .otherwise(PUBLISHED)
    )
    return counts.withColumn("decision", decision)


def validate_and_curate_lines(
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    max_malformed_share: float = MAX_MALFORMED_SHARE,
) -> DataFrame:
    """Write `audit` and then `curated` under `output_path`, and quarantine rejected files' lines.

    All three tables are overwritten, so reruns are idempotent and a corrected file is removed from
    quarantine. Returns the audit with each file's row count and revenue read back from `curated`.
    """
    audit = overwrite_table(
        audit_files(lines, max_malformed_share), f"{output_path}/audit"
    )
    rejected_files, metrics = materialize_with_metrics(
        audit.filter(col("decision") != PUBLISHED).select("file_name"), files=count("*")
    )
    if metrics["files"]:
        log.warning("%d files are held back in %s", metrics["files"], quarantine_path)

    accepted_rows = decode_lines(
        join_dimension(lines, rejected_files, ["file_name"], "left_anti")
    )
    sales = curate(accepted_rows.select("file_name", *TRANSACTION.names))
    curated, _ = run_concurrently(
        lines.sparkSession,
        lambda: overwrite_table(sales, f"{output_path}/curated"),
        lambda: overwrite_table(
            join_dimension(lines, rejected_files, ["file_name"], "left_semi"),
            quarantine_path,
        ),
    )
    totals = curated.groupBy("file_name").agg(
        count("*").alias("rows"), revenue().alias("sum")
    )
    return audit.join(totals, "file_name", "left").select(
        *audit.columns,
        zeroifnull("rows").alias("published_rows"),
        zeroifnull("sum").alias("published_revenue"),
    )


def validate_and_curate_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    max_malformed_share: float = MAX_MALFORMED_SHARE,
) -> DataFrame:
    """Run `validate_and_curate_lines` on the JSON Lines files at `input_path`."""
    output_paths = (f"{output_path}/audit", f"{output_path}/curated", quarantine_path)
    files.require_non_overlapping_paths(spark, input_path, *output_paths)
    lines = jsonl.read_numbered_lines(spark, input_path)
    return validate_and_curate_lines(
        lines, output_path, quarantine_path, max_malformed_share
    )


@query
def landing_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's audit counts, gate decision, and published rows and revenue."""
    scratch_dir = create_scratch_dir(spark, "gate")
    return validate_and_curate_lines(
        tables.read_landed_lines(spark, data_dir),
        scratch_dir,
        f"{scratch_dir}/quarantine",
    )
