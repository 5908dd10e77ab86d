"""Read and write transactions as JSON Lines files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DateType, StringType

from tillworks.functions.evaluation import with_column_computed_once
from tillworks.functions.json_text import (
    READ_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    parse_json_object,
    typed_field_exprs,
    with_corrupt_record_field,
    to_json_object,
)
from tillworks.functions.times import utc_date
from tillworks.operators import running
from tillworks.schemas import LANDED_LINE, TRANSACTION, extend
from tillworks.sources import files
from tillworks.sources.parquet import write_folders

_FILE_SCHEMA = with_corrupt_record_field(TRANSACTION)
_LANDING_SCHEMA = extend(_FILE_SCHEMA, drop_date=DateType(), file_name=StringType())
# By default Spark also splits lines on a carriage return, which is only whitespace in JSON.
_LINE_SEP_OPTIONS = {"lineSep": "\n"}
_FILE_OPTIONS = (
    READ_OPTIONS
    | _LINE_SEP_OPTIONS
    | {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read one typed row per non-blank line. Malformed lines produce all-null rows."""
    return _normalize_parsed_rows(
        spark.read.schema(_FILE_SCHEMA).options(**_FILE_OPTIONS).json(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of the files at `path` as `schemas.LANDED_LINE` rows.

    `file_name` is the full path and `drop_date` is the modification date. Lines are numbered from 1
    per file, even when it is split across tasks. Jobs that do not use `line_no` avoid its shuffle.
    """
    with_counts = running.with_running_aggregates(
        read_lines_with_position(spark, path),
        ["file_name"],
        ["place"],
        col("part"),
        lines_before=running.total(lit(1)),
    )
    return with_counts.withColumn("line_no", col("lines_before") + 1).select(
        LANDED_LINE.names
    )


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_numbered_lines`, but with sort keys `part` and `place` instead of line numbers."""
    return spark.read.text(path, **_LINE_SEP_OPTIONS).select(
        col("_metadata.file_path").alias("file_name"),
        utc_date("_metadata.file_modification_time").alias("drop_date"),
        expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
        col("_metadata.file_block_start").alias("part"),
        monotonically_increasing_id().alias("place"),
    )


def read_landing_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream transactions from the landing directory `path`, with source file metadata.

    A file may arrive as part files under `drop_date=<day>/file_name=<name>`. Files directly under
    `path` fall back to their own name and modification date.
    """
    reader = spark.readStream.schema(_LANDING_SCHEMA).options(**_FILE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source_columns = {
        "file_name": coalesce("file_name", "_metadata.file_name"),
        "drop_date": coalesce(
            "drop_date", utc_date("_metadata.file_modification_time")
        ),
    }
    return _normalize_parsed_rows(
        reader.json(path).withColumns(source_columns), keep=list(source_columns)
    )


def _normalize_parsed_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop blank lines, reparse corrupt records and select the typed fields plus `keep`.

    The JSON file reader is twice as fast as parsing a text column, but it cannot reject a quoted
    "NaN" without also rejecting an unquoted one, so the few lines it marks corrupt are reparsed.
    """
    reader_result = expr(f"struct({', '.join(TRANSACTION.names)})")
    reparsed = parse_json_object(CORRUPT_RECORD_COLUMN, TRANSACTION)
    parsed = when(isnull(CORRUPT_RECORD_COLUMN), reader_result).when(
        is_json_object(CORRUPT_RECORD_COLUMN), reparsed
    )
    non_blank = rows.filter(
        rf"{CORRUPT_RECORD_COLUMN} IS NULL OR {CORRUPT_RECORD_COLUMN} RLIKE r'\S'"
    )
    return with_column_computed_once(non_blank, "parsed", parsed).selectExpr(
        *typed_field_exprs("parsed", CORRUPT_RECORD_COLUMN, TRANSACTION), *keep
    )


def write_transactions(transactions: DataFrame, path: str) -> None:
    """Overwrite a directory with one JSON object per transaction."""
    files.require_safe_to_overwrite(transactions.sparkSession, path)
    transactions.select(to_json_object(TRANSACTION)).write.mode("overwrite").text(path)


def export_lines(lines: DataFrame, path: str) -> None:
    """Write raw lines to a new directory of JSON Lines files."""
    lines.select("line").write.text(path)


def write_lines_to_landing(lines: DataFrame, path: str) -> None:
    """Append raw lines to a landing directory, partitioned by original drop date and file name."""
    partition_columns = ("drop_date", "file_name")
    write_folders(
        lines.select("line", *partition_columns),
        path,
        *partition_columns,
        format="text",
        mode="append",
    )
