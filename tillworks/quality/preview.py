"""Previews of raw JSON Lines files, for debugging rows dropped during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillworks.operators.messages import decode_lines, is_non_blank
from tillworks.operators.ranking import top_n
from tillworks.registry import query
from tillworks.schemas import TRANSACTION
from tillworks.sources import files, jsonl, tables

PREVIEW_ROWS = 5


def preview_records(
    lines: DataFrame, order_cols: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` raw records by file name and `order_cols`, with the total count.

    Only the returned lines are parsed.
    """
    records = lines.filter(is_non_blank())
    total_count = records.agg(count("*")).scalar().alias("raw_rows")
    preview = decode_lines(top_n(records, ["file_name", *order_cols], limit))
    return preview.select("position", "file_name", *TRANSACTION.names, total_count)


def preview_files(
    spark: SparkSession, input_path: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Run `preview_records` on the files at `input_path` without writing any data."""
    if not files.glob_paths(spark, input_path):
        raise FileNotFoundError(f"there is no input at {input_path}")
    return preview_records(
        jsonl.read_lines_with_position(spark, input_path), ["part", "place"], limit
    )


@query
def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five raw records of the landed files, with the total record count."""
    return preview_records(tables.read_landed_lines(spark, data_dir), ["line_no"])
