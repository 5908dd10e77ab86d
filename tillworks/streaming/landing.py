"""Incremental, exactly-once curation of JSON Lines files from the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import revenue
from tillworks.operators.calendar import latest_date
from tillworks.operators.curation import curate
from tillworks.registry import query
from tillworks.sources import jsonl, tables
from tillworks.sources.parquet import read_table
from tillworks.sources.scratch import create_scratch_dir
from tillworks.streaming.sinks import Destination, start_append_sink, await_termination


def start_curation(
    landing_stream: DataFrame, destination: Destination
) -> StreamingQuery:
    """Append each new file's sales, with its name and drop date, partitioned by transaction date."""
    curated = curate(landing_stream).hint("rebalance", "transaction_date")
    return start_append_sink(curated, destination, "transaction_date")


def summarize_arrivals_by_date(curated: DataFrame) -> DataFrame:
    """Return the row count, revenue, source file count and late row count per transaction date."""
    return curated.groupBy("transaction_date").agg(
        count("*").alias("curated_rows"),
        revenue().alias("revenue"),
        count_distinct("file_name").alias("file_count"),
        expr("count_if(drop_date > transaction_date) AS late_rows"),
    )


@query
def incremental_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the curated table by date after a backfill run and a run for the latest day."""
    lines = tables.read_landed_lines(spark, data_dir)
    is_latest = col("drop_date") == latest_date(lines, "drop_date")
    landing_dir = create_scratch_dir(spark, "landing")
    landing_stream = jsonl.read_landing_stream(spark, landing_dir)
    destination = Destination.scratch(spark, "curated")
    for new_lines in (lines.filter(~is_latest), lines.filter(is_latest)):
        jsonl.write_lines_to_landing(new_lines, landing_dir)
        await_termination(start_curation(landing_stream, destination))
    return summarize_arrivals_by_date(
        read_table(spark, destination.table, curate(landing_stream).schema)
    )
