"""Data quality checks on the JSON Lines files in the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnull, when

from tillworks.functions.evaluation import with_column_computed_once
from tillworks.functions.json_text import field_names, is_json_object
from tillworks.functions.money import revenue
from tillworks.functions.rules import first_failed_rule
from tillworks.operators.curation import curate_dated
from tillworks.operators.messages import decode_lines, is_non_blank
from tillworks.registry import query
from tillworks.schemas import TRANSACTION
from tillworks.sources import tables
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.scratch import materialize, create_scratch_dir


def is_malformed() -> Column:
    """Return a predicate matching decoded lines that are not a single complete JSON object."""
    # A non-null status implies a JSON object, so only lines without one are parsed again.
    return isnull("status") & ~is_json_object("line")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines dropped by curation, each with its first rejection reason."""
    decoded = decode_lines(lines.filter(is_non_blank()))
    reason = when(is_malformed(), "malformed").otherwise(first_failed_rule())
    return decoded.filter(first_failed_rule().isNotNull()).select(
        "file_name", "line_no", reason.alias("reason"), "line"
    )


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines and return the written table."""
    return overwrite_table(find_rejected_lines(lines), path)


def profile_field_usage(lines: DataFrame) -> DataFrame:
    """Return line counts, file counts and first and last drop dates per top-level JSON field."""
    objects = with_column_computed_once(lines, "names", field_names("line")).filter(
        "names IS NOT NULL"
    )
    # Append a null field name to every object to get the total object count in the same pass.
    usage = (
        objects.withColumn(
            "field_name", expr("explode(array_append(names, string(NULL)))")
        )
        .groupBy("field_name")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("drop_date").alias("first_drop_date"),
            F.max("drop_date").alias("last_drop_date"),
        )
    )
    materialized_usage = materialize(usage)
    object_count = materialized_usage.agg(F.max("line_count")).scalar()
    return materialized_usage.filter("field_name IS NOT NULL").select(
        "field_name",
        F.col("field_name").isin(TRANSACTION.names).alias("in_schema"),
        "line_count",
        (F.col("line_count") / object_count).alias("line_share"),
        "file_count",
        "first_drop_date",
        "last_drop_date",
    )


def completeness_by_delay(lines: DataFrame) -> DataFrame:
    """Aggregate sales by arrival delay in days, with cumulative shares of sales and revenue.

    Shows how long late data keeps changing a daily report. The unpartitioned windows stay small
    because there is only one row per day of delay.
    """
    delay = expr("greatest(datediff(drop_date, transaction_date), 0) AS delay_days")
    sales_by_delay = (
        curate_dated(decode_lines(lines))
        .groupBy(delay)
        .agg(count("*").alias("sale_count"), revenue().alias("revenue"))
    )
    cumulative = Window.orderBy("delay_days")
    overall = Window.partitionBy()
    shares = {"sales_landed": "sale_count", "revenue_landed": "revenue"}
    return sales_by_delay.withColumns(
        {
            name: F.sum(col).over(cumulative) / F.sum(col).over(overall)
            for name, col in shares.items()
        }
    )


@query
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the JSON lines dropped by curation, with their source and rejection reason."""
    path = f"{create_scratch_dir(spark, 'quarantine')}/lines"
    return quarantine(tables.read_landed_lines(spark, data_dir), path)


@query
def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found in landed files and when each was first and last seen."""
    return profile_field_usage(tables.read_landed_lines(spark, data_dir))


@query
def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of sales and revenue by arrival delay in days."""
    return completeness_by_delay(tables.read_landed_lines(spark, data_dir))
