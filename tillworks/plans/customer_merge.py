"""Incrementally merge newly landed files into the customer report without rereading the history.

A new latest sale changes every customer's recency, so each merge publishes a full snapshot as a new
version. Each version also tracks the files already merged, so that no file is counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, lit, some, when

from tillworks.functions.money import orders, revenue
from tillworks.operators.curation import clean
from tillworks.operators.messages import decode_lines
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.reports.standard import with_recency_and_segment
from tillworks.sources import tables
from tillworks.sources.parquet import read_table
from tillworks.sources.scratch import materialize, create_scratch_dir
from tillworks.sources.versions import require_latest_version, new_version


def overwrite_customer_report(sales: DataFrame, path: str) -> None:
    """Rebuild the stored report from `sales` as a full refresh."""
    with new_version(sales.sparkSession, path) as version_dir:
        _write_report(
            _aggregate_customer_totals(sales).withColumn("merge_action", lit("kept")),
            version_dir,
        )


def merge_landed_files(lines: DataFrame, path: str) -> None:
    """Merge the sales in `lines` into the report, skipping files that were already merged."""
    spark = lines.sparkSession
    current_version_dir = require_latest_version(spark, path)
    merged_files = read_table(spark, f"{current_version_dir}/files", "file_name string")
    new_lines = join_dimension(lines, merged_files, ["file_name"], "left_anti")
    if new_lines.isEmpty():
        return

    new_totals = materialize(_aggregate_customer_totals(clean(decode_lines(new_lines))))
    existing_totals = spark.read.parquet(f"{current_version_dir}/report").select(
        new_totals.columns
    )
    merged_totals = (
        existing_totals.selectExpr("*", "false AS is_new")
        .unionByName(new_totals.selectExpr("*", "true AS is_new"))
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_orders", "total_spent", "sale_count")
            ),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            when(every("is_new"), "inserted")
            .when(some("is_new"), "updated")
            .otherwise("kept")
            .alias("merge_action"),
        )
    )
    with new_version(spark, path) as version_dir:
        _write_report(merged_totals, version_dir)
        merged_files.union(new_lines.select("file_name")).distinct().write.parquet(
            f"{version_dir}/files"
        )


def read_customer_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report, including each customer's `merge_action` from the latest merge."""
    return spark.read.parquet(f"{require_latest_version(spark, path)}/report").select(
        "customer_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "first_purchase",
        "last_purchase",
        "days_since_last_purchase",
        "customer_segment",
        "merge_action",
    )


def _aggregate_customer_totals(sales: DataFrame) -> DataFrame:
    """Compute mergeable per-customer totals. `sale_count` is needed to recompute the average."""
    return sales.groupBy("customer_id").agg(
        orders().alias("total_orders"),
        revenue().alias("total_spent"),
        count("*").alias("sale_count"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def _write_report(totals: DataFrame, version_dir: str) -> None:
    report = with_recency_and_segment(totals)
    report.selectExpr("*", "total_spent / sale_count AS avg_order_value").write.parquet(
        f"{version_dir}/report"
    )


@query
def customer_behavior_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer report from the history, merge in the landed files and return it."""
    path = create_scratch_dir(spark, "customer-report")
    overwrite_customer_report(tables.sales(spark, data_dir), path)
    merge_landed_files(tables.read_landed_lines(spark, data_dir), path)
    return read_customer_report(spark, path)
