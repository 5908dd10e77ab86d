"""Incrementally refresh the daily report from sales deliveries, including late-arriving data.

Exact distinct customer counts are not additive, so any date with new sales is recomputed. Sales are
partitioned by delivery and week, and a refresh reads only the weeks containing affected dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, lit, trunc

from tillworks.functions.money import buyers, orders, revenue
from tillworks.functions.times import week_start
from tillworks.operators.calendar import latest_date
from tillworks.operators.curation import clean
from tillworks.operators.messages import decode_lines
from tillworks.registry import query
from tillworks.sources import files, tables
from tillworks.sources.parquet import build_partition_filter, read_table, write_folders
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.upserts import make_replace_merge, upsert

_DATE_COLUMN = "transaction_date"
_DATES_SCHEMA = "transaction_date date, week date"
_SALES_SCHEMA = (
    "transaction_id string, customer_id string, total_amount double, transaction_date date, "
    "delivery int, week date"
)
_REPORT_SCHEMA = (
    "transaction_date date, daily_revenue double, daily_orders bigint, unique_customers bigint, "
    "previous_revenue double, delivery int"
)


def refresh_daily_report(
    sales: DataFrame, delivery_id: int, store_path: str
) -> DataFrame:
    """Write a delivery of sales to the store, restate the affected dates and return the report.

    Delivery IDs increase monotonically. Reusing an ID overwrites that delivery and restates the
    dates in both the old and new data. For each date with sales, the result includes this
    delivery's `refresh_action` and the revenue from earlier deliveries.
    """
    spark = sales.sparkSession
    incoming_sales = sales.select(
        "transaction_id",
        "customer_id",
        "total_amount",
        _DATE_COLUMN,
        week_start(_DATE_COLUMN).alias("week"),
    )
    delivery_path = f"{store_path}/sales/delivery={delivery_id}"
    # Record the existing dates before overwriting, so a retry after a failure still restates them.
    replaced_dates_path = f"{store_path}/vacated/delivery={delivery_id}"
    if files.exists(spark, delivery_path):
        existing_dates = read_table(spark, delivery_path, _DATES_SCHEMA).distinct()
        existing_dates.write.parquet(replaced_dates_path, mode="append")
    write_folders(
        incoming_sales,
        delivery_path,
        "week",
        mode="overwrite",
        partitionOverwriteMode="static",
    )

    replaced_dates = read_table(spark, replaced_dates_path, _DATES_SCHEMA)
    affected_dates = read_table(spark, delivery_path, _DATES_SCHEMA).unionByName(
        replaced_dates
    )
    partition_filter = build_partition_filter(affected_dates, "week", _DATE_COLUMN)
    if partition_filter is not None:
        affected_sales = read_table(spark, f"{store_path}/sales", _SALES_SCHEMA).filter(
            partition_filter
        )
        # A date with no remaining sales gets a null-revenue tombstone that replaces its old row.
        affected_sales = affected_sales.unionByName(
            replaced_dates, allowMissingColumns=True
        )
        restated = _aggregate_daily_sales(affected_sales, delivery_id).withColumn(
            "month", trunc(_DATE_COLUMN, "month")
        )
        upsert(
            spark,
            restated,
            f"{store_path}/report",
            "month",
            make_replace_merge([_DATE_COLUMN]),
        )
    return _read_report(spark, store_path, delivery_id)


def _aggregate_daily_sales(sales: DataFrame, delivery_id: int) -> DataFrame:
    return sales.groupBy(_DATE_COLUMN).agg(
        revenue().alias("daily_revenue"),
        orders().alias("daily_orders"),
        buyers().alias("unique_customers"),
        expr(
            f"sum(total_amount) FILTER (WHERE delivery < {delivery_id}) AS previous_revenue"
        ),
        lit(delivery_id).alias("delivery"),
    )


def _read_report(spark: SparkSession, store_path: str, delivery_id: int) -> DataFrame:
    is_unchanged = f"delivery <> {delivery_id}"
    report = read_table(spark, f"{store_path}/report", _REPORT_SCHEMA)
    return report.filter("daily_revenue IS NOT NULL").selectExpr(
        _DATE_COLUMN,
        "daily_revenue",
        "daily_orders",
        "unique_customers",
        f"IF({is_unchanged}, daily_revenue, previous_revenue) AS previous_revenue",
        f"""CASE WHEN {is_unchanged} THEN 'kept' WHEN previous_revenue IS NULL THEN 'inserted'
            ELSE 'restated' END AS refresh_action""",
    )


@query
def daily_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report for the landed files, showing changes from the last week of files."""
    lines = tables.read_landed_lines(spark, data_dir)
    is_recent = datediff(latest_date(lines, "drop_date"), "drop_date") < 7
    store_path = create_scratch_dir(spark, "daily-report")
    refresh_daily_report(clean(decode_lines(lines.filter(~is_recent))), 0, store_path)
    return refresh_daily_report(
        clean(decode_lines(lines.filter(is_recent))), 1, store_path
    )
