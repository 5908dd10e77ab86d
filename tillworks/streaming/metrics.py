"""Streaming jobs that write windowed metrics of completed messages to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import orders, revenue
from tillworks.operators import messages
from tillworks.operators.windows import (
    METRIC_FIELDS,
    TimeWindowSpec,
    category_aggregates,
    with_window_bounds,
)
from tillworks.registry import query
from tillworks.sources import deliveries, tables
from tillworks.sources.parquet import read_table
from tillworks.sources.upserts import (
    make_additive_merge,
    with_batch_id,
    make_replace_merge,
)
from tillworks.streaming.sinks import (
    Destination,
    start_append_sink,
    start_foreach_batch_sink,
    start_window_upsert_sink,
    read_hourly_table,
    upsert_by_hour,
    await_termination,
)

METRICS_KEY = ("window_start", "product_category")

_REVENUE_SCHEMA = (
    "window_start timestamp, window_end timestamp, product_category string, revenue double, "
    "order_count bigint"
)
_METRICS_SCHEMA = f"{_REVENUE_SCHEMA}, avg_order_value double, unique_customers bigint, total_items_sold bigint"
_TOTALS_SCHEMA = (
    "window_start timestamp, window_end timestamp, platform string, is_flash_sale boolean, "
    "revenue double, total_items_sold bigint, order_count bigint"
)


def start_exact_metrics(
    records: DataFrame,
    destination: Destination,
    window_spec: TimeWindowSpec = TimeWindowSpec(),
) -> StreamingQuery:
    """Upsert the category metrics of each window, with exact distinct customer counts.

    Streams do not support distinct aggregations, and a set per window would grow without bound in
    one state row. Instead, the state has one row per customer in each window and category, plus a
    totals row. Customers whose state row is created by a batch are added to the stored count.
    """
    # current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    purchases = messages.completed(records, METRIC_FIELDS).withColumn(
        "now", current_timestamp()
    )
    state = (
        window_spec.assign(purchases)
        .withColumn("member", expr("explode(array_distinct(array(NULL, customer_id)))"))
        .groupBy("window", "product_category", "member")
        .agg(*category_aggregates(unique_customers=F.min("now") == F.max("now")))
        .withColumnRenamed("unique_customers", "is_new")
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        metric_columns = (
            "revenue",
            "order_count",
            "avg_order_value",
            "total_items_sold",
        )
        aggregates = changes.groupBy("window", "product_category").agg(
            *(
                expr(f"max({name}) FILTER (WHERE member IS NULL) AS {name}")
                for name in metric_columns
            ),
            expr("count(member) FILTER (WHERE is_new) AS unique_customers"),
        )
        upsert_by_hour(
            records.sparkSession,
            with_batch_id(with_window_bounds(aggregates), batch_id),
            destination.table,
            make_additive_merge(METRICS_KEY, ["unique_customers"]),
        )

    return start_foreach_batch_sink(state, destination, upsert_batch)


def read_metrics(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest metrics for each window and category."""
    return read_hourly_table(spark, table, _METRICS_SCHEMA)


def start_window_revenue(
    records: DataFrame,
    destination: Destination,
    window_spec: TimeWindowSpec = TimeWindowSpec(),
) -> StreamingQuery:
    """Upsert only revenue and order count per window and category, which minimizes state size."""
    purchases = messages.completed(
        records, ["transaction_id", "product_category", "total_amount"]
    )
    totals = (
        window_spec.assign(purchases)
        .groupBy("window", "product_category")
        .agg(revenue().alias("revenue"), orders().alias("order_count"))
    )
    return start_window_upsert_sink(
        with_window_bounds(totals), destination, make_replace_merge(METRICS_KEY)
    )


def start_platform_totals(
    records: DataFrame,
    destination: Destination,
    window_spec: TimeWindowSpec = TimeWindowSpec("5 minutes", "5 minutes"),
) -> StreamingQuery:
    """Append each window's totals per platform and flash-sale flag once, when the window closes."""
    group_keys = ("platform", "is_flash_sale")
    purchases = messages.completed(
        records, [*group_keys, "transaction_id", "quantity", "total_amount"]
    )
    totals = (
        window_spec.assign(purchases)
        .groupBy("window", *group_keys)
        .agg(
            revenue().alias("revenue"),
            F.sum("quantity").alias("total_items_sold"),
            orders().alias("order_count"),
        )
    )
    return start_append_sink(with_window_bounds(totals), destination)


@query
def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics stream and return the exact sliding-window category metrics."""
    destination = Destination.scratch(spark, "metrics")
    await_termination(
        start_exact_metrics(tables.topic(data_dir).stream(spark), destination)
    )
    return read_metrics(spark, destination.table)


@query
def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windowed revenue after three deliveries, excluding data dropped by the watermark."""
    destination = Destination.scratch(spark, "window-revenue")
    for topic in deliveries.replay_in_equal_ranges(
        tables.topic(data_dir).replay(spark), 3
    ):
        await_termination(start_window_revenue(topic.stream(spark), destination))
    return read_hourly_table(spark, destination.table, _REVENUE_SCHEMA)


@query
def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final totals per platform and flash-sale flag for each closed five-minute window."""
    destination = Destination.scratch(spark, "platform-totals")
    await_termination(
        start_platform_totals(tables.topic(data_dir).stream(spark), destination)
    )
    return read_table(spark, destination.table, _TOTALS_SCHEMA)
