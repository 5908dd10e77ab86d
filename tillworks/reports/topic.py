"""Batch reports over the retained message topic, including late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillworks.functions.money import buyers, is_positive, orders, revenue, sum_where
from tillworks.functions.rules import SALE_FIELDS
from tillworks.functions.times import time_bucket
from tillworks.operators import messages
from tillworks.operators.curation import clean
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.windows import (
    METRIC_FIELDS,
    category_aggregates,
    category_metrics,
)
from tillworks.registry import query
from tillworks.schemas import PAYLOAD
from tillworks.sources import tables

HISTORY_GRAINS_SECONDS = (60, 300, 3600)


def metrics_by_grain(
    records: DataFrame, grains: Sequence[int] = HISTORY_GRAINS_SECONDS
) -> DataFrame:
    """Compute the streaming category metrics over tumbling windows of each size, decoding once."""
    windows = [
        struct(
            lit(seconds).alias("window_seconds"),
            (time_bucket("timestamp", seconds) * seconds).alias("start"),
        )
        for seconds in grains
    ]
    return (
        messages.completed(records, METRIC_FIELDS)
        .select(inline(array(*windows)), *METRIC_FIELDS)
        .groupBy(
            "window_seconds",
            expr("timestamp_seconds(start) AS window_start"),
            expr("timestamp_seconds(start + window_seconds) AS window_end"),
            "product_category",
        )
        .agg(*category_aggregates(unique_customers=buyers()))
    )


def compare_flash_and_regular_sales(records: DataFrame) -> DataFrame:
    """Compare flash-sale and regular purchases by category and platform."""
    keys = ("product_category", "platform")
    fields = (*keys, "quantity", "unit_price", "total_amount", "is_flash_sale")
    purchases = messages.completed(records, fields).filter(
        is_positive("quantity")
        & is_positive("unit_price")
        & is_positive("total_amount")
    )
    is_flash = expr("is_flash_sale IS TRUE")
    quantity = col("quantity")
    return purchases.groupBy(*keys).agg(
        count_if(is_flash).alias("flash_count"),
        count_if(~is_flash).alias("regular_count"),
        sum_where(is_flash).alias("flash_revenue"),
        sum_where(~is_flash).alias("regular_revenue"),
        sum_where(is_flash, expr("unit_price * quantity")).alias("flash_list_value"),
        (avg(when(is_flash, quantity)) / avg(when(~is_flash, quantity))).alias(
            "quantity_ratio"
        ),
    )


def combine_daily_sales(transactions: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate historical and streamed sales into one daily report.

    All historical sales are counted. Streamed sales are deduplicated by transaction ID, keeping the
    earliest, and dropped if the ID is already in the history. Sales with a null ID are always kept.
    """
    columns = ("transaction_id", "transaction_date", "customer_id", "total_amount")
    history = clean(transactions).select(*columns)
    streamed = clean(messages.completed(records, [*columns, *SALE_FIELDS]))
    # Sales with a null ID are keyed by partition and offset, so they never count as duplicates.
    id_key = "'=' || transaction_id"
    offset_key = "concat('@', topic_partition, ':', record_offset)"
    keyed = streamed.withColumn("key", expr(f"coalesce({id_key}, {offset_key})"))
    deduplicated = top_n_per_group(
        keyed, ["key"], ["timestamp", "topic_partition", "record_offset"], 1
    )
    new_sales = deduplicated.join(
        history.selectExpr(f"{id_key} AS key").distinct(), "key", "left_anti"
    )
    return (
        history.selectExpr("*", "false AS streamed")
        .unionByName(new_sales.selectExpr(*columns, "true AS streamed"))
        .groupBy("transaction_date")
        .agg(
            revenue().alias("daily_revenue"),
            orders().alias("daily_orders"),
            buyers().alias("unique_customers"),
            count_if("streamed").alias("stream_rows"),
        )
    )


@query
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's completed messages into typed rows with their record timestamp."""
    records = tables.topic(data_dir).replay(spark)
    return messages.completed(records).select(*PAYLOAD.names, "timestamp")


@query
def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sliding-window category metrics in batch, with exact customer counts."""
    purchases = messages.completed(tables.topic(data_dir).replay(spark), METRIC_FIELDS)
    return category_metrics(purchases, unique_customers=buyers())


@query
def window_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category metrics over the retained topic in 1-minute, 5-minute and hourly windows."""
    return metrics_by_grain(tables.topic(data_dir).replay(spark))


@query
def flash_sale_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flash-sale volume, revenue and list value alongside regular purchases."""
    return compare_flash_and_regular_sales(tables.topic(data_dir).replay(spark))


@query
def unified_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales from the history and the topic, deduplicating streamed sales."""
    records = tables.topic(data_dir).replay(spark)
    return combine_daily_sales(tables.transactions(spark, data_dir), records)
