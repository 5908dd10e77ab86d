"""Streaming product metrics: the product leaderboard and hourly revenue per brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import is_positive, orders, revenue
from tillworks.functions.times import SECONDS_PER_HOUR, time_bucket
from tillworks.operators import messages
from tillworks.operators.ranking import order_by_amount_desc, top_n_per_group
from tillworks.operators.skew import HotKeys, join_dimension
from tillworks.operators.windows import TimeWindowSpec, with_window_bounds
from tillworks.registry import query
from tillworks.schemas import CUSTOMER, PRODUCT
from tillworks.sources import tables
from tillworks.sources.scratch import persisted
from tillworks.sources.upserts import (
    make_additive_merge,
    with_batch_id,
    make_replace_merge,
)
from tillworks.streaming.sinks import (
    Destination,
    start_foreach_batch_sink,
    start_window_upsert_sink,
    read_hourly_table,
    upsert_by_hour,
    await_termination,
)

_LEADERBOARD_SCHEMA = "window_start timestamp, position int, product_id string, revenue double, order_count bigint"
_BRAND_KEY = ("hour_start", "brand", "country")
_BRAND_SCHEMA = "hour_start timestamp, brand string, country string, revenue double, order_count bigint"


def start_leaderboard(
    records: DataFrame,
    destination: Destination,
    window_spec: TimeWindowSpec = TimeWindowSpec("10 minutes", "10 minutes"),
    places: int = 5,
) -> StreamingQuery:
    """Maintain a table of the top `places` products by revenue in each window.

    Revenue only increases, so a window's new top products are among its previous top products and
    those that just changed. No other products need to be stored in or read from the table.
    """
    purchases = messages.completed(
        records, ["transaction_id", "product_id", "total_amount"]
    )
    totals = (
        window_spec.assign(
            purchases.filter(isnotnull("product_id") & is_positive("total_amount"))
        )
        .groupBy("window", "product_id")
        .agg(revenue().alias("revenue"), orders().alias("order_count"))
    )

    def merge_and_rerank(top_products: DataFrame, changes: DataFrame) -> DataFrame:
        candidates = make_replace_merge(["window_start", "product_id"])(
            top_products, changes
        )
        return top_n_per_group(
            candidates,
            ["window_start"],
            order_by_amount_desc("revenue", "product_id"),
            places,
        )

    return start_window_upsert_sink(
        with_window_bounds(totals), destination, merge_and_rerank
    )


def read_leaderboard(spark: SparkSession, table: str) -> DataFrame:
    """Read the current top products for each window."""
    return read_hourly_table(spark, table, _LEADERBOARD_SCHEMA)


def start_brand_revenue(
    records: DataFrame,
    products_path: str,
    customers_path: str,
    destination: Destination,
) -> StreamingQuery:
    """Upsert hourly revenue per brand and customer country. Unmatched IDs are grouped under null.

    Each batch reloads both dimension tables and adds its totals to the stored ones. As a result,
    dimension updates apply immediately, the stream is stateless, and late messages always count.
    """
    spark = records.sparkSession
    fields = ("transaction_id", "customer_id", "product_id", "total_amount")
    hour = timestamp_seconds(
        time_bucket("timestamp", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    purchases = messages.completed(records, fields).select(
        hour.alias("hour_start"), *fields
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        brands = (
            spark.read.schema(PRODUCT)
            .parquet(products_path)
            .select("product_id", "brand")
        )
        countries = (
            spark.read.schema(CUSTOMER)
            .parquet(customers_path)
            .select("customer_id", "country")
        )
        with persisted(batch):
            enriched = batch
            for dimension, join_keys in (
                (brands, ["product_id"]),
                (countries, ["customer_id"]),
            ):
                enriched = join_dimension(
                    enriched, dimension, join_keys, "left", HotKeys(batch, join_keys)
                )
            totals = enriched.groupBy(*_BRAND_KEY).agg(
                revenue().alias("revenue"), orders().alias("order_count")
            )
            merge = make_additive_merge(_BRAND_KEY, ["revenue", "order_count"])
            changes = with_batch_id(totals, batch_id)
            upsert_by_hour(spark, changes, destination.table, merge, time="hour_start")

    return start_foreach_batch_sink(purchases, destination, upsert_batch)


def read_brand_revenue(spark: SparkSession, table: str) -> DataFrame:
    """Read the current totals per hour, brand and customer country."""
    return read_hourly_table(spark, table, _BRAND_SCHEMA)


@query
def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each ten-minute window of the topic."""
    destination = Destination.scratch(spark, "leaderboard")
    await_termination(
        start_leaderboard(tables.topic(data_dir).stream(spark), destination)
    )
    return read_leaderboard(spark, destination.table)


@query
def stream_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly revenue per brand and customer country."""
    destination = Destination.scratch(spark, "brand-revenue")
    products_path, customers_path = (
        tables.get_table_path(data_dir, n) for n in ("shop_products", "shop_customers")
    )
    records = tables.topic(data_dir).stream(spark)
    await_termination(
        start_brand_revenue(records, products_path, customers_path, destination)
    )
    return read_brand_revenue(spark, destination.table)
