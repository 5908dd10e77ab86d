"""Category metrics over time windows, for both streaming and batch queries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct

from tillworks.functions.money import mean_order_value, orders, revenue

# How far the watermark trails the latest event time, keeping windows open for late data.
WATERMARK_DELAY = "1 minute"

# Payload fields required to compute the metrics.
METRIC_FIELDS = (
    "transaction_id",
    "customer_id",
    "product_category",
    "quantity",
    "total_amount",
)


@dataclass(frozen=True)
class TimeWindowSpec:
    """Half-open windows on the record timestamp, aligned to the epoch.

    The record timestamp is the only usable event time, as `transaction_date` can be weeks old.
    """

    length: str = "1 minute"
    slide: str = "30 seconds"
    lateness: str = WATERMARK_DELAY

    def assign(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and `window` containing it. Batch queries ignore the watermark."""
        window = F.window("timestamp", self.length, self.slide)
        return messages.withWatermark("timestamp", self.lateness).select(
            window, *messages.columns
        )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the `window` column with leading `window_start` and `window_end` columns."""
    bounds = ("window.start AS window_start", "window.end AS window_end")
    return df.selectExpr(*bounds, "*").drop("window")


def category_aggregates(unique_customers: Column) -> list[Column]:
    """Return the aggregates per window and category, using the given distinct customer count."""
    return [
        revenue().alias("revenue"),
        orders().alias("order_count"),
        mean_order_value().alias("avg_order_value"),
        unique_customers.alias("unique_customers"),
        F.sum("quantity").alias("total_items_sold"),
    ]


def category_metrics(
    messages: DataFrame,
    window_spec: TimeWindowSpec = TimeWindowSpec(),
    unique_customers: Column | None = None,
) -> DataFrame:
    """Compute the metrics for each window and category.

    By default, distinct customers are estimated to about 5% using a fixed-size HyperLogLog++ sketch.
    """
    if unique_customers is None:
        unique_customers = approx_count_distinct("customer_id")
    grouped = window_spec.assign(messages).groupBy("window", "product_category")
    return with_window_bounds(grouped.agg(*category_aggregates(unique_customers)))
