"""The six standard reports over curated sales.

Strings are compared exactly, null keys form their own group, and values are not rounded.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, desc

from tillworks.functions.evaluation import global_max
from tillworks.functions.money import (
    buyers,
    mean_order_value,
    orders,
    revenue,
    spend_segment,
)
from tillworks.registry import query
from tillworks.sources import tables


def by_day(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, mean order value and buyers per day with sales, ordered by date."""
    return (
        sales.groupBy("transaction_date")
        .agg(
            revenue().alias("daily_revenue"),
            orders().alias("daily_orders"),
            mean_order_value().alias("avg_order_value"),
            buyers().alias("unique_customers"),
        )
        .orderBy("transaction_date")
    )


def by_customer(sales: DataFrame) -> DataFrame:
    """Compute orders, spend, first and last purchase dates, recency and segment per customer."""
    totals = sales.groupBy("customer_id").agg(
        orders().alias("total_orders"),
        revenue().alias("total_spent"),
        mean_order_value().alias("avg_order_value"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )
    return with_recency_and_segment(totals)


def with_recency_and_segment(totals: DataFrame) -> DataFrame:
    """Add recency and spend segment to per-customer totals.

    Recency is relative to the latest sale in the data, not the current date.
    """
    latest_sale_date = global_max(totals, "last_purchase")
    return totals.withColumns(
        {
            "days_since_last_purchase": datediff(latest_sale_date, "last_purchase"),
            "customer_segment": spend_segment("total_spent"),
        }
    )


def by_product(sales: DataFrame) -> DataFrame:
    """Compute units, revenue, purchases and buyers per product and category it was sold under."""
    return (
        sales.groupBy("product_id", "product_category")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            revenue().alias("total_revenue"),
            orders().alias("times_purchased"),
            buyers().alias("unique_customers"),
        )
        .orderBy(desc("total_revenue"), "product_id", "product_category")
    )


def by_hour(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders and mean order value per hour of day, across all dates."""
    return (
        sales.groupBy("hour_of_day")
        .agg(
            revenue().alias("hourly_revenue"),
            orders().alias("hourly_orders"),
            mean_order_value().alias("avg_order_value"),
        )
        .orderBy("hour_of_day")
    )


def by_country(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, buyers and mean order value per country, highest revenue first."""
    return (
        sales.groupBy("customer_country")
        .agg(
            revenue().alias("total_revenue"),
            orders().alias("total_orders"),
            buyers().alias("unique_customers"),
            mean_order_value().alias("avg_order_value"),
        )
        .orderBy(desc("total_revenue"), "customer_country")
    )


def by_category(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, mean order value and distinct products sold per category.

    Rows are ordered by descending revenue.
    """
    return (
        sales.groupBy("product_category")
        .agg(
            revenue().alias("category_revenue"),
            orders().alias("category_orders"),
            mean_order_value().alias("avg_category_order_value"),
            count_distinct("product_id").alias("unique_products"),
        )
        .orderBy(desc("category_revenue"), "product_category")
    )


# Standard reports, keyed by output directory name.
STANDARD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_performance": by_day,
    "customer_behavior": by_customer,
    "product_performance": by_product,
    "hourly_patterns": by_hour,
    "country_analysis": by_country,
    "category_analysis": by_category,
}


@query
def sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, mean order value and buyers for each day."""
    return by_day(tables.sales(spark, data_dir))


@query
def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchase history, with their spend segment."""
    return by_customer(tables.sales(spark, data_dir))


@query
def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, revenue, purchases and buyers for each product."""
    return by_product(tables.sales(spark, data_dir))


@query
def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day."""
    return by_hour(tables.sales(spark, data_dir))


@query
def country_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, buyers and mean order value for each country."""
    return by_country(tables.sales(spark, data_dir))


@query
def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, mean order value and distinct products sold for each category."""
    return by_category(tables.sales(spark, data_dir))
