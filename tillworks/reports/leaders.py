"""Top-N views of customers, products and the standard reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, struct

from tillworks.functions.money import orders, revenue, spend_segment, sum_where
from tillworks.operators.ranking import (
    order_by_amount_desc,
    top_n,
    top_n_per_group,
    join_details,
)
from tillworks.registry import query
from tillworks.reports.standard import STANDARD_REPORTS
from tillworks.sources import tables


@dataclass(frozen=True)
class ReportView:
    """The default top-N view of a standard report, ordered by key or by descending revenue."""

    report: str
    keys: tuple[str, ...]
    revenue: str
    orders: str
    rows: int
    best_first: bool

    def head(self, report: DataFrame, limit: int | None = None) -> DataFrame:
        """Return the report's first rows in this view's sort order, with their position."""
        sort_cols = (
            order_by_amount_desc(self.revenue, *self.keys)
            if self.best_first
            else self.keys
        )
        return top_n(report, sort_cols, self.rows if limit is None else limit)

    def of_sales(self, sales: DataFrame) -> DataFrame:
        """Compute the view directly from sales, without a stored report."""
        return self.head(STANDARD_REPORTS[self.report](sales))


REPORT_VIEWS = {
    "first_days": ReportView(
        "sales_performance",
        ("transaction_date",),
        "daily_revenue",
        "daily_orders",
        20,
        False,
    ),
    "top_customers": ReportView(
        "customer_behavior", ("customer_id",), "total_spent", "total_orders", 15, True
    ),
    "top_products": ReportView(
        "product_performance",
        ("product_id", "product_category"),
        "total_revenue",
        "times_purchased",
        15,
        True,
    ),
    "hours": ReportView(
        "hourly_patterns",
        ("hour_of_day",),
        "hourly_revenue",
        "hourly_orders",
        24,
        False,
    ),
    "top_countries": ReportView(
        "country_analysis",
        ("customer_country",),
        "total_revenue",
        "total_orders",
        20,
        True,
    ),
    "top_categories": ReportView(
        "category_analysis",
        ("product_category",),
        "category_revenue",
        "category_orders",
        20,
        True,
    ),
}

_PREVIEW_ORDER = (
    "transaction_id",
    "customer_id",
    "product_id",
    "total_amount",
    "transaction_date",
    "product_category",
)


def preview_sales(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the summary columns of `limit` sales, deterministic regardless of partitioning."""
    sort_cols = [asc_nulls_last(column) for column in _PREVIEW_ORDER]
    return (
        sales.select(*_PREVIEW_ORDER, "amount_category")
        .orderBy(*sort_cols)
        .limit(limit)
    )


def top_customers_by_spend(
    sales: DataFrame, accounts: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top customers by spend. Those without an account have a null name and country."""
    totals = sales.groupBy("customer_id").agg(
        revenue().alias("total_spent"), orders().alias("total_orders")
    )
    ranked = top_n(totals, order_by_amount_desc("total_spent", "customer_id"), limit)
    details = accounts.select("customer_id", "name", "country")
    return join_details(ranked, details, "customer_id").select(
        "position",
        *details.columns,
        "total_spent",
        "total_orders",
        spend_segment("total_spent").alias("customer_segment"),
    )


def top_products_by_revenue(
    sales: DataFrame, catalog: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top products by revenue, with their share of total revenue and catalog details."""
    totals = sales.groupBy("product_id", "product_category").agg(
        revenue().alias("total_revenue"), F.sum("quantity").alias("total_quantity_sold")
    )
    # The quantity predicate is always true. Referencing the column lets the grand total reuse the
    # ranking's scan and shuffle.
    grand_total = totals.agg(
        sum_where(expr("total_quantity_sold > 0"), "total_revenue")
    ).scalar()
    ranked = top_n(
        totals,
        order_by_amount_desc("total_revenue", "product_id", "product_category"),
        limit,
    )
    ranked = ranked.withColumn("revenue_share", col("total_revenue") / grand_total)
    details = catalog.select("product_id", "product_name", "brand")
    return join_details(ranked, details, "product_id").select(
        "position",
        "product_id",
        "product_category",
        "product_name",
        "brand",
        "total_revenue",
        "total_quantity_sold",
        "revenue_share",
    )


def rank_products_per_market(sales: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top products by revenue per country and category, with their market share."""
    keys = ("customer_country", "product_category")
    totals = sales.groupBy(*keys, "product_id").agg(revenue().alias("revenue"))
    ranked = top_n_per_group(
        totals, keys, order_by_amount_desc("revenue", "product_id"), limit
    )
    market_totals = (
        totals.groupBy(*keys)
        .agg(F.sum("revenue").alias("market_revenue"))
        .select(struct(*keys).alias("market"), "market_revenue")
    )
    # Join on a struct so that the key fields are compared null-safely.
    return ranked.join(market_totals, struct(*keys) == col("market")).selectExpr(
        *keys,
        "position",
        "product_id",
        "revenue",
        "revenue / market_revenue AS market_share",
    )


@query
def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five curated sales."""
    return preview_sales(tables.sales(spark, data_dir))


@query
def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 customers by spend, with their account details and segment."""
    return top_customers_by_spend(
        tables.sales(spark, data_dir), tables.customers(spark, data_dir)
    )


@query
def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by revenue, with their name, brand and revenue share."""
    return top_products_by_revenue(
        tables.sales(spark, data_dir), tables.products(spark, data_dir)
    )


@query
def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each country and category."""
    return rank_products_per_market(tables.sales(spark, data_dir))


@query
def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 20 rows of the daily report."""
    return REPORT_VIEWS["first_days"].of_sales(tables.sales(spark, data_dir))


@query
def hours_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 24 rows of the hourly report. Undated sales, if any, sort first."""
    return REPORT_VIEWS["hours"].of_sales(tables.sales(spark, data_dir))


@query
def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by revenue."""
    return REPORT_VIEWS["top_countries"].of_sales(tables.sales(spark, data_dir))


@query
def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue."""
    return REPORT_VIEWS["top_categories"].of_sales(tables.sales(spark, data_dir))
