"""Product reports: brands, ABC classification, trending and idle products, and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    zeroifnull,
)

from tillworks.functions.evaluation import global_max
from tillworks.functions.money import (
    buyers,
    is_positive,
    revenue,
    sum_where,
    to_whole_cents,
)
from tillworks.operators import running
from tillworks.operators.calendar import latest_date
from tillworks.operators.curation import parse_and_filter_timestamps
from tillworks.operators.ranking import top_n, top_n_per_group
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize_with_metrics

# ABC classes with their cumulative revenue cutoffs in percent, then the class for the remainder.
REVENUE_CLASSES = (("A", 80), ("B", 95))
LAST_REVENUE_CLASS = "C"


def sales_by_brand(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales for each catalog brand, with counts of listed and sold products."""
    brands = catalog.select("product_id", "brand")
    per_product = sales.groupBy("product_id").agg(
        revenue().alias("revenue"), F.sum("quantity").alias("units")
    )
    catalog_sales = brands.join(per_product, "product_id", "left")
    buyer_counts = (
        join_dimension(
            sales.select("product_id", "customer_id"), brands, ["product_id"]
        )
        .groupBy("brand")
        .agg(buyers().alias("unique_customers"))
    )
    measures = ("revenue", "units", "unique_customers")
    return (
        catalog_sales.unionByName(buyer_counts, allowMissingColumns=True)
        .groupBy("brand")
        .agg(
            count("product_id").alias("listed_products"),
            count("revenue").alias("sold_products"),
            *(zeroifnull(F.sum(measure)).alias(measure) for measure in measures),
        )
    )


def classify_products_by_revenue(sales: DataFrame) -> DataFrame:
    """Assign each product an ABC class from the revenue share of all higher-ranked products."""
    totals, metrics = materialize_with_metrics(
        sales.groupBy("product_id").agg(to_whole_cents(revenue()).alias("cents")),
        cents=F.sum("cents"),
    )
    ranked = running.with_global_running_aggregates(
        totals,
        [desc("cents"), "product_id"],
        products_before=running.total(lit(1)),
        cents_before=running.total("cents"),
    )
    when_clauses = " ".join(
        f"WHEN cents_before * 100 < all_cents * {percentage} THEN '{name}'"
        for name, percentage in REVENUE_CLASSES
    )
    return ranked.withColumn(
        "all_cents", lit(metrics["cents"]).cast("double")
    ).selectExpr(
        "product_id",
        "cents / 100 AS revenue",
        "products_before + 1 AS position",
        "try_divide(cents_before + cents, all_cents) AS cumulative_share",
        f"CASE {when_clauses} ELSE '{LAST_REVENUE_CLASS}' END AS abc_class",
    )


def find_trending_products(dated_sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by week-over-week gain in units sold over the latest seven days."""
    recent_sales = dated_sales.withColumn(
        "age", datediff(latest_date(dated_sales), "transaction_date")
    ).filter("age < 14")
    unit_gains = (
        recent_sales.groupBy("product_id")
        .agg(
            sum_where(expr("age < 7"), "quantity").alias("latest_units"),
            sum_where(expr("age >= 7"), "quantity").alias("prior_units"),
        )
        .withColumn("unit_gain", expr("latest_units - prior_units"))
    )
    return top_n(
        unit_gains.filter("unit_gain > 0"), [desc("unit_gain"), "product_id"], limit
    )


def idle(
    dated_sales: DataFrame, catalog: DataFrame, min_idle_days: int = 30
) -> DataFrame:
    """Return catalog products that never sold or have not sold for at least `min_idle_days`.

    Idle days are measured relative to the latest sale in the data.
    """
    totals = dated_sales.groupBy("product_id").agg(
        F.max("transaction_date").alias("last_sold"), revenue().alias("past_revenue")
    )
    recency = totals.withColumn(
        "idle_days", datediff(global_max(totals, "last_sold"), "last_sold")
    )
    return (
        catalog.join(recency, "product_id", "left")
        .filter(f"last_sold IS NULL OR idle_days >= {min_idle_days}")
        .select(
            "product_id", "category", "brand", "last_sold", "idle_days", "past_revenue"
        )
        .withColumn("past_revenue", zeroifnull("past_revenue"))
    )


def build_price_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product from transactions of any status.

    The daily price is the most frequent unit price that day, with ties broken by lowest price.
    """
    keys = ("product_id", "transaction_date")
    priced = parse_and_filter_timestamps(
        transactions.filter(isnotnull("product_id") & is_positive("unit_price"))
    )
    price_counts = priced.groupBy(*keys, "unit_price").count()
    daily_prices = top_n_per_group(price_counts, keys, [desc("count"), "unit_price"], 1)

    window = Window.partitionBy("product_id").orderBy("transaction_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "old_price": lag("unit_price").over(window),
            "days_left": count("*").over(unbounded_window)
            - row_number().over(window)
            + 1,
        }
    ).filter("old_price IS DISTINCT FROM unit_price")
    return price_changes.select(
        "product_id",
        col("transaction_date").alias("valid_from"),
        lead("transaction_date").over(window).alias("valid_to"),
        "unit_price",
        (col("days_left") - lead("days_left", 1, 0).over(window)).alias(
            "observed_days"
        ),
    )


@query
def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units, buyers, and listed and sold product counts for each brand."""
    return sales_by_brand(
        tables.sales(spark, data_dir), tables.products(spark, data_dir)
    )


@query
def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue rank, cumulative share and ABC class."""
    return classify_products_by_revenue(tables.sales(spark, data_dir))


@query
def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by gain in units sold in the latest week."""
    return find_trending_products(tables.read_dated_sales(spark, data_dir))


@query
def idle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products with no sales in the last 30 days."""
    return idle(
        tables.read_dated_sales(spark, data_dir), tables.products(spark, data_dir)
    )


@query
def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with effective date ranges."""
    return build_price_history(tables.transactions(spark, data_dir))
