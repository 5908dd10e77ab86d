"""One-week demand forecasts and price elasticity estimates by category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    expr,
    lit,
    median,
    when,
    zeroifnull,
)

from tillworks.functions.money import is_finite, is_positive
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize_with_metrics

_DAYS_PER_WEEK = 7
_WEEKS_OF_HISTORY = 4

# Pseudo-count of sales that shrinks a category's weekday share toward its overall share.
_PRIOR_SALES = 20_000


def backtest_demand(dated_sales: DataFrame) -> DataFrame:
    """Forecast each category's sales for the latest seven days from the preceding four weeks.

    The forecast is top-down. Total sales are forecast as the median for that weekday, which is
    robust to promotions, and then allocated by category share. The output also includes the actual
    count and a naive baseline, the category's daily mean.
    """
    daily_sales, date_range = materialize_with_metrics(
        dated_sales.groupBy("product_category", "transaction_date").agg(
            count("*").alias("sales")
        ),
        first=F.min("transaction_date"),
        last=F.max("transaction_date"),
    )
    min_date, max_date = (
        lit(date_range[key]).cast("date") for key in ("first", "last")
    )
    sales_by_age = daily_sales.select(
        "product_category", datediff(max_date, "transaction_date").alias("age"), "sales"
    )
    window_days = _DAYS_PER_WEEK * (1 + _WEEKS_OF_HISTORY)

    # Zero rows fill in missing dates and flag the categories that have training history.
    date_spine = (
        sales_by_age.filter(f"age >= {_DAYS_PER_WEEK}")
        .select("product_category")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age", "0L AS sales"
        )
    )
    filled_sales = (
        sales_by_age.union(date_spine)
        .groupBy("product_category", "age")
        .agg(F.sum("sales").alias("sales"), expr("min(sales) = 0 AS is_wanted"))
        .filter("is_wanted")
        .withColumn("shop_sales", F.sum("sales").over(Window.partitionBy("age")))
    )
    is_history = col("age").between(_DAYS_PER_WEEK, datediff(max_date, min_date))
    weekday_sales = filled_sales.groupBy(
        "product_category",
        date_sub(max_date, expr(f"age % {_DAYS_PER_WEEK}")).alias("transaction_date"),
    ).agg(
        expr(f"sum(IF(age < {_DAYS_PER_WEEK}, sales, 0)) AS actual_sales"),
        expr(f"sum(IF(age < {_DAYS_PER_WEEK}, 0, sales)) AS past"),
        zeroifnull(median(when(is_history, col("shop_sales")))).alias("shop_forecast"),
    )
    category_total = "sum(past) OVER (PARTITION BY product_category)"
    weekday_total = "sum(past) OVER (PARTITION BY transaction_date)"
    overall_share = f"{category_total} / greatest(sum(past) OVER (), 1)"
    share = f"(past + {_PRIOR_SALES} * {overall_share}) / ({weekday_total} + {_PRIOR_SALES})"
    return weekday_sales.selectExpr(
        "product_category",
        "transaction_date",
        "actual_sales",
        f"{category_total} / {_DAYS_PER_WEEK * _WEEKS_OF_HISTORY} AS baseline_sales",
        f"shop_forecast * {share} AS forecast_sales",
    )


def estimate_price_elasticities(
    sales: DataFrame, catalog: DataFrame, min_sales: int = 30
) -> DataFrame:
    """Estimate the percent change in units per sale for a 1% price increase, by catalog category.

    This is the slope of log units on log price with product fixed effects, so only within-product
    price changes count. It equals the products' summed covariances divided by their summed
    variances, which needs one aggregation and no solver.
    """
    per_product = (
        sales.filter(is_positive("unit_price") & is_finite("unit_price"))
        .selectExpr(
            "product_id", "unit_price", "ln(unit_price) AS x", "ln(quantity) AS y"
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("sales"),
            expr("min(unit_price) < max(unit_price) AS price_moved"),
            expr("covar_pop(x, y) * count(*) AS xy"),
            expr("var_pop(x) * count(*) AS xx"),
        )
    )
    return (
        per_product.filter("price_moved")
        .join(catalog, "product_id")
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sale_count"),
            count("*").alias("product_count"),
            expr("try_divide(sum(xy), sum(xx)) AS elasticity"),
        )
        .filter(f"sale_count >= {min_sales}")
    )


@query
def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, baseline and actual daily sales per category for the latest week."""
    return backtest_demand(tables.read_dated_sales(spark, data_dir))


@query
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of units per sale for each category."""
    return estimate_price_elasticities(
        tables.sales(spark, data_dir), tables.products(spark, data_dir)
    )
