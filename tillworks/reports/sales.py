"""Sales reports by dimension, time period and order size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    getbit,
    lag,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.money import buyers, orders, revenue, sum_where, to_whole_cents
from tillworks.functions.times import is_weekend
from tillworks.operators.calendar import (
    with_previous_month,
    explode_date_range,
    drop_boundary_months,
)
from tillworks.operators.quantiles import GROUP_SIZE, values_at_ranks
from tillworks.operators.skew import (
    fits_broadcast,
    join_dimension,
    get_shuffle_partitions,
)
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize

PERCENTILES = (25, 50, 90, 99)


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales over every grouping set of country, category and payment method.

    `grouping_level` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from groups whose dimension value is null.
    """
    dimensions = ("customer_country", "product_category", "payment_method")
    # The cube expands each row into eight, so pre-aggregate as much as possible.
    per_buyer = sales.groupBy(*dimensions, "customer_id").agg(
        revenue().alias("total_amount"), orders().alias("orders")
    )
    if not fits_broadcast(sales):
        # Partition by customer so the distinct count avoids shuffling the expanded rows. Each task
        # then holds two hash tables instead of one, so double the partition count.
        per_buyer = per_buyer.repartition(
            2 * get_shuffle_partitions(sales.sparkSession), "customer_id"
        )
    return (
        _expand_grouping_sets(per_buyer, dimensions)
        .groupBy(*dimensions, "grouping_level")
        .agg(
            revenue().alias("revenue"),
            F.sum("orders").alias("orders"),
            buyers().alias("unique_customers"),
        )
        .withColumn("grouping_level", col("grouping_level").cast("int"))
        .select("grouping_level", *dimensions, "revenue", "orders", "unique_customers")
    )


def _expand_grouping_sets(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Emit each row once per `grouping_level`, with rolled-up dimensions set to null.

    `DataFrame.cube` performs the same expansion, but Spark then loses the partitioning information.
    """
    levels = sequence(lit(0), lit(2 ** len(dimensions) - 1).cast("long"))
    masked_dimensions = {
        name: when(getbit("grouping_level", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return df.withColumn("grouping_level", explode(levels)).withColumns(
        masked_dimensions
    )


def sales_by_hour_of_week(dated_sales: DataFrame) -> DataFrame:
    """Compute revenue and orders for all 168 hours of the week, including hours with no sales."""
    grid = dated_sales.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    hourly_totals = dated_sales.groupBy(*grid.columns).agg(
        revenue().alias("cell_revenue"), orders().alias("cell_orders")
    )
    cell_revenue = zeroifnull("cell_revenue")
    return grid.join(hourly_totals, grid.columns, "left").select(
        *grid.columns,
        is_weekend("day_of_week").alias("is_weekend"),
        cell_revenue.alias("revenue"),
        zeroifnull("cell_orders").alias("orders"),
        (cell_revenue / F.sum("cell_revenue").over(Window.partitionBy())).alias(
            "revenue_share"
        ),
    )


def order_size_distribution(sales: DataFrame) -> DataFrame:
    """Count small, medium and large orders per category, split by weekday and weekend."""
    order_size = col("amount_category")
    return sales.groupBy("product_category", "is_weekend").agg(
        count_if(order_size == "Small").alias("small_count"),
        count_if(order_size == "Medium").alias("medium_count"),
        count_if(order_size == "Large").alias("large_count"),
        revenue().alias("revenue"),
        (sum_where(order_size == "Large") / revenue()).alias("large_revenue_share"),
    )


def daily_trend(dated_sales: DataFrame) -> DataFrame:
    """Compute daily revenue per category, filling missing dates with zero.

    Includes a 7-day moving average, a running total and a week-over-week ratio.
    """
    keys = ("product_category", "transaction_date")
    daily = materialize(dated_sales.groupBy(*keys).agg(revenue().alias("revenue")))
    categories = daily.select("product_category").distinct()
    date_spine = categories.select(
        "product_category", explode_date_range(daily), lit(0.0).alias("revenue")
    )
    gap_filled = (
        daily.unionByName(date_spine)
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("revenue"))
    )
    window = Window.partitionBy("product_category").orderBy("transaction_date")
    return gap_filled.withColumns(
        {
            "moving_avg_7d": avg("revenue").over(
                window.rowsBetween(-6, Window.currentRow)
            ),
            "cumulative_revenue": F.sum("revenue").over(window),
            "week_ratio": try_divide("revenue", lag("revenue", 7).over(window)),
        }
    )


def monthly_revenue_bridge(dated_sales: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four effects.

    Products sold in both months contribute a volume effect, at the previous month's mean price,
    and a price effect. The rest count as gained or lost. The effects sum exactly to the change.
    """
    product_keys = ("product_category", "product_id")
    month = trunc("transaction_date", "month").alias("month_start")
    monthly = dated_sales.groupBy(*product_keys, month).agg(
        revenue().alias("amount"), F.sum("quantity").alias("units")
    )
    revenue_at_previous_price = "previous_amount * (units / previous_units)"
    measures = {
        "previous_revenue": "previous_amount",
        "volume_effect": f"{revenue_at_previous_price} - previous_amount",
        "price_effect": f"amount - {revenue_at_previous_price}",
        "gained_products_effect": "IF(previous_amount IS NULL, amount, 0)",
        "lost_products_effect": "IF(amount IS NULL, -previous_amount, 0)",
        "revenue": "amount",
    }
    return drop_boundary_months(
        with_previous_month(monthly, product_keys)
        .groupBy("month_start", "product_category")
        .agg(
            *(
                F.expr(f"zeroifnull(sum({expr})) AS {name}")
                for name, expr in measures.items()
            )
        )
    )


def value_percentiles(
    sales: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute exact order value percentiles per category, using linear interpolation."""
    ranks = {"max_amount": col(GROUP_SIZE)}
    for p in percentiles:
        ranks[f"below_{p}"] = F.expr(f"{p} * ({GROUP_SIZE} - 1) DIV 100 + 1")
        ranks[f"above_{p}"] = F.expr(f"({p} * ({GROUP_SIZE} - 1) + 99) DIV 100 + 1")

    def interpolate(p: int) -> Column:
        lower = f"below_{p}"
        upper = f"above_{p}"
        weight = f"{p} * ({GROUP_SIZE} - 1) % 100 / 100"
        return F.expr(
            f"IF({lower} = {upper}, {lower}, {lower} + {weight} * ({upper} - {lower}))"
        )

    return values_at_ranks(sales, ["product_category"], "total_amount", ranks).select(
        "product_category",
        col(GROUP_SIZE).alias("sale_count"),
        *(interpolate(p).alias(f"p{p}") for p in percentiles),
        "max_amount",
    )


def find_outlier_sales(
    sales: DataFrame, factor: int = 10, min_sales: int = 5
) -> DataFrame:
    """Return sales above `factor` times their product's median, a baseline robust to outliers."""
    median_rank = {"median_amount": F.expr(f"({GROUP_SIZE} + 1) DIV 2")}
    medians = (
        values_at_ranks(sales, ["product_id"], "total_amount", median_rank)
        .withColumnRenamed(GROUP_SIZE, "product_sales")
        .filter(f"product_sales >= {min_sales}")
        .withColumn("limit_cents", to_whole_cents("median_amount") * factor)
    )
    projected = sales.select(
        "transaction_id", "customer_id", "product_id", "quantity", "total_amount"
    )
    # The cheap comparison short-circuits the slower rounding for nearly all rows.
    is_outlier = F.expr("total_amount * 100 + 1 >= limit_cents") & (
        to_whole_cents("total_amount") > col("limit_cents")
    )
    return (
        join_dimension(projected, materialize(medians), ["product_id"])
        .filter(is_outlier)
        .select(*projected.columns, "median_amount", "product_sales")
    )


@query
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country, category and payment method, with all subtotals."""
    return build_sales_cube(tables.sales(spark, data_dir))


@query
def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and hour of day."""
    return sales_by_hour_of_week(tables.read_dated_sales(spark, data_dir))


@query
def order_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order size distribution per category, split by weekday and weekend."""
    return order_size_distribution(tables.sales(spark, data_dir))


@query
def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category, with a 7-day average, running total and weekly growth."""
    return daily_trend(tables.read_dated_sales(spark, data_dir))


@query
def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's monthly revenue change to volume, price and product assortment."""
    return monthly_revenue_bridge(tables.read_dated_sales(spark, data_dir))


@query
def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles for each category."""
    return value_percentiles(tables.sales(spark, data_dir))


@query
def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales above ten times their product's median amount."""
    return find_outlier_sales(tables.sales(spark, data_dir))
