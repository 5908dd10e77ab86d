"""Product transitions and co-occurrences in customers' purchase sequences.

A customer's purchases are ordered by timestamp, then by product. Each is compared only with a fixed
number of preceding purchases, so the cost stays linear in the length of the customer's history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, expr, lag, lead, when

from tillworks.operators import running

_TIMESTAMP_COLUMN = "transaction_timestamp"


def count_transitions(dated_sales: DataFrame) -> DataFrame:
    """Count direct transitions from a `source` product to a different `target`, as `weight`.

    A purchase that does not follow a different product yields a zero-weight self-loop, so every
    product sold appears as a target.
    """
    return (
        _pair_with_previous_purchases(dated_sales, reach=1)
        .selectExpr("coalesce(other_id, product_id) AS source", "product_id AS target")
        .groupBy("source", "target")
        .agg(expr("count_if(source <> target) AS weight"))
    )


def count_cooccurrences(dated_sales: DataFrame, reach: int = 3) -> DataFrame:
    """Count how often `product_id` and `other_id` are at most `reach` purchases apart, as `weight`.

    Each pair is returned in both directions.
    """
    pairs = (
        _pair_with_previous_purchases(dated_sales, reach)
        .filter("product_id <> other_id")
        .selectExpr(
            "least(product_id, other_id) AS a", "greatest(product_id, other_id) AS b"
        )
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )
    return pairs.selectExpr("stack(2, a, b, b, a) AS (product_id, other_id)", "weight")


def _pair_with_previous_purchases(dated_sales: DataFrame, reach: int) -> DataFrame:
    """Pair each `product_id` with its `reach` preceding purchases as `other_id`, null if absent.

    A hot customer's history is split into blocks. Cross-block pairs involve only purchases within
    `reach` of a block boundary, so only those rows are re-sorted in a per-customer window.
    """
    block = running.hot_key_time_block(
        dated_sales, ["customer_id"], _TIMESTAMP_COLUMN
    ).alias("block")
    purchases = (
        dated_sales.select("customer_id", _TIMESTAMP_COLUMN, "product_id")
        .distinct()
        .select("*", block)
    )
    block_window = Window.partitionBy("customer_id", "block").orderBy(
        _TIMESTAMP_COLUMN, "product_id"
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        _TIMESTAMP_COLUMN, "product_id"
    )
    offsets = range(1, reach + 1)

    in_block_lags = [lag("product_id", offset).over(block_window) for offset in offsets]
    cross_block_lags = [
        when(
            lag("block", offset).over(customer_window) != col("block"),
            lag("product_id", offset).over(customer_window),
        )
        for offset in offsets
    ]
    is_near_boundary = (
        in_block_lags[-1].isNull()
        | lead("product_id", reach).over(block_window).isNull()
    )
    boundary_rows = (
        purchases.filter("block IS NOT NULL")
        .withColumn("is_end", is_near_boundary)
        .filter("is_end")
    )
    return (
        purchases.select("product_id", array(*in_block_lags).alias("earlier"))
        .union(boundary_rows.select("product_id", array(*cross_block_lags)))
        .selectExpr("product_id", "explode(earlier) AS other_id")
    )
