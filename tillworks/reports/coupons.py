"""Coupon reports. These read landed files, as the fixed schema and curation omit `coupon_code`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructType

from tillworks.functions.money import buyers, mean_order_value, revenue
from tillworks.functions.rules import SALE_FIELDS
from tillworks.operators.curation import clean
from tillworks.operators.messages import parse_column
from tillworks.registry import query
from tillworks.schemas import TRANSACTION, extend
from tillworks.sources import tables

_FIELDS = extend(
    StructType([TRANSACTION[name] for name in (*SALE_FIELDS, "transaction_date")]),
    coupon_code=StringType(),
)


def sales_by_coupon(lines: DataFrame) -> DataFrame:
    """Aggregate sales by coupon code. Sales without a coupon are kept under null as a baseline."""
    return (
        clean(parse_column(lines, "line", _FIELDS))
        .groupBy("coupon_code")
        .agg(
            count("*").alias("sale_count"),
            revenue().alias("revenue"),
            mean_order_value().alias("avg_order_value"),
            buyers().alias("unique_customers"),
            F.min("transaction_date").alias("first_used"),
            F.max("transaction_date").alias("last_used"),
        )
    )


@query
def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, revenue and unique customers per coupon code in the landed files."""
    return sales_by_coupon(tables.read_landed_lines(spark, data_dir))
