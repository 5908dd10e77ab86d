"""Generate sample customers, products, and transactions that reference them, at any scale.

All data is generated on the executors, and the same seed produces the same rows on any cluster.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, format_string, lit, when

from tillworks.functions.draws import DeterministicRandom
from tillworks.functions.money import is_finite, multiply_amount
from tillworks.functions.rules import STATUSES
from tillworks.functions.times import SECONDS_PER_DAY, to_utc, format_iso_timestamp
from tillworks.operators.copies import number_rows
from tillworks.operators.skew import HotKeys, join_dimension
from tillworks.registry import query
from tillworks.schemas import TRANSACTION
from tillworks.session import run_concurrently
from tillworks.sources import jsonl, tables
from tillworks.sources.scratch import materialize_with_metrics, create_scratch_dir

# Categorical values and inclusive ranges used to generate sample data.
COUNTRIES = ("USA", "UK", "Canada", "Germany", "France", "Australia", "Japan", "Brazil")
CATEGORIES = ("Electronics", "Clothing", "Books", "Home & Garden", "Sports")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Debit Card", "Bank Transfer")
PRICE_CENTS = (10_00, 1000_00)
BRAND_NUMBERS = (1, 20)
QUANTITIES = (1, 5)
SIGNUP_AGE_DAYS = (0, 730)
TRANSACTION_AGE_SECONDS = (0, 30 * SECONDS_PER_DAY)

# Default upper bound for generated dates and timestamps.
AS_OF = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)


def make_products(spark: SparkSession, count: int = 50, seed: int = 0) -> DataFrame:
    """Generate `count` sample products."""
    rng = DeterministicRandom(seed, ["id"])
    category = rng.choice("category", CATEGORIES)
    return spark.range(count).select(
        format_string("PROD_%03d", "id").alias("product_id"),
        format_string("%s Product %d", category, "id").alias("product_name"),
        category.alias("category"),
        (rng.integer("price", *PRICE_CENTS) / 100).alias("price"),
        format_string("Brand_%d", rng.integer("brand", *BRAND_NUMBERS)).alias("brand"),
    )


def make_customers(
    spark: SparkSession,
    count: int = 100,
    seed: int = 0,
    as_of: datetime.datetime = AS_OF,
) -> DataFrame:
    """Generate `count` customers with signup dates in the two years up to `as_of`."""
    rng = DeterministicRandom(seed, ["id"])
    age_days = rng.integer("signup", *SIGNUP_AGE_DAYS).cast("int")
    return spark.range(count).select(
        format_string("CUST_%03d", "id").alias("customer_id"),
        format_string("Customer_%d", "id").alias("name"),
        format_string("customer_%d@example.com", "id").alias("email"),
        rng.choice("country", COUNTRIES).alias("country"),
        date_sub(lit(to_utc(as_of).date()), age_days)
        .cast("string")
        .alias("signup_date"),
    )


def make_transactions(
    customers_df: DataFrame,
    products_df: DataFrame,
    count: int = 1000,
    seed: int = 0,
    as_of: datetime.datetime = AS_OF,
) -> DataFrame:
    """Generate `count` transactions with unique IDs, uniformly sampling customers and priced products."""
    (indexed_customers_df, customer_count), (indexed_products_df, product_count) = (
        run_concurrently(
            customers_df.sparkSession,
            lambda: _index_and_count(_customer_attributes(customers_df), "customer"),
            lambda: _index_and_count(
                _product_attributes(products_df).filter(is_finite("unit_price")),
                "product",
            ),
        )
    )
    if count and not (customer_count and product_count):
        raise ValueError(
            "transactions need at least one customer and one product with a price"
        )

    rng = DeterministicRandom(seed, ["id"])
    age_seconds = rng.integer("time", *TRANSACTION_AGE_SECONDS)
    transactions_df = customers_df.sparkSession.range(count).select(
        expr(
            "'TXN_' || lpad(lower(hex(id)), greatest(length(hex(id)), 8), '0') transaction_id"
        ),
        rng.integer("customer", 0, customer_count - 1).alias("customer_number"),
        rng.integer("product", 0, product_count - 1).alias("product_number"),
        rng.integer("quantity", *QUANTITIES).cast("int").alias("quantity"),
        (int(to_utc(as_of).timestamp()) - age_seconds).alias("epoch_seconds"),
        rng.choice("payment method", PAYMENT_METHODS).alias("payment_method"),
        rng.choice("status", STATUSES).alias("status"),
    )
    return (
        transactions_df.join(indexed_customers_df, "customer_number")
        .join(indexed_products_df, "product_number")
        .transform(_with_amount)
        .withColumn("transaction_date", format_iso_timestamp("epoch_seconds"))
        .select(TRANSACTION.names)
    )


def write_sample(
    customers_df: DataFrame,
    products_df: DataFrame,
    output_path: str,
    count: int = 1000,
    seed: int = 0,
    as_of: datetime.datetime = AS_OF,
) -> DataFrame:
    """Overwrite a JSON Lines directory with sample transactions, then read them back."""
    jsonl.write_transactions(
        make_transactions(customers_df, products_df, count, seed, as_of), output_path
    )
    return jsonl.read_transactions(customers_df.sparkSession, output_path)


def denormalize(
    transactions_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Enrich transactions with customer country, product category, unit price and total amount.

    Transactions with no matching customer or product are dropped.
    """
    fact_df = transactions_df.select(
        "transaction_id", "customer_id", "product_id", "quantity"
    )
    hot_customers, hot_products = HotKeys.together(
        fact_df, ["customer_id"], ["product_id"]
    )
    with_country_df = join_dimension(
        fact_df,
        _customer_attributes(customers_df),
        hot_customers.keys,
        hot=hot_customers,
    )
    with_price_df = join_dimension(
        with_country_df,
        _product_attributes(products_df),
        hot_products.keys,
        hot=hot_products,
    )
    return _with_amount(with_price_df).select(
        *fact_df.columns,
        "customer_country",
        "product_category",
        "unit_price",
        "total_amount",
    )


def _customer_attributes(customers_df: DataFrame) -> DataFrame:
    return customers_df.selectExpr("customer_id", "country AS customer_country")


def _product_attributes(products_df: DataFrame) -> DataFrame:
    return products_df.selectExpr(
        "product_id", "category AS product_category", "price AS unit_price"
    )


def _with_amount(rows: DataFrame) -> DataFrame:
    amount = when(
        is_finite("unit_price"), multiply_amount("unit_price", col("quantity"))
    )
    return rows.withColumn("total_amount", amount)


def _index_and_count(rows: DataFrame, entity: str) -> tuple[DataFrame, int]:
    indexed_df = number_rows(rows, f"{entity}_id", f"{entity}_number")
    materialized_df, metrics = materialize_with_metrics(indexed_df, count=F.count("*"))
    return materialized_df, metrics["count"]


@query
def synth_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sample products, matching the source table's row count."""
    return make_products(spark, tables.products(spark, data_dir).count())


@query
def synth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sample customers, matching the source table's row count."""
    return make_customers(spark, tables.customers(spark, data_dir).count())


@query
def synth_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sample transactions for real customers and products, matching the source row count."""
    return write_sample(
        tables.customers(spark, data_dir),
        tables.products(spark, data_dir),
        f"{create_scratch_dir(spark, 'sample')}/transactions",
        count=tables.transactions(spark, data_dir).count(),
    )


@query
def attach_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to the current customer and product dimensions and reprice at current prices."""
    return denormalize(
        tables.transactions(spark, data_dir),
        tables.customers(spark, data_dir),
        tables.products(spark, data_dir),
    )
