"""Data quality checks on the raw transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
)
from pyspark.sql.types import NumericType

from tillworks.functions.money import revenue
from tillworks.functions.rules import (
    COMPLETED,
    SALE_RULES,
    first_failed_rule,
    has_status,
)
from tillworks.functions.times import parse_timestamp
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize


def count_statuses(transactions: DataFrame) -> DataFrame:
    """Count rows per raw status value, without normalizing spelling."""
    return transactions.groupBy("status").count()


def count_rule_violations(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary counting each raw row under its first failed rule, or as clean."""
    return transactions.withColumn("rule", first_failed_rule()).agg(
        count("*").alias("raw_rows"),
        *(expr(f"count_if(rule = '{name}') AS {name}") for name in SALE_RULES),
        expr("count_if(rule IS NULL) AS clean_rows"),
        count_if(isnull("rule") & parse_timestamp("transaction_date").isNull()).alias(
            "undated_clean_rows"
        ),
    )


def profile(df: DataFrame) -> DataFrame:
    """Profile each column: null, blank and exact distinct counts, and min/max value or length.

    Blank means empty or only spaces for strings, and NaN for numbers. The table is scanned once.
    """
    stack_args = ", ".join(
        (
            f"'{field.name}', NULL, double(`{field.name}`)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', string(`{field.name}`), NULL"
        )
        for field in df.schema
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(count("*").alias("n"))
    )
    # Zero-count placeholder rows ensure that every column is profiled even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("n")
    )
    is_null = "text IS NULL AND number IS NULL"
    length_or_value = "coalesce(double(length(text)), nanvl(number, NULL))"
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS row_count"),
            expr(f"sum(IF({is_null}, n, 0)) AS null_count"),
            expr("sum(IF(trim(text) = '' OR isnan(number), n, 0)) AS blank_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            expr(f"min({length_or_value}) AS min_value"),
            expr(f"max({length_or_value}) AS max_value"),
        )
    )


def reused_ids(transactions: DataFrame) -> DataFrame:
    """Find duplicate transaction ids and classify them as exact copies or conflicting versions.

    Duplicates are detected on the id column alone, so only their rows are compared in full.
    """
    id_counts = (
        transactions.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("count > 1").select("transaction_id"))
    versions = (
        join_dimension(transactions, duplicate_ids, ["transaction_id"], "left_semi")
        .groupBy(*transactions.columns)
        .agg(
            count("*").alias("copies"),
            count_if(has_status(COMPLETED)).alias("completed"),
        )
    )
    return versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("completed").alias("completed_rows"),
        expr("IF(count(*) = 1, 'copy', 'conflict') AS kind"),
    )


def find_dimension_mismatches(
    sales: DataFrame, accounts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Summarize sales with an unknown customer or product, or a mismatched country or category."""
    return _check_dimension(sales, accounts, "customer", "country").unionByName(
        _check_dimension(sales, catalog, "product", "category")
    )


def _check_dimension(
    sales: DataFrame, dim_df: DataFrame, entity: str, attribute: str
) -> DataFrame:
    sales_totals = sales.groupBy(
        col(f"{entity}_id").alias("entity_id"),
        col(f"{entity}_{attribute}").alias("claimed"),
    ).agg(count("*").alias("sale_count"), revenue().alias("revenue"))
    lookup = dim_df.selectExpr(
        f"{entity}_id AS entity_id", attribute, "true AS is_listed"
    )
    failed_check = expr(f"""
        CASE WHEN is_listed IS NULL THEN 'unknown_{entity}'
             WHEN claimed <> {attribute} THEN '{attribute}_differs' END
    """)
    return (
        sales_totals.join(lookup, "entity_id", "left")
        .withColumn("check_name", failed_check)
        .filter("check_name IS NOT NULL")
        .groupBy("check_name", "entity_id")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue"))
    )


@query
def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions by status."""
    return count_statuses(tables.transactions(spark, data_dir))


@query
def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows that remain."""
    return count_rule_violations(tables.transactions(spark, data_dir))


@query
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and range of each raw column."""
    return profile(tables.transactions(spark, data_dir))


@query
def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction ids, classified as exact copies or conflicts."""
    return reused_ids(tables.transactions(spark, data_dir))


@query
def dimension_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and products whose sales do not match the dimension tables."""
    return find_dimension_mismatches(
        tables.sales(spark, data_dir),
        tables.customers(spark, data_dir),
        tables.products(spark, data_dir),
    )
