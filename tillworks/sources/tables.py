"""The shop's five tables, each stored as a `<name>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.operators import curation
from tillworks.sources.topics import FileTopic


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of payment attempts, typed but not cleaned."""
    return _read_table(spark, data_dir, "raw_transactions", schemas.TRANSACTION)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated sales from the transaction history."""
    return curation.curate(transactions(spark, data_dir))


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated sales, excluding those with an unparseable timestamp."""
    return curation.curate_dated(transactions(spark, data_dir))


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landed JSON Lines files, with source file metadata."""
    return _read_table(spark, data_dir, "txn_json_lines", schemas.LANDED_LINE)


def topic(data_dir: str) -> FileTopic:
    """Return the retained message topic."""
    return FileTopic(get_table_path(data_dir, "txn_messages"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, one row per product."""
    return _read_table(spark, data_dir, "shop_products", schemas.PRODUCT)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer accounts, one row per customer."""
    return _read_table(spark, data_dir, "shop_customers", schemas.CUSTOMER)
