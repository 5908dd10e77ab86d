"""Erase dormant customers from the transaction history and accounts tables.

Their accounts are deleted and their customer ID is masked in transactions, so revenue is unchanged.
Both new tables are staged and validated before either target is overwritten. Otherwise a failure
between the two writes would lose the dates needed to identify a customer as dormant.
"""

import datetime
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, isnull, lit

from tillworks.functions.money import is_positive, sum_where
from tillworks.functions.times import parse_date
from tillworks.operators.curation import parse_timestamps
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.session import run_concurrently
from tillworks.sources import files, tables
from tillworks.sources.scratch import (
    materialize_with_metrics,
    release,
    create_scratch_dir,
)
from tillworks.sources.staging import StagingArea

log = logging.getLogger(__name__)

ERASED = "ERASED"
DEFAULT_CUTOFF = datetime.date(2025, 2, 1)


def summarize_customer_data(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize both tables by customer ID, including the account's `signed_up` date."""
    transactions = parse_timestamps(history).select(
        "customer_id", "transaction_date", "total_amount"
    )
    signups = accounts.select(
        "customer_id",
        parse_date("signup_date").alias("signed_up"),
        lit(True).alias("is_account"),
    )
    return (
        transactions.unionByName(signups, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            (count("is_account") > 0).alias("has_account"),
            count_if(isnull("is_account")).alias("history_rows"),
            F.max("transaction_date").alias("last_date"),
            sum_where(is_positive("total_amount")).alias("amount"),
            F.max("signed_up").alias("signed_up"),
        )
    )


def find_dormant_customers(
    history: DataFrame, accounts: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return customer IDs whose latest activity (transaction or signup) is before `cutoff`.

    Customers with no dates are not considered dormant.
    """
    is_identifiable = col("has_account") | (col("customer_id") != ERASED)
    is_dormant = is_identifiable & (greatest("last_date", "signed_up") < cutoff)
    return (
        summarize_customer_data(history, accounts)
        .filter(is_dormant)
        .select("customer_id")
        .dropna()
    )


def erase_dormant(
    spark: SparkSession, history_path: str, accounts_path: str, cutoff: datetime.date
) -> DataFrame:
    """Erase dormant customers from both Parquet tables and summarize the remaining data by ID.

    Columns and partitioning are preserved. Nothing is written if no customers are dormant. If
    interrupted, rerun it: it first recovers from the validated staging copy next to the history.
    """
    files.require_non_overlapping_paths(spark, history_path, accounts_path)
    table_paths = {"history": history_path, "accounts": accounts_path}

    def commit_staged_tables(staging_dir: str) -> None:
        for name, path in table_paths.items():
            staged = spark.read.parquet(f"{staging_dir}/{name}")
            writer = staged.write.option("partitionOverwriteMode", "static")
            writer.parquet(
                path, mode="overwrite", partitionBy=_get_partition_columns(staged)
            )
            _validate_row_count(spark, path, staged.count())

    staging = StagingArea(
        spark, f"{history_path.rstrip('/')}.erasure", commit_staged_tables
    )
    staging.recover()
    history, accounts = map(spark.read.parquet, table_paths.values())
    dormant_ids, metrics = materialize_with_metrics(
        find_dormant_customers(history, accounts, cutoff), customers=count("*")
    )
    if metrics["customers"]:
        with staging.replacing() as staging_dir:
            id_mapping = dormant_ids.withColumn("_new_id", lit(ERASED))
            joined = join_dimension(history, id_mapping, ["customer_id"], "left")
            masked_history = joined.withColumn(
                "customer_id", coalesce("_new_id", "customer_id")
            )
            remaining_accounts = join_dimension(
                accounts, dormant_ids, ["customer_id"], "left_anti"
            )
            _write_with_same_layout(masked_history, history, f"{staging_dir}/history")
            _write_with_same_layout(
                remaining_accounts, accounts, f"{staging_dir}/accounts"
            )
            _validate_row_count(spark, f"{staging_dir}/history", history.count())
    release(dormant_ids)
    log.info(
        "Erased %d customers who were last seen before %s", metrics["customers"], cutoff
    )
    return summarize_customer_data(*map(spark.read.parquet, table_paths.values())).drop(
        "signed_up"
    )


def _get_partition_columns(table: DataFrame) -> list[str]:
    """Infer partition columns as those in the table's schema but not in its data files."""
    file_columns = table.sparkSession.read.parquet(
        unquote(table.inputFiles()[0])
    ).columns
    return [column for column in table.columns if column not in file_columns]


def _write_with_same_layout(
    df: DataFrame, reference_table: DataFrame, path: str
) -> None:
    # A partitioned write of an empty DataFrame creates no data files, which would lose the schema.
    partition_columns = [] if df.isEmpty() else _get_partition_columns(reference_table)
    df.select(reference_table.columns).write.parquet(
        path, partitionBy=partition_columns
    )


def _validate_row_count(spark: SparkSession, path: str, expected: int) -> None:
    if (actual := spark.read.parquet(path).count()) != expected:
        raise RuntimeError(f"wrote {actual} rows to {path} instead of {expected}")


@query
def dormant_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase dormant customers from copies of the history and accounts, and summarize the result."""
    scratch_dir = create_scratch_dir(spark, "erasure")
    run_concurrently(
        spark,
        lambda: tables.transactions(spark, data_dir).write.parquet(
            f"{scratch_dir}/history"
        ),
        lambda: tables.customers(spark, data_dir).write.parquet(
            f"{scratch_dir}/accounts"
        ),
    )
    return erase_dormant(
        spark, f"{scratch_dir}/history", f"{scratch_dir}/accounts", DEFAULT_CUTOFF
    )
