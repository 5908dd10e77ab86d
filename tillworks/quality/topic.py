"""Data quality checks on the message topic, and reconciliation with the transaction history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillworks.functions.money import FLASH_SALE_FACTOR, is_finite, sum_where
from tillworks.functions.rules import COMPLETED, has_status
from tillworks.functions.times import MICROS_PER_SECOND
from tillworks.operators import messages, running
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.scratch import materialize, create_scratch_dir

# Rounding to cents changes an amount by at most half a cent; the margin covers float error.
PRICING_TOLERANCE = 0.0055
RECONCILIATION_TOLERANCE = 0.005

LATENESS_LIMITS_SECONDS = (0, 10, 30, 60, 300, 900, 3600)


def find_mispriced_messages(
    records: DataFrame, tolerance: float = PRICING_TOLERANCE
) -> DataFrame:
    """Find completed messages whose amount is not price * quantity less any flash-sale discount."""
    output_cols = ("transaction_id", "is_flash_sale", "total_amount")
    expected = expr(
        f"unit_price * quantity * IF(is_flash_sale, {FLASH_SALE_FACTOR}D, 1)"
    )
    return (
        messages.completed(records, [*output_cols, "quantity", "unit_price"])
        .filter(is_finite("unit_price") & is_finite("total_amount"))
        .select(
            "topic_partition",
            "record_offset",
            *output_cols,
            expected.alias("expected_amount"),
        )
        .filter(expr("abs(total_amount - expected_amount)") > tolerance)
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Summarize offset gaps, out-of-order records and maximum delay per topic partition."""
    return (
        _with_delay(records.drop("value"))
        .groupBy("topic_partition")
        .agg(
            count("*").alias("record_count"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            expr(
                "max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets"
            ),
            expr("count_if(delay > 0) AS out_of_order"),
            expr(f"count_if(delay > {60 * MICROS_PER_SECOND}) AS over_one_minute"),
            expr("max(delay) DIV 1000 AS max_delay_ms"),
        )
    )


def evaluate_lateness_limits(
    records: DataFrame, limits: Sequence[int] = LATENESS_LIMITS_SECONDS
) -> DataFrame:
    """Return the count and revenue of completed messages exceeding each lateness limit in seconds.

    Lateness is measured within a topic partition, since the topic has no ordering across them.
    Whether a stream with that limit actually drops a message depends on micro-batch boundaries.
    """
    purchases = materialize(
        messages.completed(records, ["total_amount"]).drop("status")
    )

    def build_metrics(limit_seconds: int) -> Column:
        is_late = F.col("delay") > limit_seconds * MICROS_PER_SECOND
        return struct(
            lit(limit_seconds).alias("limit_seconds"),
            count_if(is_late).alias("late_messages"),
            try_divide(count_if(is_late), count("*")).alias("late_share"),
            sum_where(is_late).alias("late_revenue"),
        )

    metrics = _with_delay(purchases).agg(
        array(*map(build_metrics, limits)).alias("costs")
    )
    return metrics.select(inline("costs"))


def reconcile_amounts(
    transactions: DataFrame,
    records: DataFrame,
    tolerance: float = RECONCILIATION_TOLERANCE,
) -> DataFrame:
    """Compare the maximum batch and stream amounts for each completed transaction id."""

    def select_amounts(df: DataFrame, alias: str) -> DataFrame:
        is_valid = (
            has_status(COMPLETED)
            & isnotnull("transaction_id")
            & is_finite("total_amount")
        )
        return df.filter(is_valid).selectExpr(
            "transaction_id", f"total_amount AS {alias}"
        )

    streamed = messages.completed(records, ["transaction_id", "total_amount"])
    outcome = (
        when(isnull("stream_amount"), "batch_only")
        .when(isnull("batch_amount"), "stream_only")
        .when(expr("abs(batch_amount - stream_amount)") > tolerance, "amount_differs")
        .otherwise("match")
    )
    return (
        select_amounts(transactions, "batch_amount")
        .unionByName(
            select_amounts(streamed, "stream_amount"), allowMissingColumns=True
        )
        .groupBy("transaction_id")
        .agg(*(F.max(col).alias(col) for col in ("batch_amount", "stream_amount")))
        .withColumn("outcome", outcome)
    )


def reconcile(
    transactions: DataFrame, records: DataFrame, differences_path: str
) -> DataFrame:
    """Write the ids whose batch and stream amounts differ, and return totals per outcome."""
    sums = [F.sum(col).alias(col) for col in ("batch_amount", "stream_amount")]
    # Only mismatched ids keep their own row, so one small table feeds both outputs.
    mismatched_id = expr(
        "IF(outcome = 'amount_differs', transaction_id, NULL) AS transaction_id"
    )
    results = materialize(
        reconcile_amounts(transactions, records)
        .groupBy("outcome", mismatched_id)
        .agg(count("*").alias("id_count"), *sums)
    )
    differences = results.filter("transaction_id IS NOT NULL").drop(
        "outcome", "id_count"
    )
    overwrite_table(differences, differences_path)
    return results.groupBy("outcome").agg(F.sum("id_count").alias("id_count"), *sums)


def _with_delay(records: DataFrame) -> DataFrame:
    """Add `delay`: microseconds behind the maximum preceding timestamp in the topic partition.

    The block size is the square root of the largest offset range, which keeps both the rows per
    block and the blocks per partition small.
    """
    offset_ranges = records.groupBy("topic_partition").agg(
        expr("max(record_offset) - min(record_offset) AS offsets")
    )
    block_size = floor(sqrt(offset_ranges.agg(F.max("offsets")).scalar())) + 1
    with_running_max = running.with_running_aggregates(
        records,
        keys=["topic_partition"],
        order=["record_offset"],
        block=call_function("div", F.col("record_offset"), block_size),
        newest=running.greatest("timestamp"),
    )
    delay = expr("greatest(unix_micros(newest) - unix_micros(timestamp), 0)")
    return with_running_max.withColumn("delay", delay)


@query
def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed messages whose amount is inconsistent with their price and quantity."""
    return find_mispriced_messages(tables.topic(data_dir).replay(spark))


@query
def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and late records per topic partition."""
    return partition_health(tables.topic(data_dir).replay(spark))


@query
def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the messages and revenue that could be dropped at each lateness limit."""
    return evaluate_lateness_limits(tables.topic(data_dir).replay(spark))


@query
def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and mismatched completed transactions between the history and the topic."""
    path = f"{create_scratch_dir(spark, 'reconciliation')}/differences"
    records = tables.topic(data_dir).replay(spark)
    return reconcile(tables.transactions(spark, data_dir), records, path)
