"""Drift detection between live traffic and the historical data behind reports and models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillworks.functions.money import order_size
from tillworks.models.payment_failure import RISK_FIELDS, categorical_risk_features
from tillworks.operators import messages
from tillworks.operators.curation import parse_timestamps
from tillworks.registry import query
from tillworks.sources import tables


def population_stability_index(
    expected: DataFrame, actual: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compute the PSI of each string feature and count the rows with values not in `expected`.

    By convention, a PSI below 0.1 means no drift and one above 0.25 means significant drift. Counts
    are smoothed by adding 0.5, which keeps the PSI finite when a value is missing from one side.
    """
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    counts = (
        expected.select(lit(False).alias("is_actual"), *feature_cols)
        .union(actual.select(lit(True), *feature_cols))
        .unpivot("is_actual", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            expr("count_if(NOT is_actual) AS before"),
            expr("count_if(is_actual) AS after"),
        )
        .withColumn("log_ratio", expr("ln((after + 0.5D) / (before + 0.5D))"))
    )
    # PSI is the difference between the two sides' mean log ratios, so counts need no normalizing.
    means = (
        f"sum(({n} + 0.5D) * log_ratio) / sum({n} + 0.5D)" for n in ("after", "before")
    )
    return counts.groupBy("feature").agg(
        F.sum("before").alias("expected_rows"),
        F.sum("after").alias("actual_rows"),
        expr("sum(IF(before = 0, after, 0)) AS unseen_rows"),
        expr(" - ".join(means)).alias("stability_index"),
    )


def measure_topic_drift(transactions: DataFrame, records: DataFrame) -> DataFrame:
    """Measure the topic's drift from the history in status, category and the risk features.

    Includes rows of every status. Unparseable fields and invalid amounts form their own bucket.
    """
    risk_features = categorical_risk_features()
    features = {
        "status": col("status"),
        "product_category": col("product_category"),
        "payment_method": risk_features["method"],
        "customer_country": risk_features["country"],
        "hours": risk_features["hours"],
        "order_size": when(
            risk_features["amount"].isNotNull(), order_size("total_amount")
        ),
    }
    live = messages.decode(records, ["status", "product_category", *RISK_FIELDS])
    return population_stability_index(
        parse_timestamps(transactions), parse_timestamps(live), features
    )


@query
def live_traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between live payments and the transaction history."""
    records = tables.topic(data_dir).replay(spark)
    return measure_topic_drift(tables.transactions(spark, data_dir), records)
