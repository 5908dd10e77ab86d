"""Predict payment failure risk from the payment method, country, hour and amount."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when, zeroifnull

from tillworks.functions.money import is_finite
from tillworks.functions.rules import COMPLETED, FAILED, has_status
from tillworks.functions.times import utc_hour
from tillworks.models.evaluation import evaluate_probabilities
from tillworks.models.linear import LinearModel, fit_logistic
from tillworks.operators.calendar import split_by_recency
from tillworks.operators.curation import parse_and_filter_timestamps
from tillworks.operators.skew import HotKeys, join_dimension
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize, materialize_with_metrics
from tillworks.sources.versions import require_latest_version, new_version

log = logging.getLogger(__name__)

# Transaction columns used as model inputs.
RISK_FIELDS = ("payment_method", "customer_country", "transaction_date", "total_amount")

_HOURS_PER_PERIOD = 3
_TYPICAL_AMOUNT = 50

# Smoothing prior: each category gets this many pseudo-payments at the global failure rate.
_PRIOR_PAYMENTS = 50
_ENCODINGS_SCHEMA = "feature string, value string, shift double"


def categorical_risk_features() -> dict[str, Column]:
    """Return the string feature expressions by name. Requires a parsed `transaction_timestamp`."""
    return {
        "method": F.expr("lower(trim(payment_method))"),
        "country": F.expr("lower(trim(customer_country))"),
        "hours": floor(utc_hour("transaction_timestamp") / _HOURS_PER_PERIOD).cast(
            "string"
        ),
        "amount": _doublings().cast("string"),
    }


def _doublings() -> Column:
    """Return log2(amount / typical amount) to the nearest 0.5, or null for an invalid amount."""
    half_steps = F.expr(f"int(rint(2 * log2(total_amount / {_TYPICAL_AMOUNT})))")
    return when(is_finite("total_amount"), half_steps / 2)


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression on the log amount and target-encoded categorical features.

    `shifts` has one row per observed category, however rare, with the log-odds difference between
    its smoothed failure rate and the global rate. As a DataFrame, it supports any cardinality.
    """

    shifts: DataFrame
    regression: LinearModel

    @classmethod
    def train(cls, payments: DataFrame) -> "FailureModel":
        """Train the model on completed and failed payments.

        Payments are pre-aggregated by feature values, so the optimizer's input size is bounded by
        the number of distinct feature combinations.
        """
        feature_names = list(categorical_risk_features())
        payment_counts, metrics = materialize_with_metrics(
            payments.filter(has_status(COMPLETED, FAILED))
            .groupBy(
                *(
                    expr.alias(f"_{name}")
                    for name, expr in categorical_risk_features().items()
                )
            )
            .agg(
                count_if(has_status(FAILED)).alias("failed"),
                count("*").cast("double").alias("weight"),
            ),
            rate=F.expr(
                "(zeroifnull(sum(failed)) + 0.5D) / (zeroifnull(sum(weight)) + 1)"
            ),
        )
        global_rate = metrics["rate"]
        smoothed_failed = F.sum("failed") / global_rate + _PRIOR_PAYMENTS
        smoothed_completed = (
            F.expr("sum(weight - failed)") / (1 - global_rate) + _PRIOR_PAYMENTS
        )
        encodings = materialize(
            payment_counts.toDF(*feature_names, "failed", "weight")
            .unpivot(["failed", "weight"], feature_names, "feature", "value")
            .groupBy("feature", "value")
            .agg(F.log(smoothed_failed / smoothed_completed).alias("shift"))
        )
        train_df = _apply_target_encoding(
            payment_counts.withColumn("label", F.expr("failed / weight")), encodings
        )
        return cls(
            encodings,
            fit_logistic(
                train_df, ["_doublings", *(f"_{name}" for name in feature_names)]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load the latest model version under `path`."""
        version_dir = require_latest_version(spark, path)
        encodings = spark.read.schema(_ENCODINGS_SCHEMA).parquet(
            f"{version_dir}/shifts"
        )
        return cls(encodings, LinearModel.load(spark, f"{version_dir}/regression"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a new version under `path`."""
        with new_version(spark, path) as version_dir:
            self.shifts.write.parquet(f"{version_dir}/shifts")
            self.regression.save(spark, f"{version_dir}/regression")

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a `failure_probability` column to a batch or streaming DataFrame."""
        features_df = payments.withColumns(
            {f"_{name}": expr for name, expr in categorical_risk_features().items()}
        )
        probability = self.regression.probability().alias("failure_probability")
        return _apply_target_encoding(features_df, self.shifts).select(
            *payments.columns, probability
        )


def backtest(transactions: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Train on earlier payments, score the last `holdout_days` days and log evaluation metrics."""
    train_df, holdout_df = split_by_recency(
        parse_and_filter_timestamps(transactions.filter(has_status(COMPLETED, FAILED))),
        holdout_days,
    )
    predictions = materialize(
        FailureModel.train(train_df)
        .score(holdout_df)
        .select(
            "transaction_id",
            "customer_id",
            col("transaction_timestamp").alias("attempted_at"),
            has_status(FAILED).alias("failed"),
            "failure_probability",
        )
    )
    metrics = evaluate_probabilities(predictions, "failed", "failure_probability")
    log.info("Failure model on the latest %d days: %s", holdout_days, metrics)
    return predictions


def _apply_target_encoding(features_df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Replace each category with its log-odds encoding, using zero for null or unseen values."""
    encoded_df = features_df.withColumn(
        "_doublings", F.expr("zeroifnull(double(_amount))")
    )
    for hot_keys in HotKeys.together(
        features_df, *([f"_{name}"] for name in categorical_risk_features())
    ):
        (column,) = hot_keys.keys
        lookup_df = encodings.filter(col("feature") == column[1:]).selectExpr(
            f"value {column}", "shift"
        )
        # Hot keys cannot be detected on a stream, so let Spark decide whether to broadcast.
        if encoded_df.isStreaming:
            encoded_df = encoded_df.join(lookup_df, column, "left")
        else:
            encoded_df = join_dimension(
                encoded_df, lookup_df, [column], "left", hot_keys
            )
        encoded_df = encoded_df.withColumn(column, zeroifnull("shift")).drop("shift")
    return encoded_df


@query
def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure risk for the last two weeks of payments, held out from training."""
    return backtest(tables.transactions(spark, data_dir))
