"""Repeat-purchase and customer spend prediction.

Both models are backtested: they predict the period after a cutoff set one horizon before the latest
sale. They are trained on a snapshot taken one horizon before that cutoff, so no data from the
holdout period leaks into training.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date, zeroifnull

from tillworks.functions.money import revenue
from tillworks.models.evaluation import evaluate_probabilities
from tillworks.models.linear import fit_least_squares, fit_logistic
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

HORIZON_DAYS = 30

# Prior on a customer's purchase rate: one purchase day in this many days.
_PRIOR_DAYS = 15

# Cap log spend so that an infinite amount cannot corrupt a model fit.
_MAX_LOG_SPEND = 40

_FEATURES = ("pace", "lapse", "ticket")


def build_snapshots(
    dated_sales: DataFrame, horizon: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build training and holdout snapshots of each existing customer's past and subsequent spend.

    The holdout snapshot is taken at the cutoff and the training snapshot one horizon earlier. The
    features are log-scaled rates, since the two cover histories of different lengths. `pace` is
    purchase frequency, `lapse` the expected number of purchases since the last one, and `ticket`
    the average spend per purchase day.
    """
    daily_sales, date_range = materialize_with_metrics(
        dated_sales.groupBy(
            "customer_id", unix_date("transaction_date").alias("day")
        ).agg(count("*").alias("sales"), revenue().alias("spend")),
        first=zeroifnull(F.min("day")),
        last=zeroifnull(F.max("day")),
    )
    training_cutoff = date_range["last"] - 2 * horizon
    cutoff = date_range["last"] - horizon
    history_filter = "FILTER (WHERE day <= as_of)"
    totals = (
        daily_sales.withColumn(
            "as_of", expr(f"explode(array({training_cutoff}, {cutoff}))")
        )
        .filter(f"day <= as_of + {horizon}")
        .groupBy("customer_id", "as_of")
        .agg(
            expr(f"sum(sales) {history_filter} AS past_sales"),
            expr(f"count(*) {history_filter} AS buying_days"),
            expr(f"avg(spend) {history_filter} AS day_spend"),
            expr(f"as_of - max(day) {history_filter} AS recency_days"),
            expr(
                f"sum(IF(as_of - day BETWEEN 0 AND {horizon - 1}, spend, 0)) AS recent_spend"
            ),
            expr("sum(IF(day > as_of, spend, 0)) AS actual_spend"),
        )
    )
    purchase_rate = (
        f"(buying_days + 1) / (as_of - {date_range['first']} + 1 + {_PRIOR_DAYS})"
    )
    snapshots = materialize(
        totals.filter("buying_days > 0").selectExpr(
            "*",
            "actual_spend > 0 AS bought_again",
            f"ln({purchase_rate} * {horizon}) AS pace",
            f"log1p({purchase_rate} * recency_days) AS lapse",
            f"{_log_spend_expr('day_spend')} AS ticket",
        )
    )
    return snapshots.filter(f"as_of = {training_cutoff}"), snapshots.filter(
        f"as_of = {cutoff}"
    )


def backtest_repeat_purchases(
    dated_sales: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's probability of buying after the cutoff, and the actual outcome."""
    training, holdout = build_snapshots(dated_sales, horizon)
    examples = training.selectExpr(
        *_FEATURES, "double(bought_again) AS label", "1D AS weight"
    )
    probability = (
        fit_logistic(examples, _FEATURES).probability().alias("repeat_probability")
    )
    scored = holdout.select(
        "customer_id", "past_sales", "recency_days", "bought_again", probability
    )
    metrics = evaluate_probabilities(scored, "bought_again", "repeat_probability")
    log.info("Repeat-purchase model on the last %d days: %s", horizon, metrics)
    return scored


def backtest_spend(dated_sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's predicted and actual spend after the cutoff.

    The regression is fitted on log spend, so it predicts a typical outcome rather than a mean
    dominated by a few big spenders. Falls back to recent spend when there is no training data.
    """
    training, holdout = build_snapshots(dated_sales, horizon)
    label = f"{_log_spend_expr('actual_spend')} AS label"
    examples = training.selectExpr(*_FEATURES, label, "1D AS weight")
    if examples.isEmpty():
        prediction = expr(_log_spend_expr("recent_spend"))
    else:
        prediction = fit_least_squares(examples, _FEATURES).value()
    forecast = holdout.withColumn("prediction", prediction).selectExpr(
        "customer_id",
        "recent_spend",
        "actual_spend",
        f"expm1(greatest(0, least(prediction, {_MAX_LOG_SPEND}))) AS predicted_spend",
    )
    errors = forecast.selectExpr(
        *(
            f"avg(pow({_log_spend_expr(prediction_col)} - {_log_spend_expr('actual_spend')}, 2))"
            for prediction_col in ("predicted_spend", "recent_spend")
        )
    ).first()
    log.info(
        "Squared log error of the spend forecast: %s; of repeating recent spend: %s",
        *errors,
    )
    return forecast


def _log_spend_expr(spend_col: str) -> str:
    return f"least(log1p({spend_col}), {_MAX_LOG_SPEND})"


@query
def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repeat-purchase probability, holding out the last 30 days."""
    return backtest_repeat_purchases(tables.read_dated_sales(spark, data_dir))


@query
def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend, holding out the last 30 days."""
    return backtest_spend(tables.read_dated_sales(spark, data_dir))
