"""Reports on payment attempts of any status: outcomes, sessions and failed payment recovery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tillworks.functions.money import is_positive, sum_where
from tillworks.functions.rules import COMPLETED, FAILED, STATUSES, has_status
from tillworks.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket,
)
from tillworks.operators import running
from tillworks.operators.curation import parse_and_filter_timestamps
from tillworks.operators.skew import HotKeys, join_dimension, get_shuffle_partitions
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize

VELOCITY_WINDOWS = {"last_hour": SECONDS_PER_HOUR, "last_day": SECONDS_PER_DAY}

_PURCHASE_KEYS = ["customer_id", "product_id"]

# A pre-aggregated row is nearly twice as wide as a raw attempt and is shuffled twice, so
# pre-aggregation only helps above this many attempts per time slot.
_DENSE_SLOT_THRESHOLD = 3


def outcomes(transactions: DataFrame) -> DataFrame:
    """Count attempts by status and sum failed amounts per payment method and country."""
    keys = ("payment_method", "customer_country")
    counts = transactions.groupBy(*keys).agg(
        count("*").alias("attempts"),
        *(count_if(has_status(status)).alias(status) for status in STATUSES),
        sum_where(has_status(FAILED) & is_positive("total_amount")).alias(
            "failed_amount"
        ),
    )
    return counts.selectExpr(
        *keys,
        "attempts",
        *STATUSES,
        "attempts - completed - pending - failed AS other",
        "try_divide(failed, completed + failed) AS failure_rate",
        "failed_amount",
    )


def score_daily_failures(
    transactions: DataFrame,
    baseline_days: int = 28,
    z_threshold: float = 4.0,
    min_failures: int = 10,
    min_odds_ratio: float = 1.5,
) -> DataFrame:
    """Score each payment method's daily failure rate against its trailing baseline.

    `z_score` accounts for both sampling variance, which dominates at low volume, and day-to-day
    variance, which dominates at high volume. It is null when there is no baseline or no variance.
    Besides exceeding `z_threshold`, a spike requires at least `min_failures` failures and failure
    odds above `min_odds_ratio` times the baseline odds.
    """
    daily = (
        parse_and_filter_timestamps(transactions.filter(has_status(COMPLETED, FAILED)))
        .groupBy("payment_method", "transaction_date")
        .agg(count("*").alias("decided"), count_if(has_status(FAILED)).alias("failed"))
    )
    window = Window.partitionBy("payment_method").orderBy(unix_date("transaction_date"))
    decided = col("decided").cast("double")
    failed = col("failed").cast("double")
    baseline_decided, baseline_failed, baseline_sum_sq = (
        F.sum(value).over(window.rangeBetween(-baseline_days, -1))
        for value in (decided, failed, failed**2 / decided)
    )
    baseline_rate = baseline_failed / baseline_decided
    pooled_rate = (failed + baseline_failed) / (decided + baseline_decided)
    sampling_var = (
        pooled_rate * (1 - pooled_rate) * (1 / decided + 1 / baseline_decided)
    )
    between_day_var = greatest(
        baseline_sum_sq / baseline_decided - baseline_rate**2, lit(0)
    )
    z_score = try_divide(
        failed / decided - baseline_rate, sqrt(sampling_var + between_day_var)
    )
    completed = decided - failed
    baseline_completed = baseline_decided - baseline_failed
    has_high_odds = (
        failed * baseline_completed > min_odds_ratio * baseline_failed * completed
    )
    is_spike = (
        (z_score > z_threshold) & has_high_odds & (failed >= min_failures)
    ).eqNullSafe(True)
    return daily.withColumns(
        {"usual_rate": baseline_rate, "z_score": z_score, "is_spike": is_spike}
    )


def compute_payment_velocity(
    transactions: DataFrame, windows: Mapping[str, int] = VELOCITY_WINDOWS
) -> DataFrame:
    """Count attempts and failures in trailing windows for each customer and attempt timestamp.

    Each window looks back exactly its length in seconds and excludes the current timestamp, so
    the counts are point-in-time correct for use in fraud rules or models.
    """
    attempts = transactions.filter("customer_id IS NOT NULL")
    counts = (
        parse_and_filter_timestamps(attempts)
        .groupBy("customer_id", col("transaction_timestamp").alias("attempted_at"))
        .agg(
            count("*").alias("attempts"), count_if(has_status(FAILED)).alias("failures")
        )
    )
    return running.with_trailing_counts(
        materialize(counts),
        ["customer_id"],
        "attempted_at",
        ["attempts", "failures"],
        windows,
    )


def sessions(transactions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each customer's attempts, splitting on inactivity longer than `gap_seconds`.

    Most attempts are shuffled once, by customer. Attempts from high-volume customers are first
    pre-aggregated into time slots of `gap_seconds`, within which they always share a session.
    This limits the window input to one row per slot, regardless of the customer's volume.
    """
    attempts = parse_and_filter_timestamps(
        transactions.filter("customer_id IS NOT NULL")
    )
    ts_col = "transaction_timestamp"
    slot = time_bucket(ts_col, gap_seconds)
    needs_preaggregation = _should_preaggregate(attempts, slot)
    projected = attempts.select(
        "customer_id",
        has_status(COMPLETED).alias("completed"),
        has_status(FAILED).alias("failed"),
        when(has_status(COMPLETED), col("total_amount"))
        .otherwise(0)
        .alias("total_amount"),
        ts_col,
    )
    measures = {
        "attempts": count("*"),
        "completed": count_if("completed"),
        "failed": count_if("failed"),
        "revenue": sum_where(is_positive("total_amount")),
    }
    attempt_aggs = [measure.alias(name) for name, measure in measures.items()]
    slot_aggs = [F.sum(name).alias(name) for name in measures]

    # Raw attempts need more sort memory than pre-aggregated slots, so double the partition count.
    num_partitions = 2 * get_shuffle_partitions(transactions.sparkSession)
    raw_rows = projected.filter(~needs_preaggregation).repartition(
        num_partitions, "customer_id"
    )
    slot_totals = (
        projected.filter(needs_preaggregation)
        .groupBy("customer_id", slot)
        .agg(
            F.min(ts_col).alias("slot_start"),
            F.max(ts_col).alias("slot_end"),
            *attempt_aggs,
        )
    )
    return _sessionize_intervals(
        raw_rows, ts_col, ts_col, gap_seconds, attempt_aggs
    ).unionByName(
        _sessionize_intervals(
            slot_totals, "slot_start", "slot_end", gap_seconds, slot_aggs
        )
    )


def _should_preaggregate(attempts: DataFrame, slot: Column) -> Column:
    """Return a predicate selecting the attempts to pre-aggregate by time slot.

    It matches hot customers, or all customers when slots are dense on average (e.g. with large
    baskets). Both checks share one pass. The choice affects performance only, never the result.
    """
    metrics = Observation()
    observed = attempts.select("customer_id", slot.alias("slot")).observe(
        metrics,
        count("*").alias("attempts"),
        approx_count_distinct(xxhash64("customer_id", "slot")).alias("slots"),
    )
    is_hot = HotKeys(observed, ["customer_id"]).condition
    return is_hot | lit(
        metrics.get["attempts"] > _DENSE_SLOT_THRESHOLD * metrics.get["slots"]
    )


def _sessionize_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    gap_seconds: int,
    measures: Sequence[Column],
) -> DataFrame:
    """Merge each customer's time intervals into sessions. The intervals must not overlap."""
    window = Window.partitionBy("customer_id").orderBy(start_col)
    gap = unix_micros(start_col) - unix_micros(lag(end_col).over(window))
    start_marker = when(gap <= gap_seconds * MICROS_PER_SECOND, None).otherwise(
        col(start_col)
    )
    return (
        intervals.withColumn("opening", start_marker)
        .withColumn("session_start", F.max("opening").over(window))
        .groupBy("customer_id", "session_start")
        .agg(F.max(end_col).alias("session_end"), *measures)
    )


def find_payment_recoveries(
    transactions: DataFrame, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Match each failed payment to the customer's next completed purchase of the same product.

    Attempts for hot (customer, product) keys are first deduplicated by timestamp and outcome, so
    that a retry storm at a single timestamp cannot overload one task.
    """
    cols = ("transaction_id", *_PURCHASE_KEYS, "payment_method")
    decided = transactions.filter(has_status(COMPLETED, FAILED)).dropna(
        subset=_PURCHASE_KEYS
    )
    attempts = parse_and_filter_timestamps(decided).select(
        *cols,
        col("transaction_timestamp").alias("at"),
        has_status(COMPLETED).alias("bought"),
    )
    hot_keys = HotKeys(decided, _PURCHASE_KEYS)
    failures = _failures_with_next_purchase(
        attempts.filter(~hot_keys.condition), block=None
    )
    if hot_keys.fingerprints:
        hot_attempts = materialize(attempts.filter(hot_keys.condition))
        deduped = hot_attempts.select(*_PURCHASE_KEYS, "at", "bought").distinct()
        descending_block = -running.time_quantile_block(hot_attempts, "at")
        hot_failures = _failures_with_next_purchase(deduped, descending_block)
        failures = failures.unionByName(
            join_dimension(hot_attempts, hot_failures, deduped.columns)
        )

    delay = unix_micros("next_purchase") - unix_micros("at")
    recovered_at = when(
        delay <= within_seconds * MICROS_PER_SECOND, col("next_purchase")
    )
    return failures.select(
        *cols, col("at").alias("failed_at"), recovered_at.alias("recovered_at")
    ).withColumn("seconds_to_recover", seconds_between("failed_at", "recovered_at"))


def _failures_with_next_purchase(
    attempts: DataFrame, block: Column | None
) -> DataFrame:
    """Return failed attempts with the timestamp of the next purchase.

    A running minimum in descending time order avoids a self-join. Failures sort before purchases
    on ties, so a purchase at the same timestamp is not matched.
    """
    running_min = running.least(expr("IF(bought, at, NULL)"))
    sort_cols = [desc("at"), "bought"]
    enriched = running.with_running_aggregates(
        attempts, _PURCHASE_KEYS, sort_cols, block, next_purchase=running_min
    )
    return enriched.filter("NOT bought")


@query
def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and failed amounts for each payment method and country."""
    return outcomes(tables.transactions(spark, data_dir))


@query
def payment_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily failures per payment method and flag spikes that suggest an outage."""
    return score_daily_failures(tables.transactions(spark, data_dir))


@query
def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's attempts and failures in the hour and day before each checkout."""
    return compute_payment_velocity(tables.transactions(spark, data_dir))


@query
def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer sessions and their revenue, using a 30-minute inactivity timeout."""
    return sessions(tables.transactions(spark, data_dir))


@query
def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed payment was recovered within a day, and the time to recovery."""
    return find_payment_recoveries(tables.transactions(spark, data_dir))
