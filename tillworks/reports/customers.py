"""Customer lifecycle reports: segments, RFM scores, cohorts, conversion and activity.

Sales are aggregated by day, week or month before any per-customer window, so the date range
bounds the window partition size even for the most active account.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    product,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from tillworks.functions.evaluation import global_max
from tillworks.functions.money import revenue, spend_segment, sum_where, round_to_cents
from tillworks.functions.times import week_start, parse_date, seconds_between
from tillworks.operators import running
from tillworks.operators.calendar import (
    with_previous_month,
    explode_date_range,
    latest_date,
    drop_boundary_months,
)
from tillworks.operators.quantiles import GROUP_SIZE, values_at_ranks
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def segments_by_country(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate accounts by home country and spend segment, including those with no purchases."""
    spend = sales.groupBy("customer_id").agg(revenue().alias("spend"))
    segments = (
        accounts.join(spend, "customer_id", "left")
        .groupBy("country", spend_segment("spend").alias("customer_segment"))
        .agg(count("*").alias("customers"), zeroifnull(F.sum("spend")).alias("revenue"))
    )
    country_total = F.sum("customers").over(Window.partitionBy("country"))
    return segments.withColumn("customer_share", col("customers") / country_total)


def compute_rfm(dated_sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, as of the latest sale overall."""
    totals = dated_sales.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_sale"),
        count("*").alias("frequency"),
        revenue().alias("monetary"),
    )
    recency = datediff(global_max(totals, "last_sale"), "last_sale")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def score_rfm_quintiles(dated_sales: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by quintile.

    A score rises by one for each quintile boundary the customer strictly beats. Using twelve exact
    boundaries avoids three global sorts and gives tied values the same score.
    """
    customers = materialize(
        compute_rfm(dated_sales).withColumn("monetary", round_to_cents("monetary"))
    )
    metrics = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    unpivoted = customers.selectExpr(
        *(f"double({metric}) AS {score}" for score, metric in metrics.items())
    ).unpivot([], list(metrics), "score", "merit")
    ranks = {f"fifth_{n}": expr(f"({n} * {GROUP_SIZE} + 4) DIV 5") for n in range(1, 5)}
    boundaries = {
        row["score"]: [row[name] for name in ranks]
        for row in values_at_ranks(unpivoted, ["score"], "merit", ranks).collect()
    }

    def compute_score(score: str) -> Column:
        metric = expr(metrics[score])
        return sum(
            ((metric > bound).cast("int") for bound in boundaries.get(score, [])),
            lit(1),
        )

    return customers.withColumns({score: compute_score(score) for score in metrics})


def weekly_cohorts(dated_sales: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first purchase."""
    week = week_start("transaction_date")
    weekly = dated_sales.groupBy("customer_id", week.alias("week")).agg(
        revenue().alias("spend")
    )
    cohorts = (
        weekly.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_number")
        )
        .agg(count("*").alias("active_customers"), F.sum("spend").alias("revenue"))
    )
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def sequence_checkouts(dated_sales: DataFrame) -> DataFrame:
    """Number each customer's checkouts, adding time since the previous one and cumulative spend."""
    sales = dated_sales.withColumnRenamed("transaction_timestamp", "checkout_time")
    checkouts = sales.groupBy("customer_id", "checkout_time").agg(
        revenue().alias("amount")
    )
    history = running.with_running_aggregates(
        checkouts,
        keys=["customer_id"],
        order=["checkout_time"],
        block=running.hot_key_time_block(sales, ["customer_id"], "checkout_time"),
        checkouts_before=running.total(lit(1)),
        spent_before=running.total("amount"),
        previous_time=running.greatest("checkout_time"),
    )
    return history.select(
        "customer_id",
        "checkout_time",
        expr("checkouts_before + 1 AS checkout_number"),
        "amount",
        seconds_between("previous_time", "checkout_time").alias(
            "seconds_since_previous"
        ),
        expr("spent_before + amount AS spent_so_far"),
    )


def monthly_segment_transitions(dated_sales: DataFrame) -> DataFrame:
    """Count month-over-month customer transitions between segments, based on monthly spend."""
    month = trunc("transaction_date", "month").alias("month_start")
    monthly = dated_sales.groupBy("customer_id", month).agg(revenue().alias("spend"))
    return drop_boundary_months(
        with_previous_month(monthly, ["customer_id"])
        .groupBy(
            "month_start",
            spend_segment("previous_spend").alias("from_segment"),
            spend_segment("spend").alias("to_segment"),
        )
        .agg(count("*").alias("customers"), zeroifnull(F.sum("spend")).alias("revenue"))
    )


def time_to_second_purchase(dated_sales: DataFrame) -> DataFrame:
    """Estimate the share of customers with a second purchase day, by days since their first.

    Uses the Kaplan-Meier estimator. Customers who have not returned are right-censored: they leave
    the risk set (`waiting`) when the data ends, so new customers do not bias the curve downward.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    purchase_days = dated_sales.select("customer_id", "transaction_date").distinct()
    daily_counts = materialize(
        purchase_days.withColumn("is_first", row_number().over(customer_window) == 1)
        .withColumn("next_day", lead("transaction_date").over(customer_window))
        .groupBy(
            "transaction_date",
            "is_first",
            expr("IF(is_first, next_day, NULL) AS back_on"),
        )
        .count()
    )
    observation_end = coalesce("back_on", latest_date(daily_counts))
    durations = (
        daily_counts.filter("is_first")
        .withColumn("days_since_first", datediff(observation_end, "transaction_date"))
        .groupBy("days_since_first")
        .agg(
            F.sum("count").alias("leaving"),
            sum_where(isnotnull("back_on"), "count").alias("returned"),
        )
    )
    at_risk = F.sum("leaving").over(Window.orderBy(desc("days_since_first")))
    survival = product(expr("1 - returned / waiting")).over(
        Window.orderBy("days_since_first")
    )
    return durations.withColumn("waiting", at_risk).select(
        "days_since_first",
        "waiting",
        "returned",
        (1 - survival).alias("share_returned"),
    )


def conversion_by_signup_month(
    dated_sales: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the conversion rate and average days to first purchase for each signup month."""
    signups = accounts.select(
        "customer_id", parse_date("signup_date").alias("signed_up")
    )
    purchase_days = dated_sales.select("customer_id", "transaction_date").distinct()
    days_since_signup = datediff("transaction_date", "signed_up")
    delays = (
        signups.filter("signed_up IS NOT NULL")
        .join(purchase_days, "customer_id", "left")
        .groupBy("customer_id", "signed_up")
        .agg(F.min(when(days_since_signup >= 0, days_since_signup)).alias("delay"))
    )
    return delays.groupBy(trunc("signed_up", "month").alias("signup_month")).agg(
        count("*").alias("accounts"),
        count("delay").alias("buyers"),
        expr("count_if(delay <= 7) AS buyers_within_7_days"),
        expr("count(delay) / count(*) AS conversion_rate"),
        avg("delay").alias("avg_days_to_buy"),
    )


def count_active_buyers(
    dated_sales: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Count each day's first-time buyers and the exact distinct buyers in each trailing window.

    A purchase keeps a customer active for the window length, but only adds to the count on days not
    covered by their previous purchase. That depends only on the gap between the two, so customers
    are pre-aggregated by date and gap, which avoids exploding per-customer rows across the window.
    """
    max_days = max(window_days)
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    purchase_days = dated_sales.select("customer_id", "transaction_date").distinct()
    counts = materialize(
        purchase_days.withColumn(
            "previous", lag("transaction_date").over(customer_window)
        )
        .groupBy(
            "transaction_date",
            expr("previous IS NULL AS is_first"),
            expr(f"least(datediff(transaction_date, previous), {max_days}) AS pause"),
        )
        .count()
    )
    exploded = counts.withColumn(
        "age", expr(f"explode(sequence(0, {max_days - 1}))")
    ).withColumn("transaction_date", date_add("transaction_date", "age"))

    def count_active(days: int) -> Column:
        return sum_where(expr(f"age < {days} AND age + pause >= {days}"), "count")

    calendar = counts.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(counts)
    )
    return (
        calendar.join(exploded, "transaction_date", "left")
        .groupBy("transaction_date")
        .agg(
            sum_where(expr("is_first AND age = 0"), "count").alias("new_customers"),
            *(count_active(days).alias(f"active_{days}d") for days in window_days),
        )
    )


@query
def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count and revenue by home country and spend segment."""
    return segments_by_country(
        tables.sales(spark, data_dir), tables.customers(spark, data_dir)
    )


@query
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5."""
    return score_rfm_quintiles(tables.read_dated_sales(spark, data_dir))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue by week for each weekly cohort of new customers."""
    return weekly_cohorts(tables.read_dated_sales(spark, data_dir))


@query
def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List checkouts with sequence number, time since the previous one and cumulative spend."""
    return sequence_checkouts(tables.read_dated_sales(spark, data_dir))


@query
def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer transitions between spend segments."""
    return monthly_segment_transitions(tables.read_dated_sales(spark, data_dir))


@query
def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to repurchase for first-time buyers, accounting for right-censoring."""
    return time_to_second_purchase(tables.read_dated_sales(spark, data_dir))


@query
def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion rate and days to first purchase by signup month."""
    accounts = tables.customers(spark, data_dir)
    return conversion_by_signup_month(
        tables.read_dated_sales(spark, data_dir), accounts
    )


@query
def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new buyers and rolling 1-, 7- and 30-day active buyers."""
    return count_active_buyers(tables.read_dated_sales(spark, data_dir))
