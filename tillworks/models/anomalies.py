"""Transaction anomaly scores for prioritizing the fraud review queue.

Each signal is a surprisal: roughly the negative log-likelihood of the observation, and 0 for a
typical one. The signals share a scale, so they can be summed, and the largest explains the score.
"""

import math
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, when

from tillworks.functions.money import is_finite
from tillworks.functions.times import utc_hour
from tillworks.operators.curation import parse_timestamps
from tillworks.operators.skew import HotKeys, join_dimension
from tillworks.registry import query
from tillworks.session import run_concurrently
from tillworks.sources import tables
from tillworks.sources.scratch import materialize, materialize_with_metrics

# Surprisal assigned to a rule violation, such as an unknown id. Equivalent to a 1% probability.
ANOMALY_THRESHOLD = math.log(100)

# Pseudo-count that shrinks each customer or product profile toward the global amount distribution.
_PRIOR_ROWS = 2

# Typical log-scale deviation of the price paid from the current catalog price.
_PRICE_SPREAD = 0.2

# Variance floor, so a history of identical amounts cannot give other amounts infinite surprisal.
_MIN_VARIANCE = 0.01

_PROFILE_KEYS = {
    "hour": ["place", "hour"],
    "product": ["product_id"],
    "customer": ["customer_id"],
}


def score_transactions(
    transactions: DataFrame, accounts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each transaction with its five anomaly signals, their sum and the largest one's name.

    The signals compare the amount with the customer's other amounts, the product's other amounts
    and the catalog price, and check for a country that differs from the account's and an hour that
    is rare in the transaction's country.
    """
    features = parse_timestamps(transactions).withColumns(
        {
            "log_amount": when(is_finite("total_amount"), log("total_amount")),
            "place": expr("lower(trim(customer_country))"),
            "hour": utc_hour("transaction_timestamp"),
        }
    )
    catalog_prices = catalog.selectExpr("product_id", "price", "true AS is_listed")
    account_countries = accounts.selectExpr(
        "customer_id", "lower(trim(country)) AS home", "true AS has_account"
    )
    moments = materialize(_compute_profile_moments(features))
    (products, global_moments), customers, hours = run_concurrently(
        transactions.sparkSession,
        lambda: materialize_with_metrics(
            _select_amount_moments(moments, "product").join(
                catalog_prices, "product_id", "left"
            ),
            mean=expr("zeroifnull(try_divide(sum(product_sum), sum(product_rows)))"),
            mean_square=expr(
                "zeroifnull(try_divide(sum(product_squares), sum(product_rows)))"
            ),
        ),
        lambda: materialize(
            _select_amount_moments(moments, "customer").join(
                account_countries, "customer_id", "left"
            )
        ),
        lambda: materialize(_compute_hour_shares(moments)),
    )

    enriched = features
    profile_hot_keys = HotKeys.together(features, *_PROFILE_KEYS.values())
    for profile, hot_keys in zip(
        (hours, products, customers), profile_hot_keys, strict=True
    ):
        enriched = join_dimension(enriched, profile, hot_keys.keys, "left", hot_keys)

    price_deviation = (
        f"(log_amount - ln(nanvl(price, NULL) * quantity)) / {_PRICE_SPREAD}"
    )
    signals = {
        "customer": _amount_surprisal_expr("customer", **global_moments),
        "product": _amount_surprisal_expr("product", **global_moments),
        "price": f"""IF(is_listed AND quantity > 0 AND log_amount IS NOT NULL,
            {_surprise(f"pow({price_deviation}, 2)")}, {ANOMALY_THRESHOLD}D)""",
        "country": f"IF(has_account IS NULL OR place <> home, {ANOMALY_THRESHOLD}D, 0)",
        "hour": "greatest(0, -ln(24 * hour_share))",
    }
    scored = enriched.selectExpr(
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_timestamp AS attempted_at",
        "status",
        "total_amount",
        *(
            f"coalesce({signal}, 0) AS {name}_surprise"
            for name, signal in signals.items()
        ),
    )
    signal_cols = [f"{name}_surprise" for name in signals]
    cases = " ".join(f"WHEN {name}_surprise THEN '{name}'" for name in signals)
    return scored.selectExpr(
        "*",
        f"{' + '.join(signal_cols)} AS anomaly_score",
        f"CASE greatest({', '.join(signal_cols)}) {cases} END AS main_reason",
    )


def _compute_profile_moments(df: DataFrame) -> DataFrame:
    """Aggregate row counts and log-amount moments by product, customer and (country, hour)."""
    grouping_sets = list(_PROFILE_KEYS.values())
    cases = " ".join(
        f"WHEN grouping({keys[0]}) THEN '{name}'"
        for name, keys in _PROFILE_KEYS.items()
    )
    return df.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        expr(f"CASE 0 {cases} END AS profile"),
        expr("count(*) AS count"),
        expr("count(log_amount) AS rows"),
        expr("sum(log_amount) AS sum"),
        expr("sum(log_amount * log_amount) AS squares"),
    )


def _select_amount_moments(moments: DataFrame, entity: str) -> DataFrame:
    aliased_cols = (f"{name} AS {entity}_{name}" for name in ("rows", "sum", "squares"))
    return moments.filter(col("profile") == entity).selectExpr(
        f"{entity}_id", *aliased_cols
    )


def _compute_hour_shares(moments: DataFrame) -> DataFrame:
    counts = moments.filter("profile = 'hour' AND hour IS NOT NULL")
    country_total = F.sum("count").over(Window.partitionBy("place"))
    smoothed_share = (col("count") + 1) / (country_total + 24)
    return counts.select("place", "hour", smoothed_share.alias("hour_share"))


def _amount_surprisal_expr(entity: str, mean: float, mean_square: float) -> str:
    """Build SQL for the leave-one-out amount surprisal, so an outlier cannot mask itself."""
    count = f"({entity}_rows - 1 + {_PRIOR_ROWS})"
    profile_mean = f"({entity}_sum - log_amount + {_PRIOR_ROWS * mean}D) / {count}"
    second_moment = f"({entity}_squares - pow(log_amount, 2) + {_PRIOR_ROWS * mean_square}D) / {count}"
    variance = f"greatest({second_moment} - pow({profile_mean}, 2), {_MIN_VARIANCE}D)"
    return _surprise(f"pow(log_amount - {profile_mean}, 2) / {variance}")


def _surprise(squared_deviation: str) -> str:
    """Build SQL for the surprisal under Student's t with four degrees of freedom.

    Its heavy tails suit monetary amounts.
    """
    return f"2.5D * log1p({squared_deviation} / 4)"


@query
def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and its component signals for every transaction."""
    return score_transactions(
        tables.transactions(spark, data_dir),
        tables.customers(spark, data_dir),
        tables.products(spark, data_dir),
    )
