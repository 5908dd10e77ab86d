"""Item-to-item product recommendations based on the co-occurrence of nearby purchases."""

import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from tillworks.operators import running, votes
from tillworks.operators.calendar import split_by_recency
from tillworks.operators.catalog import Catalog
from tillworks.operators.copies import repeat_rows
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.sequences import count_cooccurrences
from tillworks.operators.skew import HotKeys, join_dimension
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    release,
)

log = logging.getLogger(__name__)

_PURCHASE_KEYS = ["customer_id", "product_id"]
_RECOMMENDATION_COLUMNS = ("customer_id", "position", "product_id")
_STRENGTH_SCALE = 10**9
_DEPTH_GROWTH_FACTOR = 16
# Maximum number of votes to aggregate for one customer in a single task.
_MOST_VOTES = 1 << 22


def recommend(
    dated_sales: DataFrame, count: int = 5, initial_depth: int = 256
) -> DataFrame:
    """Return the top `count` unpurchased products for each customer, ranked best first.

    The model is a set of product-to-product association rules, each weighted by its share of the
    source product's co-occurrences. Every purchased product contributes a weighted vote through
    each of its rules. Short lists are backfilled with the products that have the most buyers.

    Best-sellers have too many buyers and rules to score exhaustively. The search starts with at
    most `initial_depth` of their strongest rules, and goes deeper only for customers whose list
    the weaker rules could still change. The result is identical to exhaustive scoring.
    """
    catalog = Catalog.of(dated_sales)
    purchases = catalog.purchases(dated_sales)
    purchase_counts, rules = materialize_all(
        purchases.groupBy(_PURCHASE_KEYS).agg(F.count("*").alias("times")),
        _build_association_rules(purchases),
    )
    release(purchases)
    width = votes.index_byte_width(catalog.size)
    recommendations = reduce(
        DataFrame.union,
        _recommend_by_iterative_deepening(
            purchase_counts, rules, count, initial_depth, width
        ),
    )

    underfilled_customers, metrics = materialize_with_metrics(
        purchase_counts.selectExpr("customer_id", "0 AS picked")
        .union(recommendations.selectExpr("customer_id", "1"))
        .groupBy("customer_id")
        .agg(F.sum("picked").alias("picked"), F.count("*").alias("taken"))
        .filter(f"picked < {count}"),
        customers=F.count("*"),
    )
    if metrics["customers"]:
        recommendations = recommendations.union(
            materialize(
                _fill_with_popular(
                    underfilled_customers, purchase_counts, recommendations, count
                )
            )
        )
    return catalog.named(recommendations, "product_id")


def _build_association_rules(dated_sales: DataFrame) -> DataFrame:
    """Compute rule `strength` as each `other_id`'s share of a product's co-occurrences.

    Strength is scaled to integer billionths so that sums do not depend on aggregation order.
    """
    share_expr = "weight / sum(weight) OVER (PARTITION BY product_id)"
    return count_cooccurrences(dated_sales).selectExpr(
        "product_id", "other_id", f"ceil({share_expr} * {_STRENGTH_SCALE}) AS strength"
    )


def _recommend_by_iterative_deepening(
    purchase_counts: DataFrame, rules: DataFrame, count: int, depth: int, width: int
) -> Iterator[DataFrame]:
    """Search at increasing depths, yielding recommendations for the customers resolved at each."""
    pending_purchases = purchase_counts
    while True:
        recommendations, unresolved_customers = _search(
            pending_purchases, rules, count, depth, width
        )
        yield recommendations
        if unresolved_customers.isEmpty():
            return
        previous_purchases = pending_purchases
        previous_rules = rules
        pending_purchases = materialize(
            join_dimension(
                previous_purchases, unresolved_customers, ["customer_id"], "left_semi"
            )
        )
        products = materialize(pending_purchases.select("product_id").distinct())
        rules = materialize(
            join_dimension(previous_rules, products, ["product_id"], "left_semi")
        )
        release(unresolved_customers, products, previous_rules)
        if previous_purchases is not purchase_counts:
            release(previous_purchases)
        depth *= _DEPTH_GROWTH_FACTOR


def _compute_truncation_bounds(rules: DataFrame, depth: int) -> DataFrame:
    """Return `slack`, the strength at rank `depth` + 1, for products with far more rules."""
    return (
        rules.groupBy("product_id", "strength")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY product_id ORDER BY strength DESC) AS reached",
            "sum(count) OVER (PARTITION BY product_id) AS rules",
        )
        .filter(f"reached > {depth} AND rules > {depth * _DEPTH_GROWTH_FACTOR}")
        .groupBy("product_id")
        .agg(F.max("strength").alias("slack"))
    )


def _search(
    purchase_counts: DataFrame, rules: DataFrame, count: int, depth: int, width: int
) -> list[DataFrame]:
    """Return the recommendations resolved at `depth` and the customers needing a deeper search.

    A product's `slack` is an upper bound on the strength of its weak (truncated) rules. Weak rules
    therefore add at most a customer's total slack to a score, and are evaluated only for
    candidates within that margin of the top `count`.
    """
    bounds = materialize(_compute_truncation_bounds(rules, depth))
    rules_with_bounds = join_dimension(rules, bounds, ["product_id"], "left")
    strong_rules = votes.pack_rules(
        rules_with_bounds.filter("strength > coalesce(slack, 0)"), width
    )
    packed_rules = materialize(strong_rules.join(bounds, "product_id", "full"))
    candidate_dfs = _materialize_candidates(
        purchase_counts,
        packed_rules,
        count,
        _MOST_VOTES // (depth * _DEPTH_GROWTH_FACTOR),
        width,
    )
    combined_df = reduce(DataFrame.union, candidate_dfs)
    candidates = combined_df.filter("other_id IS NOT NULL")

    purchases_with_weak_rules = materialize(
        join_dimension(purchase_counts, bounds, ["product_id"], "left_semi")
    )
    candidates_to_rescore = candidates.filter("slack > 0").select(
        "customer_id", "other_id"
    )
    candidate_pairs = join_dimension(
        purchases_with_weak_rules, candidates_to_rescore, ["customer_id"]
    )
    weak_votes = join_dimension(
        candidate_pairs,
        rules_with_bounds.filter("strength <= slack"),
        ["product_id", "other_id"],
    )
    scores = (
        candidates.selectExpr("customer_id", "other_id AS product_id", "merit")
        .union(weak_votes.selectExpr("customer_id", "other_id", "strength * times"))
        .groupBy(_PURCHASE_KEYS)
        .agg(F.sum("merit").alias("merit"))
    )
    top_products = top_n_per_group(
        scores, ["customer_id"], [desc("merit"), "product_id"], count
    )
    unresolved_customers = combined_df.filter("other_id IS NULL").select("customer_id")
    results = materialize_all(
        top_products.select(*_RECOMMENDATION_COLUMNS), unresolved_customers
    )
    release(bounds, packed_rules, purchases_with_weak_rules, *candidate_dfs)
    return results


def _materialize_candidates(
    purchase_counts: DataFrame,
    packed_rules: DataFrame,
    count: int,
    max_products: int,
    width: int,
) -> list[DataFrame]:
    """Materialize candidates separately for customers with up to `max_products` and the rest."""
    hot_customers, hot_products = HotKeys.together(
        purchase_counts, ["customer_id"], ["product_id"]
    )
    large_customers, metrics = materialize_with_metrics(
        purchase_counts.groupBy("customer_id")
        .count()
        .filter(f"count > {max_products}"),
        customers=F.count("*"),
    )

    def filter_and_join_rules(join_type: str) -> DataFrame:
        filtered_purchases = join_dimension(
            purchase_counts,
            large_customers,
            hot_customers.keys,
            join_type,
            hot_customers,
        )
        return join_dimension(
            filtered_purchases, packed_rules, hot_products.keys, "left", hot_products
        ).fillna({"slack": 0})

    rules_with_buyer_counts = (
        purchase_counts.groupBy("product_id").count().join(packed_rules, "product_id")
    )
    total_bytes = rules_with_buyer_counts.selectExpr(
        "coalesce(sum(count * length(others)), 0)"
    ).first()[0]
    candidate_dfs = [
        votes.select_candidates(
            filter_and_join_rules("left_anti"), count, width, total_bytes
        )
    ]
    if metrics["customers"]:
        candidate_dfs.append(
            votes.select_candidates_distributed(
                filter_and_join_rules("left_semi"), count, width
            )
        )
    return candidate_dfs


def _top_unpurchased_products(
    scores: DataFrame, exclusions: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top products by `merit`, dropping `exclusions` in the same shuffle."""
    eligible_products = (
        scores.select(*_PURCHASE_KEYS, "merit")
        .union(exclusions.selectExpr(*_PURCHASE_KEYS, "NULL"))
        .groupBy(_PURCHASE_KEYS)
        .agg(expr("count(merit) < count(*) AS is_taken"), F.sum("merit").alias("merit"))
        .filter("NOT is_taken")
    )
    top_products = top_n_per_group(
        eligible_products, ["customer_id"], [desc("merit"), "product_id"], count
    )
    return top_products.select(*_RECOMMENDATION_COLUMNS, "merit")


def _fill_with_popular(
    short: DataFrame, purchase_counts: DataFrame, recommendations: DataFrame, count: int
) -> DataFrame:
    """Return popular products to fill the remaining positions for the customers in `short`.

    Only already purchased or recommended products are excluded, so it is enough to scan that many
    entries of the popularity ranking, plus the number of positions to fill.
    """
    popularity = running.with_global_running_aggregates(
        purchase_counts.groupBy("product_id").agg(F.count("*").alias("merit")),
        [desc("merit"), "product_id"],
        ahead=running.total(lit(1)),
    ).selectExpr("ahead + 1 AS rank", "product_id", "merit")
    depths = short.selectExpr("customer_id", f"taken + {count} - picked AS depth")
    candidates = join_dimension(
        repeat_rows(depths, "depth", "rank"), popularity, ["rank"]
    )
    exclusions = purchase_counts.select(_PURCHASE_KEYS).union(
        recommendations.select(_PURCHASE_KEYS)
    )
    exclusions = join_dimension(exclusions, short, ["customer_id"], "left_semi")
    return (
        _top_unpurchased_products(candidates, exclusions, count)
        .join(short, "customer_id")
        .selectExpr("customer_id", "int(picked + position) AS position", "product_id")
        .filter(f"position <= {count}")
    )


def backtest(dated_sales: DataFrame, days: int = 14) -> DataFrame:
    """Generate recommendations with the last `days` days held out, and log the holdout hits."""
    purchases = dated_sales.select(
        *_PURCHASE_KEYS, "transaction_timestamp", "transaction_date"
    )
    train_df, holdout_df = split_by_recency(materialize(purchases), days)
    recommendations = materialize(recommend(train_df))
    holdout_purchases = holdout_df.select(_PURCHASE_KEYS).distinct()
    hits = recommendations.join(holdout_purchases, _PURCHASE_KEYS, "left_semi").count()
    log.info("%d recommendations were bought in the %d held-out days", hits, days)
    return recommendations


@query
def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, with the last two weeks held out from training."""
    return backtest(tables.read_dated_sales(spark, data_dir))
