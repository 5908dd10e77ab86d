"""Tests that models beat their baselines on holdout data without data leakage."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import at, dated_sales, create_df, raw, sales, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.models import (
    anomalies,
    customer_outlook,
    demand,
    payment_failure,
    recommendations,
    segmentation,
)
from tillworks.models.evaluation import evaluate_probabilities
from tillworks.models.linear import LinearModel, fit_logistic
from tillworks.models.payment_failure import FailureModel
from tillworks.operators.calendar import split_by_recency
from tillworks.operators.curation import parse_timestamps
from tillworks.schemas import CUSTOMER, PRODUCT
from tillworks.sources import tables
from tillworks.streaming.scoring import stream_failure_scoring

DAY = 86_400


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def transaction_on_day(day: float, **overrides) -> dict:
    return transaction(transaction_date=str(at(day * DAY)), **overrides)


def test_evaluation_metrics(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 1.0)]
    metrics = evaluate_probabilities(
        create_df(spark, rows, "won boolean, p double"), "won", "p"
    )
    assert metrics.area_under_roc == pytest.approx(3.5 / 6)
    assert (metrics.rows, metrics.mean_probability, metrics.actual_share) == (
        5,
        0.6,
        0.4,
    )


def test_logistic_model_recovers_rates_after_save_and_load(spark, tmp_path):
    rows = [
        (0.0, 1.0, 0.2, 1e5),
        (0.0, 0.0, 0.5, 1e5),
        (1.0, 0.0, 0.8, 1e5),
        (1.0, 1.0, 0.5, 1e5),
    ]
    train_df = create_df(spark, rows, "x double, y double, label double, weight double")
    fit_logistic(train_df, ["x", "y"]).save(spark, str(tmp_path / "model"))
    model = LinearModel.load(spark, str(tmp_path / "model"))
    for label, probability in collect_rows(
        train_df.select("label", model.probability())
    ):
        assert probability == pytest.approx(label, abs=0.01)


def test_failure_model_meets_auc_and_calibration_targets_without_label_leakage(
    spark, shop
):
    result_df = payment_failure.payment_failure_model(spark, shop)
    scored_pdf = result_df.toPandas()
    assert scored_pdf.attempted_at.dt.date.nunique() == 14
    assert area_under_roc(scored_pdf.failed, scored_pdf.failure_probability) >= 0.6
    assert abs(scored_pdf.failure_probability.mean() - scored_pdf.failed.mean()) <= 0.05

    second_scored_day = str(scored_pdf.attempted_at.min().date() + pd.Timedelta(days=1))
    flipped_status = expr(
        f"IF(transaction_date > '{second_scored_day}' AND status = 'completed', 'failed', status)"
    )
    perturbed_df = payment_failure.backtest(
        tables.transactions(spark, shop).withColumn("status", flipped_status)
    )
    assert_same_rows(perturbed_df.drop("failed"), result_df.drop("failed"))


def test_failure_model_learns_separate_rates_for_small_market_and_large_amounts(
    strict_spark, tmp_path
):
    def make_payments(count: int, num_failed: int, **overrides) -> list[dict]:
        statuses = ["failed"] * num_failed + ["completed"] * (count - num_failed)
        return [transaction(status=status, **overrides) for status in statuses]

    edge_cases = [
        {"customer_country": "Côte d'Ivoire"},
        {"total_amount": 2e4},
        {"total_amount": 2e6},
    ]
    history = make_payments(50_000, 10_000)
    for overrides, num_failed in zip(edge_cases, (80, 20, 80), strict=True):
        history += make_payments(100, num_failed, **overrides)
    FailureModel.train(parse_timestamps(raw(strict_spark, history))).save(
        strict_spark, str(tmp_path)
    )
    test_rows = [
        transaction(transaction_id=str(n), **overrides)
        for n, overrides in enumerate([{}, *edge_cases])
    ]
    scored_df = FailureModel.load(strict_spark, str(tmp_path)).score(
        parse_timestamps(raw(strict_spark, test_rows))
    )
    probabilities = [
        row.failure_probability for row in scored_df.orderBy("transaction_id").collect()
    ]
    assert probabilities == pytest.approx([0.2, 0.8, 0.2, 0.8], abs=0.03)


def test_invalid_payments_are_scored_without_training_data(spark):
    rows = [
        transaction(total_amount=a, payment_method=None)
        for a in (None, np.nan, np.inf, -1.0)
    ]
    probabilities = [
        row.failure_probability
        for row in payment_failure.backtest(raw(spark, rows)).collect()
    ]
    assert probabilities == pytest.approx([0.5] * 4)


def test_streaming_payments_are_scored_by_saved_model(spark, shop):
    scored_pdf = stream_failure_scoring(spark, shop).toPandas()
    assert scored_pdf.failure_probability.between(0, 1).all()
    assert not scored_pdf.duplicated(["topic_partition", "record_offset"]).any()
    labeled_pdf = scored_pdf[scored_pdf.status != "pending"]
    assert (
        area_under_roc(labeled_pdf.status == "failed", labeled_pdf.failure_probability)
        >= 0.6
    )


def test_repeat_purchase_model_meets_auc_and_calibration_targets(spark, shop):
    scored_pdf = customer_outlook.repeat_purchase_model(spark, shop).toPandas()
    assert (
        area_under_roc(scored_pdf.bought_again, scored_pdf.repeat_probability) >= 0.72
    )
    assert (
        abs(scored_pdf.repeat_probability.mean() - scored_pdf.bought_again.mean())
        <= 0.15
    )


def test_spend_forecast_beats_recent_spend_and_constant_baselines(spark, shop):
    forecast_pdf = customer_outlook.customer_spend_forecast(spark, shop).toPandas()
    log_spend = np.log1p(forecast_pdf.drop(columns="customer_id"))
    msle = ((log_spend.predicted_spend - log_spend.actual_spend) ** 2).mean()
    assert msle < ((log_spend.recent_spend - log_spend.actual_spend) ** 2).mean()
    assert msle < log_spend.actual_spend.var(ddof=0)


def test_snapshots_split_history_at_cutoff_dates(spark):
    rows = [
        transaction_on_day(day, total_amount=float(day))
        for day in (10, 40, 41, 69, 69, 71, 100)
    ]
    rows += [
        transaction_on_day(70.9, customer_id="at the cutoff"),
        transaction_on_day(71, customer_id="after it"),
    ]
    train_df, current_df = customer_outlook.build_snapshots(dated_sales(spark, rows))
    columns = (
        "customer_id",
        "past_sales",
        "recency_days",
        "recent_spend",
        "actual_spend",
    )
    assert_same_rows(train_df.select(*columns), [("C1", 2, 0, 40.0, 179.0)])
    assert_same_rows(
        current_df.select(*columns),
        [("C1", 5, 1, 179.0, 171.0), ("at the cutoff", 1, 0, 10.0, 0.0)],
    )


@pytest.mark.parametrize(
    ("backtest", "days", "columns"),
    [
        (
            customer_outlook.backtest_repeat_purchases,
            30,
            ["customer_id", "repeat_probability"],
        ),
        (customer_outlook.backtest_spend, 30, ["customer_id", "predicted_spend"]),
        (
            demand.backtest_demand,
            7,
            ["product_category", "transaction_date", "forecast_sales"],
        ),
        (recommendations.backtest, 14, ["customer_id", "position", "product_id"]),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, data_root, backtest, days, columns
):
    sales_df = tables.read_dated_sales(spark, str(data_root / "sf0.001"))
    train_df, holdout_df = split_by_recency(sales_df, days)
    overrides = dict.fromkeys(
        ["customer_id", "product_id", "product_category"], lit("other")
    )
    perturbed_df = train_df.union(holdout_df.withColumns(overrides))
    assert_same_rows(
        backtest(perturbed_df).select(columns), backtest(sales_df).select(columns)
    )


def test_demand_forecast_beats_daily_mean_baseline(spark, large_shop):
    forecast_pdf = demand.category_demand_forecast(spark, large_shop).toPandas()
    forecast_error = (
        (forecast_pdf.forecast_sales - forecast_pdf.actual_sales).abs().sum()
    )
    assert (
        forecast_error
        < 0.5 * (forecast_pdf.baseline_sales - forecast_pdf.actual_sales).abs().sum()
    )


def test_demand_forecast_captures_weekly_seasonality_and_ignores_promotion_spike(spark):
    rows = [
        transaction_on_day(day) for day in range(42) for _ in range(day % 7 + 1)
    ] + [transaction_on_day(20)] * 28
    rows += [
        transaction_on_day(0, product_category=None),
        transaction_on_day(41, product_category="new"),
    ]
    expected = [
        ("Toys", at((35 + n) * DAY).date(), n + 1, 5.0, n + 1.0) for n in range(7)
    ]
    expected += [(None, at((35 + n) * DAY).date(), 0, 0.0, 0.0) for n in range(7)]
    assert_same_rows(demand.backtest_demand(dated_sales(spark, rows)), expected)


def test_elasticity_ignores_differences_between_products(spark):
    price_points = [
        ("P1", 10.0, 8),
        ("P1", 20.0, 2),
        ("P2", 500.0, 40),
        ("P2", 1000.0, 10),
    ]
    rows = [
        transaction(product_id=p, unit_price=price, quantity=q)
        for p, price, q in price_points * 10
    ]
    catalog_df = create_df(spark, [{"product_id": "P1"}, {"product_id": "P2"}], PRODUCT)
    assert_same_rows(
        demand.estimate_price_elasticities(sales(spark, rows), catalog_df),
        [(None, 40, 2, -2.0)],
    )


def test_clusters_have_lower_inertia_than_fixed_spend_segments(spark, shop):
    customers_pdf = segmentation.customer_clusters(spark, shop).toPandas()
    log_rfm = np.log1p(customers_pdf[["recency_days", "frequency", "monetary"]])
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers_pdf.cluster).mean()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.monetary.is_monotonic_increasing
    assert (nearest_cluster == customers_pdf.cluster).mean() >= 0.9
    segments = np.digitize(customers_pdf.monetary, [100, 500, 1000], right=True)
    assert compute_inertia(customers_pdf.cluster) <= 0.85 * compute_inertia(segments)


def test_clustering_raises_if_not_converged(spark, shop):
    with pytest.raises(RuntimeError, match="did not settle"):
        segmentation.cluster_customers_by_rfm(
            tables.read_dated_sales(spark, shop), max_steps=1
        )


def test_identical_customers_share_a_cluster(spark):
    rows = [transaction(customer_id=customer) for customer in "abc"]
    clustered_df = segmentation.cluster_customers_by_rfm(dated_sales(spark, rows))
    assert {row.cluster for row in clustered_df.collect()} == {0}


def test_communities_cover_all_nodes_and_have_high_modularity(spark, shop):
    members_pdf = segmentation.shopper_communities(spark, shop).toPandas()
    sales_pdf = tables.sales(spark, shop).select("customer_id", "product_id").toPandas()
    assert (
        len(members_pdf)
        == sales_pdf.customer_id.nunique() + sales_pdf.product_id.nunique()
    )
    community_by_member = members_pdf.set_index(
        ["member_kind", "member_id"]
    ).community_id
    customer_labels = sales_pdf.customer_id.map(community_by_member["customer"])
    product_labels = sales_pdf.product_id.map(community_by_member["product"])
    chance_rate = (
        customer_labels.value_counts(normalize=True)
        * product_labels.value_counts(normalize=True)
    ).sum()
    assert (customer_labels == product_labels).mean() - chance_rate >= 0.4


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    train_df, holdout_df = split_by_recency(
        tables.read_dated_sales(spark, large_shop), 14
    )
    train_pairs, holdout_pairs = (
        set(collect_rows(df.select("customer_id", "product_id")))
        for df in (train_df, holdout_df)
    )
    customers = {c for c, _ in train_pairs}
    buyer_counts = Counter(p for _, p in train_pairs)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer in customers
        for product in islice(
            (p for p in popular_products if (customer, p) not in train_pairs), 5
        )
    }

    rows = collect_rows(recommendations.product_recommendations(spark, large_shop))
    recommended_pairs = {(customer, product) for customer, _, product in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        (c, n) for c in customers for n in range(1, 6)
    )
    assert len(recommended_pairs) == len(rows)
    assert recommended_pairs.isdisjoint(train_pairs)
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


@pytest.mark.parametrize("first_depth", [2, 64])
def test_recommendations_match_brute_force_scoring(spark, first_depth):
    rng = random.Random(0)
    products, popularity = zip(
        *((f"P{n:03d}", 1 / n) for n in range(1, 200)), strict=True
    )
    histories = {
        f"C{n}": rng.choices(products, popularity, k=n % 25 + 1) for n in range(150)
    }
    cooccurrences = defaultdict(Counter)
    for purchases in histories.values():
        for a, b in (
            (a, b) for n, a in enumerate(purchases) for b in purchases[n + 1 : n + 4]
        ):
            if a != b:
                cooccurrences[a][b] += 1
                cooccurrences[b][a] += 1
    expected = set()
    for customer, purchases in histories.items():
        scores = Counter()
        for weights in map(cooccurrences.__getitem__, purchases):
            scores += {
                p: math.ceil(n / weights.total() * 1e9) for p, n in weights.items()
            }
        ranked = sorted(set(scores) - set(purchases), key=lambda p: (-scores[p], p))
        expected |= {
            (customer, position, p) for position, p in enumerate(ranked[:5], 1)
        }

    rows = [
        transaction_on_day(day, customer_id=customer, product_id=p)
        for customer, purchases in histories.items()
        for day, p in enumerate(purchases)
    ]
    actual = collect_rows(
        recommendations.recommend(dated_sales(spark, rows), 5, first_depth)
    )
    assert expected <= set(actual) and len(actual) == 5 * len(histories)


def sales_from_histories(spark, histories: dict[str, list[str]]):
    rows = [
        transaction_on_day(day, customer_id=customer, product_id=product)
        for customer, purchases in histories.items()
        for day, product in enumerate(purchases)
    ]
    return dated_sales(spark, rows)


def test_ties_are_broken_without_scanning_all_best_seller_neighbors(spark, monkeypatch):
    histories = {f"A{n}": ["hit", f"P{n:03d}"] for n in range(10, 600)}
    histories |= {f"B{n}": ["niche", f"P{n:03d}"] for n in range(20)} | {
        "both": ["niche", "hit"]
    }
    customer_searched = []
    original_search = recommendations._search

    def search_spy(purchases_df, *args):
        customer_searched.append(
            not purchases_df.where("customer_id = 'both'").isEmpty()
        )
        return original_search(purchases_df, *args)

    monkeypatch.setattr(recommendations, "_search", search_spy)
    result_df = recommendations.recommend(sales_from_histories(spark, histories), 5, 32)
    expected = [("both", n + 1, f"P{n + 10:03d}") for n in range(5)]
    assert sorted(collect_rows(result_df.where("customer_id = 'both'"))) == expected
    assert sum(customer_searched) == 1


def test_recommendations_are_unchanged_for_customers_over_per_task_limit(
    spark, monkeypatch
):
    rng = random.Random(1)
    products, popularity = zip(
        *((f"P{n:03d}", 1 / n) for n in range(1, 400)), strict=True
    )
    histories = {
        f"C{n}": rng.choices(products, popularity, k=n % 25 + 1) for n in range(150)
    }
    sales_df = sales_from_histories(spark, histories)
    expected = sorted(collect_rows(recommendations.recommend(sales_df)))
    monkeypatch.setattr(recommendations, "_MOST_VOTES", 0)
    assert sorted(collect_rows(recommendations.recommend(sales_df, 5, 8))) == expected


def test_recommendations_fall_back_to_popular_products_until_exhausted(strict_spark):
    histories = {"all": "abcdefg", "most": "abcde", "ab": "ab", "a": "a", "loner": "z"}
    rows = [
        transaction_on_day(day, customer_id=customer, product_id=product)
        for customer, products in histories.items()
        for day, product in enumerate(products)
    ]
    recommended = defaultdict(str)
    for customer_id, _, product_id in sorted(
        collect_rows(recommendations.recommend(dated_sales(strict_spark, rows)))
    ):
        recommended[customer_id] += product_id
    assert (recommended["all"], recommended["most"], recommended["loner"]) == (
        "z",
        "fgz",
        "abcde",
    )
    assert (
        len(set(recommended["ab"]) - set("ab"))
        == len(set(recommended["a"]) - set("a"))
        == 5
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal_rows = [
        transaction_on_day(
            n + 0.5,
            customer_id=f"C{n % 10}",
            quantity=n % 3 + 1,
            total_amount=10.0 * (n % 3 + 1),
        )
        for n in range(600)
    ]
    anomalous_rows = [
        transaction_on_day(0.5, transaction_id="price", total_amount=1000.0),
        transaction_on_day(0.5, transaction_id="country", customer_country="Chile"),
        transaction_on_day(0.125, transaction_id="hour"),
    ]
    customers_df = create_df(
        spark,
        [{"customer_id": f"C{n}", "country": "PERU "} for n in range(10)],
        CUSTOMER,
    )
    catalog_df = create_df(spark, [{"product_id": "P1", "price": 10.0}], PRODUCT)
    null_row = dict.fromkeys(transaction())
    history_df = raw(spark, [*normal_rows, *anomalous_rows, null_row])
    scored_pdf = anomalies.score_transactions(
        history_df, customers_df, catalog_df
    ).toPandas()

    assert len(scored_pdf) == 604
    assert np.isfinite(scored_pdf.anomaly_score).all()
    top_pdf = scored_pdf.dropna(subset="transaction_id").nlargest(3, "anomaly_score")
    assert (
        list(top_pdf.transaction_id)
        == list(top_pdf.main_reason)
        == ["price", "country", "hour"]
    )
