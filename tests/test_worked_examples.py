"""Report tests with inputs small enough to verify by hand. All email addresses are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at, dated_sales, create_df, message, raw, sales, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.quality.drift import measure_topic_drift, population_stability_index
from tillworks.quality.spelling import find_duplicate_accounts
from tillworks.reports.customers import time_to_second_purchase
from tillworks.reports.payments import score_daily_failures, compute_payment_velocity
from tillworks.reports.sales import monthly_revenue_bridge
from tillworks.schemas import CUSTOMER, RECORD


def test_email_matching_ignores_case_padding_and_unicode_form_but_not_accents(spark):
    emails = {
        "a": "zo\u00eb@x.example",
        "b": " ZOE\u0308@x.example",
        "c": "zoe@x.example",
    }
    emails |= {"d": " ", "e": "", "f": None, "g": None}
    emails |= {
        "h": "-",
        "i": "-",
        "j": "@",
        "k": "@",
        "l": "none@x.example",
        "m": "None@x.example",
    }
    accounts_df = create_df(
        spark, [{"customer_id": c, "email": e} for c, e in emails.items()], CUSTOMER
    )
    sales_df = sales(
        spark,
        [
            transaction(customer_id=customer_id, total_amount=600.0)
            for customer_id in "abc"
        ],
    )
    assert_same_rows(
        find_duplicate_accounts(accounts_df, sales_df),
        [
            (customer_id, "a", 2, 600.0, 1200.0, "Premium", "VIP")
            for customer_id in "ab"
        ],
    )


def test_revenue_bridge_decomposes_monthly_change_into_four_effects(spark):
    purchases = [
        ("kept", 1, 2, 20.0),
        ("kept", 2, 3, 36.0),
        ("lost", 1, 1, 5.0),
        ("new", 2, 1, 7.0),
    ]
    rows = [
        transaction(
            product_id=p,
            transaction_date=f"2024-0{month}-15",
            quantity=q,
            total_amount=a,
        )
        for p, month, q, a in purchases
    ]
    assert_same_rows(
        monthly_revenue_bridge(dated_sales(spark, rows)),
        [(date(2024, 2, 1), "Toys", 25.0, 10.0, 6.0, 7.0, -5.0, 43.0)],
    )


def test_time_to_second_purchase_right_censors_new_customers(spark):
    days_by_customer = {
        "quick": (1, 1, 3, 4),
        "slow": (1, 9),
        "gone": (1,),
        "newcomer": (6,),
    }
    rows = [
        transaction(customer_id=customer_id, transaction_date=f"2024-01-0{day}")
        for customer_id, purchase_days in days_by_customer.items()
        for day in purchase_days
    ]
    assert_same_rows(
        time_to_second_purchase(dated_sales(spark, rows)),
        [(2, 4, 1, 1 / 4), (3, 3, 0, 1 / 4), (8, 2, 1, 1 - 3 / 4 * 1 / 2)],
    )


def test_spike_detection_flags_outage_but_not_single_failure_on_low_volume_day(spark):
    outcomes = {1: (80, 20), 2: (0, 1), 3: (10, 40), 4: (80, 20)}
    rows = [
        transaction(transaction_date=f"2024-01-0{day}", status=status)
        for day, (completed, failed) in outcomes.items()
        for status in ["completed"] * completed + ["failed"] * failed
    ]
    spikes_df = score_daily_failures(raw(spark, rows)).filter("is_spike")
    assert collect_rows(spikes_df.select("transaction_date")) == [(date(2024, 1, 3),)]


@pytest.mark.parametrize(
    ("decided", "failed", "spikes"),
    [
        ([20, 1], [0, 1], []),
        ([200_000] * 10, [40_000, 42_000] * 5, []),
        ([200_000] * 9, [40_000, 42_000] * 4 + [70_000], [(date(2024, 1, 9),)]),
    ],
)
def test_spike_detection_ignores_single_failures_and_noise(
    spark, decided, failed, spikes
):
    counts = zip(range(len(failed)), decided, failed, strict=True)
    daily_df = create_df(spark, counts, "day int, decided int, failed int")
    payments_df = daily_df.selectExpr(
        "*", "explode(sequence(1, decided)) AS number"
    ).selectExpr(
        "'Card' AS payment_method",
        "string(DATE'2024-01-01' + day) AS transaction_date",
        "IF(number <= failed, 'failed', 'completed') AS status",
    )
    assert (
        collect_rows(
            score_daily_failures(payments_df)
            .filter("is_spike")
            .select("transaction_date")
        )
        == spikes
    )


def test_velocity_window_includes_lower_bound_and_excludes_current_timestamp(spark):
    attempts = [(0, "failed"), (0, "failed"), (60, "completed"), (60.000001, "pending")]
    rows = [
        transaction(transaction_date=str(at(second)), status=s)
        for second, s in attempts
    ]
    assert_same_rows(
        compute_payment_velocity(raw(spark, rows), {"last_minute": 60}).drop(
            "customer_id"
        ),
        [(at(0), 2, 2, 0, 0), (at(60), 1, 0, 2, 2), (at(60.000001), 1, 0, 1, 0)],
    )


def test_stability_index_is_nonzero_only_when_distribution_changes(spark):
    baseline_df, current_df = (
        create_df(spark, zip(labels), "label string") for labels in ("aaaa", "bbbb")
    )
    features = {"changed": col("label"), "steady": lit("x")}
    stats_by_feature = {
        name: stats
        for name, *stats in collect_rows(
            population_stability_index(baseline_df, current_df, features)
        )
    }
    assert stats_by_feature["changed"] == pytest.approx(
        [4, 4, 4, 2 * (0.9 - 0.1) * math.log(0.9 / 0.1)]
    )
    assert stats_by_feature["steady"] == [4, 4, 0, 0]


@pytest.mark.parametrize(
    ("change", "drifting"),
    [
        ({"status": "refunded"}, ["status"]),
        ({"total_amount": "lots"}, ["order_size"]),
        ({"transaction_date": "2024-01-15T03:00:00"}, ["hours"]),
        ({"payment_method": " CARD"}, []),
    ],
)
def test_topic_drift_increases_stability_index_of_affected_feature(
    spark, change, drifting
):
    large_order = {"total_amount": 500.0}
    history_df = raw(spark, [transaction(**large_order)] * 50)
    records_df = create_df(spark, [message(0, **large_order | change)] * 50, RECORD)
    drifted_df = measure_topic_drift(history_df, records_df).filter(
        "stability_index > 0.25"
    )
    assert collect_rows(drifted_df.select("feature", "unseen_rows")) == [
        (name, 50) for name in drifting
    ]
