"""Boundary-value tests for named reports, with hand-calculated expected results."""

import math
from datetime import date

import pytest

from tests.builders import at, message, transaction, write_shop
from tests.comparison import assert_same_rows, collect_rows
from tillworks.registry import all_queries

DAY = 86_400
MICROSECOND = 1e-6


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, history=(), **tables) -> list[tuple]:
        data_dir = write_shop(tmp_path, raw_transactions=history, **tables)
        return collect_rows(all_queries()[name](spark, data_dir))

    return run_report


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return at(offset * DAY).date()


def sale(seconds: float = 0, who: str = "a", amount: float = 10.0, **overrides) -> dict:
    timestamp = at(seconds).isoformat()
    return transaction(
        transaction_date=timestamp, customer_id=who, total_amount=amount, **overrides
    )


def records(*entries: tuple[int, int, dict]) -> list[dict]:
    return [
        {"topic_partition": partition, "record_offset": offset, **fields}
        for partition, offset, fields in entries
    ]


def test_rfm_scores_ties_equally_and_compares_spend_in_cents(report):
    history = [
        sale(0, "a", 0.1),
        sale(0, "a", 0.2),
        sale(DAY, "b", 0.3),
        sale(DAY, "c", 5.0),
    ]
    history += [sale(3 * DAY, "d", 7.0), *[sale(4 * DAY, "e", 3.0)] * 3]
    assert_same_rows(
        report("rfm_scores", history),
        [
            ("a", 4, 2, 0.3, 1, 4, 1),
            ("b", 3, 1, 0.3, 2, 1, 1),
            ("c", 3, 1, 5.0, 2, 1, 3),
            ("d", 1, 1, 7.0, 4, 1, 4),
            ("e", 0, 3, 9.0, 5, 5, 5),
        ],
    )


def test_cohort_week_runs_through_end_of_sunday(report):
    history = [sale(0, "a"), sale(7 * DAY - MICROSECOND, "b"), sale(7 * DAY, "b")]
    history += [sale(7 * DAY, "c"), sale(21 * DAY, "a"), sale(22 * DAY, "a")]
    assert_same_rows(
        report("cohort_retention", history),
        [
            (day(0), 0, 2, 2, 1.0, 20.0),
            (day(0), 1, 2, 1, 0.5, 10.0),
            (day(0), 3, 2, 1, 0.5, 20.0),
            (day(7), 0, 1, 1, 1.0, 10.0),
        ],
    )


def test_segment_migration_assigns_boundary_spend_to_lower_segment(report):
    february, march = 31 * DAY, 60 * DAY
    history = [sale(0, "a", 1000.0), sale(february, "a", 1000.01)]
    history += [sale(february - MICROSECOND, "b", 100.0), sale(march, "b", 500.0)]
    assert_same_rows(
        report("segment_migration", history),
        [
            (day(31), "Premium", "VIP", 1, 1000.01),
            (day(31), "Occasional", "None", 1, 0.0),
            (day(60), "VIP", "None", 1, 0.0),
            (day(60), "None", "Regular", 1, 500.0),
        ],
    )


def test_active_customer_windows_span_exactly_seven_and_thirty_days(report):
    history = [sale(0, "a"), sale(0, "b"), sale(2 * DAY, "b"), sale(31 * DAY, "c")]
    actual = {
        report_date: counts
        for report_date, *counts in report("rolling_active_customers", history)
    }
    assert len(actual) == 32
    assert [actual[day(offset)] for offset in (0, 2, 6, 7, 9, 29, 30, 31)] == [
        [2, 2, 2, 2],
        [0, 1, 2, 2],
        [0, 0, 2, 2],
        [0, 0, 1, 2],
        [0, 0, 0, 2],
        [0, 0, 0, 2],
        [0, 0, 0, 1],
        [1, 1, 1, 2],
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(report):
    history = [sale(0, status="failed"), sale(1800), sale(3600, amount=math.nan)]
    history += [sale(5400 + MICROSECOND, status="pending")]
    next_start = at(5400 + MICROSECOND)
    assert_same_rows(
        report("shopping_sessions", history),
        [
            ("a", at(0), at(3600), 3, 2, 1, 10.0),
            ("a", next_start, next_start, 1, 0, 0, 0.0),
        ],
    )


def test_recovery_is_strictly_after_failure_and_at_most_one_day_later(report):
    purchase_delays = {"at once": [0], "twice": [1.9, 5], "in time": [DAY]}
    purchase_delays["late"] = [DAY + MICROSECOND]
    history = [sale(0, customer, status="failed") for customer in purchase_delays]
    history += [
        sale(delay, customer)
        for customer, delays in purchase_delays.items()
        for delay in delays
    ]
    history += [sale(1, "late", product_id="P2")]
    assert {row[1]: row[-2:] for row in report("failed_payment_recovery", history)} == {
        "at once": (None, None),
        "twice": (at(1.9), 1),
        "in time": (at(DAY), DAY),
        "late": (None, None),
    }


def test_reverted_price_starts_new_period_and_ties_use_lower_price(report):
    prices_by_day = {
        0: [5.0],
        3: [5.0, 6.0],
        4: [5.0, 6.0, 6.0],
        5: [0.0, math.nan],
        9: [5.0],
    }
    history = [
        sale(n * DAY, unit_price=price)
        for n, prices in prices_by_day.items()
        for price in prices
    ]
    assert_same_rows(
        report("price_history", history),
        [
            ("P1", day(0), day(4), 5.0, 2),
            ("P1", day(4), day(9), 6.0, 1),
            ("P1", day(9), None, 5.0, 1),
        ],
    )


def test_product_starting_on_abc_threshold_gets_next_class(report):
    revenues = {"w": 50.0, "x": 30.0, "y": 15.0, "z": 2.5, "Z": 2.5}
    history = [
        sale(amount=amount, product_id=product) for product, amount in revenues.items()
    ]
    assert_same_rows(
        report("product_abc", history),
        [
            ("w", 50.0, 1, 0.5, "A"),
            ("x", 30.0, 2, 0.8, "A"),
            ("y", 15.0, 3, 0.95, "B"),
            ("Z", 2.5, 4, 0.975, "C"),
            ("z", 2.5, 5, 1.0, "C"),
        ],
    )


def test_product_families_link_at_exactly_five_percent_cooccurrence(report):
    baskets = ["ab"] * 2 + ["a"] * 36 + ["bc"] * 2 + ["xy"] * 2 + ["x"] * 39 + ["pq"]
    history = [
        sale(n, product_id=item) for n, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        report("product_families", history),
        [
            ("a", "a", 3, 1),
            ("b", "a", 3, 2),
            ("c", "a", 3, 1),
            *((p, p, 1, 0) for p in "xypq"),
        ],
    )


def test_cube_distinguishes_null_country_from_subtotal(report):
    history = [
        sale(amount=1.0, customer_country=None, transaction_id=None),
        sale(amount=2.0),
    ]
    keys_by_level = {
        0: ("Toys", "Card"),
        1: ("Toys", None),
        2: (None, "Card"),
        3: (None, None),
    }
    assert_same_rows(
        report("sales_cube", history),
        [
            row
            for level, keys in keys_by_level.items()
            for row in [
                (level, None, *keys, 1.0, 0, 1),
                (level, "Peru", *keys, 2.0, 1, 1),
                (level + 4, None, *keys, 3.0, 1, 1),
            ]
        ],
    )


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
def test_cube_counts_all_sales_and_distinct_customers_per_group(
    request, session, tmp_path
):
    history = [sale(), sale(), sale(payment_method=None), sale(who=None)]
    history += [sale(who=""), sale(who="", product_category="toys")]
    data_dir = write_shop(tmp_path, raw_transactions=history)
    cube = collect_rows(
        all_queries()["sales_cube"](request.getfixturevalue(session), data_dir)
    )
    assert {row[:4]: row[4:] for row in cube if row[0] >= 4} == {
        (4, None, "Toys", "Card"): (30.0, 3, 2),
        (4, None, "Toys", None): (10.0, 1, 1),
        (4, None, "toys", "Card"): (10.0, 1, 1),
        (5, None, "Toys", None): (40.0, 4, 2),
        (5, None, "toys", None): (10.0, 1, 1),
        (6, None, None, "Card"): (40.0, 4, 2),
        (6, None, None, None): (10.0, 1, 1),
        (7, None, None, None): (50.0, 5, 2),
    }


def test_messages_are_deduplicated_within_topic_and_against_historical_sales(report):
    history = [
        transaction(),
        transaction(),
        transaction(transaction_id="T2", status="pending"),
    ]
    topic = records(
        (0, 0, message(0, total_amount=1000.0)),
        (0, 1, message(9, transaction_id="T2", total_amount=2000.0)),
        (1, 0, message(8, transaction_id="T2", total_amount=300.0, customer_id="C2")),
        (1, 1, message(0, transaction_id=None, total_amount=2.0)),
        (1, 2, message(0, transaction_id=None, total_amount=2.0)),
    )
    actual = report("unified_daily_sales", history, txn_messages=topic)
    assert actual == [(day(14), 324.0, 3, 2, 3)]


def test_delay_of_exactly_one_minute_is_within_lateness_threshold(report):
    seconds_by_offset = {10: 100, 11: 100, 14: 40, 15: 39.999, 19: 101}
    topic = records(
        (1, 5, message(0)),
        *((0, n, message(seconds)) for n, seconds in seconds_by_offset.items()),
    )
    assert_same_rows(
        report("topic_health", txn_messages=topic),
        [(0, 5, 10, 19, 5, 2, 1, 60_001), (1, 1, 5, 5, 0, 0, 0, 0)],
    )


def test_join_keys_match_exactly_and_half_cents_round_away_from_zero(report):
    history = [transaction(quantity=quantity) for quantity in (3, -3, None)]
    history += [transaction(customer_id="c1"), transaction(product_id="P1 ")]
    actual = report(
        "attach_dimensions",
        history,
        shop_customers=[{"customer_id": "C1", "country": "Chile"}],
        shop_products=[{"product_id": "P1", "price": 1.005}],
    )
    expected_amounts = [(3, 3.02), (-3, -3.02), (None, None)]
    assert_same_rows(
        actual,
        [("T1", "C1", "P1", n, "Chile", None, 1.005, a) for n, a in expected_amounts],
    )


def test_top_products_compares_revenue_in_cents_and_breaks_ties_by_id(report):
    history = [sale(product_id=f"P{n:02d}", amount=5.0) for n in range(14)]
    history += [
        sale(product_id="b", amount=15.004),
        sale(product_id="a", amount=14.996),
    ]
    catalog = [{"product_id": "a", "brand": "X"}]
    actual = sorted(report("top_products", history, shop_products=catalog))
    assert [row[1] for row in actual] == ["a", "b", *(f"P{n:02d}" for n in range(13))]
    assert_same_rows(actual[:1], [(1, "a", "Toys", None, "X", 14.996, 1, 0.14996)])


def test_product_becomes_idle_thirty_days_after_last_sale(report):
    history = [
        sale(n * DAY, product_id=p)
        for p, n in {"30": 0, "29": 1, "unlisted": 30}.items()
    ]
    catalog = [{"product_id": product} for product in ("30", "29", "never")]
    assert_same_rows(
        report("idle_products", history, shop_products=catalog),
        [("30", None, None, day(0), 30, 10.0), ("never", None, None, None, None, 0.0)],
    )


def test_trending_compares_exactly_the_last_two_weeks(report):
    units = [("up", 0, 50), ("up", 1, 1), ("up", 7, 2), ("up", 8, 4)]
    units += [("flat", 7, 1), ("flat", 14, 1)]
    history = [
        sale(n * DAY, product_id=product, quantity=count) for product, n, count in units
    ]
    assert report("trending_products", history) == [(1, "up", 4, 3, 1)]


def test_conversion_includes_day_seven_and_ignores_purchases_before_signup(report):
    customers = [
        {"customer_id": customer, "signup_date": "2024-01-02"} for customer in "abc"
    ]
    history = [sale(8 * DAY, "a"), sale(0, "b"), sale(9 * DAY, "b"), sale(0, "c")]
    actual = report("signup_conversion", history, shop_customers=customers)
    assert_same_rows(actual, [(day(0), 3, 2, 1, 2 / 3, 7.5)])


def test_exactly_ten_times_lower_median_is_not_an_outlier(report):
    history = [sale(amount=amount) for amount in (0.01, 0.02, 0.07, 0.5, 0.7, 0.71)]
    history += [
        sale(amount=amount, product_id="too few") for amount in (1.0, 1.0, 1.0, 99.0)
    ]
    assert report("amount_outliers", history) == [("T1", "a", "P1", 1, 0.71, 0.07, 6)]


def test_equivalent_timestamps_are_grouped_into_one_checkout(report):
    history = [
        sale(0),
        {**sale(), "transaction_date": "2024-01-01T02:00:00+02:00"},
        sale(59.9),
    ]
    assert_same_rows(
        report("purchase_history", history),
        [("a", at(0), 1, 20.0, None, 20.0), ("a", at(59.9), 2, 10.0, 59, 30.0)],
    )


def test_moving_average_only_includes_days_in_date_range(report):
    history = [
        sale(0, amount=14.0),
        sale(7 * DAY, amount=21.0),
        sale(8 * DAY, amount=7.0),
    ]
    actual = {
        report_date: values
        for _, report_date, *values in report("revenue_trend", history)
    }
    assert [actual[day(offset)] for offset in (1, 6, 7, 8)] == [
        [0.0, 7.0, 14.0, None],
        [0.0, 2.0, 14.0, None],
        [21.0, 3.0, 35.0, 1.5],
        [7.0, 4.0, 42.0, None],
    ]


def test_boundary_order_amount_falls_in_larger_size_bucket(report):
    history = [sale(5 * DAY, amount=amount) for amount in (49.5, 50.0, 100.5, 200.0)]
    assert_same_rows(
        report("order_size_mix", [*history, sale(5 * DAY - MICROSECOND)]),
        [("Toys", True, 1, 2, 1, 400.0, 0.5), ("Toys", False, 1, 0, 0, 10.0, 0.0)],
    )


def test_failure_rate_uses_only_completed_and_failed_payments(report):
    history = [
        sale(status=status)
        for status in ("completed", "pending", "failed", "FAILED", None)
    ]
    history += [sale(status="failed", amount=amount) for amount in (-5.0, math.nan)]
    assert report("payment_outcomes", history) == [
        ("Card", "Peru", 7, 1, 1, 3, 2, 0.75, 10.0)
    ]


def test_segments_include_customers_without_sales_and_exclude_unknown_customers(report):
    customers = [{"customer_id": customer} for customer in "abcd"]
    history = [sale(0, "a", 500.004), sale(0, "b", 500.006), sale(0, "unlisted")]
    assert_same_rows(
        report("segment_summary", history, shop_customers=customers),
        [
            (None, "Regular", 1, 500.004, 0.25),
            (None, "Premium", 1, 500.006, 0.25),
            (None, "None", 2, 0.0, 0.5),
        ],
    )


def test_brand_performance_counts_distinct_customers_and_includes_brands_without_sales(
    report,
):
    catalog = [{"product_id": p, "brand": "X"} for p in "pqr"] + [{"product_id": "s"}]
    history = [sale(product_id=product, quantity=2) for product in "ppqz"]
    assert_same_rows(
        report("brand_performance", history, shop_products=catalog),
        [("X", 3, 2, 30.0, 6, 1), (None, 1, 0, 0.0, 0, 0)],
    )
