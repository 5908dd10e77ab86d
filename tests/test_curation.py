"""Test cleaning, derived features and the standard reports against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from tests.builders import create_df, raw, sales, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.functions.money import order_size, spend_segment
from tillworks.quality.history import count_rule_violations
from tillworks.reports import standard

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture(scope="module")
def three_sales(spark):
    return sales(
        spark,
        [
            transaction(quantity=2, total_amount=50.0),
            transaction(
                customer_id="C2",
                product_id="P2",
                total_amount=100.0,
                transaction_date="2024-01-15T14:45:00",
                customer_country="Chile",
            ),
            transaction(
                quantity=3, total_amount=45.0, transaction_date="2024-01-16T09:15:00"
            ),
        ],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (standard.by_day, [(MONDAY, 150.0, 2, 75.0, 2), (TUESDAY, 45.0, 1, 45.0, 1)]),
        (
            standard.by_hour,
            [(9, 45.0, 1, 45.0), (10, 50.0, 1, 50.0), (14, 100.0, 1, 100.0)],
        ),
        (
            standard.by_product,
            [("P2", "Toys", 1, 100.0, 1, 1), ("P1", "Toys", 5, 95.0, 2, 1)],
        ),
        (
            standard.by_country,
            [("Chile", 100.0, 1, 1, 100.0), ("Peru", 95.0, 2, 1, 47.5)],
        ),
        (standard.by_category, [("Toys", 195.0, 3, 65.0, 2)]),
    ],
)
def test_reports_return_expected_rows_in_order(three_sales, report, expected):
    assert collect_rows(report(three_sales)) == expected


def test_recency_is_relative_to_latest_sale_date(three_sales):
    assert_same_rows(
        standard.by_customer(three_sales),
        [
            ("C1", 2, 95.0, 47.5, MONDAY, TUESDAY, 0, "Occasional"),
            ("C2", 1, 100.0, 100.0, MONDAY, MONDAY, 1, "Occasional"),
        ],
    )


def test_sale_with_null_id_is_included_in_mean_but_not_order_count(spark):
    rows = [
        transaction(),
        transaction(),
        transaction(transaction_id=None, total_amount=40.0),
    ]
    assert collect_rows(standard.by_day(sales(spark, rows))) == [
        (MONDAY, 60.0, 2, 20.0, 1)
    ]


def test_dropped_rows_are_counted_under_first_violated_rule(spark):
    rows = [
        *(
            transaction(status=s, quantity=0)
            for s in ("pending", "Completed", "completed ", None)
        ),
        *(
            transaction(total_amount=a, quantity=0)
            for a in (0.0, -5.0, None, math.nan, -0.0)
        ),
        *(transaction(quantity=q, customer_id=None) for q in (0, -1, None)),
        transaction(customer_id=None),
        transaction(product_id=None),
        transaction(customer_id="", transaction_date="junk", product_category=None),
    ]
    assert collect_rows(count_rule_violations(raw(spark, rows))) == [
        (15, 4, 5, 3, 2, 1, 1)
    ]
    assert [row.customer_id for row in sales(spark, rows).collect()] == [""]


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
def test_timestamps_are_parsed_in_utc_regardless_of_session_config(request, session):
    unparsed_row = (None, None, None, None, False)
    end_of_day = datetime(2024, 1, 13, 23, 59, 59, 999_999)
    cases = {
        "2024-01-13T23:59:59.999999": (end_of_day, date(2024, 1, 13), 23, 7, True),
        "2024-01-14": (datetime(2024, 1, 14), date(2024, 1, 14), 0, 1, True),
        "2024-01-15 10:30:00Z": (datetime(2024, 1, 15, 10, 30), MONDAY, 10, 2, False),
        "2024-01-15T23:30:00-05:00": (
            datetime(2024, 1, 16, 4, 30),
            TUESDAY,
            4,
            3,
            False,
        ),
        "2024-03-10T02:30:00": (
            datetime(2024, 3, 10, 2, 30),
            date(2024, 3, 10),
            2,
            1,
            True,
        ),
        "1969-12-31T23:00:01": (
            datetime(1969, 12, 31, 23, 0, 1),
            date(1969, 12, 31),
            23,
            4,
            False,
        ),
        **dict.fromkeys(
            [None, "", "now", "10:30:00", "2024-02-30", "01/15/2024"], unparsed_row
        ),
    }
    curated_df = sales(
        request.getfixturevalue(session),
        [transaction(transaction_date=t) for t in cases],
    )
    time_features_df = curated_df.select(
        "transaction_timestamp",
        "transaction_date",
        "hour_of_day",
        "day_of_week",
        "is_weekend",
    )
    assert collect_rows(time_features_df) == list(cases.values())


@pytest.mark.parametrize(
    ("band", "labels"),
    [
        (
            order_size,
            {49.99: "Small", 50.0: "Medium", 199.99: "Medium", 200.0: "Large"},
        ),
        (
            spend_segment,
            {
                100.0: "Occasional",
                100.00000001: "Occasional",
                100.01: "Regular",
                500.0: "Regular",
                500.01: "Premium",
                1000.0: "Premium",
                1000.01: "VIP",
                math.inf: "VIP",
                None: "None",
            },
        ),
    ],
)
def test_band_boundaries(spark, band, labels):
    amounts_df = create_df(spark, [(amount,) for amount in labels], "amount double")
    assert dict(collect_rows(amounts_df.select("amount", band("amount")))) == labels
