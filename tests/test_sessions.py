"""Tests that sessionization gives the same results on each shuffle path and picks the cheaper one.

All customers and payments are synthetic test data.
"""

import math

import pytest
from pyspark.sql import DataFrame

from tests.builders import at, raw, transaction, write_shop
from tests.comparison import assert_same_rows
from tillworks.reports.payments import sessions, shopping_sessions

DAY = 86_400


def attempt(seconds: float, customer_id: str | None, **overrides) -> dict:
    return transaction(
        transaction_date=at(seconds).isoformat(), customer_id=customer_id, **overrides
    )


def other_customer_attempts(count: int) -> list[dict]:
    return [attempt(i, f"other {i}") for i in range(count)]


def count_shuffled_rows(df: DataFrame) -> dict[str, int]:
    """Run the query and count the rows shuffled by (customer, slot) and by customer alone."""
    df.collect()
    row_counts = {"slot": 0, "customer": 0}
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            key = (
                "slot"
                if node.outputPartitioning().expressions().size() > 1
                else "customer"
            )
            row_counts[key] += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return row_counts


@pytest.mark.parametrize("others", [0, 1000], ids=["busy", "ordinary"])
def test_edge_cases_give_same_sessions_for_hot_and_regular_customers(
    strict_spark, others
):
    history = [attempt(-1800, "", status="failed"), attempt(0, ""), attempt(0, "")]
    history += [
        attempt(1800, "", total_amount=amount) for amount in (math.nan, -1.0, None)
    ]
    history += [
        attempt(3600.000001, "", status=status) for status in (None, "Completed")
    ]
    history += [
        attempt(DAY, "", total_amount=math.inf),
        attempt(2 * DAY, ""),
        attempt(0, None),
    ]
    history += [
        transaction(customer_id="", transaction_date=text) for text in (None, "soon")
    ]
    sessions_df = sessions(raw(strict_spark, history + other_customer_attempts(others)))
    longest_session = ("", at(-1800), at(1800), 6, 5, 1, 20.0)
    assert_same_rows(
        sessions_df,
        [
            longest_session,
            ("", at(3600.000001), at(3600.000001), 2, 0, 0, 0.0),
            ("", at(DAY), at(DAY), 1, 1, 0, math.inf),
            ("", at(2 * DAY), at(2 * DAY), 1, 1, 0, 10.0),
            *((f"other {n}", at(n), at(n), 1, 1, 0, 10.0) for n in range(others)),
        ],
    )
    assert_same_rows(
        sessions_df.filter("session_end > session_start"), [longest_session]
    )


@pytest.mark.parametrize(
    "history", [[], [attempt(0, None)], [transaction(transaction_date="")]]
)
def test_returns_no_sessions_without_valid_attempts(spark, history):
    assert sessions(raw(spark, history)).collect() == []


def test_shuffles_attempts_once_and_only_hot_customers_by_slot(spark, tmp_path):
    guest_attempts = [attempt(seconds, "guest") for seconds in range(0, 3600, 10)]
    data_dir = write_shop(
        tmp_path, raw_transactions=other_customer_attempts(1000) + guest_attempts
    )
    assert count_shuffled_rows(shopping_sessions(spark, data_dir)) == {
        "slot": 2,
        "customer": 1002,
    }


def test_preaggregates_large_baskets_before_shuffle(spark, tmp_path):
    data_dir = write_shop(tmp_path, raw_transactions=other_customer_attempts(200) * 10)
    assert count_shuffled_rows(shopping_sessions(spark, data_dir)) == {
        "slot": 200,
        "customer": 200,
    }
