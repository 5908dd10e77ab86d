"""Tests for the format, distribution and reproducibility of sample data and published events."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tests.builders import create_df, raw, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.plans import publishing, sample_data
from tillworks.schemas import CUSTOMER, PAYLOAD, PRODUCT, TRANSACTION
from tillworks.sources import tables
from tillworks.sources.topics import FileTopic

NOON = datetime(2024, 6, 1, 12)


def assert_proportion_close(count: int, total: int, proportion: float):
    assert abs(count - total * proportion) <= 5 * math.sqrt(
        total * proportion * (1 - proportion)
    )


def assert_uniform(values: list, categories):
    counts = Counter(values)
    assert set(counts) == set(categories)
    for count in counts.values():
        assert_proportion_close(count, len(values), 1 / len(counts))


def test_make_products(spark):
    products = sample_data.make_products(spark, 5_000).collect()
    assert [p.product_id for p in products] == [f"PROD_{n:03d}" for n in range(5_000)]
    assert all(
        p.product_name == f"{p.category} Product {n}" for n, p in enumerate(products)
    )
    assert all(10 <= p.price <= 1000 and p.price == round(p.price, 2) for p in products)
    assert sum(p.price for p in products) / 5_000 == pytest.approx(505, abs=20)
    assert_uniform([p.category for p in products], sample_data.CATEGORIES)
    assert_uniform([p.brand for p in products], [f"Brand_{n}" for n in range(1, 21)])


def test_make_customers(spark):
    customers = sample_data.make_customers(spark, 12_000).collect()
    assert customers[7][:3] == ("CUST_007", "Customer_7", "customer_7@example.com")
    assert customers[-1].customer_id == "CUST_11999"
    signup_dates = sorted(customer.signup_date for customer in customers)
    assert (signup_dates[0], signup_dates[-1]) == ("2023-04-02", "2025-04-01")
    assert_uniform([customer.country for customer in customers], sample_data.COUNTRIES)


def test_transactions_use_dimension_attributes(strict_spark, tmp_path):
    countries = {"C1": "Peru", "C2": None, "": "Chile"}
    prices = {
        "P1": 19.99,
        "P2": 0.5,
        "unpriced": None,
        "broken": math.nan,
        "priceless": math.inf,
    }
    customers = [
        {"customer_id": key, "country": value} for key, value in countries.items()
    ]
    catalog = [
        {"product_id": key, "category": key, "price": value}
        for key, value in prices.items()
    ]
    rows = sample_data.write_sample(
        create_df(strict_spark, customers, CUSTOMER),
        create_df(strict_spark, catalog, PRODUCT),
        str(tmp_path / "sample"),
        count=6_000,
        as_of=NOON.replace(hour=14, tzinfo=timezone(timedelta(hours=2))),
    ).collect()

    assert sorted(row.transaction_id for row in rows) == [
        f"TXN_{n:08x}" for n in range(6_000)
    ]
    for row in rows:
        assert row.customer_country == countries[row.customer_id]
        assert (row.product_category, row.unit_price) == (
            row.product_id,
            prices[row.product_id],
        )
        assert row.total_amount == round(row.unit_price * row.quantity, 2)
    ages = [
        NOON - datetime.strptime(row.transaction_date, "%Y-%m-%dT%H:%M:%S")
        for row in rows
    ]
    assert {len(row.transaction_date) for row in rows} == {19}
    assert_uniform([age.days for age in ages], range(30))
    assert_uniform([row.payment_method for row in rows], sample_data.PAYMENT_METHODS)
    combinations = [
        (row.customer_id, row.product_id, row.quantity, row.status) for row in rows
    ]
    assert len(set(combinations)) == 3 * 2 * 5 * 3
    assert_uniform(combinations, combinations)


def test_transactions_depend_on_seed_not_partitioning(spark):
    customers_df = sample_data.make_customers(spark)
    catalog_df = sample_data.make_products(spark)
    baseline_rows = collect_rows(
        sample_data.make_transactions(customers_df, catalog_df, seed=3)
    )
    repartitioned_df = sample_data.make_transactions(
        customers_df.repartition(3), catalog_df.coalesce(1), seed=3
    )
    assert_same_rows(repartitioned_df, baseline_rows)
    assert set(baseline_rows).isdisjoint(
        collect_rows(sample_data.make_transactions(customers_df, catalog_df, seed=4))
    )


def test_make_transactions_rejects_empty_catalog(spark):
    with pytest.raises(ValueError, match="at least one"):
        sample_data.make_transactions(
            sample_data.make_customers(spark), create_df(spark, [], PRODUCT)
        )


def test_event_distributions_hold_for_duplicate_rows(spark):
    amounts = [10.05] * 6_000 + [math.nan, None, -20.0] * 200
    transactions_df = raw(
        spark, [transaction(total_amount=amount) for amount in amounts]
    )
    events_df = publishing.as_events(transactions_df, NOON)
    events = events_df.collect()

    assert len(events) == len(amounts)
    assert {(e.event_timestamp, e.source) for e in events} == {
        ("2024-06-01T12:00:00", "real-time")
    }
    assert_proportion_close(
        sum(event.is_flash_sale for event in events), len(events), 0.1
    )
    assert_uniform([event.platform for event in events], ["web", "mobile", "app"])
    discounts = [(10.05, 7.04), (math.nan, math.nan), (None, None), (-20.0, -14.0)]
    assert_same_rows(
        events_df.select("is_flash_sale", "list_amount", "total_amount").distinct(),
        [
            row
            for full, discounted in discounts
            for row in ((False, full, full), (True, full, discounted))
        ],
    )
    assert_same_rows(
        publishing.as_events(transactions_df.repartition(5), NOON), events_df
    )


@pytest.mark.parametrize("folder", ["shop", "awkward_shop"])
def test_published_messages_are_valid_json_and_round_trip(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row)
        for row in collect_rows(tables.transactions(spark, data_dir))
    ]
    received = collect_rows(publishing.publish_messages(spark, data_dir))
    assert_same_rows([row[1:] for row in received], expected)
    for payload, *fields in received:
        assert json.loads(payload) == dict(zip(TRANSACTION.names, fields, strict=True))
    assert_same_rows(
        publishing.encode_messages(spark, data_dir), [row[:1] for row in received]
    )


def test_publishing_twice_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    events_df = publishing.as_events(
        raw(spark, [transaction()] * 20), NOON
    ).repartition(3)
    publishing.publish(events_df, topic)
    publishing.publish(events_df, topic)
    records = topic.replay(spark).collect()
    assert (
        len({(record.topic_partition, record.record_offset) for record in records})
        == 40
    )
    assert list(json.loads(records[0].value)) == PAYLOAD.names
