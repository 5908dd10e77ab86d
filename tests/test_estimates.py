"""Test that sketch and sample estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.comparison import collect_rows
from tillworks.reports import estimates
from tillworks.sources import tables


@pytest.fixture(scope="module", params=["large_shop", "awkward_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_buyer_rollup_from_daily_sketches_is_within_tolerance(spark, data_dir):
    columns = ("transaction_date", "product_category", "customer_id")
    sales_df = tables.read_dated_sales(spark, data_dir).select(*columns)
    buyers = defaultdict(list)
    for day, category, customer_id in collect_rows(sales_df):
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            buyers[(*period, category)].append(customer_id)

    rows = collect_rows(estimates.approx_buyer_rollup(spark, data_dir))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(ids) for key, ids in buyers.items()
    }
    for *key, _, estimate in rows:
        assert estimate == pytest.approx(len(set(buyers[tuple(key)])), rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    columns = ("customer_country", "transaction_date", "total_amount")
    sales_df = (
        tables.read_dated_sales(spark, data_dir)
        .select(*columns)
        .orderBy("total_amount")
    )
    amounts = defaultdict(list)
    for country, day, paid in collect_rows(sales_df):
        amounts[country, day.replace(day=1)].append(paid)

    rows = collect_rows(estimates.approx_order_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(paid) for key, paid in amounts.items()
    }
    for country, month, count, *quantiles in rows:
        paid, tolerance = amounts[country, month], 0.005 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(paid, value) + 1
            max_rank = bisect_right(paid, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def assert_heavy_hitters(rows: list[tuple], ids: list):
    counts = Counter(value for value in ids if value is not None)
    total = counts.total()
    assert {value for value, n in counts.items() if n >= 0.005 * total} <= {
        row[1] for row in rows
    }
    for _, value, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[value] >= 0.004 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


def test_heavy_hitters_in_transaction_history(spark, data_dir):
    rows = collect_rows(estimates.approx_heavy_hitters(spark, data_dir))
    for entity in ("customer", "product"):
        ids = [
            row[0]
            for row in collect_rows(
                tables.transactions(spark, data_dir).select(f"{entity}_id")
            )
        ]
        assert_heavy_hitters([row for row in rows if row[0] == entity], ids)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(400_000).selectExpr(
        "IF(id % 200 = 0, 'just in', IF(id % 260 = 1, 'just out', string(id))) AS id"
    )
    rows = collect_rows(estimates.heavy_hitters(ids_df, {"any": "id"}))
    assert_heavy_hitters(rows, [row[0] for row in collect_rows(ids_df)])


def test_buyer_overlap_is_within_tolerance_for_all_category_pairs(spark, data_dir):
    sales_df = (
        tables.sales(spark, data_dir).select("product_category", "customer_id").dropna()
    )
    buyers = defaultdict(set)
    for category, customer_id in collect_rows(sales_df):
        buyers[category].add(customer_id)

    rows = collect_rows(estimates.approx_buyer_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(buyers), 2))
    for a, b, union_size, intersection_size in rows:
        tolerance = max(2, 0.05 * len(buyers[a] | buyers[b]))
        assert abs(union_size - len(buyers[a] | buyers[b])) <= tolerance
        assert abs(intersection_size - len(buyers[a] & buyers[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_stratified_sample_represents_every_country(spark, data_dir):
    columns = (
        "customer_country",
        "transaction_id",
        "customer_id",
        "product_id",
        "total_amount",
    )
    population = collect_rows(tables.sales(spark, data_dir).select(*columns))
    stratum_sizes = Counter(row[0] for row in population)
    sample_sizes = {
        country: min(n, max(30, math.ceil(n / 100)))
        for country, n in stratum_sizes.items()
    }

    sample = collect_rows(estimates.stratified_sales_sample(spark, data_dir))
    assert Counter(row[:3] for row in sample) == {
        (country, stratum_sizes[country], stratum_sizes[country] / k): k
        for country, k in sample_sizes.items()
    }
    assert not Counter((row[0], *row[3:]) for row in sample) - Counter(population)
    max_std_error = math.sqrt(
        sum(stratum_sizes[country] ** 2 / k / 4 for country, k in sample_sizes.items())
    )
    estimate = sum(row[2] for row in sample if row[-1] < 50)
    assert abs(estimate - sum(row[-1] < 50 for row in population)) <= 4 * max_std_error
