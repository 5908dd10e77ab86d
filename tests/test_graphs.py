"""Test basket, sequence and graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import at, dated_sales, create_df, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.operators import skew
from tillworks.operators.baskets import Baskets
from tillworks.operators.communities import detect_communities
from tillworks.operators.components import connected_components
from tillworks.operators.sequences import count_cooccurrences
from tillworks.reports.affinity import (
    group_product_families,
    product_rank,
    purchase_pagerank,
)
from tillworks.sources import scratch, tables


def make_baskets(spark, baskets: list[list[int]]) -> Baskets:
    rows = [
        (basket_id, f"{item:05d}")
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return Baskets.of(
        create_df(spark, rows, "number int, product string"), ["number"], "product"
    )


@pytest.fixture(scope="module")
def mixed_baskets() -> list[list[int]]:
    rng = random.Random(5)
    small_baskets = [rng.choices(range(12), k=rng.randint(1, 6)) for _ in range(60)]
    return small_baskets + [
        [0, 1, 250, *rng.sample(range(200), size)] for size in (35, 40, 40, 45, 60)
    ]


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_pair_counts_are_exact_with_oversized_baskets(
    strict_spark, mixed_baskets, at_least
):
    counts = Counter(
        pair for items in mixed_baskets for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (f"{a:05d}", f"{b:05d}", n) for (a, b), n in counts.items() if n >= at_least
    ]
    assert_same_rows(
        make_baskets(strict_spark, mixed_baskets).pair_counts(at_least), expected
    )


def test_frequent_itemsets_are_exact_with_oversized_baskets(spark, mixed_baskets):
    baskets = [set(items) for items in mixed_baskets]
    expected, itemsets = [], [(item,) for item in range(251)]
    while itemsets:
        support = Counter(
            (*itemset, item)
            for itemset in itemsets
            for items in baskets
            if items.issuperset(itemset)
            for item in items
            if item > itemset[-1]
        )
        itemsets = [itemset for itemset, count in support.items() if count >= 4]
        expected += [
            ([f"{item:05d}" for item in itemset], support[itemset])
            for itemset in itemsets
        ]
    assert max(len(itemset) for itemset, _ in expected) > 3
    assert_same_rows(make_baskets(spark, mixed_baskets).frequent_sets(4), expected)


def test_full_catalog_baskets_avoid_pair_explosion(spark):
    # Enumerating every item pair in these baskets would produce five billion rows.
    catalog = list(range(70_000))
    baskets = make_baskets(spark, [catalog, catalog, [3, 8], [3], [8, 70_001]])
    assert baskets.count == 5
    assert collect_rows(baskets.pair_counts(3)) == [("00003", "00008", 3)]


@pytest.mark.parametrize("one_in", [3, 20])
def test_product_families_are_exact_with_oversized_baskets(
    spark, mixed_baskets, one_in
):
    overlapping = [list(range(300, 340))] * 2 + [
        list(range(330, 380)),
        [300],
        [350, 351],
        [360, 400],
    ]
    baskets = [set(items) for items in mixed_baskets + overlapping]
    inverted_index = {
        item: {n for n, basket in enumerate(baskets) if item in basket}
        for item in range(401)
    }
    neighbors = {
        a: {
            b
            for b, y in inverted_index.items()
            if len(x & y) >= max(2, len(x | y) / one_in)
        }
        - {a}
        for a, x in inverted_index.items()
        if x
    }
    expected = []
    for item in neighbors:
        family = {item}
        while frontier := set().union(*map(neighbors.get, family)) - family:
            family |= frontier
        expected.append(
            (f"{item:05d}", f"{min(family):05d}", len(family), len(neighbors[item]))
        )
    assert_same_rows(
        group_product_families(make_baskets(spark, baskets), one_in=one_in), expected
    )


def test_full_catalog_family_is_found_without_materializing_all_edges(spark):
    # The complete graph has 200 million edges.
    catalog = list(range(20_000))
    small_baskets = map(list, pairwise(range(0, 9_000, 3)))
    families_df = group_product_families(
        make_baskets(spark, [catalog, catalog, *small_baskets])
    )
    assert Counter(collect_rows(families_df.drop("product_id"))) == {
        ("00000", 20_000, 19_999): 20_000
    }


def test_connected_components_retains_only_last_scratch_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    connected_components(create_df(spark, pairwise(range(9)), "a int, b int"))
    assert len(list(tmp_path.iterdir())) == 1


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(2).sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((900, n) for n in range(500, 900)),
    ]
    edges += [(2_000, 2_000), (2_002, 2_001), (2_001, 2_002)]
    components = [range(300), range(1_000, 1_300), range(500, 901), range(2_001, 2_003)]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a int, b int")),
        [(node, nodes[0]) for nodes in components for node in nodes[1:]],
    )


def exact_pagerank(purchases: list[tuple]) -> dict[str, tuple[int, float]]:
    index = {
        product: n for n, product in enumerate({product for _, _, product in purchases})
    }
    weights = np.zeros((len(index), len(index)))
    for (buyer, _, source), (next_buyer, _, target) in pairwise(sorted(purchases)):
        weights[index[source], index[target]] += (
            buyer == next_buyer and source != target
        )
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(index)
    )
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions.T,
        np.full(len(index), 0.15 / len(index)),
    )
    return {product: (weights[:, n].sum(), scores[n]) for product, n in index.items()}


def assert_ranks_are_exact(ranks_df, sales_df):
    expected = exact_pagerank(
        collect_rows(
            sales_df.select("customer_id", "transaction_timestamp", "product_id")
        )
    )
    rows = collect_rows(ranks_df)
    assert len(rows) == len(expected)
    assert sum(score for _, _, score in rows) == pytest.approx(1, abs=1e-9)
    for product, in_weight, score in rows:
        assert in_weight == expected[product][0]
        assert score == pytest.approx(expected[product][1], rel=0.001)


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "shop"), ("strict_spark", "awkward_shop")]
)
def test_product_rank_matches_direct_solution_within_tolerance(
    request, session, folder
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    assert_ranks_are_exact(
        product_rank(spark, data_dir), tables.read_dated_sales(spark, data_dir)
    )


def test_pagerank_converges_with_spider_traps_and_dangling_or_isolated_nodes(spark):
    histories = {"trap": "cabab", "dead end": "cdde", "loner": "z"}
    sales_df = dated_sales(
        spark,
        [
            transaction(
                customer_id=customer, product_id=product, transaction_date=str(at(step))
            )
            for customer, products in histories.items()
            for step, product in enumerate(products)
        ],
    )
    assert_ranks_are_exact(purchase_pagerank(sales_df), sales_df)


@pytest.mark.parametrize("pause", [1, 400, 2_000])
def test_cooccurrences_span_block_boundaries_in_long_history(spark, pause):
    rng = random.Random(4)
    histories = {
        "guest": rng.choices("abcdefgh", k=9_000),
        "regular": "abca",
        "once": "z",
    }
    rows = [
        transaction(
            customer_id=customer,
            product_id=product,
            transaction_date=str(at(step * pause)),
        )
        for customer, products in histories.items()
        for step, product in enumerate(products)
    ]
    expected = Counter(
        pair
        for products in histories.values()
        for lag in (1, 2, 3)
        for a, b in zip(products, products[lag:], strict=False)
        for pair in ((a, b), (b, a))
        if a != b
    )
    assert_same_rows(
        count_cooccurrences(dated_sales(spark, rows)),
        [(*pair, n) for pair, n in expected.items()],
    )


def test_detects_planted_communities_despite_hub_nodes(spark):
    rng = random.Random(6)
    purchases = Counter(
        (f"{community}{member}", f"{community}{rng.randrange(5)}")
        for community in "xyz"
        for member in range(20)
        for _ in range(10)
    )
    customers, products = ({edge[side] for edge in purchases} for side in (0, 1))
    purchases.update(
        [*(("guest", p) for p in products), *((c, "hit") for c in customers)]
    )
    edges = [(*edge, weight) for edge, weight in purchases.items()]
    result = detect_communities(
        create_df(spark, edges, "who string, what string, weight bigint"), "who", "what"
    )

    customer_labels = dict(collect_rows(result.left.select("who", "label")))
    product_labels = dict(collect_rows(result.right.select("what", "label")))
    communities_by_label = defaultdict(set)
    for node, label in [*customer_labels.items(), *product_labels.items()]:
        if node not in ("guest", "hit"):
            communities_by_label[label].add(node[0])
    assert sorted(map(sorted, communities_by_label.values())) == [["x"], ["y"], ["z"]]

    total_weight = purchases.total()
    intra_fraction = (
        sum(weight for c, p, weight in edges if customer_labels[c] == product_labels[p])
        / total_weight
    )
    null_model_term = sum(
        a * b
        for c, _, a in edges
        for _, p, b in edges
        if customer_labels[c] == product_labels[p]
    )
    assert result.modularity == pytest.approx(
        intra_fraction - null_model_term / total_weight**2
    )


def test_detects_communities_when_degrees_fit_broadcast_but_labels_do_not(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "fits_broadcast", lambda df: "label" not in df.columns)
    edges = [
        (f"{community}{member}", community, 1)
        for community in "xy"
        for member in range(3)
    ]
    edges_df = create_df(spark, edges, "who string, what string, weight bigint")
    assert detect_communities(edges_df, "who", "what").modularity == pytest.approx(0.5)
