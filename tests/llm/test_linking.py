"""Tiles are bounded in size and cover every pair; components do not depend on merge strategy."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.comparison import collect_rows
from tests.llm.builders import brute_force_components
from tillworks.llm import linking
from tillworks.llm.linking import (
    EDGE_SCHEMA,
    build_similarity_forest,
    compare_in_tiles,
    find_component_leaders,
)


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(strict_spark):
    def list_tile_pairs(tile: pa.Table) -> pa.Table:
        rows = sorted(zip(tile["node"].to_pylist(), tile["side"].to_pylist()))
        pairs = [
            [a, b]
            for (a, side_a), (b, side_b) in combinations(rows, 2)
            if side_a == -side_b
        ]
        pairs_array = pa.array([pairs], pa.list_(pa.list_(pa.int64())))
        return pa.table({"size": [len(rows)], "met": pairs_array})

    nodes = strict_spark.range(120).toDF("node")
    bucket = (col("node") >= 115).cast("long")
    schema = "size long, met array<array<long>>"
    tiles = compare_in_tiles(nodes, bucket, list_tile_pairs, schema, 30).collect()
    expected = [*combinations(range(115), 2), *combinations(range(115, 120), 2)]
    assert Counter(tuple(pair) for tile in tiles for pair in tile.met) == Counter(
        expected
    )
    assert max(tile.size for tile in tiles) <= 45


@pytest.mark.parametrize(("tile_rows", "expected"), [(30, 2), (10, 8)])
def test_partition_count_increases_only_for_oversized_buckets(
    spark, tile_rows, expected
):
    nodes = spark.range(120).toDF("node")
    bucket = col("node") % 6
    tiles = compare_in_tiles(
        nodes,
        bucket,
        lambda tile: tile.select(["node"]),
        "node long",
        tile_rows,
        tasks=2,
    )
    assert tiles.rdd.getNumPartitions() == expected


@pytest.mark.parametrize("seed", range(20))
def test_similarity_forest_matches_brute_force_components(seed):
    rng = np.random.RandomState(seed)
    buckets = rng.randint(3, size=90)
    fingerprints = rng.randint(1 << 9, size=(90, 1), dtype=np.uint64)
    roots = build_similarity_forest(
        buckets, fingerprints, seed % 5, lambda left, right: (left + right) % 4 > 0
    )

    def are_linked(a: int, b: int) -> bool:
        is_close = int(fingerprints[a, 0] ^ fingerprints[b, 0]).bit_count() <= seed % 5
        return buckets[a] == buckets[b] and is_close and (a + b) % 4 > 0

    assert dict(enumerate(roots)) == brute_force_components(range(90), are_linked)


@pytest.mark.parametrize("max_distance", [2, 4, 6, 9])
def test_large_buckets_match_brute_force_on_overlapping_spans(max_distance):
    rng = np.random.RandomState(max_distance)
    buckets = rng.randint(2, size=2500)
    span_ends = rng.randint(40, 60, size=2500)
    fingerprints = rng.randint(1 << 12, size=(2500, 2), dtype=np.uint64)
    span_starts = span_ends - 9

    def screen(left, right):
        return (left + right) % 3 > 0

    def confirm(left, right):
        assert screen(left, right).all()
        return (left + right) % 4 > 0

    roots = build_similarity_forest(
        buckets, fingerprints, max_distance, confirm, screen, (span_starts, span_ends)
    )
    a, b = np.triu_indices(2500, 1)
    is_close = (
        np.bitwise_count(fingerprints[a] ^ fingerprints[b]).sum(axis=1) <= max_distance
    )
    is_candidate = (
        is_close
        & (buckets[a] == buckets[b])
        & (abs(span_ends[a] - span_ends[b]) <= 9)
        & screen(a, b)
    )
    expected = np.arange(2500)
    linking.union_edges(
        expected,
        *np.array([a[is_candidate], b[is_candidate]])[
            :, confirm(a[is_candidate], b[is_candidate])
        ]
    )
    assert len(set(zip(roots, expected))) == len(set(roots)) == len(set(expected))


def test_skips_comparisons_once_bucket_is_connected(monkeypatch):
    calls, original_fn = [], np.bitwise_count
    monkeypatch.setattr(
        np, "bitwise_count", lambda bits: calls.append(bits) or original_fn(bits)
    )
    fingerprints = np.arange(1024, dtype=np.uint64)[:, None]
    assert not build_similarity_forest(np.zeros(1024), fingerprints, 10).any()
    assert len(calls) == 1


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_finds_component_leaders_for_paths_of_any_length(spark, links_per_task):
    node_ids = random.Random(0).sample(range(-40, 40), 80)
    edges = {(a, b) for a, b in zip(node_ids, node_ids[1:]) if a % 17}
    nodes = create_df(
        spark, [(node, -node) for node in node_ids], "node long, rank long"
    )
    leaders = find_component_leaders(
        nodes, create_df(spark, edges, EDGE_SCHEMA), "rank", links_per_task
    )
    linked_ranks = sorted({-node for edge in edges for node in edge})
    expected = brute_force_components(
        linked_ranks, lambda a, b: bool({(-a, -b), (-b, -a)} & edges)
    )
    assert dict(collect_rows(leaders.select("rank", "leader"))) == expected


def test_small_edge_set_is_merged_across_multiple_tasks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_files = []
    original_fn = linking.connected_components
    monkeypatch.setattr(
        linking,
        "connected_components",
        lambda df: input_files.extend(df.inputFiles()) or original_fn(df),
    )
    nodes = session.range(60).selectExpr("id AS node", "id AS rank")
    leaders = find_component_leaders(
        nodes, nodes.selectExpr("node", "node div 2 AS root"), "rank"
    )
    assert dict(collect_rows(leaders.select("node", "leader"))) == dict.fromkeys(
        range(60), 0
    )
    assert len(input_files) > 1


@pytest.mark.parametrize("n_buckets", [3, 20, 100])
def test_skipping_pairs_from_earlier_buckets_preserves_components(n_buckets):
    rng = np.random.RandomState(n_buckets)
    membership, adjacency = rng.rand(400, n_buckets) < 0.2, np.triu(
        rng.rand(400, 400) < 0.003
    )
    adjacency |= adjacency.T
    nodes, buckets = np.nonzero(membership)
    earlier_buckets = pa.array(
        [
            np.flatnonzero(membership[node, :bucket])
            for node, bucket in zip(nodes, buckets)
        ]
    )
    roots = build_similarity_forest(
        buckets,
        np.zeros((len(nodes), 1), np.uint64),
        0,
        screen=lambda left, right: adjacency[nodes[left], nodes[right]],
        met=linking.earlier_bucket_masks(buckets, earlier_buckets),
    )
    components = np.arange(400)
    shares_bucket = membership @ membership.T
    linking.union_edges(components, nodes, nodes[roots])
    assert dict(enumerate(components)) == brute_force_components(
        range(400), (adjacency & shares_bucket).item
    )
