"""Tests that the quantized search finds the same near-duplicate pairs as a brute-force search."""

import math

import numpy as np
import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EMBEDDINGS_SCHEMA,
    brute_force_components,
    add_placeholder_columns,
)
from tillworks.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tillworks.llm.product_quantizer import ProductQuantizer


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    """Generate singletons, pairs on both sides of the threshold, duplicates and a large cluster."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(400, 32))
    perturbed = base[:250] * 3 + rng.normal(scale=0.55, size=(250, 32))
    cluster = base[0] + rng.normal(scale=0.12, size=(300, 32))
    vectors = np.vstack([base, perturbed, cluster, base[:50]]).astype(np.float32)
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


@pytest.fixture(scope="module")
def full_comparison(planted) -> list[tuple]:
    _, vectors, labels = map(np.array, zip(*planted))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(planted)), lambda a, b: adjacency[a, b]
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in components.items()
    ]


@pytest.mark.parametrize(
    "settings",
    [
        IndexSettings(),
        IndexSettings(lists=60, tile_rows=64),
        IndexSettings(sample_values=32 * 40),
    ],
)
def test_matches_brute_force_across_index_settings(
    strict_spark, planted, full_comparison, settings
):
    result = find_near_duplicate_vectors(
        create_df(strict_spark, planted, EMBEDDINGS_SCHEMA), settings=settings
    )
    assert_same_rows(result, full_comparison)


def test_misses_pairs_across_inverted_lists_without_probing(
    spark, planted, full_comparison
):
    settings = IndexSettings(lists=60, probe_deviations=0)
    result = find_near_duplicate_vectors(
        create_df(spark, planted, EMBEDDINGS_SCHEMA), settings=settings
    )
    assert (
        0
        < sum(row[1] for row in collect_rows(result))
        < sum(row[1] for row in full_comparison)
    )


def test_reduced_probing_preserves_recall_for_high_dimensional_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 384))
    vectors = np.vstack([base, base + rng.normal(scale=0.16, size=base.shape)])
    df = create_df(
        spark,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    settings = IndexSettings(lists=30, sample_values=384 * 60, probe_deviations=8)
    result = find_near_duplicate_vectors(df, settings=settings)
    assert_same_rows(result, [(n, 1, n % 300, n < 300) for n in range(600)])


@pytest.mark.parametrize("width", [64, 768])
def test_high_dimensional_vectors_in_input_do_not_reduce_recall(spark, width):
    # The vectors span only a 3-D subspace, so their differences cross inverted list boundaries.
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 3)) @ rng.normal(size=(3, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbor_counts = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    rows = [(n, vector, 0) for n, vector in enumerate([*vectors.tolist(), [1.0] * 768])]
    result = find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDINGS_SCHEMA.replace("float", "double"))
    )
    assert_same_rows(
        result.select("vec_id", "n_links"), enumerate([*neighbor_counts.tolist(), 0])
    )


def test_estimated_distances_are_within_quantization_error_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(1500, 30))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProductQuantizer.fit(vectors, 4)
    list_ids, _ = index.probes(vectors, 0)
    members = vectors[list_ids == 0]
    codes, errors = index.encode(members, list_ids[list_ids == 0])
    estimated = np.sqrt(
        index.squared_distances_to_codes(vectors[:100], 0, codes).clip(0)
    )
    exact = np.linalg.norm(vectors[:100, None] - members, axis=2)
    assert (abs(estimated - exact) <= errors + 1e-3).all()
    assert (estimated <= 0.2 + errors).mean() < 0.02


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [-1.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), (31, [1e-300, 0.0], 1)]
    rows += [(None, [1.0, 0.1], 1), (None, None, None)]
    duplicates = [(30, 3, 30, True), *[(31, 3, 30, False)] * 2, (None, 3, 30, False)]

    df = create_df(spark, rows, EMBEDDINGS_SCHEMA.replace("float", "double"))
    result = find_near_duplicate_vectors(
        add_placeholder_columns(df, "key", "vector", "kept", "n_links")
    )
    assert_same_rows(result, [*singletons, *duplicates, (None, 0, None, False)])
