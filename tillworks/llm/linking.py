"""Similarity joins and connected components without materializing all pairs.

Candidate rows share a bucket. `compare_in_tiles` co-locates every pair of rows from a bucket in a
tile of bounded size. A task compares the rows in each tile and emits only a spanning forest, at
most one edge per row. `find_component_leaders` then merges the forests from all tiles.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from tillworks.operators.components import connected_components
from tillworks.operators.skew import join_dimension, get_shuffle_partitions
from tillworks.sources.scratch import materialize, materialize_with_metrics, release

# Approximate number of edges a task merges in memory at a time, using about 100 MB.
EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, root long"
# Tiles are already bounded. This value makes Spark skip its per-row Arrow batch size check.
UNLIMITED_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

# Rows up to `_NEAR_GAPS` apart are compared one gap at a time, the rest in blocks of this shape.
_NEAR_GAPS = 16
_BLOCK_ROWS, _BLOCK_COLUMNS = 128, 512
# The first gaps connect most rows. The few pairs from the remaining near gaps form one batch.
_GAPS_LINKED_ALONE = 2
_SCREEN_BATCH_SIZE = 1 << 14
_CONFIRM_BATCH_SIZE = 16

# Takes two aligned arrays of row indices and returns a boolean mask of the pairs that pass.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pool_buckets(bucket: Column, total_weight: int, max_tile_weight: int) -> Column:
    """Hash small buckets into pools that average half a tile, and return the pool id."""
    return pmod(xxhash64(bucket), lit(2 * total_weight // max_tile_weight + 1))


def compare_in_tiles(
    rows: DataFrame,
    bucket: Column,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    max_tile_weight: int,
    weight: Column | None = None,
    totals: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `compare` to each tile of `rows` and combine the results. Rows need a `node` id.

    A bucket weighing up to `max_tile_weight` (row count by default) forms one tile. Larger buckets
    are salted into chunks of half that weight. Each chunk and each pair of chunks forms a tile,
    which spreads a hot bucket across the cluster without losing pairs. `compare` receives an extra
    `side` column: 0 for a single chunk, and -1 or 1 for the two chunks of a pair. Passing `totals`
    as (bucket, weight) rows saves a scan of `rows`. If no bucket is oversized, `tasks` caps the
    number of partitions.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    if totals is None:
        totals = bucketed.groupBy("_bucket").agg(
            F.sum(lit(1) if weight is None else weight)
        )
    hot_buckets = totals.toDF("_bucket", "total").filter(col("total") > max_tile_weight)
    hot_buckets = hot_buckets.select(
        "_bucket", ceil(2 * col("total") / max_tile_weight).alias("_chunks")
    )
    hot_buckets, metrics = materialize_with_metrics(hot_buckets, buckets=count("*"))
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if tasks and not metrics["buckets"]:
        num_partitions = min(num_partitions, tasks)

    num_chunks = coalesce("_chunks", lit(1))
    salted = join_dimension(bucketed, hot_buckets, ["_bucket"], "left").select(
        "*",
        pmod(xxhash64("node"), num_chunks).alias("_own"),
        explode(sequence(lit(0), num_chunks - 1)).alias("_other"),
    )
    chunk_pair = (least("_own", "_other"), greatest("_own", "_other"))
    tiles = salted.select(
        xxhash64("_bucket", *chunk_pair).alias("tile"),
        signum(col("_own") - col("_other")).cast("byte").alias("side"),
        *rows.columns,
    )
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    partitioned = tiles.repartition(num_partitions, "tile")
    return partitioned.groupBy("tile").applyInArrow(compare, schema)


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, pointing each node at its tree's minimum node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def earlier_bucket_masks(
    buckets: np.ndarray, earlier_buckets: pa.ListArray
) -> np.ndarray:
    """Encode each row's `earlier_buckets` as a 64-bit mask.

    Within a bucket, the bits represent the 64 most frequent earlier buckets, so two of its rows
    share a bit only if they share an earlier bucket.
    """
    rows = earlier_buckets.value_parent_indices().to_numpy()
    bucket_codes = np.unique(buckets, return_inverse=True)[1][rows]
    earlier_codes = np.unique(
        earlier_buckets.flatten().to_numpy(), return_inverse=True
    )[1]
    pairs, inverse, counts = np.unique(
        bucket_codes << 32 | earlier_codes, return_inverse=True, return_counts=True
    )
    pair_buckets = pairs >> 32
    ranks = np.empty(len(pairs), np.uint64)
    ranks[np.lexsort((-counts, pair_buckets))] = np.arange(
        len(pairs)
    ) - np.searchsorted(pair_buckets, pair_buckets)
    masks = np.zeros(len(buckets), np.uint64)
    np.bitwise_or.at(masks, rows, ((ranks < 64) << ranks % 64)[inverse])
    return masks


def _candidate_windows(
    buckets: np.ndarray, spans: tuple[np.ndarray, np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order and the exclusive end of each sorted row's candidate window.

    In this order, each row is immediately followed by its later candidates.
    """
    lows = highs = buckets
    if spans is not None:
        bucket_prefixes = np.unique(buckets, return_inverse=True)[1] << 32
        lows = bucket_prefixes | spans[0]
        highs = bucket_prefixes | spans[1]
    order = np.argsort(highs, kind="stable")
    return order, np.searchsorted(lows[order], highs[order], side="right")


def _hamming_distances(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    distances = np.bitwise_count(words[0][left] ^ words[0][right]).astype(np.uint16)
    for word in words[1:]:
        distances += np.bitwise_count(word[left] ^ word[right])
    return distances


def _iter_comparison_blocks(
    rows: np.ndarray, window_ends: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of `rows` and their distant candidates, skipping most same-component pairs."""
    for block in np.split(rows, np.flatnonzero(np.diff(rows // _BLOCK_ROWS)) + 1):
        window = np.arange(block[0] + _NEAR_GAPS + 1, window_ends[block[-1]])
        pivot_root = roots[block[len(block) // 2]]
        in_component = roots[block] == pivot_root
        parts = [(block, window)]
        if np.count_nonzero(in_component) > 1:
            parts = [
                (block[in_component], window[roots[window] != pivot_root]),
                (block[~in_component], window),
            ]
        for left, right in parts:
            for start in range(0, len(right) if len(left) else 0, _BLOCK_COLUMNS):
                yield left, right[start : start + _BLOCK_COLUMNS]


def _iter_distant_pairs(
    words: np.ndarray,
    rows: np.ndarray,
    window_ends: np.ndarray,
    roots: np.ndarray,
    met: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield batches of pairs over `_NEAR_GAPS` rows apart and within `max_distance` bits.

    Skips pairs that are already connected in `roots` or share an earlier bucket in `met`.
    """
    pairs, num_buffered = [], 0
    for left, right in _iter_comparison_blocks(rows, window_ends, roots):
        matches = np.flatnonzero(
            _hamming_distances(words, left[:, None], right) <= max_distance
        )
        if len(matches):
            left = left[matches // len(right)]
            right = right[matches % len(right)]
            is_candidate = (left + _NEAR_GAPS < right) & (right < window_ends[left])
            is_candidate &= (roots[left] != roots[right]) & (
                met[left] & met[right] == 0
            )
            pairs.append(np.array([left[is_candidate], right[is_candidate]]))
            num_buffered += pairs[-1].shape[1]
        if num_buffered >= _SCREEN_BATCH_SIZE:
            yield np.hstack(pairs)
            pairs, num_buffered = [], 0
    if pairs:
        yield np.hstack(pairs)


def build_similarity_forest(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    confirm: PairPredicate | None = None,
    screen: PairPredicate | None = None,
    spans: tuple[np.ndarray, np.ndarray] | None = None,
    met: np.ndarray | None = None,
) -> np.ndarray:
    """Connect same-bucket rows within Hamming distance `max_distance` and return each row's root.

    `fingerprints` holds one row of 64-bit words per input row. A pair must also pass the cheap
    `screen` prefilter and then `confirm`; both run only on rows that are not yet connected. A row
    is skipped once it is connected to the rest of its bucket, so large groups of near duplicates
    finish early. `spans` gives each row a lower and an upper bound, from 0 to 2^32, where the lower
    bound must be non-decreasing in the upper. Only rows with overlapping spans are compared. `met`
    holds bitmasks from `earlier_bucket_masks`: pairs that share a bit are deferred to that earlier
    bucket, except in the first `_GAPS_LINKED_ALONE` gaps.
    """
    order, window_ends = _candidate_windows(buckets, spans)
    words = np.ascontiguousarray(fingerprints[order].T)
    roots = np.arange(len(order))
    rows = np.arange(len(order))
    gap = 1
    met = np.zeros(len(order), bool) if met is None else met[order]

    def filter_pairs(pairs: np.ndarray, predicate: PairPredicate | None) -> np.ndarray:
        return pairs[:, predicate(*order[pairs])] if predicate and pairs.size else pairs

    rows, pending = rows[rows + gap < window_ends], []
    while len(rows) and gap <= _NEAR_GAPS:
        left = rows[roots[rows] != roots[rows + gap]]
        left = left[_hamming_distances(words, left, left + gap) <= max_distance]
        if gap > _GAPS_LINKED_ALONE:
            left = left[met[left] & met[left + gap] == 0]
        pending.append([left, left + gap])
        can_defer = _GAPS_LINKED_ALONE < gap < _NEAR_GAPS
        gap += 1
        rows = rows[rows + gap < window_ends[rows]]
        if can_defer and len(rows):
            continue
        edges = filter_pairs(filter_pairs(np.hstack(pending), screen), confirm)
        pending = []
        if edges.size:
            union_edges(roots, *edges)
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
            rows = rows[run_ids[rows] != run_ids[window_ends[rows] - 1]]

    for batch in (
        _iter_distant_pairs(words, rows, window_ends, roots, met, max_distance)
        if len(rows)
        else ()
    ):
        pairs = filter_pairs(batch, screen)
        batch_size = _CONFIRM_BATCH_SIZE if confirm else pairs.size
        while pairs.size:
            edges, pairs = (
                filter_pairs(pairs[:, :batch_size], confirm),
                pairs[:, batch_size:],
            )
            if edges.size:
                union_edges(roots, *edges)
                pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
    input_order_roots = np.empty_like(roots)
    input_order_roots[order] = order[roots]
    return input_order_roots


def forest_to_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Convert a forest over the indices of `nodes` into edges from each node to its root."""
    non_roots = np.flatnonzero(nodes != nodes[roots])
    return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _reduce_to_forest(links: list[np.ndarray]) -> list[pa.RecordBatch]:
    nodes, endpoints = np.unique(np.hstack(links).ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *endpoints.reshape(2, -1))
    return forest_to_edges(nodes, roots).to_batches()


def _merge_forests(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    edges, num_buffered = [], 0
    for batch in batches:
        edges.append(np.stack([batch["node"], batch["root"]]))
        num_buffered += batch.num_rows
        if num_buffered >= buffer_size:
            yield from _reduce_to_forest(edges)
            edges, num_buffered = [], 0
    if edges:
        yield from _reduce_to_forest(edges)


def find_component_leaders(
    nodes: DataFrame,
    links: DataFrame,
    rank_col: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return the linked rows of `nodes`, with their component's minimum `rank_col` as `leader`.

    Each task reduces its edges to spanning forests, about `edges_per_task` at a time, which
    preserves the connected components. Distributed star contraction then merges the forests.
    """
    links = links.select("node", "root").filter("node <> root").distinct()
    forests = materialize(
        links.mapInArrow(
            lambda batches: _merge_forests(batches, edges_per_task), EDGE_SCHEMA
        )
    )
    components = connected_components(forests)
    root_nodes = components.select(col("root").alias("node"), "root").distinct()
    members = materialize(nodes.join(components.unionByName(root_nodes), "node"))
    leaders = members.groupBy("root").agg(F.min(rank_col).alias("leader"))
    result = materialize(join_dimension(members, leaders, ["root"]).drop("root"))
    release(forests, components, members)
    return result
