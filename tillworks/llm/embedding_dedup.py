"""Near-duplicate vector detection using product quantisation and exact cosine verification.

1. Identical vectors are deduplicated, and each distinct one is assigned an inverted list and code.
2. Each vector probes its own list and every list whose boundary is within half the search radius.
   If two close vectors are in different lists, at least one is that near the boundary between them.
3. Lookup tables give the distance to each code in a probed list. Allowing for the code's known
   quantisation error, this prunes all but a shortlist, whose cosines are then computed exactly.

Neither probing nor pruning can miss a pair, so the quality of the fit affects only speed. Links are
counted and reduced to a spanning forest within each tile, so the pairs are never materialised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm import linking
from tillworks.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    positions_within_runs,
    share,
    iter_slices,
)
from tillworks.llm.linking import union_edges
from tillworks.llm.product_quantizer import ProductQuantizer
from tillworks.llm.samples import bottom_k_sample
from tillworks.operators.skew import join_dimension
from tillworks.sources.scratch import materialize, materialize_with_metrics, release

MIN_COSINE = 0.98

_SAMPLES_PER_LIST = 16
_QUERY_BATCH_SIZE = 128
# Tolerance for rounding error in the single-precision distance tables.
_TABLE_ERROR = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the index and the search.

    The index is fitted on a sample of at most `sample_values` values, by default 65,536 vectors of
    64 dimensions. `lists` is the number of inverted lists. It defaults to a quarter of the square
    root of the vector count, capped at one per 16 sampled vectors. A task holds up to `tile_rows`
    vectors. None of these changes the result, as long as the search is exact.

    By default the search is exact at any dimensionality, though high-dimensional vectors may probe
    nearly every list. A finite `probe_deviations` trades recall for speed: probes cover only that
    many standard deviations of a random difference vector's component normal to a list boundary.
    This is exact only if no vector in the table has more than `probe_deviations` ** 2 dimensions.
    """

    sample_values: int = 1 << 22
    lists: int | None = None
    tile_rows: int = 4096
    probe_deviations: float = math.inf


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert lists of finite numbers to a matrix of zero-padded, L2-normalised rows."""
    matrix = _scale_vectors(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _scale_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Like `_unit_vectors`, but scale rows by powers of two, which is exact and avoids overflow."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dim))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    matrix[rows, positions_within_runs(lengths)] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_to_distance(min_cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(2 - 2 * min_cosine)


def _is_comparable(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)


def _fit_index(
    nodes: DataFrame, dim: int, radius: float, settings: IndexSettings
) -> ProductQuantizer:
    sample_size = max(1, settings.sample_values // dim)
    sample = (
        bottom_k_sample(nodes, col("key.low"), sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    num_lists = settings.lists or min(
        math.isqrt(nodes.count()) // 4, len(sample) // _SAMPLES_PER_LIST
    )
    return ProductQuantizer.fit(_unit_vectors(sample, dim), max(1, num_lists), radius)


def _index_vectors(
    nodes: DataFrame, index: Broadcast, probe_radius: float
) -> DataFrame:
    """Add each vector's assigned list (`home`), `code`, quantisation `error` and `probes`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[rows] for source in batches for rows in iter_slices(source["vector"])
        ):
            vectors = _unit_vectors(batch["vector"], index.value.centroids.shape[1])
            assignments, probes = index.value.probes(vectors, probe_radius)
            codes, errors = index.value.encode(vectors, assignments)
            codes = unflatten_bytes(codes, np.arange(len(codes) + 1) * codes.shape[1])
            index_columns = {
                "home": pa.array(assignments, pa.int32()),
                "probes": pa.array(probes, pa.list_(pa.int32())),
                "code": codes.cast(pa.binary()),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | index_columns
            )

    index_schema = "home int, probes array<int>, code binary, error double"
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return nodes.mapInArrow(encode_batches, f"{input_schema}, {index_schema}")


def _find_similar_pairs(
    tile: pa.Table, index: ProductQuantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for the similar pairs owned by this tile of an inverted list."""
    node_ids, assignments, sides, errors = (
        tile[c].to_numpy() for c in ("node", "home", "side", "error")
    )
    list_id = tile["list"][0].as_py()
    vectors = _scale_vectors(tile["vector"], index.centroids.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    codes = flatten_bytes(tile["code"].combine_chunks())[0].reshape(len(node_ids), -1)
    probes = tile["probes"].combine_chunks()
    is_probed_by = np.zeros((len(index.centroids), len(node_ids)), bool)
    is_probed_by[
        probes.flatten().to_numpy(), probes.value_parent_indices().to_numpy()
    ] = True

    for side in np.unique(sides):
        members = np.flatnonzero((assignments == list_id) & (sides == -side))
        thresholds = (
            _cosine_to_distance(min_cosine) + errors[members]
        ) ** 2 + _TABLE_ERROR
        query_rows = np.flatnonzero(sides == side)
        for queries in np.array_split(
            query_rows, len(query_rows) // _QUERY_BATCH_SIZE + 1
        ):
            unit_vectors = vectors[queries] / norms[queries, None]
            is_candidate = (
                index.squared_distances_to_codes(unit_vectors, list_id, codes[members])
                <= thresholds
            )
            # Deduplicate pairs found in both directions by keeping the query with the smaller id.
            is_mutual = is_probed_by[np.ix_(assignments[queries], members)]
            is_candidate &= ~is_mutual | (node_ids[queries, None] < node_ids[members])

            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            left, right = queries[row_mask], members[col_mask]
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            matches = np.nonzero(
                is_candidate[np.ix_(row_mask, col_mask)] & (cosines >= min_cosine)
            )
            yield left[matches[0]], right[matches[1]]


def _search(
    nodes: DataFrame,
    index: ProductQuantizer,
    min_cosine: float,
    settings: IndexSettings,
) -> DataFrame:
    """Return the linked row count (`links`) and union-find `root` per linked `node` and tile."""
    broadcast_index = share(nodes.sparkSession, index)

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for left, right in _find_similar_pairs(tile, broadcast_index.value, min_cosine):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_edges(roots, left, right)
        return pa.table({"node": ids, "root": ids[roots], "links": link_counts}).filter(
            link_counts > 0
        )

    blocking_key = xxhash64("label", size("vector")).alias("scope")
    radius_fraction = min(
        1, settings.probe_deviations / math.sqrt(index.centroids.shape[1])
    )
    probe_radius = radius_fraction * _cosine_to_distance(min_cosine) / 2
    indexed = materialize(
        _index_vectors(
            nodes.select("node", "copies", "vector", blocking_key),
            broadcast_index,
            probe_radius,
        )
    )
    probes = indexed.withColumn("list", explode("probes"))
    schema = f"{linking.EDGE_SCHEMA}, links long"
    edges = materialize(
        linking.compare_in_tiles(
            probes, xxhash64("scope", "list"), compare_tile, schema, settings.tile_rows
        )
    )
    release(indexed)
    return edges


def _cluster_distinct_vectors(
    df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return `n_links` and the component `leader` for each distinct vector's 128-bit `key`."""
    distinct = df.groupBy("key", "label", "vector").agg(
        F.min("vec_id").alias("least"), count("*").alias("copies")
    )
    nodes, metrics = materialize_with_metrics(
        distinct.withColumn("node", monotonically_increasing_id()),
        width=F.max(size("vector")),
    )
    if not metrics["width"]:
        return nodes.selectExpr("key", "0L AS n_links", "least AS leader")

    index = _fit_index(
        nodes, metrics["width"], _cosine_to_distance(min_cosine), settings
    )
    edges = _search(nodes, index, min_cosine, settings)
    components = linking.find_component_leaders(
        nodes.select("node", "least"), edges, "least"
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = materialize(
        nodes.join(
            components.drop("least").join(link_counts, "node"), "node", "left"
        ).selectExpr(
            "key",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(leader, least) AS leader",
        )
    )
    release(nodes, edges, components)
    return clusters


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows directly linked
    to it), `component_id` (the smallest id in its connected component) and `kept` (whether `vec_id`
    equals `component_id`).

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Vectors of different lengths never link. Duplicate rows link to each
    other. Null ids are ignored when choosing `component_id` and are never kept. Other columns are
    ignored, and empty input returns no rows.
    """
    vector = col("embedding")
    key = struct(
        xxhash64("label", vector).alias("low"),
        xxhash64(lit(1), vector, "label").alias("high"),
    )
    keyed = embeddings.select(
        "vec_id",
        "label",
        vector.alias("vector"),
        when(_is_comparable(vector), key).alias("key"),
    )
    clusters = _cluster_distinct_vectors(
        keyed.filter("key IS NOT NULL"), min_cosine, settings
    )
    component_id = coalesce("leader", "vec_id").cast("long")
    return join_dimension(
        materialize(keyed.select("vec_id", "key")), clusters, ["key"], "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )
