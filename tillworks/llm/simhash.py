"""Near-duplicate document detection with SimHash.

Similar texts get 64-bit fingerprints with a small Hamming distance. If fingerprints are split into
`d + k` blocks, two that differ in at most `d` bits match on `k` whole blocks. Joining on every
combination of `k` blocks therefore finds every such pair (Manku, Jain and Das Sarma, 2007).
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct

from tillworks.llm import linking
from tillworks.llm.batches import as_bytes, sliced_udf
from tillworks.llm.columns import identity, unique_column_name, text_or_empty
from tillworks.llm.linking import build_similarity_forest, forest_to_edges
from tillworks.operators.skew import join_dimension
from tillworks.sources.scratch import materialize, release

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 8192

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Bucket keys are widened until at most this many unrelated fingerprints share one by chance.
_EXPECTED_BUCKET_SIZE = 128


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(
            np.fromiter(hashes, np.uint64).astype(">u8").view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text column as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text shorter than a
    shingle counts as one shingle, and a text with no words has a fingerprint of zero.
    """
    hash_text = partial(_fingerprint, shingle_words=shingle_words)

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, as_bytes(texts)), pa.int64())

    return sliced_udf(hash_batch, "long")(text)


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match on at least one.

    Larger inputs get more and wider masks to keep buckets small: at distance 4, 15 masks for up to
    300 million fingerprints and 35 for up to 20 billion. This does not affect the matches found.
    """
    if not 0 <= max_distance <= BITS // 8:
        raise ValueError(f"max_distance must be from 0 to {BITS // 8}")
    key_blocks = 2
    while num_fingerprints > _EXPECTED_BUCKET_SIZE * 2 ** (
        BITS * key_blocks / (max_distance + key_blocks)
    ):
        key_blocks += 1
    bits = np.int64(1) << np.arange(BITS)
    blocks = [
        int(block.sum()) for block in np.array_split(bits, max_distance + key_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, key_blocks)]


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return enough edges to connect every pair of `node` fingerprints within `max_distance`."""
    num_nodes = nodes.count()
    masks = block_masks(max_distance, num_nodes)
    keyed = nodes.select("node", explode(lit(masks).cast("array<long>")).alias("mask"))
    keyed = keyed.select("node", expr("xxhash64(mask, node & mask)").alias("bucket"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        values = tile["node"].to_numpy()
        signatures = values.view(np.uint64)[:, None]
        return forest_to_edges(
            values,
            build_similarity_forest(
                tile["bucket"].to_numpy(), signatures, max_distance
            ),
        )

    pool = linking.pool_buckets(col("bucket"), num_nodes * len(masks), tile_rows)
    return linking.compare_in_tiles(
        keyed, pool, find_tile_edges, linking.EDGE_SCHEMA, tile_rows
    )


def group_fingerprints(
    fingerprints: DataFrame,
    rank_col: str,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add `leader`, the minimum `rank_col` in each connected component of similar fingerprints.

    Fingerprints are deduplicated first, so any number of copies adds only one row to the join.
    """
    fingerprints = materialize(fingerprints)
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min(rank_col).alias("least")
    )
    nodes = materialize(nodes)
    components = linking.find_component_leaders(
        nodes, _find_near_duplicate_edges(nodes, max_distance, tile_rows), "least"
    )
    leaders = nodes.join(components.drop("least"), "node", "left").select(
        col("node").alias("fingerprint"), coalesce("leader", "least").alias("leader")
    )
    leaders = materialize(leaders)
    release(nodes, components)
    return join_dimension(fingerprints, leaders, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) for each row.

    Documents are linked when their fingerprints differ in at most `max_distance` bits, and each
    group is a connected component. Null and empty texts have a fingerprint of zero and are linked
    like any other. Texts are hashed in full. Duplicate rows are preserved. Null ids are ignored
    when choosing `component_id`, so it is null only if every id in the group is null. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    groups = group_fingerprints(fingerprints, "doc_id", max_distance)
    return groups.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per group from `near_duplicate_groups`.

    Keeps the row with the lowest id, nulls last, breaking ties by text hash. Among rows with the
    same id and text, the choice is arbitrary. All columns are preserved.
    """
    fingerprints = docs.select(
        struct(*identity()).alias("identity"),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    groups = group_fingerprints(fingerprints, "identity", max_distance)
    leaders = groups.filter("identity = leader").select("identity.*").distinct()
    join_keys = [unique_column_name(docs, name) for name in leaders.columns]
    # Duplicate rows are combined before the shuffle, and the join then reuses that shuffle.
    deduplicated = docs.withColumns(dict(zip(join_keys, identity()))).dropDuplicates(
        join_keys
    )
    return deduplicated.join(leaders.toDF(*join_keys), join_keys).drop(*join_keys)
