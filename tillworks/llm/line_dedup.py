"""Exact and near-duplicate line removal across a corpus.

1. Normalise lines and deduplicate exact matches, keeping the first occurrence.
2. Compute a MinHash sketch of each distinct line's character n-grams: a fingerprint with two bits
   per hash, and an LSH key per band of three hashes. Longer lines use longer n-grams.
3. Select candidates that share a band key and are close in length and fingerprint. Pairs share a
   key with probability 99.8% at a Jaccard similarity of 1/2, and 84% at 1/3.
4. Fetch text for the candidates only, and verify each edge by edit similarity. Within a large
   cluster, a pair that collides in many bands is compared in only one.
5. Keep the first occurrence in each connected component and rebuild the documents.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm import linking
from tillworks.llm.batches import (
    as_bytes,
    as_strings,
    unflatten_bytes,
    flatten_bytes,
    coalesce_batches,
    lengths_to_offsets,
    positions_within_runs,
    iter_slices,
)
from tillworks.llm.columns import (
    identity,
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillworks.llm.edit_distance import (
    MAX_COMPARABLE_LENGTH,
    are_similar,
    similarity_screen,
)
from tillworks.llm.linking import (
    build_similarity_forest,
    forest_to_edges,
    earlier_bucket_masks,
)
from tillworks.llm.words import hash_char_ngrams
from tillworks.session import using_defaults
from tillworks.sources.scratch import materialize, materialize_with_metrics, release

_FINGERPRINT_BYTES = 32
_FINGERPRINT_HASHES = 4 * _FINGERPRINT_BYTES
_KEY_BYTES = 4
_HASHES_PER_BAND = 3
# Number of bands shuffled per pass, which bounds disk usage.
_BANDS_PER_PASS = 6
# Sketch fields used for comparison. Packed many per row: stored in blocks, shuffled in chunks.
_ENTRY_DTYPE = np.dtype(
    [("sketch", "<i8"), ("length", "<i4"), ("fingerprint", f"V{_FINGERPRINT_BYTES}")]
)
# A line's location. Among exact or near duplicates, the line with the lowest location is kept.
_LOCATION_DTYPE = np.dtype([("doc", "<i8"), ("text_hash", "<i8"), ("line_no", "<i4")])
_LOCATION_SCHEMA = "doc long, text_hash long, line_no int"
_LINES_PER_BLOCK = 256
# Cluster assignments are joined back to lines by section, a range of consecutive blocks.
_LINES_PER_SECTION = 32 * _LINES_PER_BLOCK
_BLOCKS_PER_BATCH = 160
_CHUNKS_PER_TILE = 64
# Task startup costs more than processing one pool, so each task handles several.
_POOLS_PER_TASK = 8
# The n-gram size grows by one at each length threshold, so unrelated lines share few n-grams.
_MIN_NGRAM_SIZE = 3
_NGRAM_LENGTH_THRESHOLDS = (24, 72, 240, 1024, 4096)
_NUM_NGRAM_SIZES = len(_NGRAM_LENGTH_THRESHOLDS) + 1
# Bytes hashed per batch, sized to keep the n-grams in the CPU cache.
_HASH_BATCH_BYTES = 1 << 16
# Bytes deduplicated, sorted by length and sketched per batch.
_SKETCH_BATCH_BYTES = 1 << 22
# Tile weight of a line with text, in rows: a base weight plus one per `_BYTES_PER_WEIGHT` bytes.
_TEXT_ROW_WEIGHT = 4
_BYTES_PER_WEIGHT = 64
# Text rows use smaller pools, so few small clusters are replicated along with a hot one.
_TEXT_POOL_SPLIT = 4
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else ord(" ")
    for byte in range(256)
)
# Non-ASCII punctuation blocks, then the scripts written without spaces: Thai, kana and Han.
_PUNCTUATION = r"\x80-\xbf\u2000-\u206f\u3000-\u303f"
_UNSPACED_SCRIPTS = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_WORD_BREAKS = re.compile(
    f"[{_PUNCTUATION}{_UNSPACED_SCRIPTS}](?<=([{_UNSPACED_SCRIPTS}]))?"
)
_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be deleted without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Stored values are nearly all unique, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineMatchSettings:
    """Settings for near-duplicate line matching.

    `min_similarity` is the threshold on 1 - edit distance / max length of the normalised lines.
    Each of the LSH `bands` gives a pair an independent chance to collide. `max_bit_share` is the
    maximum fraction of fingerprint bits in which candidates may differ; the default corresponds to
    an n-gram Jaccard similarity of 0.25. Pairs with edits in nearly every word can fall below that
    and may be missed. `tile_rows` limits the lines a task holds in memory and does not affect the
    result.
    """

    min_similarity: float = 0.85
    bands: int = 48
    max_bit_share: float = 0.375
    tile_rows: int = 1 << 18

    @property
    def sketch_bytes(self) -> int:
        """Sketch size in bytes: a fingerprint followed by one key per band."""
        return _FINGERPRINT_BYTES + self.bands * _KEY_BYTES

    @property
    def passes(self) -> dict[str, range]:
        """Mapping from each pass's key column name to the bands joined in that pass."""
        bands = range(self.bands)
        return {
            f"keys_{i}": bands[i : i + _BANDS_PER_PASS]
            for i in bands[::_BANDS_PER_PASS]
        }

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance between candidate fingerprints."""
        return int(8 * _FINGERPRINT_BYTES * self.max_bit_share)

    def shortest_match(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum length of a similar line for each of the given line lengths."""
        return lengths - ((1 - self.min_similarity) * lengths + 1e-9).astype(np.int64)


def _normalize_unicode(text: str) -> bytes:
    if text.isascii():
        return text.encode().lower()
    return _WORD_BREAKS.sub(
        r" \1 ", unicodedata.normalize("NFKC", text).casefold()
    ).encode()


def normalize_lines(*texts: str) -> list[bytes]:
    """Split texts into normalised UTF-8 lines: NFKC, case-folded, no punctuation, single spaces.

    In scripts that are written without spaces, each character becomes a word.
    """
    return as_bytes(_normalize_lines_arrow(texts))


def _normalize_lines_arrow(texts: Iterable[str]) -> pa.Array:
    normalized = b"\n".join(map(_normalize_unicode, texts)).translate(
        _ASCII_SYMBOLS_TO_SPACES
    )
    data = np.frombuffer(normalized, np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    data = data[keep_mask]
    lines = unflatten_bytes(
        data, np.r_[0, np.flatnonzero(data == ord("\n")), len(data)]
    )
    return pc.ascii_trim(lines.view(pa.large_string()), " \n")


def _compute_sketches(lines: pa.Array, ngram_size: int, num_bands: int) -> np.ndarray:
    """Compute each line's MinHash sketch for one n-gram size, as a row of bytes."""
    num_band_hashes = num_bands * _HASHES_PER_BAND
    num_hashes = max(num_band_hashes, _FINGERPRINT_HASHES)
    factors, mixers = (
        np.random.RandomState(0).randint(1 << 32, size=(2, num_hashes), dtype="u4") | 1
    )
    # Odd factors are invertible mod 2^32, so each product is derived from the previous in place.
    ratios = [
        b * pow(a, -1, 1 << 32) % (1 << 32) for a, b in pairwise([1, *factors.tolist()])
    ]
    ratios = np.array(ratios, np.uint32)
    minhashes = np.empty((num_hashes, len(lines)), np.uint32)
    for part in iter_slices(lines, _HASH_BATCH_BYTES):
        ngram_hashes, offsets = hash_char_ngrams(as_strings(lines[part]), ngram_size)
        starts = offsets[:-1]
        for ratio, row in zip(ratios, minhashes[:, part]):
            ngram_hashes *= ratio
            np.minimum.reduceat(ngram_hashes, starts, out=row)
    mixed = (minhashes ^ minhashes >> 15) * mixers[:, None]
    top_bits = (
        (mixed[:_FINGERPRINT_HASHES] >> 30)
        .astype(np.uint8)
        .reshape(4, _FINGERPRINT_BYTES, -1)
    )
    fingerprints = top_bits[0] | top_bits[1] << 2 | top_bits[2] << 4 | top_bits[3] << 6
    keys = np.bitwise_xor.reduce(
        mixed[:num_band_hashes].reshape(num_bands, _HASHES_PER_BAND, -1), axis=1
    )
    return np.hstack([fingerprints.T, np.ascontiguousarray(keys.T).view(np.uint8)])


def line_sketches(lines: pa.Array, settings: LineMatchSettings) -> pa.Array:
    """Return the concatenated sketches of each normalised line. Empty lines have none.

    A line is sketched with its own n-gram size and with that of any shorter line it could match,
    so similar lines always have an n-gram size in common.
    """
    lengths = pc.utf8_length(lines).to_numpy()
    min_tiers = np.searchsorted(
        _NGRAM_LENGTH_THRESHOLDS, settings.shortest_match(lengths), side="right"
    )
    counts = (
        np.searchsorted(_NGRAM_LENGTH_THRESHOLDS, lengths, side="right") - min_tiers + 1
    ) * (lengths > 0)
    line_indices = np.repeat(np.arange(len(lines)), counts)
    ngram_sizes = (
        _MIN_NGRAM_SIZE + min_tiers[line_indices] + positions_within_runs(counts)
    )
    sketches = np.empty((len(line_indices), settings.sketch_bytes), np.uint8)
    for ngram_size in np.unique(ngram_sizes).tolist():
        rows = np.flatnonzero(ngram_sizes == ngram_size)
        rows = rows[np.argsort(lengths[line_indices[rows]])]
        sketches[rows] = _compute_sketches(
            lines.take(line_indices[rows]), ngram_size, settings.bands
        )
    return unflatten_bytes(
        sketches.ravel(), lengths_to_offsets(counts) * sketches.shape[1]
    ).cast(pa.binary())


def _extract_locations(lines: pa.RecordBatch) -> np.ndarray:
    locations = np.empty(len(lines), _LOCATION_DTYPE)
    for name in _LOCATION_DTYPE.names:
        locations[name] = lines[name].to_numpy()
    return locations


def _locations_to_structs(places: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [places[name].copy() for name in _LOCATION_DTYPE.names], _LOCATION_DTYPE.names
    )


def _merged(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows by location and set `line` to null on all but its first occurrence."""
    codes = lines["line"].dictionary_encode("encode").indices.to_numpy()
    rows, locations = np.flatnonzero(np.bincount(codes)[codes] > 1), _extract_locations(
        lines
    )
    rows = rows[
        np.lexsort(
            [
                *(locations[name][rows] for name in _LOCATION_DTYPE.names[::-1]),
                codes[rows],
            ]
        )
    ]
    is_duplicate = codes[rows[1:]] == codes[rows[:-1]]
    duplicates = rows[1:][is_duplicate]
    previous = rows[:-1][is_duplicate]
    keep_indices = np.delete(
        np.arange(len(lines)), duplicates[locations[duplicates] == locations[previous]]
    )
    texts = lines["line"].take(
        pa.array(keep_indices, mask=np.isin(keep_indices, duplicates))
    )
    return lines.drop_columns("line").take(keep_indices).append_column("line", texts)


def _merge_across_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `_merged` across batch boundaries. Rows must be sorted by `hash`."""
    carryover = []
    for batch in batches:
        for part in iter_slices(batch["line"], _SKETCH_BATCH_BYTES):
            lines = _merged(pa.concat_batches([*carryover, batch[part]]))
            carry_mask = pc.and_(
                pc.equal(lines["hash"], lines["hash"][-1]), lines["line"].is_valid()
            )
            carryover = [lines.filter(carry_mask)]
            yield lines.filter(pc.invert(carry_mask))
    yield from carryover


def _sorted_lines(docs: DataFrame) -> DataFrame:
    """Return non-empty normalised lines, partitioned by `hash` and sorted within partitions.

    Each row has a location and a `node` id. Duplicates within an input batch get a null `line`, so
    frequent lines do not cause partition skew.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[part]
            for b in batches
            for part in iter_slices(b["text"], _SKETCH_BATCH_BYTES)
        ):
            texts = as_strings(batch["text"])
            counts = np.array([text.count("\n") + 1 for text in texts])
            parts = [
                _normalize_lines_arrow(texts[part]).cast(pa.binary())
                for part in iter_slices(batch["text"])
            ]
            lines = pa.record_batch(
                {
                    "doc": np.repeat(batch["doc"].to_numpy(), counts),
                    "text_hash": np.repeat(batch["text_hash"].to_numpy(), counts),
                    "line_no": positions_within_runs(counts).astype(np.int32),
                    "line": pa.concat_arrays(parts),
                }
            )
            yield _merged(lines.filter(pc.not_equal(lines["line"], b"")))

    lines = docs.select(*identity(), text_or_empty().alias("text")).mapInArrow(
        split_lines, f"{_LOCATION_SCHEMA}, line binary"
    )
    partition_key = when(isnull("line"), xxhash64(*_LOCATION_DTYPE.names)).otherwise(
        xxhash64("line")
    )
    lines = (
        lines.select(partition_key.alias("hash"), "*")
        .repartition("hash")
        .sortWithinPartitions("hash")
    )
    return lines.select(monotonically_increasing_id().alias("node"), "*")


def _build_sketch_blocks(lines: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Sketch distinct lines and pack them into blocks of `entries` and per-pass band keys.

    Each block also has its `section`, the first location of each entry in `places`, and the
    locations of exact duplicates in `repeats`.
    """

    def build_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_first = batch["line"].is_valid().to_numpy(zero_copy_only=False)
        nodes = batch["node"].to_numpy()
        locations = _extract_locations(batch)
        texts = (
            batch["line"].drop_null().cast(pa.large_binary()).view(pa.large_string())
        )
        data, offsets = flatten_bytes(line_sketches(texts, settings))
        offsets //= settings.sketch_bytes
        fingerprints, keys = np.hsplit(
            data.reshape(-1, settings.sketch_bytes), [_FINGERPRINT_BYTES]
        )
        counts = np.diff(offsets)
        entries = np.empty(len(fingerprints), _ENTRY_DTYPE)
        entries["sketch"] = np.repeat(nodes[is_first] * _NUM_NGRAM_SIZES, counts)
        entries["sketch"] += positions_within_runs(counts)
        entries["length"] = np.repeat(pc.utf8_length(texts).to_numpy(), counts)
        entries["fingerprint"] = fingerprints.ravel().view(_ENTRY_DTYPE["fingerprint"])

        row_offsets = _run_offsets(nodes // _LINES_PER_BLOCK)
        distinct_offsets = lengths_to_offsets(is_first)[row_offsets]
        entry_offsets = offsets[distinct_offsets]
        columns = {
            "section": nodes[row_offsets[:-1]] // _LINES_PER_SECTION,
            "repeats": pa.ListArray.from_arrays(
                row_offsets - distinct_offsets,
                _locations_to_structs(locations[~is_first]),
            ),
            "places": _pack_rows(np.repeat(locations[is_first], counts), entry_offsets),
            "entries": _pack_rows(entries, entry_offsets),
        }
        for name, bands in settings.passes.items():
            pass_keys = keys[:, bands.start * _KEY_BYTES : bands.stop * _KEY_BYTES]
            columns[name] = _pack_rows(pass_keys, entry_offsets)
        return pa.record_batch(columns)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(build_blocks, filter(len, _merge_across_batches(batches)))

    packed_fields = ", ".join(
        f"{name} binary" for name in ("places", "entries", *settings.passes)
    )
    schema = f"section long, repeats array<struct<{_LOCATION_SCHEMA}>>, {packed_fields}"
    return lines.mapInArrow(sketch_partition, schema)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _pack_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows between each pair of consecutive offsets into one binary value."""
    row_bytes = rows[:1].nbytes
    return unflatten_bytes(rows.ravel().view(np.uint8), offsets * row_bytes).cast(
        pa.binary()
    )


def _unpack_rows(values: pa.ChunkedArray, dtype: str | np.dtype) -> np.ndarray:
    combined = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    return flatten_bytes(combined)[0].view(dtype)


def _unpack_fingerprints(tile: pa.Table) -> np.ndarray:
    return _unpack_rows(tile["fingerprints"], "<u8").reshape(
        -1, _FINGERPRINT_BYTES // 8
    )


def _assign_pools(keys: pa.Array, num_pools: int) -> np.ndarray:
    """Range-partition packed band keys into `num_pools` pools and return each key's pool id."""
    pool_ids = flatten_bytes(keys)[0].view("<u4") * np.uint64(num_pools) >> 32
    return pool_ids.astype(np.min_scalar_type(num_pools))


def _rebatch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of blocks large enough to fill chunks and small enough to sort quickly."""
    for batch in coalesce_batches(batches, _BLOCKS_PER_BATCH):
        for start in range(0, len(batch), _BLOCKS_PER_BATCH):
            yield batch.slice(start, _BLOCKS_PER_BATCH)


def _count_pool_entries(
    blocks: DataFrame, num_pools: int, settings: LineMatchSettings
) -> DataFrame:
    """Count the `entries` per `pool` for each key column, whose name is given in `keys`."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_blocks(batches):
            for key_col in settings.passes:
                sizes = np.bincount(_assign_pools(batch[key_col], num_pools))
                pool_ids = np.flatnonzero(sizes)
                yield pa.record_batch(
                    {
                        "keys": pa.repeat(key_col, len(pool_ids)),
                        "pool": pool_ids,
                        "entries": sizes[pool_ids],
                    }
                )

    schema = "keys string, pool long, entries long"
    partial_counts = blocks.select(*settings.passes).mapInArrow(count_entries, schema)
    return partial_counts.groupBy("keys", "pool").agg(F.sum("entries").alias("entries"))


def _build_pool_chunks(
    blocks: DataFrame, keys: str, num_pools: int, settings: LineMatchSettings
) -> DataFrame:
    """Explode entries by one pass's band keys and pack them into columnar chunks by `pool`.

    A chunk's `node` is its first sketch id. Its `sketches` omit the high 32 bits, which all share.
    """
    num_bands = len(settings.passes[keys])
    max_chunk_size = max(1, settings.tile_rows // _CHUNKS_PER_TILE)

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_blocks(batches):
            entries = flatten_bytes(batch["entries"])[0].view(_ENTRY_DTYPE)
            pool_ids = _assign_pools(batch[keys], num_pools)
            order = np.argsort(pool_ids, kind="stable")
            entry_indices = order // num_bands
            pool_ids = pool_ids.take(order)
            sketch_ids = entries["sketch"].take(entry_indices)
            is_boundary = np.ones(len(order) + 1, bool)
            is_boundary[1:-1] = (pool_ids[1:] != pool_ids[:-1]) | (
                np.diff(sketch_ids >> 32) != 0
            )
            is_boundary[::max_chunk_size] = True
            offsets = np.flatnonzero(is_boundary)
            yield pa.record_batch(
                {
                    "node": sketch_ids[offsets[:-1]],
                    "pool": pool_ids[offsets[:-1]].astype(np.int64),
                    "sketches": _pack_rows(sketch_ids.astype("<u4"), offsets),
                    "lengths": _pack_rows(
                        entries["length"].take(entry_indices), offsets
                    ),
                    "keys": _pack_rows(
                        flatten_bytes(batch[keys])[0].view("<u4").take(order), offsets
                    ),
                    "fingerprints": _pack_rows(
                        entries["fingerprint"].take(entry_indices), offsets
                    ),
                }
            )

    fields = "sketches binary, lengths binary, keys binary, fingerprints binary"
    return blocks.select("entries", keys).mapInArrow(
        pack_chunks, f"node long, pool long, {fields}"
    )


def _cluster_sketches(
    chunks: DataFrame, pool_sizes: DataFrame, tasks: int, settings: LineMatchSettings
) -> DataFrame:
    """Cluster similar lines sharing a band key; return `sketches` and `clusters` by `section`."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        keys = _unpack_rows(tile["keys"], "<u4")
        collisions = _duplicate_key_indices(keys)
        lengths = _unpack_rows(tile["lengths"], "<i4").take(collisions)
        spans = settings.shortest_match(lengths), lengths
        fingerprints = _unpack_fingerprints(tile).take(collisions, axis=0)
        roots = build_similarity_forest(
            keys.take(collisions), fingerprints, settings.max_distance, spans=spans
        )
        rows = np.flatnonzero(np.bincount(roots)[roots] > 1)

        chunk_ends = np.cumsum(pc.binary_length(tile["keys"]).to_numpy()) // _KEY_BYTES
        high_bits = (
            tile["node"].to_numpy()[
                np.searchsorted(chunk_ends, collisions[rows], "right")
            ]
            >> 32
        )
        sketch_ids = (
            high_bits << 32 | _unpack_rows(tile["sketches"], "<u4")[collisions[rows]]
        )
        cluster_ids = np.full(len(roots), np.iinfo(np.int64).max)
        np.minimum.at(cluster_ids, roots[rows], sketch_ids)
        return _group_by_section(sketch_ids, cluster_ids[roots[rows]])

    schema = "section long, sketches binary, clusters binary"
    max_tile_weight = settings.tile_rows
    return linking.compare_in_tiles(
        chunks,
        col("pool"),
        cluster_tile,
        schema,
        max_tile_weight,
        totals=pool_sizes,
        tasks=tasks,
    )


def _group_by_section(sketches: np.ndarray, clusters: np.ndarray) -> pa.Table:
    """Return one row per `section`, with section-local ids in `sketches` and their `clusters`."""
    order = np.argsort(sketches)
    sections, local_ids = np.divmod(
        sketches[order], _LINES_PER_SECTION * _NUM_NGRAM_SIZES
    )
    offsets = _run_offsets(sections)
    return pa.table(
        {
            "section": sections[offsets[:-1]],
            "sketches": _pack_rows(local_ids.astype("<u4"), offsets),
            "clusters": _pack_rows(clusters[order], offsets),
        }
    )


def _duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of 32-bit keys that occur more than once, sorted by key."""
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    matches_previous = np.zeros(len(keys) + 1, bool)
    matches_previous[1:-1] = (indexed_keys[1:] ^ indexed_keys[:-1]) >> 32 == 0
    return indexed_keys[matches_previous[1:] | matches_previous[:-1]].astype(np.uint32)


def _get_cluster_members(
    blocks: DataFrame, clusters: DataFrame, tasks: int
) -> DataFrame:
    """Return the `node` id and `first` location of each line that belongs to a cluster.

    `sketches` lists its clustered sketches, each with `fingerprints` and ascending `clusters`.
    """

    def collect_members(section: pa.Table, assignments: pa.Table) -> pa.Table:
        cluster_ids, ranks = np.unique(
            _unpack_rows(assignments["clusters"], "<i8"), return_inverse=True
        )
        pairs = np.sort(
            _unpack_rows(assignments["sketches"], "<u4").astype(np.int64) << 32 | ranks
        )
        ranks, local_ids = pairs[_run_offsets(pairs)[:-1]].view("<u4").reshape(-1, 2).T
        offsets = _run_offsets(local_ids)
        entries = _unpack_rows(section["entries"], _ENTRY_DTYPE)
        entry_local_ids = entries["sketch"] % (_LINES_PER_SECTION * _NUM_NGRAM_SIZES)
        rows = pc.index_in(
            local_ids[offsets[:-1]], pa.array(entry_local_ids)
        ).to_numpy()
        sketches = pa.record_batch(
            {
                "fingerprints": _pack_rows(
                    entries["fingerprint"][rows], np.arange(len(offsets))
                ),
                "clusters": pa.ListArray.from_arrays(offsets, cluster_ids[ranks]),
            }
        )

        nodes = entries["sketch"][rows] // _NUM_NGRAM_SIZES
        offsets = _run_offsets(nodes)
        return pa.table(
            {
                "node": nodes[offsets[:-1]],
                "first": _locations_to_structs(
                    _unpack_rows(section["places"], _LOCATION_DTYPE)[rows[offsets[:-1]]]
                ),
                "sketches": pa.ListArray.from_arrays(
                    offsets, sketches.to_struct_array()
                ),
            }
        )

    def group_sections(rows: DataFrame) -> GroupedData:
        return rows.repartition(tasks, "section").groupBy("section")

    sketch_type = "struct<fingerprints binary, clusters array<long>>"
    schema = (
        f"node long, first struct<{_LOCATION_SCHEMA}>, sketches array<{sketch_type}>"
    )
    cogrouped = group_sections(blocks.select("section", "places", "entries")).cogroup(
        group_sections(clusters)
    )
    return cogrouped.applyInArrow(collect_members, schema)


def _find_candidates(
    blocks: DataFrame, sketches: int, settings: LineMatchSettings
) -> DataFrame:
    """Materialize the lines clustered in any band, using the `_get_cluster_members` schema.

    A cluster's id is its minimum sketch id. Clusters formed by the same near duplicates in many
    bands therefore mostly merge, and their texts are fetched only a few times.
    """
    spark = blocks.sparkSession
    num_pools = 2 * sketches * _BANDS_PER_PASS // settings.tile_rows + 1
    num_tasks = max(num_pools // _POOLS_PER_TASK, spark.sparkContext.defaultParallelism)
    blocks = blocks.coalesce(num_tasks)
    pool_sizes = materialize(_count_pool_entries(blocks, num_pools, settings))

    def run_pass(keys: str) -> DataFrame:
        pass_pool_sizes = pool_sizes.filter(col("keys") == keys).drop("keys")
        chunks = _build_pool_chunks(blocks, keys, num_pools, settings)
        return materialize(
            _cluster_sketches(chunks, pass_pool_sizes, num_tasks, settings)
        )

    pass_results = list(map(run_pass, settings.passes))
    candidates = materialize(
        _get_cluster_members(
            blocks, reduce(DataFrame.unionByName, pass_results), num_tasks
        )
    )
    release(pool_sizes, *pass_results)
    return candidates


def _attach_line_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a `line` column with the original text at each row's `first` location."""
    lookups = lines.select("first.doc", "first.text_hash", struct("*").alias("wanted"))
    lookups = _group_by_document(lookups).agg(collect_list("wanted").alias("wanted"))
    joined = docs.select(*identity(), "text").join(lookups, ["doc", "text_hash"])

    def add_line_field(texts: Column) -> Column:
        return transform(
            "wanted", lambda x: x.withField("line", texts[x["first"]["line_no"]])
        )

    joined = joined.withColumn(
        "wanted", let(split(text_or_empty(), "\n"), add_line_field)
    ).drop("text")
    return joined.dropDuplicates(["doc", "text_hash"]).select(inline("wanted"))


def _group_by_document(rows: DataFrame) -> GroupedData:
    """Repartition and group rows by `doc` and `text_hash`."""
    return rows.repartition("doc", "text_hash").groupBy("doc", "text_hash")


def _build_verified_edges(
    texts: DataFrame, total_weight: int, settings: LineMatchSettings
) -> DataFrame:
    """Return enough edges to connect all candidates that meet the edit similarity threshold."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        lines = as_strings(_normalize_lines_arrow(as_strings(tile["line"])))
        clusters = tile["cluster"].to_numpy()
        lengths = np.array(list(map(len, lines)))
        fingerprints = _unpack_fingerprints(tile)

        def confirm_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = (
                np.maximum(lengths[left], lengths[right]) <= MAX_COMPARABLE_LENGTH
            )
            for i in np.flatnonzero(~is_match):
                is_match[i] = are_similar(
                    lines[left[i]], lines[right[i]], settings.min_similarity
                )
            return is_match

        screen = similarity_screen(lines, settings.min_similarity)
        spans = settings.shortest_match(lengths), lengths
        masks = earlier_bucket_masks(clusters, tile["earlier"].combine_chunks())
        roots = build_similarity_forest(
            clusters,
            fingerprints,
            settings.max_distance,
            confirm_pairs,
            screen,
            spans,
            masks,
        )
        return forest_to_edges(tile["node"].to_numpy(), roots)

    sketches = texts.select("node", "line", "weight", inline("sketches"))
    members = sketches.select("*", posexplode("clusters").alias("rank", "cluster"))
    earlier_clusters = F.slice("clusters", 1, col("rank")).alias("earlier")
    rows = members.select(
        "node", "cluster", earlier_clusters, "fingerprints", "line", "weight"
    )
    max_tile_weight = settings.tile_rows
    pool = linking.pool_buckets(
        col("cluster"), total_weight * _TEXT_POOL_SPLIT, max_tile_weight
    )
    return linking.compare_in_tiles(
        rows, pool, verify_tile, linking.EDGE_SCHEMA, max_tile_weight, col("weight")
    )


def _find_lines_to_remove(docs: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Return duplicate line numbers as `removed` for each affected `doc` and `text_hash`."""
    blocks, metrics = materialize_with_metrics(
        _build_sketch_blocks(_sorted_lines(docs), settings),
        size=zeroifnull(F.sum(length("entries"))),
    )
    candidates = _find_candidates(
        blocks, metrics["size"] // _ENTRY_DTYPE.itemsize, settings
    )
    exact_duplicates = materialize(blocks.select(inline("repeats")).hint("rebalance"))
    release(blocks)
    weight = _TEXT_ROW_WEIGHT + floor(octet_length("line") / _BYTES_PER_WEIGHT)
    weight = least(weight, lit(settings.tile_rows // 2))
    num_copies = size(flatten("sketches.clusters"))
    texts, metrics = materialize_with_metrics(
        _attach_line_text(candidates, docs).withColumn("weight", weight),
        weight=zeroifnull(F.sum(col("weight") * num_copies)),
    )
    edges = _build_verified_edges(texts, metrics["weight"], settings)
    components = linking.find_component_leaders(
        candidates.select("node", "first"), edges, "first"
    )

    near_duplicates = components.filter("first <> leader").select("first.*")
    duplicates_by_doc = _group_by_document(
        exact_duplicates.unionByName(near_duplicates)
    )
    result = materialize(duplicates_by_doc.agg(collect_set("line_no").alias("removed")))
    release(exact_duplicates, candidates, texts, components)
    return result


def drop_repeated_lines(
    docs: DataFrame, settings: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return all rows of `docs` with duplicate lines removed from `text` and line counts added.

    Lines are split on line feeds. Each group of similar lines keeps the occurrence with the lowest
    `doc_id`, then the lowest line number. Null ids sort last, and a text hash breaks ties between
    rows with the same id. Rows with the same id and text count as one document and get the same
    result. Lines without words are always kept, and lines of any length are compared in full. Null
    text stays null, and text with all lines removed becomes empty. `n_lines` and `n_removed_lines`
    overwrite existing columns of those names; all other columns pass through. Empty input returns
    no rows.
    """
    with using_defaults(docs.sparkSession, _SPARK_CONF):
        removed_lines = _find_lines_to_remove(docs, settings)
    *join_keys, removed_col = (
        unique_column_name(docs, name) for name in removed_lines.columns
    )
    rows = docs.withColumns(dict(zip(join_keys, identity())))
    rows = rows.join(removed_lines.toDF(*join_keys, removed_col), join_keys, "left")
    removed_indices = coalesce(removed_col, array())

    def rebuild_document(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
        text = array_join(transform(keep_indices, lambda i: lines[i]), "\n")
        has_text = isnotnull("text")
        return struct(
            when(has_text, text).alias("text"),
            when(has_text, size(lines)).otherwise(0).cast("long").alias("n_lines"),
            size(removed_indices).cast("long").alias("n_removed_lines"),
        )

    return with_struct_fields(
        rows, let(split(text_or_empty(), "\n"), rebuild_document)
    ).drop(*join_keys, removed_col)
