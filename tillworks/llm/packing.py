"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-window chunks and a remainder.
Chunks are then assigned, longest first, to the open sequence with the least remaining capacity that
fits them (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Tokens are stored as little-endian uint32 values in a binary column, which a data loader can view as
an array without parsing. They account for nearly all shuffle data, so when the vocabulary allows it
they are shuffled as smallints and only converted to binary afterwards.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.llm.batches import (
    unflatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
    share,
    iter_slices,
)
from tillworks.llm.bpe import SLICE_BYTES, BytePairCodec
from tillworks.llm.columns import unique_column_name, text_or_empty
from tillworks.operators.skew import HotKeys

WINDOW = 2048
DOCUMENTS_PER_GROUP = 8192

_SEQUENCES_PER_GROUP = 1 << 32
_SMALLINT_VALUES = 1 << 16


class OpenSequences:
    """Partially filled sequences, tracked in a segment tree indexed by remaining capacity.

    Each node counts the sequences whose remaining capacity is in its range, so a best-fit lookup
    takes O(log window) time regardless of how many sequences are open.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence or a new one. Return `(sequence_id, offset)`."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        capacity = self._least_room_for(length)
        if capacity is None:
            capacity, sequence_id = self._window, self._opened
            self._opened += 1
        else:
            sequence_id = self._by_room[capacity].pop()
            self._count(capacity, -1)
        if capacity > length:
            self._by_room[capacity - length].append(sequence_id)
            self._count(capacity - length, 1)
        return sequence_id, self._window - capacity

    def _least_room_for(self, length: int) -> int | None:
        counts, node = self._counts, self._leaves + length
        while not counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node //= 2


def _fits_smallints(codec: BytePairCodec, end_id: int) -> bool:
    return 0 <= end_id < _SMALLINT_VALUES and codec.greatest_id < _SMALLINT_VALUES


def _serialize_tokens(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return unflatten_bytes(ids.astype("<u4"), 4 * lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def _narrow_tokens(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Downcast ids to smallint arrays. Spark has no unsigned types, so ids >= 32,768 go negative."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids.astype(np.int16))


def _widen_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert smallint `tokens` to binary, one slice at a time because they double in size."""
    for batch in batches:
        column_index = batch.schema.get_field_index("tokens")
        for row_slice in iter_slices(batch["tokens"]):
            chunks = batch[row_slice]
            ids = chunks["tokens"].flatten().to_numpy().astype(np.uint16)
            tokens = _serialize_tokens(ids, chunks["length"].to_numpy())
            yield chunks.set_column(column_index, "tokens", tokens)


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    window: int = WINDOW,
    narrow: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into full-window chunks and a remainder.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `tokens`. Null or empty text yields only `end_id`. Other columns of `docs` are ignored.
    With `narrow`, `tokens` is a smallint array for `place_pieces`, and all ids must fit in 16 bits.
    """
    if narrow and not _fits_smallints(codec, end_id):
        raise ValueError(f"narrow tokens need ids from 0 to {_SMALLINT_VALUES - 1}")
    to_tokens, tokens_type = (
        (_narrow_tokens, "array<smallint>") if narrow else (_serialize_tokens, "binary")
    )
    broadcast_codec = share(docs.sparkSession, codec)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                encoded = broadcast_codec.value.encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
                doc_lengths = np.diff(offsets) + 1
                chunk_counts = -(-doc_lengths // window)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                starts = positions_within_runs(chunk_counts) * window
                lengths = np.minimum(window, doc_lengths[doc_indices] - starts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "tokens": to_tokens(ids, lengths),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_partition,
        f"doc_id long, start long, length long, doc_tokens long, tokens {tokens_type}",
    )


def compute_group_count(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups. Each group leaves about half a window unused."""
    return max(1, -(-docs.count() // documents_per_group))


def has_hot_id(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> Column:
    """Return whether a row's `doc_id`, including null, is a hot key that would overload a task."""
    ids = docs.select(col("doc_id").cast("long"))
    return HotKeys(ids, ["doc_id"], min_rows=documents_per_group).condition


def place_pieces(
    chunks: DataFrame,
    n_groups: int,
    window: int = WINDOW,
    is_hot_key: Column | bool = False,
    narrow: bool = False,
) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` in that sequence, preserving other columns.

    Chunks are hashed into `n_groups` groups of similar size and distribution. Each group is packed
    independently by streaming its chunks in descending length order. Chunks matching `is_hot_key`
    are salted with their source partition id; if none match, the result is independent of
    partitioning. Sequence ids are unique but not consecutive. Pass `narrow` if the chunks were
    created with it, to convert their `tokens` to binary.
    """
    chunks = chunks.drop("sequence_id", "offset")
    group_col = unique_column_name(chunks, "group")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = sequences = None
        for batch in _widen_tokens(batches) if narrow else batches:
            group_ids = batch[group_col].to_numpy()
            assignments = []
            for group_id, length in zip(
                group_ids.tolist(), batch["length"].to_pylist()
            ):
                if group_id != current_group:
                    current_group = group_id
                    sequences = OpenSequences(window)
                assignments.append(sequences.place(length))
            local_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            batch = batch.drop_columns(group_col)
            batch = batch.append_column(
                "sequence_id", group_ids * _SEQUENCES_PER_GROUP + local_ids
            )
            yield batch.append_column("offset", pa.array(offsets))

    chunk_hash = xxhash64(
        "doc_id", "start", "length", when(lit(is_hot_key), spark_partition_id())
    )
    grouped_chunks = chunks.withColumn(group_col, pmod(chunk_hash, lit(n_groups)))
    sorted_chunks = grouped_chunks.repartition(group_col).sortWithinPartitions(
        col(group_col) * (window + 1) - col("length"), "doc_id", "start", "doc_tokens"
    )
    template = (
        chunks.withColumn("tokens", lit(None).cast("binary")) if narrow else chunks
    )
    schema = (
        StructType(template.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema)


def pack_documents(
    docs: DataFrame, codec: BytePairCodec, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Pack the chunks from `chunk_documents` into sequences of at most `window` tokens.

    Every token of every row belongs to exactly one chunk. Duplicate rows and rows with a null id
    are packed normally, and spread across tasks if they cause skew. Chunks of equal length are
    ordered by `doc_id` and `start`. Empty input returns no chunks.
    """
    narrow = _fits_smallints(codec, end_id)
    chunks = chunk_documents(docs, codec, end_id, window, narrow)
    return place_pieces(
        chunks, compute_group_count(docs), window, has_hot_id(docs), narrow
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with its ordered `pieces`, unpadded `length` and `tokens`.

    Each sequence is padded to `window` tokens, unless its length is a power of two.
    """
    chunk = struct("offset", "doc_id", "start", "length", "tokens")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces"), F.sum("length").alias("length")
    )
    tokens = aggregate("pieces", lit(b""), lambda acc, x: concat(acc, x["tokens"]))
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(window).cast("int")
    )
    return sequences.select(
        "sequence_id",
        transform("pieces", lambda x: x.dropFields("tokens")).alias("pieces"),
        "length",
        rpad(tokens, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
            "tokens"
        ),
    )
