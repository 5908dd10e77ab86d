"""Word vectors built with random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of adjacent words across the corpus. This takes one pass and uses only integer sums, so the
result is independent of partitioning. Words are hashed into a fixed number of slots, which bounds
the model size regardless of vocabulary size.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.batches import lengths_to_offsets, iter_slices
from tillworks.llm.columns import text_or_empty
from tillworks.llm.words import hash_words, segment_sum

SLOTS = 1 << 14
DIMENSIONS = 64

# Number of +1 entries, and of -1 entries, in each index vector.
_ENTRIES_PER_SIGN = 2
# Each task splits its partial sums into this many blocks of slots, which are reduced in parallel.
_BLOCKS = 256


def _index_entries(n_slots: int, n_dims: int) -> list[tuple[int, np.ndarray]]:
    """Return the sparse index vector entries as pairs of a sign and each slot's dimension index."""
    rng = np.random.RandomState(0)
    return [
        (sign, rng.randint(n_dims, size=n_slots))
        for sign in (1, -1) * _ENTRIES_PER_SIGN
    ]


def _has_previous_word(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words that follow another word in the same text, plus a trailing False."""
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch({"block": pa.array(list(blocks), pa.int32()), "sums": sums})


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] = totals[block_id] + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    yield _blocks_to_record_batch(totals)


def compute_context_vectors(
    docs: DataFrame, n_slots: int = SLOTS, n_dims: int = DIMENSIONS
) -> np.ndarray:
    """For each slot, sum the index vectors of the words immediately before and after its words."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = _index_entries(n_slots, n_dims)
        sums = np.zeros(n_slots * n_dims, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            word_slots, offsets = hash_words(texts, n_slots)
            has_previous = _has_previous_word(offsets)
            left = word_slots[has_previous[1:]]
            right = word_slots[has_previous[:-1]]
            for row_offsets, neighbours in (
                (left * n_dims, right),
                (right * n_dims, left),
            ):
                for sign, dim_by_slot in entries:
                    np.add.at(sums, row_offsets + dim_by_slot[neighbours], sign)
        blocks = enumerate(np.array_split(sums, _BLOCKS))
        yield _blocks_to_record_batch(
            {block_id: block for block_id, block in blocks if block.any()}
        )

    schema = "block int, sums binary"
    partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    totals = partial_sums.repartition("block").mapInArrow(_sum_blocks, schema)
    sums = np.zeros(n_slots * n_dims, np.int64)
    blocks = np.array_split(sums, _BLOCKS)
    for block_id, total in totals.collect():
        blocks[block_id] += np.frombuffer(total, np.int64)
    return sums.reshape(n_slots, n_dims)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def compute_word_vectors(
    docs: DataFrame, n_slots: int = SLOTS, n_dims: int = DIMENSIONS
) -> np.ndarray:
    """Return a unit vector for each slot, weighting its index and context vectors equally.

    Context lets a model generalize to words that are absent from the labelled texts but are used
    similarly to words in them.
    """
    index_vectors = np.zeros((n_slots, n_dims))
    for sign, dim_by_slot in _index_entries(n_slots, n_dims):
        index_vectors[np.arange(n_slots), dim_by_slot] += sign
    context_vectors = _normalize_rows(compute_context_vectors(docs, n_slots, n_dims))
    return _normalize_rows(_normalize_rows(index_vectors) + context_vectors).astype(
        np.float32
    )


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's word vectors and append three features that the mean does not capture.

    These are the variance of the word vectors, the fraction of words in the same slot as the
    previous word, and the word count. All features are brought to roughly unit scale.
    """
    word_slots, offsets = hash_words(texts, len(vectors))
    word_counts = np.diff(offsets)
    divisors = np.maximum(word_counts, 1)
    means = segment_sum(vectors, word_slots, offsets) / divisors[:, None]
    variances = np.where(word_counts > 0, 1 - (means**2).sum(axis=1), 0)
    is_repeat = _has_previous_word(offsets)[:-1] & (
        word_slots == np.roll(word_slots, 1)
    )
    repeat_rates = np.diff(lengths_to_offsets(is_repeat)[offsets]) / divisors
    return np.column_stack(
        [
            6 * means,
            np.log(variances + 0.05),
            6 * repeat_rates,
            np.log1p(word_counts) / 4,
        ]
    )
