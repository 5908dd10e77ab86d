"""Vectorized feature hashing of words and n-grams, and segment sums over lookup table rows."""

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import flatten_bytes, lengths_to_offsets

_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte <= ord(" ")
        else _LETTER if byte > 127 or chr(byte).isalnum() else _SYMBOL
    )
    for byte in range(256)
)
_PAIR_HASHES = np.random.RandomState(0).randint(1 << 32, size=1 << 16, dtype=np.uint32)
# The Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Number of table rows gathered per batch, small enough to stay in the CPU cache.
_GATHER_BATCH_SIZE = 1024


def hash_words(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every word, in order, and each text's offset into that array.

    A word is a run of letters and digits, or a run of ASCII symbols. Its hash is the sum of a
    fixed random value for each pair of adjacent bytes.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    word_runs = np.flatnonzero(byte_classes[bounds[:-1]] != _SPACE)
    starts = bounds[word_runs]
    ends = bounds[word_runs + 1]

    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    pairs[starts] = data[starts]
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        _PAIR_HASHES.take(pairs, mode="clip"), dtype=np.uint32, out=prefix_sums[1:]
    )
    hashes = prefix_sums[ends] - prefix_sums[starts]
    return (hashes % num_buckets).astype(np.int64), np.searchsorted(starts, offsets)


def hash_char_ngrams(lines: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of every character n-gram, and each line's offset into that array.

    Lines are padded with newlines so that every character appears in the same number of n-grams.
    """
    padded = ("\n" * (n - 1)).join(["", *lines, ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    offsets = lengths_to_offsets(
        np.array([len(line) + n - 1 for line in lines], np.int64)
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for start in range(n):
        hashes ^= code_points[start : start + len(hashes)]
        hashes *= _GOLDEN_RATIO_64
    return (hashes >> 32).astype(np.uint32), offsets


def segment_sum(
    table: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of `table` selected by each segment of `indices`, as delimited by `offsets`.

    Summation order does not depend on the rest of the batch, so equal segments get equal sums.
    """
    lengths = np.diff(offsets)
    sums = np.zeros((len(lengths), table.shape[1]), table.dtype)
    # Reuse one buffer to avoid the page faults of a fresh allocation on every iteration.
    buffer = np.empty((_GATHER_BATCH_SIZE, table.shape[1]), table.dtype)
    for length in np.unique(lengths[lengths > 0]).tolist():
        segment_ids = np.flatnonzero(lengths == length)
        row_ids = indices[offsets[segment_ids] + np.arange(length)[:, None]]
        segments_per_batch = max(1, _GATHER_BATCH_SIZE // length)
        totals = np.zeros((len(segment_ids), table.shape[1]), table.dtype)
        for i in range(0, len(segment_ids), segments_per_batch):
            for start in range(0, length, _GATHER_BATCH_SIZE):
                batch = row_ids[
                    start : start + _GATHER_BATCH_SIZE, i : i + segments_per_batch
                ]
                gathered = buffer[: batch.size].reshape(*batch.shape, -1)
                table.take(batch, axis=0, out=gathered, mode="clip")
                totals[i : i + segments_per_batch] += gathered.sum(axis=0)
        sums[segment_ids] = totals
    return sums
