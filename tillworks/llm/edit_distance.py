"""Exact Levenshtein similarity, with fast paths that resolve most pairs in linear time."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import compress, count, product
from operator import ne

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.batches import lengths_to_offsets, positions_within_runs

# Numbers of words to skip on each side when realigning after a mismatch, smallest first.
_SKIPS = sorted(
    product(range(5), repeat=2), key=lambda skips: (max(skips), -min(skips))
)[1:]
_CHARACTERS_PER_CHECK = 16
_WORD_BATCH_SIZE = 64
# Prefix length used for screening: one character per bit of a machine word.
_SCREENED_CHARACTERS = 64
_CHARACTERS_PER_SCREENING = 8
_CHARACTER_CLASSES = 32
# Below this many pairs, prefix screening costs more than it saves.
_MIN_SCREENING_SIZE = 256
# Longer lines are left to the fast paths in `are_similar`.
MAX_COMPARABLE_LENGTH = 8192
# Columns and lane bytes per batch, sized to fit in the CPU cache.
_COLUMN_BATCH_SIZE = 64
_LANE_BYTES_PER_BATCH = 4000


def edit_distance(first: str, second: str, limit: float = math.inf) -> int:
    """Compute the Levenshtein distance using Myers's bit-vector algorithm (1999).

    Distances never decrease along the DP matrix's final diagonal, so this exits early and returns
    the first distance seen above `limit`.

    The bit vectors use the standard notation: `vp`/`vn` and `hp`/`hn` mark positive/negative
    vertical and horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    short, long = sorted((first, second), key=len)
    match_masks: dict[str, int] = {}
    for position, character in enumerate(long):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(long)) - 1
    vp, vn = full_mask, 0
    processed, distance = 0, len(long) - len(short)
    while processed < len(short) and distance <= limit:
        for character in short[processed : processed + _CHARACTERS_PER_CHECK]:
            matches = match_masks.get(character, 0) | vn
            d0 = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | (d0 | vp) ^ full_mask) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | (d0 | hp) ^ full_mask) & full_mask
            vn = hp & d0 & full_mask
        processed = min(len(short), processed + _CHARACTERS_PER_CHECK)
        prefix_mask = full_mask >> len(short) - processed
        distance = (
            processed + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )
    return distance


def are_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether 1 - edit distance / max length is at least `min_similarity`."""
    max_edits = int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > max_edits:
        return False
    if _word_alignment_cost(first, second, max_edits) <= max_edits:
        return True
    first, second = _trim_common_affixes(first, second)
    max_length = max(len(first), len(second))
    if max_length <= max_edits:
        return True
    if max_length - (Counter(first) & Counter(second)).total() > max_edits:
        return False
    return edit_distance(first, second, max_edits) <= max_edits


def similarity_screen(
    lines: Sequence[str], min_similarity: float
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a vectorised similarity filter for pairs of indices into `lines`.

    The filter never rejects a pair that `are_similar` accepts. It runs the `edit_distance`
    recurrence on all pairs at once, first on line prefixes with characters bucketed into classes,
    which can only lower a distance. The remaining pairs are compared exactly after trimming their
    common prefix and suffix, unless a line is longer than `MAX_COMPARABLE_LENGTH`.
    """
    lengths = np.array(list(map(len, lines)), np.int64)
    max_edits = ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)
    prefixes = np.array(lines, f"<U{_SCREENED_CHARACTERS}").view("<u4")
    classes = (
        prefixes.astype(np.uint8).reshape(-1, _SCREENED_CHARACTERS) % _CHARACTER_CLASSES
    )
    masks = [
        np.packbits(classes == i, bitorder="little") for i in range(_CHARACTER_CLASSES)
    ]
    match_masks = np.array(masks).view("<u8").T.ravel()
    columns = np.ascontiguousarray(classes.T)
    padding = "\0" * _COLUMN_BATCH_SIZE
    margin = "\0" * MAX_COMPARABLE_LENGTH
    text = np.frombuffer(
        padding.join([margin, *lines, margin]).encode("utf-32-le"), "<u4"
    )
    text = text.astype(np.min_scalar_type(text.max()))
    windows = sliding_window_view(text, _COLUMN_BATCH_SIZE + 8)
    offsets = len(margin) + np.cumsum(lengths + len(padding)) - lengths

    def screen_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        short, long = ordered = np.where(
            lengths[left] <= lengths[right], [left, right], [right, left]
        )
        passes = lengths[long] - lengths[short] <= max_edits[long]
        pairs = np.flatnonzero(max_edits[long] < _SCREENED_CHARACTERS)
        (short, long), vn = ordered[:, pairs], np.zeros(len(pairs), np.uint64)
        vp, processed = ~vn, 0
        while len(pairs) >= _MIN_SCREENING_SIZE:
            mask_offsets = long * _CHARACTER_CLASSES
            for column in columns[processed : processed + _CHARACTERS_PER_SCREENING]:
                matches = match_masks[mask_offsets + column[short]] | vn
                d0 = (((matches & vp) + vp) ^ vp) | matches
                hp = (vn | ~(d0 | vp)) << 1 | 1
                vp = (vp & d0) << 1 | ~(d0 | hp)
                vn = hp & d0
            processed += _CHARACTERS_PER_SCREENING
            remaining = (
                _SCREENED_CHARACTERS - processed - lengths[long] + lengths[short]
            )
            prefix_mask = ~np.uint64(0) >> np.maximum(remaining, 0).astype(np.uint64)
            increments = processed + np.bitwise_count(vp & prefix_mask)
            fails = (remaining >= 0) & (
                increments > max_edits[long] + np.bitwise_count(vn & prefix_mask)
            )
            passes[pairs[fails]] = False
            undecided = np.flatnonzero(
                ~fails & (remaining >= _CHARACTERS_PER_SCREENING)
            )
            pairs = pairs[undecided]
            short = short[undecided]
            long = long[undecided]
            vp, vn = vp[undecided], vn[undecided]

        max_lengths = lengths[ordered[1]]
        pairs = np.flatnonzero(passes & (max_lengths <= MAX_COMPARABLE_LENGTH))
        pairs = pairs[np.argsort(-max_lengths[pairs])]
        line_ids = ordered[:, pairs]
        limits = max_edits[ordered[1, pairs]]
        starts, sizes = _trim_common_affixes_batch(
            windows, offsets[line_ids], lengths[line_ids]
        )
        undecided = np.flatnonzero(sizes[1] > limits)
        batch_ids = np.cumsum(_lane_bytes(limits[undecided])) // _LANE_BYTES_PER_BATCH
        for batch in np.split(undecided, np.flatnonzero(np.diff(batch_ids)) + 1):
            passes[pairs[batch]] = _within_edit_limits(
                windows, starts[:, batch], sizes[:, batch], limits[batch]
            )
        return passes

    return screen_pairs


def _trim_common_affixes_batch(
    windows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (shorter, longer) line offsets and lengths, excluding the common prefix and suffix."""

    def count_common(
        view: np.ndarray, starts: np.ndarray, step: int, max_counts: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros_like(max_counts)
        pairs = np.flatnonzero(np.equal(*view[starts, 0]))
        while len(pairs):
            mismatches = np.not_equal(*view[starts[:, pairs] + step * counts[pairs]])
            has_mismatch = mismatches.any(axis=1)
            counts[pairs] += np.where(
                has_mismatch, mismatches.argmax(axis=1), view.shape[1]
            )
            pairs = pairs[~has_mismatch & (counts[pairs] < max_counts[pairs])]
        return np.minimum(counts, max_counts)

    prefix_len = count_common(windows, offsets, 1, lengths[0])
    suffix_len = count_common(
        windows[:, ::-1],
        offsets + lengths - windows.shape[1],
        -1,
        lengths[0] - prefix_len,
    )
    return offsets + prefix_len, lengths - prefix_len - suffix_len


def _lane_bytes(limits: np.ndarray) -> np.ndarray:
    """Return the bytes needed for a band, a counter starting on any diagonal, and a guard bit."""
    return limits // 8 + 2


def _match_bitmasks(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compare two sets of windows, marking in one byte per column which of the next 8 rows match."""
    bits = np.zeros(columns.shape, np.uint8)
    flat = bits.ravel()[:-8]
    columns = columns.ravel()[:-8]
    rows = rows.ravel()
    equal = np.empty(len(flat), bool)
    for bit in reversed(range(8)):
        flat += flat
        flat += np.equal(columns, rows[bit : bit - 8], out=equal).view(np.uint8)
    return bits.T[:_COLUMN_BATCH_SIZE].copy()


def _within_edit_limits(
    windows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return whether each (shorter, longer) line pair is within its edit distance limit.

    `windows` is a sliding window view of the padded text. Only the diagonals reachable within the
    limit are computed, as in Hyyrö (2003). Each pair's band is packed into a bit lane of one
    big integer, sized for that pair's limit, and a guard bit stops carries between lanes.
    """
    distances = lengths[1] - lengths[0]
    widths = _lane_bytes(limits)
    upper_band = (limits - distances) // 2
    counter_byte, counter_bit = np.divmod(upper_band + distances, 8)
    lane_ids = np.repeat(np.arange(len(limits)), widths)
    byte_index = positions_within_runs(widths)
    starts = np.array(
        [offsets[0, lane_ids], (offsets[1] - upper_band)[lane_ids] + 8 * byte_index]
    )
    lane_masks = np.where(byte_index + 1 < widths[lane_ids], 255, 127)
    vn_init = (1 << np.clip(upper_band[lane_ids] - 8 * byte_index, 0, 8)) - 1
    counter_masks = (byte_index == counter_byte[lane_ids]) << counter_bit[lane_ids]

    def pack(data: np.ndarray) -> int:
        return int.from_bytes(data.tobytes(), "little")

    def unpack(packed: int) -> np.ndarray:
        return np.frombuffer(packed.to_bytes(starts.shape[1], "little"), np.uint8)

    state = list(
        map(
            pack,
            np.array(
                [lane_masks, counter_masks, vn_init ^ lane_masks, vn_init], np.uint8
            ),
        )
    )
    pairs, processed = np.arange(len(limits)), 0
    while len(pairs):
        full_mask, diagonal_mask, vp, vn = state
        packed_counters = 0
        for column in _match_bitmasks(*windows[starts + processed]):
            matches = pack(column) | vn
            d0 = ((((matches & vp) + vp) ^ vp) | matches) & full_mask
            hp = vn | (d0 | vp) ^ full_mask
            d0_shifted = d0 >> 1 & full_mask
            vp = vp & d0 | (d0_shifted | hp) ^ full_mask
            vn = hp & d0_shifted
            packed_counters += d0 & diagonal_mask
        state, processed = [
            full_mask,
            diagonal_mask,
            vp,
            vn,
        ], processed + _COLUMN_BATCH_SIZE

        counters = unpack(packed_counters)
        pos = lengths_to_offsets(widths[pairs])[:-1] + counter_byte[pairs]
        d0_counts = (
            counters[pos + 1].astype(np.int64) << 8 | counters[pos]
        ) >> counter_bit[pairs]
        distances[pairs] += _COLUMN_BATCH_SIZE - d0_counts
        remaining_edits = limits[pairs] - distances[pairs]
        is_active = (remaining_edits >= 0) & (
            processed + remaining_edits < lengths[0, pairs]
        )
        if not is_active.all():
            active_bytes = np.flatnonzero(np.repeat(is_active, widths[pairs]))
            state = [pack(unpack(bits).take(active_bytes)) for bits in state]
            pairs, starts = pairs[is_active], starts.take(active_bytes, axis=1)
    return distances <= limits


def _word_alignment_cost(first: str, second: str, limit: int) -> int:
    """Return an upper bound on the edit distance, or a value above `limit`.

    Aligns words greedily, summing the cost of replacing each mismatched run up to the point where
    two words match again.
    """
    left, right = first.split(" "), second.split(" ")
    i = j = cost = 0
    while i < len(left) and j < len(right) and cost <= limit:
        if left[i] == right[j]:
            lookahead = left[i : i + _WORD_BATCH_SIZE], right[j : j + _WORD_BATCH_SIZE]
            prefix_len = _common_prefix_length(*lookahead)
            i, j = i + prefix_len, j + prefix_len
            continue
        for deleted, inserted in _SKIPS:
            if (
                left[i + deleted : i + deleted + 2]
                == right[j + inserted : j + inserted + 2]
            ):
                break
        else:
            deleted = inserted = 1
        cost += _replacement_cost(left[i : i + deleted], right[j : j + inserted])
        i, j = i + deleted, j + inserted
    return cost + _replacement_cost(left[i:], right[j:])


def _replacement_cost(left: list[str], right: list[str]) -> int:
    return max(len(" ".join(left)), len(" ".join(right))) + (bool(left) != bool(right))


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    return next(compress(count(), map(ne, first, second)), min(len(first), len(second)))


def _trim_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_len = _common_prefix_length(first, second)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    return first, second
