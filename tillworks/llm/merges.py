"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array. Each round merges every word's lowest-ranked
pair and looks up the ranks of the new pairs by binary search over the merge table's sorted keys.
"""

from collections.abc import Sequence

import numpy as np

from tillworks.llm.batches import lengths_to_offsets, positions_within_runs

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's BPE merge rules, given as `(left, right, merged)` token ids in rank order.

    `longest_token` is the maximum number of initial symbols that one token can span.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], longest_token: int):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(left))
        last_merge_rank = np.full(np.max(merges, initial=0) + 1, -1)
        np.maximum.at(last_merge_rank, self._merged, ranks)
        if (np.maximum(last_merge_rank[left], last_merge_rank[right]) >= ranks).any():
            raise ValueError(
                "a merge must rank after the merges that make its two parts"
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE_RANK).astype(np.int32)
        self._reach = longest_token

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words of the given lengths; return token ids and tokens per word."""
        symbols = symbols.astype(np.int64)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(symbols))
        ranks = self._ranks_at(positions, symbols, word_ids)
        token_ids = np.full(len(symbols), -1)
        while len(symbols):
            merge_indices, finished = self._due(ranks, word_ids)
            token_ids[positions[finished]] = symbols[finished]
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            stale, active = np.zeros(len(symbols), bool), ~finished
            stale[merge_indices] = stale[merge_indices - 1] = True
            active[merge_indices + 1] = False
            symbols, word_ids, positions, ranks = (
                arr[active] for arr in (symbols, word_ids, positions, ranks)
            )
            stale = np.flatnonzero(stale[active])
            ranks[stale] = self._ranks_at(stale, symbols, word_ids)
        has_token = token_ids >= 0
        return token_ids[has_token], np.diff(
            lengths_to_offsets(has_token)[lengths_to_offsets(lengths)]
        )

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of the given indices."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        keys = symbols[indices] << 32 | symbols[next_indices]
        slots = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[slots] == keys)
            & (word_ids[indices] == word_ids[next_indices])
            & (next_indices > indices)
        )
        return np.where(can_merge, self._ranks[slots], _NO_MERGE_RANK)

    def _due(
        self, ranks: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair indices to merge this round and a mask of symbols in finished words.

        A merge can be preempted only by a pair less than one token's length away. Very long words
        are therefore split into segments, each using the minimum rank across itself and its two
        neighbours, so the number of rounds does not grow with word length.
        """
        word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        lengths = np.diff(word_starts, append=len(word_ids))
        finished = np.repeat(
            np.minimum.reduceat(ranks, word_starts) == _NO_MERGE_RANK, lengths
        )

        segment_counts = -(-lengths // self._reach)
        segment_indices = positions_within_runs(segment_counts)
        segment_starts = (
            np.repeat(word_starts, segment_counts) + segment_indices * self._reach
        )
        segment_mins = np.minimum.reduceat(ranks, segment_starts)
        min_ranks = segment_mins.copy()
        non_first = np.flatnonzero(segment_indices)
        min_ranks[non_first] = np.minimum(
            min_ranks[non_first], segment_mins[non_first - 1]
        )
        min_ranks[non_first - 1] = np.minimum(
            min_ranks[non_first - 1], segment_mins[non_first]
        )
        min_ranks = np.repeat(min_ranks, np.diff(segment_starts, append=len(word_ids)))
        candidates = np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE_RANK))

        # Identical pairs can overlap, as in "aaaa". Merge every other one from the run's start.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        return (
            candidates[
                ((candidates - run_starts) % 2 == 0)
                & (ranks[run_starts - 1] != ranks[run_starts])
            ],
            finished,
        )
