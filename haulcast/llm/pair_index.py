"""Apply BPE merges to a batch of words using an inverted index of pair occurrences.

The index maps the rank of each mergeable pair to all positions where it occurs. Ranks are processed
in ascending order. Each step merges every occurrence of one pair and indexes the resulting pairs,
so the Python loop runs once per rank in use rather than once per word or merge.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from haulcast.llm.arrays import run_start_mask, lengths_to_offsets

_NONE = -1
_INDEX_BATCH_SIZE = 1 << 18


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        for rank, (left, right, merged) in enumerate(merges):
            max_input_rank = max(
                rank_by_token.get(left, -1), rank_by_token.get(right, -1)
            )
            if rank_by_token[merged] != rank or max_input_rank >= rank:
                raise ValueError(
                    "Each token must come from one merge, after those of its parts"
                )
        self.left, self.right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T
        keys = np.append(self._keys(self.left, self.right), np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._sorted_keys = keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each token pair, or -1 if it has no merge rule."""
        keys = self._keys(left, right)
        indices = self._sorted_keys.searchsorted(keys)
        return np.where(self._sorted_keys[indices] == keys, self._ranks[indices], _NONE)

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word bounded by ``offsets``, and return the new tokens and offsets."""
        merged = _PairIndex(self, tokens, offsets).merge_all()
        is_token = merged != _NONE
        return merged[is_token], lengths_to_offsets(
            np.add.reduceat(is_token, offsets[:-1], dtype=np.int32)
        )

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right


class _PairIndex:
    """Words stored as doubly linked lists of tokens, terminated by one shared sentinel node."""

    def __init__(
        self, table: MergeTable, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(tokens)
        self._table = table
        self._tokens = np.append(tokens, np.int32(_NONE))
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after[offsets[1:] - 1] = self._before[offsets[:-1]] = self._after[
            sentinel
        ] = sentinel
        self._rank_at = np.full(sentinel + 1, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel, _INDEX_BATCH_SIZE):
            self._file(
                np.arange(
                    start, min(start + _INDEX_BATCH_SIZE, sentinel), dtype=np.int32
                )
            )

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the token at each position, or -1 where one was removed."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            candidates = np.concatenate(self._positions.pop(rank))
            # Skip stale entries: a position stays indexed after an adjacent merge changes its pair.
            positions = candidates[self._rank_at[candidates] == rank]
            if len(positions):
                self._merge(positions, rank)
        return self._tokens[:-1]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        if self._table.left[rank] == self._table.right[rank]:
            positions = self._without_overlaps(np.sort(positions))
        merged = self._table.merged[rank]
        removed = self._after[positions]
        self._tokens[positions] = merged
        self._tokens[removed] = self._rank_at[removed] = _NONE
        self._after[positions] = self._after[removed]
        self._before[self._after[positions]] = positions
        previous = self._before[positions]
        self._file(
            np.concatenate([previous[self._tokens[previous] != merged], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of one token by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(((ranks.astype(np.int64) << 32) | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts = np.flatnonzero(run_start_mask(ranks))
        bounds = pairwise([*run_starts.tolist(), len(positions)])
        for rank, (start, end) in zip(ranks[run_starts].tolist(), bounds):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])
