"""Vectorised BPE merging over a batch of words, using an inverted index of pair positions."""

from __future__ import annotations

import heapq

import numpy as np


class MergeRules:
    """BPE merge table of (left id, right id, merged id) rows. The row index is the merge rank."""

    def __init__(self, rules: np.ndarray, vocabulary: int):
        left, right, merged = rules.T
        ranks = np.arange(len(rules))
        rank_by_token = np.full(vocabulary, -1)
        rank_by_token[merged] = ranks
        inputs_defined = np.maximum(rank_by_token[left], rank_by_token[right]) < ranks
        if not (inputs_defined & (rank_by_token[merged] == ranks)).all():
            raise ValueError(
                "Every token must come from one merge, before the merges that use it"
            )
        self.rules = rules.tolist()
        # Sentinel id that matches no rule. Marks word boundaries and positions removed by a merge.
        self.blank = vocabulary
        keys = self._key(left, right)
        self._ranks = np.append(np.argsort(keys), -1)
        self._keys = np.append(np.sort(keys), self._key(self.blank, self.blank))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or -1 if no rule matches."""
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)

    def _key(self, left, right):
        return left * np.int64(self.blank + 1) + right


class PairIndex:
    """Inverted index from merge rank to pair start positions, over words stored as linked lists.

    Each merge indexes the new adjacent pairs it creates. Stale entries are deleted lazily: they
    stay in the index and are filtered out when their rank is applied.
    """

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, word_offsets: np.ndarray
    ):
        sentinel_pos = len(symbols)
        self._rules = rules
        self._symbols = np.append(symbols, rules.blank).astype(np.int32)
        self._next = np.minimum(np.arange(1, sentinel_pos + 2), sentinel_pos)
        self._next[word_offsets[1:] - 1] = sentinel_pos
        self._previous = np.arange(-1, sentinel_pos)
        self._previous[word_offsets] = sentinel_pos
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add(np.arange(sentinel_pos))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in ascending rank order and return the token positions and ids."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        positions = np.flatnonzero(self._symbols != self._rules.blank)
        return positions, self._symbols[positions]

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        left, right, merged = self._rules.rules[rank]
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        symbols[positions] = merged
        symbols[right_positions] = self._rules.blank
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        prev_positions = self._previous[positions]
        self._add(
            np.concatenate(
                [positions, prev_positions[symbols[prev_positions] != merged]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of one symbol by keeping every other pair, leftmost first."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _add(self, positions: np.ndarray) -> None:
        ranks = self._rules.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        indices = np.flatnonzero(ranks >= 0)
        if not len(indices):
            return
        indices = indices[ranks[indices].argsort()]
        ranks = ranks[indices]
        positions = positions[indices]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(positions[start:stop])
