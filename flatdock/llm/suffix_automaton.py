"""Word-level suffix automaton: a minimal automaton for matching substrings of a set of passages."""

from __future__ import annotations

import itertools
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence

import numpy as np

from flatdock.llm.arrays import lengths_to_offsets

# Passage separator. No word is assigned this id, so matches cannot cross passage boundaries.
_SEPARATOR_ID = 0


class SuffixAutomaton:
    """Suffix automaton built in linear time and stored in flat arrays for cheap serialization."""

    def __init__(self, passages: Iterable[Sequence[bytes]]):
        self._numbers: dict[bytes, int] = {}
        symbols = []
        for passage in passages:
            symbols += [
                self._numbers.setdefault(word, len(self._numbers) + 1)
                for word in passage
            ]
            symbols.append(_SEPARATOR_ID)
        edges, links, lengths = _build(symbols)
        degrees = np.fromiter(map(len, edges), np.int64)
        labels = np.fromiter(itertools.chain.from_iterable(edges), np.int64)
        targets = np.fromiter(
            itertools.chain.from_iterable(map(dict.values, edges)), np.int64
        )
        order = (np.arange(len(edges)).repeat(degrees) << 32 | labels).argsort()
        self._first_edges, self._labels, self._targets, self._links, self._lengths = (
            array("i", np.asarray(values, np.intc).tobytes())
            for values in (
                lengths_to_offsets(degrees),
                labels[order],
                targets[order],
                links,
                lengths,
            )
        )

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest match ending at each position in ``words``."""
        edge_offsets = self._first_edges
        labels = self._labels
        state = match_length = 0
        match_lengths = []
        for symbol in map(self._numbers.get, words):
            if symbol is None:
                state = match_length = 0
            else:
                # Follow suffix links until an edge matches. The root has one for every indexed word.
                while True:
                    end = edge_offsets[state + 1]
                    edge = bisect_left(labels, symbol, edge_offsets[state], end)
                    if edge < end and labels[edge] == symbol:
                        break
                    state = self._links[state]
                    match_length = self._lengths[state]
                state = self._targets[edge]
                match_length += 1
            match_lengths.append(match_length)
        return match_lengths


def _build(symbols: Iterable[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return the outgoing edges, suffix link and longest substring length of each state."""
    edges: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def add_state(out_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    current = 0
    for symbol in symbols:
        suffix = current
        current = add_state({}, 0, lengths[current] + 1)
        while suffix >= 0 and symbol not in edges[suffix]:
            edges[suffix][symbol] = current
            suffix = links[suffix]
        if suffix < 0:
            continue
        links[current] = target = edges[suffix][symbol]
        if lengths[target] > lengths[suffix] + 1:
            clone = add_state(edges[target].copy(), links[target], lengths[suffix] + 1)
            links[target] = links[current] = clone
            while suffix >= 0 and edges[suffix].get(symbol) == target:
                edges[suffix][symbol] = clone
                suffix = links[suffix]
    return edges, links, lengths
