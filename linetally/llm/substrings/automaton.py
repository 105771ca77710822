"""A word-level suffix automaton over one shard of reference passages (Blumer et al., 1985)."""

import pickle
from array import array
from bisect import bisect_left
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import zstandard

from linetally.llm.support.arrays import lengths_to_offsets

_END_OF_PASSAGE, _UNKNOWN_WORD = -1, -2


class Passage(NamedTuple):
    """Consecutive words of a document, beginning at word index ``start``. Passages sort in corpus order."""

    document: tuple[int, int]
    start: int
    text: str

    @property
    def words(self) -> list[str]:
        return self.text.split(" ")


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays.

    Each state represents the word sequences that share a set of end positions, and ``first_place`` holds the earliest
    of those positions. A position is encoded as ``document_rank * 2**32 + word_index``. A state's outgoing edges are
    stored from ``first_edge[state]`` up to ``first_edge[state + 1]``, sorted by symbol.
    """

    documents: list[tuple[int, int]]
    symbols: dict[str, int]
    link: array
    length: array
    first_place: array
    first_edge: array
    edge_symbol: array
    edge_target: array

    @classmethod
    def of(cls, passages: Iterable[Passage]) -> "SuffixAutomaton":
        builder = _AutomatonBuilder()
        ranks = {}
        symbols = {}
        for passage in sorted(set(passages)):
            rank = ranks.setdefault(passage.document, len(ranks))
            word_ids = [
                symbols.setdefault(word, len(symbols)) for word in passage.words
            ]
            builder.extend([*word_ids, _END_OF_PASSAGE], rank << 32 | passage.start)
        return cls(list(ranks), symbols, *builder.arrays())

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        return cls(*pickle.loads(zstandard.decompress(data)))

    def to_bytes(self) -> bytes:
        return zstandard.compress(pickle.dumps(tuple(self)), 1)

    def matching_statistics(self, passage: Passage) -> list[int]:
        """For each word, return the length of the longest match ending there that also ends at an earlier position."""
        (
            documents,
            symbols,
            link,
            length,
            first_position,
            first_edge,
            edge_symbol,
            edge_target,
        ) = self
        rank = bisect_left(documents, passage.document)
        is_indexed_doc = documents[rank : rank + 1] == [passage.document]
        position = rank << 32 | passage.start * is_indexed_doc
        state, match_length, match_lengths = 0, 0, []
        for word in passage.words:
            symbol = symbols.get(word, _UNKNOWN_WORD)
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_symbol, symbol, first_edge[state], end)
                if (
                    edge < end
                    and edge_symbol[edge] == symbol
                    and first_position[edge_target[edge]] < position
                ):
                    state = edge_target[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
            position += is_indexed_doc
        return match_lengths


class _AutomatonBuilder:
    """Standard online construction: add one state per symbol, and clone an existing state when it must be split."""

    def __init__(self):
        self._edges: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_place = [0]
        self._last = 0

    def extend(self, symbols: list[int], start_position: int) -> None:
        edges = self._edges
        link = self._link
        length = self._length
        for position, symbol in enumerate(symbols, start_position):
            state, self._last = self._last, self._add(
                {}, 0, length[self._last] + 1, position
            )
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = self._last
                state = link[state]
            if state >= 0:
                target = edges[state][symbol]
                link[self._last] = (
                    target
                    if length[target] == length[state] + 1
                    else self._split(state, symbol)
                )

    def arrays(self) -> list[array]:
        degrees = np.fromiter(map(len, self._edges), np.int64)
        symbols = np.fromiter(chain.from_iterable(self._edges), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, self._edges)), np.int32
        )
        order = np.argsort(
            (np.repeat(np.arange(len(degrees)), degrees) << 32) + symbols, kind="stable"
        )
        edges = (
            lengths_to_offsets(degrees).astype(np.int32),
            symbols[order],
            targets[order],
        )
        states = [
            array("i", self._link),
            array("i", self._length),
            array("q", self._first_place),
        ]
        return states + [array("i", column.tobytes()) for column in edges]

    def _split(self, state: int, symbol: int) -> int:
        edges = self._edges
        link = self._link
        target = self._edges[state][symbol]
        clone = self._add(
            edges[target].copy(),
            link[target],
            self._length[state] + 1,
            self._first_place[target],
        )
        link[target] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = link[state]
        return clone

    def _add(
        self, edges: dict[int, int], link: int, length: int, first_position: int
    ) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        self._first_place.append(first_position)
        return len(self._edges) - 1
