"""A generalised suffix automaton that recognises every substring of a set of sequences."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985) and stored in flat arrays.

    A state represents the substrings that share the same end positions. ``lengths[state]`` is the
    length of the longest one, and ``links[state]`` is the suffix link: the state of their longest
    suffix that also ends at other positions. State 0 is the empty string. There are at most two
    states per input symbol.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.lengths = array("i", [0])
        self.links = array("i", [-1])
        edges: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(edges, state, symbol)
        self._first_edge = array("i", accumulate(map(len, edges), initial=0))
        self._symbols = array(
            "i", (symbol for outgoing in edges for symbol in sorted(outgoing))
        )
        self._targets = array(
            "i", (outgoing[symbol] for outgoing in edges for symbol in sorted(outgoing))
        )

    def stream(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while not (target := self._follow(state, symbol)) and state:
                state = self.links[state]
                length = self.lengths[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def _follow(self, state: int, symbol: int) -> int:
        end = self._first_edge[state + 1]
        edge = bisect_left(self._symbols, symbol, self._first_edge[state], end)
        return (
            self._targets[edge] if edge < end and self._symbols[edge] == symbol else 0
        )

    def _extend(self, edges: list[dict[int, int]], last: int, symbol: int) -> int:
        if symbol in edges[last]:
            return self._split(edges, last, symbol)
        new_state = self._add_state(edges, {}, self.lengths[last] + 1, 0)
        while last >= 0 and symbol not in edges[last]:
            edges[last][symbol] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._split(edges, last, symbol)
        return new_state

    def _split(self, edges: list[dict[int, int]], state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``symbol``.

        The transition's target is cloned if it also represents longer substrings.
        """
        target = edges[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(edges, dict(edges[target]), length, self.links[target])
        self.links[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, edges: list, outgoing: dict[int, int], length: int, link: int
    ) -> int:
        edges.append(outgoing)
        self.lengths.append(length)
        self.links.append(link)
        return len(edges) - 1
