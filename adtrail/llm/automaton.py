"""Suffix automata over any symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass


@dataclass
class SuffixAutomaton:
    """The smallest automaton that accepts every run of consecutive symbols of a sequence; state 0 is the start.

    ``after`` has the transitions of each state, ``link`` the state of its longest
    suffix that goes on differently elsewhere, ``length`` its longest run.
    """

    after: list[dict[Hashable, int]]
    link: list[int]
    length: list[int]

    @classmethod
    def of(cls, symbols: Iterable[Hashable]) -> SuffixAutomaton:
        after: list[dict[Hashable, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in symbols:
            new = len(after)
            after.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and symbol not in after[at]:
                after[at][symbol] = new
                at = link[at]
            if at >= 0:
                old = after[at][symbol]
                if length[old] == length[at] + 1:
                    link[new] = old
                else:
                    copy = len(after)
                    after.append(after[old].copy())
                    length.append(length[at] + 1)
                    link.append(link[old])
                    link[old] = link[new] = copy
                    while at >= 0 and after[at].get(symbol) == old:
                        after[at][symbol] = copy
                        at = link[at]
            last = new
        return cls(after, link, length)

    def matches(self, symbols: Iterable[Hashable]) -> Iterator[int]:
        """Matching statistics: the length of the longest run ending at each symbol that the sequence contains."""
        after, link, length = self.after, self.link, self.length
        state = matched = 0
        for symbol in symbols:
            while state and symbol not in after[state]:
                state = link[state]
                matched = length[state]
            if symbol in after[state]:
                state = after[state][symbol]
                matched += 1
            yield matched
