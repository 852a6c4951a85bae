"""Acyclic automata that map sequences of words to counts."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby


class CountTransducer:
    """The counts of many word sequences, as a minimal acyclic transducer.

    Each arc reads a word and carries a part of the count; a sequence's count is the sum along its path.
    As much as all continuations have in common is carried as early as possible, so that states with equal
    continuations are equal, and these are kept once.
    """

    def __init__(self, counts: Iterable[tuple[tuple[str, ...], int]]):
        """``counts`` are sorted by sequence and name each once. States are finished, and merged with
        equal ones, as soon as no later sequence can change them."""
        #: What a sequence that ends in a state adds (None if none does), and (word, part, next state).
        self.states: list[tuple[int | None, tuple[tuple[str, int, int], ...]]] = []
        known: dict[tuple, int] = {}
        # The states along the latest sequence: what ends there, and the arcs [word, part, next state].
        path: list[list] = [[None, []]]
        latest: tuple[str, ...] = ()

        def finish(length: int) -> None:
            while len(path) > length:
                end, arcs = path.pop()
                state = (end, tuple(map(tuple, arcs)))
                if state not in known:
                    known[state] = len(self.states)
                    self.states.append(state)
                if path:
                    path[-1][1][-1][2] = known[state]

        for words, count in counts:
            shared = 0
            while shared < len(latest) and shared < len(words) and latest[shared] == words[shared]:
                shared += 1
            finish(shared + 1)
            for i in range(shared):
                arc, after = path[i][1][-1], path[i + 1]
                common = min(arc[1], count)
                if arc[1] > common:
                    # What the new sequence doesn't have in common moves one word on.
                    extra = arc[1] - common
                    after[0] = None if after[0] is None else after[0] + extra
                    for other in after[1]:
                        other[1] += extra
                    arc[1] = common
                count -= common
            for word in words[shared:]:
                path[-1][1].append([word, count, -1])
                path.append([None, []])
                count = 0
            path[-1][0] = count
            latest = words
        finish(0)
        self._arcs: dict[int, dict[str, tuple[int, int]]] = {}

    @classmethod
    def union(cls, parts: Iterable[CountTransducer]) -> CountTransducer:
        """All sequences of several transducers, with the sums of their counts."""
        merged = groupby(heapq.merge(*(part.items() for part in parts)), key=lambda item: item[0])
        return cls((words, sum(count for _, count in same)) for words, same in merged)

    def count(self, words: Iterable[str]) -> int:
        """The count of a sequence, 0 if it has none."""
        state, total = len(self.states) - 1, 0
        for word in words:
            if state not in self._arcs:
                self._arcs[state] = {label: (part, after) for label, part, after in self.states[state][1]}
            if word not in self._arcs[state]:
                return 0
            part, state = self._arcs[state][word]
            total += part
        end = self.states[state][0]
        return 0 if end is None else total + end

    def items(self) -> Iterator[tuple[tuple[str, ...], int]]:
        """Every sequence with its count, in order."""
        waiting = [(len(self.states) - 1, (), 0)]
        while waiting:
            state, words, total = waiting.pop()
            end, arcs = self.states[state]
            if end is not None:
                yield words, total + end
            waiting.extend((after, (*words, word), total + part) for word, part, after in reversed(arcs))
