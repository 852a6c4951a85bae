"""A run-length grammar of a sequence, built by recompression, that tells how far two places agree."""

from __future__ import annotations

import numpy as np

from userpulse.llm.common import mixed


class RunLengthGrammar:
    """Names for ever longer parts of a sequence; equal parts get equal names.

    Two kinds of steps alternate until one symbol is left. Block steps replace each stretch of one
    repeated symbol. Pair steps deal the symbols into two sides and replace each left one that a right
    one follows. Where two places agree, both are cut alike, but for the first part and the last. So
    :meth:`common` climbs from step to step while the parts agree, and back down to where they differ.
    """

    def __init__(self, sequence: np.ndarray):
        """``sequence`` holds small non-negative numbers; its first and last occur only there."""
        symbols = sequence.astype(np.int64)
        self.length = len(symbols)
        #: For each step: whether it joins pairs, the symbols before it, the part that each belongs to,
        #: and where the parts start.
        self.steps: list[tuple[bool, np.ndarray, np.ndarray, np.ndarray]] = []
        names = int(symbols.max()) + 1
        pairs = False
        while len(symbols) > 1:
            joined = np.zeros(len(symbols), bool)
            if pairs:
                left = mixed(symbols.astype(np.uint64) + np.uint64(len(self.steps) << 40)) & np.uint64(1) == 0
                joined[1:] = left[:-1] & ~left[1:]
            else:
                joined[1:] = symbols[1:] == symbols[:-1]
            if joined.any():
                starts = np.flatnonzero(~joined)
                sizes = np.diff(starts, append=len(symbols))
                following = symbols[starts + sizes - 1] if pairs else sizes
                long = sizes > 1
                parts = symbols[starts]
                keys = parts[long] * (max(names, len(symbols)) + 1) + following[long]
                distinct, which = np.unique(keys, return_inverse=True)
                parts[long] = names + which
                self.steps.append((pairs, symbols, np.cumsum(~joined) - 1, np.append(starts, len(symbols))))
                symbols, names = parts, names + len(distinct)
            elif pairs:
                # Another deal of the sides follows.
                self.steps.append((pairs, symbols, np.arange(len(symbols)), np.arange(len(symbols) + 1)))
            pairs = not pairs

    def common(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for pairs of different places;
        ``backward`` counts from there to the left, that place included."""
        way = -1 if backward else 1
        p, q = a.astype(np.int64), b.astype(np.int64)
        climbing, stopped = np.arange(len(p)), []

        def room(place: np.ndarray, part: np.ndarray, starts: np.ndarray) -> np.ndarray:
            return place - starts[part] + 1 if backward else starts[part + 1] - place

        for pairs, symbols, owner, starts in self.steps:
            same = symbols[p[climbing]] == symbols[q[climbing]]
            ended, climbing = [climbing[~same]], climbing[same]
            x, y = p[climbing], q[climbing]
            own, other = owner[x], owner[y]
            if pairs:
                # A place inside a part is left behind with its equal: both then stand at a part's edge.
                size_x, size_y = (starts[part + 1] - starts[part] for part in (own, other))
                inside = (room(x, own, starts) < size_x) | (room(y, other, starts) < size_y)
                x, y = x + way * inside, y + way * inside
                up = np.ones(len(x), bool)
            else:
                room_x, room_y = room(x, own, starts), room(y, other, starts)
                shared = np.minimum(room_x, room_y)
                x, y, up = x + way * shared, y + way * shared, room_x == room_y
            p[climbing], q[climbing] = np.where(up, owner[x], x), np.where(up, owner[y], y)
            ended.append(climbing[~up])
            climbing = climbing[up]
            stopped.append(np.concatenate(ended))
            if not len(climbing):
                break
        falling = np.empty(0, np.int64)
        for level in reversed(range(len(stopped))):
            pairs, symbols, _, starts = self.steps[level]
            own, other = p[falling], q[falling]
            x, y = (starts[part + 1] - 1 if backward else starts[part] for part in (own, other))
            shared = 1 if pairs else np.minimum(starts[own + 1] - starts[own], starts[other + 1] - starts[other])
            shared = shared * (symbols[x] == symbols[y])
            p[falling], q[falling] = x + way * shared, y + way * shared
            falling = np.concatenate([falling, stopped[level]])
        return (p - a) * way
