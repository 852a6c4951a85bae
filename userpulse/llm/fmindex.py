"""A compressed full-text index over words: counts and finds patterns by backward search."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """How often a symbol occurs before a position, for many questions at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> shift) & 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((shift, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.starts = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word, low = places >> 6, (places & 63).astype(np.uint64)
            mask = (np.uint64(1) << low) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            places = np.where((symbols >> shift) & 1, zeros + ones, places - ones)
        return places

    def count_before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._descend(symbols, places) - self.starts[symbols]


class FMIndex:
    """An index of a text of small non-negative numbers, for patterns of up to ``depth`` of them."""

    def __init__(self, text: np.ndarray, depth: int):
        ranks, width = text.astype(np.int64), 1
        while width < depth:
            following = np.zeros_like(ranks)
            following[:-width] = ranks[width:] + 1
            ranks = np.unique(ranks * (len(text) + ranks.max() + 2) + following, return_inverse=True)[1]
            width *= 2
        #: Where the suffixes start, in their order.
        self.order = np.argsort(ranks, kind="stable")
        n_symbols = int(text.max()) + 1
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.last = WaveletMatrix(text[self.order - 1], n_symbols)

    def earlier(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Those of ``starts`` whose next ``length`` symbols of ``text`` also occur in the index
        at a smaller position. A pattern is given up once it occurs only once."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for i in reversed(range(length)):
            symbols = text[starts + i]
            low = self.smaller[symbols] + self.last.count_before(symbols, low)
            high = self.smaller[symbols] + self.last.count_before(symbols, high)
            often = high - low > 1
            starts, low, high = starts[often], low[often], high[often]
        if not len(starts):
            return starts
        # Patterns of one length have equal or separate intervals.
        lows, first, which = np.unique(low, return_index=True, return_inverse=True)
        bounds = np.column_stack([lows, high[first]]).ravel()
        least = np.minimum.reduceat(np.append(self.order, len(self.order)), bounds)[::2]
        return starts[least[which] < starts]
