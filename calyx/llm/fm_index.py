"""A compressed full-text index over integer symbols: the Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRow:
    """Bits packed in words of 64, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((bits.size // 64 + 1) * 64, np.uint8)
        padded[:bits.size] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts how often a symbol occurs in a prefix, one bit level at a time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            one = (symbols >> level) & 1
            self.levels.append(BitRow(one))
            self.zeros.append(int(one.size - one.sum()))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol among the first ``low`` and the first ``high`` symbols."""
        start = np.zeros_like(low)
        for depth, (row, zeros) in enumerate(zip(self.levels, self.zeros)):
            one = (symbol >> (self.bits - 1 - depth)) & 1 == 1
            start, low, high = (np.where(one, zeros + n, at - n) for at in (start, low, high) for n in (row.ones(at),))
        return low - start, high - start


class FmIndex:
    """Index of a text of positive symbols; patterns of up to ``DEPTH`` symbols can be counted."""

    DEPTH = 8

    def __init__(self, text: np.ndarray) -> None:
        rank, step = text.astype(np.int64), 1
        while step < self.DEPTH:  # ranks of the next 2, 4, 8 symbols
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (int(after.max(initial=0)) + 1) + after, return_inverse=True)[1]
            step *= 2
        self.order = np.argsort(rank, kind="stable")
        self.transform = WaveletMatrix(text[self.order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place and end of the suffixes (in sorted order, as in ``order``) that begin with each row of ``patterns``.

        By backward search, for patterns that do occur. Where only one suffix
        is left, the search may end early, at a later suffix of the same occurrence.
        """
        last = patterns[:, -1]
        found = np.stack([self.first[last], self.first[last + 1]])
        active = np.arange(last.size)
        for column in range(patterns.shape[1] - 2, -1, -1):
            active = active[found[1, active] - found[0, active] > 1]
            symbol = patterns[active, column]
            found[:, active] = self.first[symbol] + np.stack(self.transform.rank(symbol, *found[:, active]))
        return found[0], found[1]
