"""A compressed FM-index over integer symbols, searched for many patterns at once.

The text's suffixes are sorted as far as searches look (`depth` symbols). The
symbols before them, the Burrows-Wheeler transform, are kept in a wavelet tree
of packed bits, one level per bit of a symbol. A backward step turns the range
of suffixes that begin with a pattern into the range of those that begin with a
symbol and the pattern.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes (of the text as a circle) in order of their first `depth` symbols, at least."""
    rank, length, n = text.astype(np.int64), 1, len(text)
    while length < depth:
        pair = rank * (int(rank.max()) + 1) + np.roll(rank, -length)
        _, rank = np.unique(pair, return_inverse=True)
        length *= 2
        if rank.max() == n - 1:
            break
    return np.argsort(rank, kind="stable")


class Bits:
    """A packed bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class FmIndex:
    """Index of `text`, whose symbols are 0 to `symbols` - 1."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        self.order = suffix_order(text, depth)
        before = text[self.order - 1]
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bits = (before >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), int((~bits).sum())))
            before = np.concatenate([before[~bits], before[bits]])
        smaller = np.cumsum(np.bincount(text, minlength=symbols)) - np.bincount(text, minlength=symbols)
        every = np.arange(symbols)
        self.base = smaller - self._descend(every, np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with `symbol` and then as those in [low, high) do."""
        base = self.base[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)
