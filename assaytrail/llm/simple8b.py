"""Simple-8b: integers packed into 64-bit words, decoded without a loop over words.

The top four bits of a word select how many integers share its other 60 bits:
one of 60 bits, two of 30, three of 20, and so on to sixty of one bit, or 240
zeros. Selector 0 is the escape for integers over 60 bits: its word holds a
position in a side list of raw values. Integers come in blocks of `BLOCK`; each
block begins a new word, so blocks can be packed side by side and found again
by their word offsets.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: By selector: integers a word holds, and bits of each.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 240])
WIDTHS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
_MOST = int(COUNTS.max())


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, offsets, escapes) of unsigned integers; `offsets` has each block's first word."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + _MOST), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(values)] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    size = np.full(blocks, BLOCK)
    if blocks:
        size[-1] = len(values) - (blocks - 1) * BLOCK

    bits = np.frexp(padded.astype(np.float64))[1].astype(np.int8)
    choice = np.where(bits[:, :BLOCK] > 60, 0, 1).astype(np.int8)
    widest, have = bits, 1  # the widest of the `have` integers from each position on
    for selector in range(2, 16):
        count = int(COUNTS[selector])
        while have < count:
            step = min(have, count - have)
            longer = np.zeros_like(widest)
            longer[:, :-step] = widest[:, step:]
            widest, have = np.maximum(widest, longer), have + step
        choice[widest[:, :BLOCK] <= WIDTHS[selector]] = selector

    begins = np.zeros((blocks, BLOCK), bool)  # where a word begins: all blocks step on together
    rows, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(rows):
        begins[rows, at] = True
        at = at + COUNTS[choice[rows, at]]
        going = at < size[rows]
        rows, at = rows[going], at[going]

    row, column = np.nonzero(begins)
    selectors = choice[row, column]
    words = selectors.astype(np.uint64) << np.uint64(60)
    start = row * padded.shape[1] + column
    numbers = padded.ravel()
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == 0:
            escapes = numbers[start[mine]]
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
        elif WIDTHS[selector]:
            for k in range(COUNTS[selector]):
                words[mine] |= numbers[start[mine] + k] << np.uint64(k * WIDTHS[selector])
    if not (selectors == 0).any():
        escapes = np.zeros(0, np.uint64)
    return words, np.searchsorted(row, np.arange(blocks)), escapes


def decode(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The `n` integers that `encode` packed."""
    blocks = len(offsets)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    row = np.repeat(np.arange(blocks), np.diff(np.append(offsets, len(words))))
    start = row * (BLOCK + _MOST) + before - before[offsets][row]
    out = np.zeros(blocks * (BLOCK + _MOST), np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == 0:
            out[start[mine]] = escapes[(words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
        elif WIDTHS[selector]:
            mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
            for k in range(COUNTS[selector]):
                out[start[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[selector])) & mask
    return out.reshape(blocks, BLOCK + _MOST)[:, :BLOCK].ravel()[:n]
