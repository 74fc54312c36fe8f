"""Vectorised access to the words of whole texts, straight from Arrow buffers.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D.
All functions work on one Arrow array of texts at a time; `slices` cuts a
record batch so that the working arrays stay bounded however long its texts
are together (a single text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_K1, _K2, _K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of `batch` holding about `max_bytes` of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
    group = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): all texts joined, NULL as empty, and where each begins; the last offset is the end."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words, and the index of each text's first word (plus the total)."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, word
    after = np.empty(len(data) + 1, bool)
    after[-1], after[:-1] = False, word
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _K3
    h = (h ^ (h >> np.uint64(29))) * _K2
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, eight bytes at a time; equal bytes give equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = ends - starts
    out = left.astype(np.uint64) * _K1
    at, rows, h = starts, None, out
    while len(left):
        h = (h ^ (lanes[at] & _LANE_MASK[np.minimum(left, 8)])) * _K2
        h ^= h >> np.uint64(31)
        if rows is None:
            out = h
        else:
            out[rows] = h
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left, h = at[more] + 8, left[more] - 8, h[more]
    return mix(out)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of `n` consecutive word hashes (across texts; callers mask those), by doubling."""
    out, have, size, block = None, 0, 1, words
    while True:
        if n & size:
            out = block[: len(words) - n + 1] if out is None else mix(out * _K1 + block[have : have + len(out)])
            have += size
        size *= 2
        if size > n:
            return out if len(words) >= n else np.zeros(0, np.uint64)
        block = mix(block[: -(size // 2)] * _K1 + block[size // 2 :]) if len(block) > size // 2 else block[:0]
