"""Fuzzy line deduplication: of all lines that are nearly the same, the first one stays.

Lines are compared by the Jaccard similarity of their shingles (runs of four
bytes, so that one changed character leaves a line of 40 bytes similar). MinHash
signatures bring candidates together: a signature holds the smallest shingle hash
of each of several bins, and bands of bins give keys that similar lines share with
high probability. Most long lines of a language share many runs of four bytes, so
their signatures are made of runs of eight, in more and smaller bands.

All distinct lines under a key meet. Crowded keys are dealt out as pairs of
chunks, so that every two lines still meet somewhere. Links that hold are joined
by union-find, and every component keeps its first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.components import connected_components
from assaytrail.llm.hash_filter import build_filter, passes
from assaytrail.llm.text import mix, slices, span_hashes, text_bytes
from assaytrail.session import stage_table

SHINGLE = 4
#: Signatures of lines with few and with many distinct shingles: bytes in a run, bands, bins in a band.
SHORT, LONG = (SHINGLE, 10, 4), (8, 16, 3)
#: Lines with fewer shingles than the first number have a short signature, lines with the second number or more a long
#: one. At a similarity of 0.8, a line with under 61 can't be like one with over 76, so every pair shares a kind.
SHORT_BELOW, LONG_FROM = 77, 61
#: Bytes of a line that are hashed together.
_PIECE = 256
_SLICE = 2_000_000
#: Shingles take many times their text's memory, so lines go through them in blocks of about so many bytes.
_BLOCK = 500_000
#: Shingles of the lines that meet in one group; more are cut into chunks of half the size, and every two chunks meet.
GROUP_SHINGLES = 2_000_000
#: A line under a band key. Nearly all keys have one line, so lines travel packed by the first bits of their keys: a
#: bucket holds one key in 4,096, which a task can sort at once.
_SIGNED = np.dtype([("key", "<i8"), ("line", "<i8"), ("size", "<i4")])
_BUCKET_BITS = 12
#: Signed lines that are packed at once, and bytes of them that are unpacked at once.
_PACKED, _UNPACKED = 2_000_000, 16_000_000
#: Lines of a group up to which each is compared with each.
_FEW = 8
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_REMOVED = "lines: removed"
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(starts, ends, text, number) of all lines with more than white space; numbers count from 0 in each text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    per_text = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    text = np.repeat(np.arange(len(per_text)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    printed = np.concatenate([[0], np.cumsum(data > 32)])
    filled = printed[ends] > printed[starts]
    return starts[filled], ends[filled], text[filled], number[filled]


def runs_of_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """The `size` (4 or 8) bytes from each place on, as one number, with zeros after the end."""
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    return np.ndarray((len(data) + 1,), f"<u{size}", padded, 0, (1,)).copy()  # numpy reads aligned numbers far faster


def shingle_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, line): all runs of `shingle` bytes of all lines, and the line of each; short lines have one."""
    runs = runs_of_bytes(data, shingle)
    sizes = ends - starts
    counts = np.maximum(sizes - shingle + 1, 1)
    first = np.cumsum(counts) - counts
    line = np.repeat(np.arange(len(starts)), counts)
    found = runs.take(np.arange(len(line)) + np.repeat(starts - first, counts)).astype(np.uint64)
    short = np.flatnonzero(sizes < shingle)
    found[first[short]] &= (np.uint64(1) << (8 * sizes[short]).astype(np.uint64)) - np.uint64(1)
    return mix(found * _K1), line


def line_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole line."""
    if not len(starts):
        return np.zeros(0, np.int64)
    pieces = np.maximum(-(-(ends - starts) // _PIECE), 1)
    first = np.cumsum(pieces) - pieces
    line = np.repeat(np.arange(len(starts)), pieces)
    place = np.arange(len(line)) - first[line]
    begin = starts[line] + place * _PIECE
    hashes = span_hashes(data, begin, np.minimum(begin + _PIECE, ends[line]))
    return mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _K2), first)).view(np.int64)


def band_keys(hashes: np.ndarray, line: np.ndarray, lines: int, bands: int, rows: int) -> np.ndarray:
    """(lines, bands) keys from one-permutation MinHash signatures; empty bins take over from the next filled one."""
    bins = bands * rows
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    signature = np.full(lines * bins, _NONE)
    np.minimum.at(signature, line * bins + bin_of, hashes & np.uint64(0xFFFFFFFF))
    signature = signature.reshape(lines, bins)
    filled = np.where(signature != _NONE, np.arange(bins), 2 * bins)
    filled = np.concatenate([filled, filled + bins], 1)
    source = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1][:, :bins]
    away = (source - np.arange(bins)).astype(np.uint64)
    signature = np.take_along_axis(signature, source % bins, 1) + away * _K1
    keys = np.tile(np.arange(bands, dtype=np.uint64) + np.uint64(bins), (lines, 1))
    for row in range(rows):
        keys = mix(keys * _K2 + signature[:, row::rows])
    return keys.view(np.int64)


def sorted_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(lines, shingles, new): the sorted shingles of some lines, a row each, and which are the first of their kind there.

    Lines of about one length go together. Short rows repeat a shingle, so sorting needs no mark for their end.
    """
    runs = runs_of_bytes(data, SHINGLE)
    sizes = ends - starts
    last = np.maximum(sizes - SHINGLE, 0)
    mask = ((1 << 8 * np.minimum(sizes, SHINGLE)) - 1).astype(runs.dtype)
    order = np.argsort(last, kind="stable")
    cuts = np.flatnonzero(np.diff((4 * np.log2(last[order] + 1)).astype(np.int64))) + 1
    for lines in np.split(order, cuts) if len(order) else ():
        places = np.minimum(np.arange(last[lines[-1]] + 1), last[lines, None])
        places += starts[lines, None]
        shingles = runs.take(places)
        shingles &= mask[lines, None]
        shingles.sort(axis=1)
        new = np.ones(shingles.shape, bool)
        np.not_equal(shingles[:, 1:], shingles[:, :-1], out=new[:, 1:])
        yield lines, shingles, new


def shingle_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many distinct shingles each line has."""
    sizes = np.zeros(len(starts), np.int32)
    for lines, _, new in sorted_shingles(data, starts, ends):
        sizes[lines] = np.count_nonzero(new, axis=1)
    return sizes


def distinct_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, sizes): the distinct shingles of each line in order, one line after the other, and how many each has."""
    found = [(lines, shingles[new], np.count_nonzero(new, axis=1)) for lines, shingles, new in sorted_shingles(data, starts, ends)]
    sizes = np.zeros(len(starts), np.int64)
    for lines, _, size in found:
        sizes[lines] = size
    first = np.cumsum(sizes) - sizes
    out = np.empty(sizes.sum(), np.uint64)
    for lines, shingles, size in found:
        out[_runs(first[lines], size)] = shingles
    return out, sizes


def sign_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, line, size): the `band_keys` of all lines with the position and the `shingle_counts` of each key's line."""
    found = []
    block = np.cumsum(ends - starts) // _BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(starts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            base = starts[a]
            part, begin, end = data[base : ends[b - 1]], starts[a:b] - base, ends[a:b] - base
            size = shingle_counts(part, begin, end)
            for some, (shingle, bands, rows) in ((size < SHORT_BELOW, SHORT), (size >= LONG_FROM, LONG)):
                some = np.flatnonzero(some)
                if len(some):
                    hashes, line = shingle_hashes(part, begin[some], end[some], shingle)
                    keys = band_keys(hashes, line, len(some), bands, rows)
                    found.append((keys.ravel(), np.repeat(a + some, bands), np.repeat(size[some], bands)))
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    return tuple(map(np.concatenate, zip(none, *found)))


def pack_signed(key: np.ndarray, line: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(bucket, signed): signed lines as bytes, a row for each bucket of keys."""
    for a in range(0, len(key), _PACKED):
        part = slice(a, a + _PACKED)
        bucket = (key[part].view(np.uint64) >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        signed = np.empty(len(order), _SIGNED)
        for name, column in (("key", key), ("line", line), ("size", size)):
            signed[name] = column[part][order]
        count = np.bincount(bucket)
        filled = np.flatnonzero(count)
        ends = np.cumsum(count[filled]) * _SIGNED.itemsize
        buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(signed)]
        packed = pa.Array.from_buffers(pa.binary(), len(filled), buffers)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled.astype(np.int32)), "signed": packed})


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def line_groups(docs: DataFrame, similarity: float, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Distinct (meeting, line): the lines that share a band key, by hash; equal groups of several keys are one.

    A key's lines part where the next longer one has too many shingles to be similar to any before it.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=_SLICE):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, _, _ = line_spans(data, offsets)
                ids = line_hashes(data, starts, ends)
                once = np.sort(np.unique(ids, return_index=True)[1])
                keys, line, size = sign_lines(data, starts[once], ends[once])
                yield from pack_signed(keys, ids[once][line], size)

    def close(signed: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The groups of whole buckets."""
        key = signed["key"].copy()
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        shared = order[np.append(same, False) | np.append(False, same)]
        if not len(shared):
            return
        key, line, size = key[shared], signed["line"][shared], signed["size"][shared]
        order = np.lexsort((line, size, key))
        key, line, size = key[order], line[order], size[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (line[1:] != line[:-1])])
        key, line, size = key[new], line[new], size[new].astype(np.int64)
        # One shingle to spare, so that no rounding parts similar lines.
        begin = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (similarity * size[1:] > size[:-1] + 1)]))
        members, weight = np.diff(np.append(begin, len(key))), np.add.reduceat(size, begin)
        name = mix(np.add.reduceat(mix(line.view(np.uint64) + _K1), begin))
        fits = np.repeat((members > 1) & (weight <= group_shingles), members)
        yield _members(np.repeat(name, members)[fits], line[fits])
        for k in np.flatnonzero((members > 1) & (weight > group_shingles)):
            run = slice(begin[k], begin[k] + members[k])
            chunk = np.cumsum(size[run]) // (group_shingles // 2)
            chunks = np.split(line[run], np.flatnonzero(np.diff(chunk)) + 1)
            for pair in combinations(chunks, 2) if len(chunks) > 1 else [chunks]:
                both = np.concatenate(pair)
                yield _members(np.repeat(mix(np.add.reduce(mix(both.view(np.uint64) + _K1), keepdims=True)), len(both)), both)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None  # signed lines of the last bucket, which may go on in the next batch
        for batch in batches:
            for part in slices(batch, "signed", _UNPACKED):
                bucket = np.asarray(part.column("bucket"))
                data, offsets = text_bytes(part.column("signed"))
                signed, row = data.view(_SIGNED), int(np.searchsorted(bucket, bucket[-1]))
                cut = offsets[row] // _SIGNED.itemsize
                if row or last != bucket[-1]:
                    if held or row:
                        yield from close(np.concatenate([*held, signed[:cut]]))
                    held, last = [], bucket[-1]
                held.append(signed[cut:])
        if held:
            yield from close(np.concatenate(held))

    rows = docs.select("text").mapInArrow(sign, "bucket int, signed binary")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(meet, "meeting long, line long").distinct()


def _members(meeting: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"meeting": pa.array(meeting.view(np.int64)), "line": pa.array(line)})


def line_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(line, content binary): lines under their hashes, once per slice of texts, if `wanted` (a bitmap) lets them pass."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=_SLICE):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, _, _ = line_spans(data, offsets)
                ids, once = np.unique(line_hashes(data, starts, ends), return_index=True)
                met = passes(bitmap.value, ids.view(np.uint64))
                ids, once = ids[met], once[met]
                content = [data[a:b].tobytes() for a, b in zip(starts[once], ends[once])]
                yield pa.RecordBatch.from_pydict({"line": pa.array(ids), "content": pa.array(content, pa.binary())})

    return docs.select("text").mapInArrow(read, "line long, content binary")


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at `first`, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def similar_in_groups(contents: list[bytes], group: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (by position) that join all lines of a group which pairs at `similarity` or more connect.

    `group` is sorted. No pair is left out but those of lines that are linked already.
    """
    ends = np.cumsum([len(c) for c in contents])
    starts = np.concatenate([[0], ends[:-1]])
    shingles, sizes = distinct_shingles(np.frombuffer(b"".join(contents), np.uint8), starts, ends)
    first = np.cumsum(sizes) - sizes
    begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    members = np.diff(np.append(begin, len(group)))
    entries = np.repeat(np.arange(len(group), dtype=np.uint64) << np.uint64(32), sizes) | shingles

    def alike(both: np.ndarray, x: np.ndarray | int, y: np.ndarray) -> np.ndarray:
        return both >= similarity * (sizes[x] + sizes[y] - both)

    few = np.repeat(members <= _FEW, members)
    x = [np.flatnonzero(few[d:] & (group[d:] == group[:-d])) for d in range(1, min(_FEW, len(group)))]
    y = np.concatenate([np.zeros(0, np.int64), *(a + d for d, a in enumerate(x, 1))])
    x = np.concatenate([np.zeros(0, np.int64), *x])
    close = alike(np.minimum(sizes[x], sizes[y]), x, y)  # by their lengths
    x, y = x[close], y[close]
    links = []
    for a in range(0, len(x), 5000):
        p, q = x[a : a + 5000], y[a : a + 5000]
        wanted = np.repeat(q.astype(np.uint64) << np.uint64(32), sizes[p]) | shingles[_runs(first[p], sizes[p])]
        found = entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted
        similar = alike(np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[p]) - sizes[p]), p, q)
        links.append((p[similar], q[similar]))

    for low, size in zip(begin[members > _FEW], members[members > _FEW]):
        crowd = slice(low, low + size)
        x, y = _links_of_crowd(shingles[first[low] : first[low] + sizes[crowd].sum()], sizes[crowd], similarity)
        links.append((low + x, low + y))
    return tuple(np.concatenate([np.zeros(0, np.int64), *(k[i] for k in links)]) for i in (0, 1))


def _links_of_crowd(shingles: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the lines of one group, from their `distinct_shingles`.

    Similar lines share one of their rarest shingles (the prefix), so a line meets
    those filed under its own. The line with the most common shingles goes first:
    copies with edits of their own all hang on the original. Lines linked to it
    needn't ask again, as all others ask them.
    """
    lines, first = len(sizes), np.cumsum(sizes) - sizes
    line = np.repeat(np.arange(lines), sizes)
    placed = np.sort(shingles << np.uint64(32) | np.arange(len(shingles), dtype=np.uint64))
    new = np.concatenate([[True], placed[1:] >> np.uint64(32) != placed[:-1] >> np.uint64(32)])
    count = np.diff(np.append(np.flatnonzero(new), len(placed)))
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    token = np.empty(len(placed), np.int64)
    token[(placed & np.uint64(0xFFFFFFFF)).astype(np.int64)] = np.repeat(rank, count)
    token = np.sort(line * len(count) + token) - line * len(count)  # each line's shingles, rare ones first
    common = np.add.reduceat(np.sort(count)[token], first) / sizes

    prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
    filed = token[_runs(first, prefix)]
    order = np.argsort(filed, kind="stable")
    filed, holder = filed[order], np.repeat(np.arange(lines), prefix)[order]
    marked, part, links = np.zeros(len(count), bool), np.arange(lines), []
    turn = np.argsort(-common, kind="stable")
    center = turn[0]
    for x in turn:
        if x != center and part[x] == part[center]:
            continue
        mine = token[first[x] : first[x] + sizes[x]]
        a, b = (np.searchsorted(filed, mine[: prefix[x]], side) for side in ("left", "right"))
        met = holder[_runs(a, b - a)]
        met = np.sort(met[part[met] != part[x]])
        met = met[np.diff(met, prepend=-1) > 0]
        least = np.minimum(sizes[x], sizes[met])
        met = met[least >= similarity * (sizes[x] + sizes[met] - least)]
        if not len(met):
            continue
        marked[mine] = True
        both = np.add.reduceat(marked[token[_runs(first[met], sizes[met])]].astype(np.int64), np.cumsum(sizes[met]) - sizes[met])
        marked[mine] = False
        met = met[both >= similarity * (sizes[x] + sizes[met] - both)]
        if len(met):
            links.append((np.full(len(met), x), met))
            joined = np.zeros(lines, bool)
            joined[part[met]] = True
            part[joined[part]] = part[x]
    return tuple(np.concatenate([np.zeros(0, np.int64), *(k[i] for k in links)]) for i in (0, 1))


def similar_lines(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between similar lines that meet, from (meeting, line, content)."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        line = np.asarray(rows.column("line"))
        a, b = similar_in_groups(rows.column("content").to_pylist(), np.asarray(rows.column("meeting")), similarity)
        return pa.RecordBatch.from_pydict({"a": pa.array(line[a]), "b": pa.array(line[b])})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "content", _BLOCK):
                meeting = np.asarray(part.column("meeting"))
                if size >= _BLOCK:
                    cut = int(np.searchsorted(meeting, held[-1].column("meeting")[-1].as_py(), "right"))
                    held.append(part.slice(0, cut))
                    if cut == len(meeting):
                        continue
                    yield link(pa.Table.from_batches(held))
                    held, size, part = [], 0, part.slice(cut)
                held.append(part)
                size += part.column("content").nbytes
        if held:
            yield link(pa.Table.from_batches(held))

    rows = members.select("meeting", "line", "content").repartition("meeting").sortWithinPartitions("meeting")
    return rows.mapInArrow(verify, "a long, b long")


def repeated_lines(docs: DataFrame, similarity: float = 0.8, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """(doc_id, text_hash, removed): for each document with repeated lines, the numbers of those that go.

    The first of each component of similar lines stays: the smallest doc_id (NULL
    first), then the smallest line number. Lines of white space alone are no
    lines. Rows equal in doc_id and text count as one document.
    """
    members = stage_table(line_groups(docs, similarity, group_shingles), "line-groups")
    texts = line_texts(docs, build_filter(members.select("line"))).join(members.select("line").distinct(), "line", "left_semi")
    texts = stage_table(texts.groupBy("line").agg(F.first("content").alias("content")), "line-texts", compression="zstd")
    # Written first, so that a task never holds one Python worker for checking and another for joining links.
    similar = stage_table(similar_lines(members.join(texts, "line"), similarity), "similar-lines")
    groups = connected_components(similar)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=_SLICE):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, text, number = line_spans(data, offsets)
                ids, text = line_hashes(data, starts, ends), pa.array(text)
                yield pa.RecordBatch.from_pydict(
                    {
                        "line": pa.array(ids),
                        "doc_id": part.column("doc_id").take(text),
                        "text_hash": part.column("text_hash").take(text),
                        "number": pa.array(number.astype(np.int32)),
                    }
                )

    places = _with_key(docs).mapInArrow(place, "line long, doc_id long, text_hash long, number int")
    named = places.join(groups.select(F.col("node").alias("line"), "component"), "line", "left")
    at = F.struct("doc_id", "text_hash", "number")
    named = stage_table(named.select(F.coalesce("component", "line").alias("line"), at.alias("at")), "line-places")
    first = named.groupBy("line").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    gone = named.join(first, "line").where("at > first").select("at.*")
    return gone.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("number")).alias("removed"))


def line_report(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_lines (with blank ones; NULL text: 0), removed (line numbers from 0)."""
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1)
    counted = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), lines.alias("n_lines"))
    joined = _join_removed(counted, F.col("text_hash"), repeated_lines(docs, similarity))
    removed = F.coalesce(_REMOVED, F.array().cast("array<int>"))
    return joined.select("doc_id", "n_lines", removed.alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` with the repeated lines cut out of column text; all rows and columns stay."""
    joined = _join_removed(docs, F.xxhash64("text"), repeated_lines(docs, similarity))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(_REMOVED, i))
    text = F.when(F.size(_REMOVED) > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*(f"`{c}`" for c in docs.columns))


def _join_removed(rows: DataFrame, text_hash: Column, gone: DataFrame) -> DataFrame:
    """`rows` with the removed line numbers of each (none: NULL) under a name of their own."""
    gone = gone.toDF("lines: doc_id", "lines: text_hash", _REMOVED)
    same = (text_hash == F.col("lines: text_hash")) & F.col("doc_id").cast("long").eqNullSafe(F.col("lines: doc_id"))
    return rows.join(gone, same, "left")
