"""Removal of passages that an earlier document has already.

A window is a run of 50 words. To find equal windows anywhere, each window is
filed under an anchor: the 16-word run in it with the smallest hash. Neighbouring
windows mostly share their anchor, and together they are a segment. Anchors met
in one document only are dropped. The other segments, equal ones once, go to
shards by anchor, so equal windows meet in one shard.

A shard builds an FM-index of its segments and streams them through it from
their last word to the first. Where the match is a window long, the range of the
index holds every place of that window, and with it the first document.

An anchor with very many segments belongs to a passage that as many documents
have in different surroundings. Its windows don't go to a shard: they are grouped
by their hashes, which Spark combines in each task before any of them move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.fm_index import FmIndex
from assaytrail.llm.text import mix, run_hashes, slices, span_hashes, text_bytes, word_spans
from assaytrail.session import stage_table

ANCHOR = 16
#: Words that a shard indexes, about, and segments of one anchor beyond which its windows are grouped by hash instead.
SHARD_WORDS, ANCHOR_SEGMENTS = 300_000, 10_000
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NULL_ID = -(1 << 63)


def segments(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, segment, text, start, windows) of all segments in texts of word hashes.

    `first` has each text's first word and the total; `start` is a segment's
    first word in its text. Equal segments have equal hashes.
    """
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    spot = np.arange(len(words) - ANCHOR + 1, dtype=np.uint64) & np.uint64(0xFFFF)
    least, have = run_hashes(words, ANCHOR) & ~np.uint64(0xFFFF) | spot, 1
    while have < window - ANCHOR + 1:
        step = min(have, window - ANCHOR + 1 - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[: len(least)] == text[window - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] >> np.uint64(16) != least[:-1] >> np.uint64(16))
    # A text that repeats itself keeps its anchor for long; its segments still end.
    at = np.arange(len(new))
    new |= whole & ((at - np.maximum.accumulate(np.where(new, at, 0))) % (window - ANCHOR + 1) == 0)
    begin = np.flatnonzero(new)
    windows = np.add.reduceat(whole.astype(np.int64), begin) if len(begin) else begin
    runs = run_hashes(words, window)
    segment = mix(runs[begin] * _K1 + runs[begin + windows - 1] * _K2 + windows.astype(np.uint64))
    anchor = mix(least[begin] >> np.uint64(16))
    return anchor.view(np.int64), segment.view(np.int64), text[begin], begin - first[text[begin]], windows


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return data, starts, ends, first, span_hashes(data, starts, ends)


def find_segments(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, segment, doc_id, text_hash, start, windows) of all segments of `docs` (doc_id, text_hash, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, _, _, first, words = _hashed_words(part.column("text"))
                anchor, segment, text, start, windows = segments(words, first, window)
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": pa.array(anchor),
                        "segment": pa.array(segment),
                        "doc_id": part.column("doc_id").take(pa.array(text)),
                        "text_hash": part.column("text_hash").take(pa.array(text)),
                        "start": pa.array(start.astype(np.int32)),
                        "windows": pa.array(windows.astype(np.int32)),
                    }
                )

    return docs.mapInArrow(find, "anchor long, segment long, doc_id long, text_hash long, start int, windows int")


def first_documents(words: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of every segment, the smallest doc_id of a segment that has it.

    `words` are the segments' word hashes one after the other, `ends` where each
    ends; a segment has `window` words or more.
    """
    lengths = np.diff(ends, prepend=0)
    _, symbols = np.unique(words, return_inverse=True)
    text = np.insert(symbols + 1, ends, 0)  # 0 closes each segment
    owner = np.repeat(np.arange(len(ends)), lengths + 1)
    index = FmIndex(text, int(text.max()) + 1, window)

    # Ranges of suffixes with the same `window` words, and with the same words but the last.
    circle = np.concatenate([text, text[:window]]).astype(np.uint64)
    same = run_hashes(mix(circle + _K1), window)[index.order]
    groups = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(doc_ids[owner[index.order]], groups), np.diff(np.append(groups, len(text))))
    short = run_hashes(mix(circle + _K1), window - 1)[index.order]
    groups = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))
    sizes = np.diff(np.append(groups, len(text)))
    group_low, group_high = np.repeat(groups, sizes), np.repeat(groups + sizes, sizes)

    found = np.zeros(len(text), np.int64)
    at = ends + np.arange(len(ends)) - 1  # each segment's current word in `text`
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    left = lengths.copy()
    for matched in range(1, int(lengths.max()) + 1):
        if matched > window:  # drop the last word, so that the match stays one window long
            low, high = group_low[low], group_high[low]
        low, high = index.step(text[at], low, high)
        if matched >= window:
            found[at] = earliest[low]
        left = left - 1
        going = left > 0
        at, low, high, left = at[going] - 1, low[going], high[going], left[going]
    begins = ends - lengths + np.arange(len(ends))
    return [found[b : b + n - window + 1] for b, n in zip(begins, lengths)]


def shared_windows(docs: DataFrame, window: int, anchor_segments: int = ANCHOR_SEGMENTS) -> DataFrame:
    """(doc_id, text_hash, starts): the windows of each document that a smaller doc_id has too, by first word."""

    def owner_of(doc_id: str) -> Column:
        return F.coalesce(doc_id, F.lit(_NULL_ID))

    owner = owner_of("doc_id")
    anchors = find_segments(docs, window).groupBy("anchor").agg(F.min(owner).alias("a"), F.max(owner).alias("b"))
    places = find_segments(docs, window).join(anchors.where("a < b").select("anchor"), "anchor", "left_semi")
    places = stage_table(places, "passage-places")
    place = F.struct(owner.alias("owner"), "doc_id", "text_hash", "start", "windows")
    distinct = stage_table(places.groupBy("anchor", "segment").agg(F.min(place).alias("place")), "passage-segments")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > anchor_segments).select("anchor")
    crowded = stage_table(crowded, "crowded-anchors")
    few = distinct.join(crowded, "anchor", "left_anti")
    total = few.agg(F.sum(F.col("place.windows") + window - 1)).first()[0] or 0
    shards = max(1, total // SHARD_WORDS)

    def with_texts(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("place.doc_id", "place.text_hash")
        wanted = wanted.agg(F.collect_list(F.struct("anchor", "segment", "place.start", "place.windows")).alias("wanted"))
        same = F.col("d.text_hash").eqNullSafe(F.col("w.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
        return docs.alias("d").join(wanted.alias("w"), same).select(owner_of("d.doc_id").alias("owner"), "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, starts, ends, first, _ = _hashed_words(part.column("text"))
                rows = []
                for doc_id, begin, segments_of in zip(part.column("owner").to_pylist(), first, part.column("wanted").to_pylist()):
                    for s in segments_of:
                        a = begin + s["start"]
                        content = data[starts[a] : ends[a + s["windows"] + window - 2]].tobytes()
                        rows.append((s["anchor"] % shards, s["segment"], doc_id, content))
                columns = list(zip(*rows)) or [()] * 4
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = ("shard", "segment", "owner", "content")
                yield pa.RecordBatch.from_pydict({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, _, _, first, words = _hashed_words(part.column("text"))
                runs = run_hashes(words, window).view(np.int64)
                for doc_id, begin, segments_of in zip(part.column("owner").to_pylist(), first, part.column("wanted").to_pylist()):
                    counts = np.array([s["windows"] for s in segments_of])
                    skip = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
                    at = begin + np.repeat([s["start"] for s in segments_of], counts) + skip
                    columns = {
                        "segment": pa.array(np.repeat([s["segment"] for s in segments_of], counts)),
                        "skip": pa.array(skip),
                        "owner": pa.array(np.full(len(at), doc_id, np.int64)),
                        "run": pa.array(runs[at]),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        data, starts, ends, first, words = _hashed_words(pa.concat_arrays(shard.column("content").chunks))
        firsts = first_documents(words, first[1:], np.asarray(shard.column("owner")), window)
        return pa.table({"segment": shard.column("segment"), "firsts": pa.array(firsts, pa.list_(pa.int64()))})

    cuts = with_texts(few).mapInArrow(cut, "shard long, segment long, owner long, content binary")
    found = cuts.groupBy("shard").applyInArrow(search, "segment long, firsts array<long>")
    found = found.select("segment", F.lit(0).alias("skip"), "firsts")
    if not crowded.isEmpty():
        runs = with_texts(distinct.join(crowded, "anchor", "left_semi"))
        runs = stage_table(runs.mapInArrow(spell, "segment long, skip int, owner long, run long"), "passage-runs")
        least = runs.groupBy("run").agg(F.min("owner").alias("first"))
        found = found.union(runs.join(least, "run").select("segment", "skip", F.array("first")))
    found = stage_table(found, "passage-firsts")

    seen = F.transform("firsts", lambda f, i: F.when(f < owner, F.col("start") + F.col("skip") + i))
    shared = places.join(found, "segment").select("doc_id", "text_hash", F.array_compact(seen).alias("starts"))
    return shared.where(F.size("starts") > 0).groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def drop_repeated_passages(docs: DataFrame, window: int = 50, anchor_segments: int = ANCHOR_SEGMENTS) -> DataFrame:
    """Each document without the words of windows that also start in a document with a smaller doc_id.

    `docs` has doc_id and text; other columns are ignored. Columns: doc_id,
    n_words, n_removed and kept (the other words, joined by one space). Windows
    are judged on the input, not on what is left. A NULL text has no words; texts
    shorter than a window stay whole. A NULL doc_id counts as smaller than all
    others; rows with equal doc_ids never remove each other's words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    shared = shared_windows(docs, window, anchor_segments)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                kept, n_words, n_removed = [], [], []
                for text, starts in zip(part.column("text"), part.column("starts")):
                    words = (text.as_py() or "").encode().split()
                    if starts.is_valid:
                        edges = np.zeros(len(words) + 1, np.int64)
                        starts = np.unique(starts.values.to_numpy())
                        edges[starts] += 1
                        edges[starts + window] -= 1
                        left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    else:
                        left = words
                    n_words.append(len(words)), n_removed.append(len(words) - len(left)), kept.append(b" ".join(left))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_words": pa.array(n_words, pa.int64()),
                        "n_removed": pa.array(n_removed, pa.int64()),
                        "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                    }
                )

    same = F.col("d.text_hash").eqNullSafe(F.col("s.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("s.doc_id"))
    joined = docs.alias("d").join(shared.alias("s"), same, "left").select("d.doc_id", "text", "starts")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def passage_digest(docs: DataFrame, window: int = 50) -> DataFrame:
    """`drop_repeated_passages` with the SHA-256 of the kept words in place of them."""
    return drop_repeated_passages(docs, window).withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")
