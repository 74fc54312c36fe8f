"""Phrases that stand out: words that follow each other far more often than they part.

A phrase can only be frequent if all phrases within it are. So candidates grow
from frequent words to pairs and longer runs, each step counting only what the
one before allows, by hash alone as long as most are rare. Those counts are over all languages, so they bound the counts
of each. The exact counts come from tries of all candidates: every word position of
a text walks its trie at the same time, one level a step, and the states that end
a candidate are counted per language and summed over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.llm.hash_filter import build_filter, passes
from assaytrail.llm.text import mix, slices, span_hashes, text_bytes, word_spans
from assaytrail.session import stage_table

LONGEST = 4
#: Candidates in one trie; more make further tries, and each reads the texts once.
TRIE_PHRASES = 500_000
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_WORD_SCHEMA = ", ".join(f"{w} long" for w in _WORDS)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_FOLD[_CUTS] = 32
#: Symbols of a trie, and children from which a node's family is large.
SYMBOLS, LARGE_FAMILY = 512, 64
#: Hashes of words avoid 0, which stands for no word.
_ONE = np.uint64(1)
_SHORT_KEY = np.uint64((1 << 40) - 1)


def piece_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, left, text, data, starts, ends): all words, and how many words of its piece follow each (up to 3)."""
    data, offsets = text_bytes(texts)
    cuts = np.flatnonzero(_CUTS[data])
    data = _FOLD[data]
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    piece = np.searchsorted(cuts, starts) + text
    left = np.zeros(len(starts), np.int8)
    for n in range(1, LONGEST):
        left[:-n][piece[n:] == piece[:-n]] = n
    return span_hashes(data, starts, ends) | _ONE, left, text, data, starts, ends


def _phrase_keys(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for the `n` words from each position on (the last ones, which lack words, are left out)."""
    key = words[: len(words) - n + 1]
    for i in range(1, n):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return key


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position and the number of each distinct key."""
    order = np.argsort(keys, kind="stable")
    begin = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), np.diff(keys[order]) != 0]))
    return order[begin], np.diff(np.append(begin, len(keys)))


def frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """(w1, n): hashes of words with `least` occurrences or more in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes = piece_words(part.column("text"))[0]
                at, n = _grouped(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(n)], ["w1", "n"])

    return docs.select("text").mapInArrow(count, "w1 long, n long").groupBy("w1").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def word_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(hash, word): the words whose hashes `wanted` (a bitmap) lets pass."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)  # what this task has given out
        for batch in batches:
            for part in slices(batch):
                hashes, _, _, data, starts, ends = piece_words(part.column("text"))
                at = np.flatnonzero(passes(bitmap.value, hashes))
                found, first = np.unique(hashes[at], return_index=True)
                new = ~np.isin(found, known)
                known, at = np.union1d(known, found), at[first[new]]
                words = [data[a:b].tobytes() for a, b in zip(starts[at], ends[at])]
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), pa.array(words, pa.binary())], ["hash", "word"])

    found = docs.select("text").mapInArrow(read, "hash long, word binary")
    return found.groupBy("hash").agg(F.first("word").cast("string").alias("word"))


def _possible_runs(
    texts: pa.Array, allowed: dict[int, np.ndarray], sizes: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of `sizes`, (size, words, keys, places, n): the distinct phrases that may be frequent.

    `allowed` has a bitmap of the frequent phrases of some sizes; a phrase is judged by
    the longest of its parts that are among them, or by itself. `places` are the words
    that the phrases begin with.
    """
    words, left, *_ = piece_words(texts)
    fine = {size: np.zeros(len(words) + LONGEST, bool) for size in allowed}
    for size, bitmap in allowed.items():
        if len(words) >= size:
            known = passes(bitmap, _phrase_keys(words, size))
            fine[size][: len(known)] = known & (left[: len(known)] >= size - 1)
    for size in sizes:
        part_size = max(s for s in fine if s <= size)
        good = left >= size - 1
        for i in range(size - part_size + 1):
            good &= fine[part_size][i : i + len(words)]
        at = np.flatnonzero(good)
        if len(at):
            keys = _phrase_keys(words, size)[at]
            first, n = _grouped(keys)
            yield size, words, keys[first], at[first], n


def frequent_keys(docs: DataFrame, least: int, size: int, allowed: np.ndarray) -> DataFrame:
    """(key, n): keys of `size` words in a row, `least` times or more in all texts.

    `allowed` is a bitmap of the frequent phrases that are a word shorter. Most
    phrases are rare, so they are counted by 40 bits of their key, which takes a fraction
    of the room. Two that share those count as one, so none that is frequent is missed.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(allowed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for _, _, keys, _, n in _possible_runs(part.column("text"), {size - 1: bitmap.value}, (size,)):
                    yield pa.RecordBatch.from_arrays([pa.array((keys & _SHORT_KEY).view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_runs(docs: DataFrame, least: int, allowed: dict[int, np.ndarray]) -> DataFrame:
    """(w1 to w4, n): phrases of two words or more, `least` times or more in all texts.

    `allowed` has bitmaps of the frequent phrases of two and three words. Missing words are 0.
    """
    bitmaps = docs.sparkSession.sparkContext.broadcast(allowed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for size, words, _, places, n in _possible_runs(part.column("text"), bitmaps.value, tuple(range(2, LONGEST + 1))):
                    columns = [words[places + i].view(np.int64) if i < size else np.zeros(len(places), np.int64) for i in range(LONGEST)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, n)], [*_WORDS, "n"])

    found = docs.select("text").mapInArrow(count, f"{_WORD_SCHEMA}, n long")
    return found.groupBy(*_WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Trie:
    """A double-array trie of phrases, given as rows of word hashes with 0 for missing ones.

    A word's code is split into two symbols below `SYMBOLS`, a step each, so that no
    node has more children than that. From state s, symbol c leads to state
    base[s] + c if check of that is s.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases[phrases != 0])
        codes = np.searchsorted(self.words, phrases)
        symbols = np.stack(np.divmod(codes, SYMBOLS), 2)
        symbols[phrases == 0] = -1
        nodes, edges, count = np.zeros(len(codes), np.int64), [], 1  # the node each phrase has reached; 0 is the root
        for symbol in symbols.reshape(len(codes), 2 * phrases.shape[1]).T:
            more = np.flatnonzero(symbol >= 0)
            pairs, node = np.unique(nodes[more] * SYMBOLS + symbol[more], return_inverse=True)
            edges.append(np.stack([*np.divmod(pairs, SYMBOLS), count + np.arange(len(pairs))]))
            nodes[more], count = count + node, count + len(pairs)
        parent, symbol, child = np.concatenate(edges, 1)
        base = self._bases(parent, symbol, count)
        state = np.zeros(count, np.int64)
        state[child] = base[parent] + symbol
        size = int(state.max()) + SYMBOLS + 1
        self.base, self.check, self.phrase_of = (np.full(size, -1, np.int32) for _ in range(3))
        self.base[state[parent]] = base[parent]  # -1 stays where there are no children
        self.check[state[child]] = state[parent]
        self.phrase_of[state[nodes]] = np.arange(len(phrases))

    @staticmethod
    def _bases(parent: np.ndarray, symbol: np.ndarray, count: int) -> np.ndarray:
        """A base for each node, so that all children have slots of their own. `parent` is sorted.

        Large families get a stretch of slots each. All others draw a base at once,
        and those that met no one keep it; larger ones go first, while there is room.
        """
        size = np.bincount(parent, minlength=count)
        base = np.full(count, -1, np.int64)
        large = np.flatnonzero(size >= LARGE_FAMILY)
        base[large] = 1 + SYMBOLS * np.arange(len(large))
        low, draw = 1 + SYMBOLS * len(large), np.random.default_rng(0)
        room = 4 * int(size[size < LARGE_FAMILY].sum()) + 8 * SYMBOLS
        taken, owner = np.zeros(room + SYMBOLS, bool), np.zeros(room + SYMBOLS, np.int64)
        for least in (LARGE_FAMILY // 4, LARGE_FAMILY // 16, 1):
            edges = np.flatnonzero((size[parent] >= least) & (base[parent] < 0))
            while len(edges):
                node, first = np.unique(parent[edges], return_inverse=True)
                drawn = draw.integers(0, room, len(node))
                slot = drawn[first] + symbol[edges]
                owner[slot] = first
                alone = np.bincount(first, taken[slot] | (owner[slot] != first)) == 0
                base[node[alone]] = low + drawn[alone]
                taken[slot[alone[first]]] = True
                edges = edges[~alone[first]]
        return base

    def walk(self, hashes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, (position, phrase) of all phrases that begin at each of the words."""
        codes = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        codes[self.words[codes] != hashes] = -1
        at, state = np.arange(len(hashes)), np.zeros(len(hashes), np.int64)
        for level in range(LONGEST):
            known = codes[at + level] >= 0
            at, state = at[known], state[known]
            for step in (0, 1):
                base = self.base[state].astype(np.int64)
                to = base + np.divmod(codes[at + level], SYMBOLS)[step]
                good = (base >= 0) & (self.check[to] == state)
                at, state = at[good], to[good]
            phrase = self.phrase_of[state]
            yield at[phrase >= 0], phrase[phrase >= 0]
            more = left[at] > level
            at, state = at[more], state[more]


def count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(lang, w1 to w4, n): how often each of `phrases` (w1 to w4) occurs in each language; all words together as 0s."""
    spark, shards = docs.sparkSession, ceil((phrases.count() + 1) / TRIE_PHRASES)
    keyed = phrases.select(*_WORDS, F.xxhash64(*_WORDS).alias("key"))
    dealt = stage_table(keyed.withColumn("shard", F.pmod("key", F.lit(shards))), "phrases")
    counts = []
    for shard in range(shards):  # each holds about TRIE_PHRASES, so that a trie fits every task
        rows = dealt.where(F.col("shard") == shard).drop("shard").toArrow()
        *table, keys = (np.asarray(c).astype(np.int64) for c in rows.columns)
        shared = spark.sparkContext.broadcast((Trie(np.stack(table, 1).view(np.uint64)), keys))

        def count(batches: Iterator[pa.RecordBatch], shared=shared, with_total=shard == 0) -> Iterator[pa.RecordBatch]:
            trie, keys = shared.value
            for batch in batches:
                for part in slices(batch):
                    hashes, left, text, *_ = piece_words(part.column("text"))
                    langs = part.column("lang").dictionary_encode()
                    lang = np.asarray(langs.indices)[text]
                    for code, name in enumerate(langs.dictionary.to_pylist()):
                        seen = np.zeros(len(keys), np.int64)
                        if len(keys):
                            of_lang = lang == code
                            for _, phrase in trie.walk(hashes[of_lang], left[of_lang]):
                                seen += np.bincount(phrase, minlength=len(keys))
                        found = np.flatnonzero(seen)
                        key, n = pa.array(keys[found]), seen[found]
                        if with_total:  # all words together have no key
                            key, n = pa.concat_arrays([key, pa.nulls(1, pa.int64())]), np.append(n, np.count_nonzero(lang == code))
                        yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), key, pa.array(n)], ["lang", "key", "n"])

        counts.append(docs.mapInArrow(count, "lang string, key long, n long"))
    summed = _union(counts).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    return summed.join(dealt, "key", "left").select("lang", *(F.coalesce(w, F.lit(0)).alias(w) for w in _WORDS), "n")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _part(first: int, size: int) -> list:
    """Columns w1 to w4 of the part of a phrase that begins at word `first` (from 0) and has `size` words."""
    return [(F.col(_WORDS[first + i]) if i < size else F.lit(0).cast("long")).alias(w) for i, w in enumerate(_WORDS)]


def _leading(scored: DataFrame, keep: int) -> DataFrame:
    """The rows of each language that may be among its first `keep` by score and n, with all that tie with the last."""
    order = [F.desc("score"), F.desc("n")]
    first = scored.select("lang", "score", "n", F.pmod(F.xxhash64(*_WORDS), F.lit(64)).alias("group"))
    first = first.withColumn("place", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("place") <= keep)
    last = first.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") == keep)
    last = F.broadcast(last.select("lang", F.struct("score", "n").alias("last")))
    return scored.join(last, "lang", "left").where(F.col("last").isNull() | (F.struct("score", "n") >= F.col("last"))).drop("last")


def mine_phrases(docs: DataFrame, least: int = 30, keep: int = 2000) -> DataFrame:
    """The `keep` strongest phrases of two to four words in each language of `docs` (text, lang).

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those of
    its two parts where it is cut), n (all words of the language) and score,
    2,000,000 * a / (l + r) rounded down. The cut with the lowest score counts.
    A phrase needs `least` occurrences, and goes if 80% of them lie in one longer
    phrase. A-Z are lower-cased; punctuation and line breaks end a phrase. A NULL
    lang is `und`; NULL and empty texts have no words. Repeated rows count each
    time; other columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stage_table(frequent_words(docs, least), "frequent-words")
    allowed = {1: build_filter(words.select("w1"))}
    for size in range(2, LONGEST):
        allowed[size] = build_filter(frequent_keys(docs, least, size, allowed[size - 1]).select("key"))
    runs = stage_table(frequent_runs(docs, least, allowed), "frequent-runs")
    single = words.select("w1", *(F.lit(0).cast("long").alias(w) for w in _WORDS[1:]))
    candidates = single.unionByName(runs.select(*_WORDS))
    counts = stage_table(count_phrases(docs, candidates), "phrase-counts")

    size = sum((F.col(w) != 0).cast("int") for w in _WORDS)
    sized = counts.withColumn("size", size)
    frequent = sized.where((F.col("size") > 1) & (F.col("n") >= least))
    key = ["lang", *_WORDS]

    # Both parts of a frequent phrase are frequent, so they are among the counts.
    cuts = [frequent.where(F.col("size") > k).select(*key, "n", "size", F.lit(k).alias("cut")) for k in range(1, LONGEST)]
    halves = _union(cuts).withColumn("id", F.struct(*key))
    of_size = [(n, k, halves.where((F.col("size") == n) & (F.col("cut") == k))) for n in range(2, LONGEST + 1) for k in range(1, n)]
    left = _union([rows.select("id", "cut", "n", "lang", *_part(0, k)) for n, k, rows in of_size])
    right = _union([rows.select("id", "cut", "lang", *_part(k, n - k)) for n, k, rows in of_size])
    left = left.join(counts.withColumnRenamed("n", "l"), key).select("id", "cut", "n", "l")
    right = right.join(counts.withColumnRenamed("n", "r"), key).select("id", "cut", "r")
    # Products may pass 64 bits.
    scored = left.join(right, ["id", "cut"]).withColumn("score", F.expr("2000000 * cast(n as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    best = scored.groupBy("id").agg(F.min(F.struct("score", "cut", "n", "l", "r")).alias("s"))

    inside = []
    for n in range(3, LONGEST + 1):
        for m in range(2, n):
            inside += [frequent.where(F.col("size") == n).select("lang", "n", *_part(i, m)) for i in range(n - m + 1)]
    around = _union(inside).groupBy(*key).agg(F.max("n").alias("longer")).select(F.struct(*key).alias("id"), "longer")
    whole = best.join(around, "id", "left").where("longer is null or 100 * cast(longer as decimal(20,0)) < 80 * cast(s.n as decimal(20,0))")

    named = stage_table(_leading(stage_table(whole.select("id.*", "s.*"), "scored-phrases"), keep), "leading-phrases")
    texts = stage_table(word_texts(docs, build_filter(named.select(F.explode(F.array(*_WORDS)).alias("hash")).distinct())), "phrase-words")
    for i, w in enumerate(_WORDS):
        named = named.join(texts.select(F.col("hash").alias(w), F.col("word").alias(f"t{i}")), w, "left")
    named = named.withColumn("phrase", F.concat_ws(" ", *(f"t{i}" for i in range(LONGEST))))
    order = [F.desc("score"), F.desc("n"), F.col("phrase")]
    # A language's phrases are first ranked in 64 groups, so that no task sorts them all.
    named = named.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = named.withColumn("place", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("place") <= keep)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= keep)
    total = counts.where(F.col("w1") == 0).select("lang", F.col("n").alias("total"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
