"""Passages, lines, SimHash groups and components against brute-force versions."""

import hashlib
import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from assaytrail.llm.components import connected_components
from assaytrail.llm.lines import GROUP_SHINGLES, SHINGLE, drop_repeated_lines, line_groups, line_report, repeated_lines, shingle_counts, similar_in_groups
from assaytrail.llm.passages import drop_repeated_passages, passage_digest
from assaytrail.llm.simhash import keep_one_per_group, near_fingerprints, simhash_groups


def _words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: exact and near copies, a passage that many share, repeats in one text, and odd texts."""
    rng = random.Random(5)
    passage, base = _words(rng, 70), _words(rng, 300)
    texts = []
    for i in range(60):
        words = _words(rng, rng.randrange(0, 200))
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        if i % 7 == 0:
            words = list(base)
            words[rng.randrange(300)] = f"changed{i}"
        texts.append("\n".join(" ".join(words[a : a + 40]) for a in range(0, len(words), 40)))
    texts += [texts[0], texts[1], None, "", " \n ", "a " * 400, "a " * 300, "b c"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    rows = [(i, t, "x", 1) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, segment string, component int").repartition(4)


def _expected_passages(corpus, window=50):
    first, out = {}, {}
    for doc_id, text in corpus:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_passages_equal_brute_force(docs, corpus):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_digest(docs).collect()}
    expected = _expected_passages(corpus)
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_crowded_anchors_give_the_same(docs, corpus):
    found = {r.doc_id: (r.n_words, r.n_removed) for r in drop_repeated_passages(docs, anchor_segments=1).collect()}
    assert found == {k: v[:2] for k, v in _expected_passages(corpus).items()}


def test_no_index_holds_a_crowded_passage(spark, monkeypatch):
    """Made-up documents share 60 words between words of their own."""
    rng, sizes, apply = random.Random(9), [], GroupedData.applyInArrow
    passage = _words(rng, 60)
    texts = [" ".join([*_words(rng, 40), *passage, *_words(rng, 40)]) for _ in range(200)]

    def measured(self, *args):
        sizes.append(self._df.groupBy("shard").agg(F.sum(F.length("content")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return apply(self, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", measured)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in drop_repeated_passages(rows, anchor_segments=20).collect()}
    assert found == {k: v[1] for k, v in _expected_passages(list(enumerate(texts))).items()}
    assert len(sizes) == 1 and sizes[0] < 20 * 100 * len(" ".join(passage)) / 60


def test_rows_with_one_id_keep_their_words(spark):
    text = " ".join(map(str, range(80)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(rows).collect()) == [(0, 0), (1, 80), (1, 80)]


def _expected_lines(corpus, similarity=0.8):
    lines = [(d, i, x) for d, t in corpus for i, x in enumerate((t or "").encode().split(b"\n")) if x.strip()]
    texts = sorted({x for *_, x in lines})
    sets = [{x[i : i + SHINGLE] for i in range(max(1, len(x) - SHINGLE + 1))} for x in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both >= similarity * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    group, seen, gone = {x: find(i) for i, x in enumerate(texts)}, set(), {}
    for d, i, x in lines:
        if group[x] in seen:
            gone.setdefault(d, []).append(i)
        seen.add(group[x])
    return gone


def test_lines_equal_brute_force(docs, corpus):
    found = {r.doc_id: r.removed for r in line_report(docs).collect()}
    expected = _expected_lines(corpus)
    assert set(found) == {d for d, _ in corpus}
    wanted = {(d, i) for d, lines in expected.items() for i in lines}
    got = {(d, i) for d, lines in found.items() for i in lines}
    # Nothing may go without cause; banding may miss a few links near the threshold.
    assert got <= wanted and len(got) >= 0.95 * len(wanted) > 20


def _edited(rng, line, edits):
    line = list(line)
    for at in rng.sample(range(len(line)), edits):
        line[at] = rng.choice("0123456789")
    return "".join(line)


@pytest.mark.parametrize("group_shingles", [GROUP_SHINGLES, 20_000])
def test_copies_with_edits_of_their_own_all_go(spark, group_shingles):
    """Made-up copies are like their original, but seldom like each other; the original comes late."""
    rng = random.Random(4)
    original = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(200))
    lines = [_edited(rng, original, 16 // SHINGLE) for _ in range(600)]
    lines.insert(400, original)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(5)
    expected = _expected_lines(list(enumerate(lines)))
    assert len(expected) == 600
    assert len(repeated_lines(rows, group_shingles=group_shingles).collect()) >= 0.98 * len(expected)


def test_short_lines_with_one_edit_go(spark):
    """Made-up lines of 40 to 70 bytes, each followed by a copy with one other character."""
    rng = random.Random(6)
    lines = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n)) for n in range(40, 71) for _ in range(5)]
    texts = [f"{x}\n{_edited(rng, x, 1)}" for x in lines]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(r.removed == [1] for r in line_report(rows).collect()) >= 0.98 * len(lines)


def test_shingles_are_counted_once():
    lines = [b"a", b"abc", b"abcd", b"ab" * 300, b"\0\0\0\0\0", "äöü äöü äöü".encode(), bytes(range(33, 120)) * 2]
    ends = np.cumsum([len(x) for x in lines])
    found = shingle_counts(np.frombuffer(b"".join(lines), np.uint8), np.append(0, ends[:-1]), ends)
    assert found.tolist() == [len({x[i : i + SHINGLE] for i in range(max(1, len(x) - SHINGLE + 1))}) for x in lines]


def test_groups_do_not_depend_on_batches(spark, docs):
    """Lines under one key meet even if they reach a task in different batches."""
    whole = {tuple(r) for r in line_groups(docs, 0.8).collect()}
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        assert {tuple(r) for r in line_groups(docs, 0.8).collect()} == whole and len(whole) > 20
    finally:
        spark.conf.set(name, before)


def test_comparing_lines_takes_the_time_of_a_few_sorts():
    """Made-up lines in pairs, half of them alike; the yardstick is one sort of as many numbers as there are bytes."""
    rng = random.Random(8)
    lines = [" ".join(_words(rng, 50)) for _ in range(1500)]
    lines[1::4] = [_edited(rng, x, 2) for x in lines[::4]]
    contents, group = [x.encode() for x in lines], np.arange(1500) // 2
    numbers = np.random.default_rng(8).integers(0, 1 << 62, sum(map(len, contents)))

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    assert len(similar_in_groups(contents, group, 0.8)[0]) == 375
    compare = min(seconds(lambda: similar_in_groups(contents, group, 0.8)) for _ in range(3))
    assert compare < 8 * min(seconds(lambda: np.sort(numbers)) for _ in range(3))


def test_cut_text_keeps_columns_and_rows(docs, corpus):
    out = drop_repeated_lines(docs)
    removed = {r.doc_id: r.removed for r in line_report(docs).collect()}
    assert out.columns == docs.columns
    texts = dict(corpus)
    for r in out.collect():
        lines = None if texts[r.doc_id] is None else texts[r.doc_id].split("\n")
        assert r.text == (lines and "\n".join(x for i, x in enumerate(lines) if i not in removed[r.doc_id]))


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_brute_force(docs, corpus):
    prints = {d: _fingerprint(t) for d, t in corpus}
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_groups(docs).collect()}
    assert found == {d: (prints[d], root[d]) for d in prints}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_different_texts_stay_without_ids_of_their_own(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(_words(rng, 40)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, d), (9, a)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (7, c), (7, d)])


@pytest.mark.parametrize("most_bits", [0, 1, 3, 5])
def test_no_close_fingerprints_are_missed(spark, most_bits):
    rng = np.random.default_rng(most_bits)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63, 60)}
    for x in list(prints):
        for bits in range(1, 7):
            flipped = (x % 2**64) ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
            prints.add(flipped - 2**64 if flipped >> 63 else flipped)
    nodes = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(x, i) for i, x in nodes.items()], "fingerprint long, node long")
    found = {tuple(sorted((r.a, r.b))) for r in near_fingerprints(rows, most_bits).collect()}
    close = {(i, j) for j in nodes for i in range(j) if ((nodes[i] ^ nodes[j]) % 2**64).bit_count() <= most_bits}
    assert found == close


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, (7, 3), (3, 9), (5, 5), (9, 7)], "a long, b long").repartition(5)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 3: 3, 7: 3, 9: 3}
    assert connected_components(links.where("a < 0")).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for job in (passage_digest, line_report, drop_repeated_lines, simhash_groups, keep_one_per_group):
        assert job(empty).count() == 0
