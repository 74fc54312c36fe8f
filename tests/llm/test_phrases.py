"""Phrase mining against a plain count of all runs of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from assaytrail.llm import phrases
from assaytrail.llm.hash_filter import build_filter
from assaytrail.llm.phrases import Trie, frequent_keys, frequent_runs, frequent_words, mine_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(docs, least, keep):
    runs, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                runs[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in runs.items():
        frequent, around, rows = {p: a for p, a in count.items() if a >= least and len(p) > 1}, Counter(), []
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a)
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:keep], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def mined(spark, docs, least, keep):
    rows = spark.createDataFrame([(lang, text, i, "n") for i, (lang, text) in enumerate(docs)], "lang string, text string, w1 int, n string")
    return sorted(tuple(r) for r in mine_phrases(rows, least, keep).collect())


@pytest.mark.parametrize("in_one_trie", [20, 1_000_000])
def test_equals_a_plain_count(spark, monkeypatch, in_one_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", in_one_trie)
    draw = random.Random(3)
    stock = ["of the", "New York", "as far as I know", "éa éa", "a\tb  c", "end. Start", "one\ntwo", "x,y"] + [f"w{i}" for i in range(40)]
    docs = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(stock, k=draw.choice([2, 40, 200])))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", "word"), ("de", "ganz allein"), ("en", "as far as I know " * 5000)] + docs[:20]
    expected = plain_phrases(docs, 8, 60)
    assert len(expected) > 70
    assert mined(spark, docs, 8, 60) == expected


def test_empty_table_and_no_frequent_phrase(spark):
    assert mined(spark, [], 2, 10) == []
    assert mined(spark, [("en", "a b c"), (None, None)], 2, 10) == []


def test_words_of_a_phrase_move_only_if_its_parts_are_frequent(spark):
    docs = spark.createDataFrame([("a b. b c. c d. x y z. " * 3 + "a b c d",)], "text string")
    allowed = {1: build_filter(frequent_words(docs, 3).select("w1"))}
    for size in (2, 3):
        allowed[size] = build_filter(frequent_keys(docs, 3, size, allowed[size - 1]).select("key"))
    sizes = [sum(w != 0 for w in row[:4]) for row in frequent_runs(docs, 1, allowed).collect()]
    assert sorted(sizes) == [2, 2, 2, 2, 2, 3]  # a b c d and its parts of three words occur once


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    table = np.unique(draw.integers(1, 300, (5000, 4)).astype(np.uint64), axis=0)
    table[::3, 2:] = 0
    table[1::7, 3] = 0
    table = np.unique(table, axis=0)
    trie = Trie(table)
    for row, phrase in enumerate(table[:800]):
        words = phrase[phrase != 0]
        found = [p for at, ps in trie.walk(words, np.arange(len(words))[::-1]) for a, p in zip(at, ps) if a == 0]
        expected = [i for n in range(1, 5) for i in np.flatnonzero((table == np.append(words[:n], np.zeros(4 - len(words[:n]), np.uint64))).all(1)) if n <= len(words)]
        assert found == expected and row in found
