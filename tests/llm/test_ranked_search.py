"""Ranked search against a plain ranking of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from assaytrail.llm import ranked_search
from assaytrail.llm.ranked_search import rank_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs, queries, k=10):
    held = [(i, Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in docs]
    filled, words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for doc_id, terms in held:
            m = 25 + 75 * sum(terms.values()) * filled // max(words, 1)
            score = 0
            for t, n in Counter(TERMS.findall((text or "").translate(LOWER))).items():
                if terms[t]:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
                    score += n * weight * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, queries):
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    return sorted((tuple(r) for r in rank_documents(docs, queries).collect()), key=str)


@pytest.mark.parametrize("small_trees", [False, True])
def test_equals_a_plain_ranking(spark, monkeypatch, small_trees):
    if small_trees:  # several trees and several blocks of queries
        monkeypatch.setattr(ranked_search, "TREE", 64)
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 256)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(4000)] + ["Éa", "éa", "A-b", "x_y", "ABC", "abc"] * 9
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 30, 90])))) for i in range(700)]
    docs += [(700 + i, docs[i][1]) for i in range(0, 60, 3)]  # ties
    docs += [(900, None), (901, ""), (902, " .,;"), (903, " ".join(draw.choices(words, k=60_000)))]
    queries = [(i, " ".join(draw.choices(words, k=draw.choice([1, 4, 25])))) for i in range(60)]
    queries += [(60, docs[3][1]), (61, None), (62, ""), (63, "unknownword"), (64, "w1 w1 w1 w2")]
    assert ranked(spark, docs, queries) == plain_ranking(docs, queries)


def test_odd_rows(spark):
    docs = [(1, "red fox"), (1, "red fox"), (2, "red"), (None, "red red"), (3, "blue")]
    queries = [(1, "fox"), (1, "fox"), (None, "blue")]
    # A document without an id doesn't count; a repeated row is a document of its own.
    assert ranked(spark, docs, queries) == plain_ranking([d for d in docs if d[0]], queries)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, [(1, "a")], []) == []
