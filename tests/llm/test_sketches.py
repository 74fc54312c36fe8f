"""Subtractable fingerprints against the paragraphs themselves."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from assaytrail.llm.sketches import PARAGRAPH, compare_editions, peel, subtract, table


def plain_editions(docs):
    """(doc_id, n_chars, edited hash, near_edited, near_next) by comparing sets of paragraphs."""
    docs = sorted({(i is not None, i or 0, t or "") for i, t in docs})
    out = []

    def paragraphs(text):
        return set(re.findall(PARAGRAPH, text))

    def near(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    for at, (has_id, doc_id, text) in enumerate(docs):
        after, quarter = docs[(at + 1) % len(docs)][2], len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        own = paragraphs(text)
        out.append(
            (doc_id if has_id else None, len(text), hashlib.sha256(edited.encode()).hexdigest(), near(own, paragraphs(edited)), near(own, paragraphs(after)))
        )
    return out


def editions(spark, docs):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, k1 string, next int")
    return compare_editions(rows).toPandas()


def test_equals_a_comparison_of_paragraphs(spark):
    draw = random.Random(7)

    def sentence():
        return " ".join(draw.choices(["ab", "cdé", "𝔘x", "fgh", "i"], k=draw.randint(3, 40))) + draw.choice([". ", "!\n", "\n\n"])

    docs = [(i, "".join(sentence() for _ in range(draw.choice([1, 4, 15, 60])))) for i in range(0, 600, 5)]
    docs += [(601, None), (602, ""), (603, "abc"), (604, docs[3][1]), (605, docs[3][1]), (606, "same\n" * 3000)]
    docs += [(607, "".join(sentence() for _ in range(6000))), (608, "x" * 300_000)]
    found = editions(spark, docs).sort_values("doc_id")
    rows = zip(found.doc_id, found.n_chars, found.edited_sha256, found.near_edited.round(12), found.near_next.round(12))
    assert list(rows) == [(i, n, h, round(e, 12), round(x, 12)) for i, n, h, e, x in plain_editions(docs)]
    prints = found.set_index("doc_id").fingerprint
    assert prints[604] == prints[605] == prints[15] and prints[601] == prints[602]
    assert prints.nunique() == len(prints) - 3


def test_odd_rows(spark):
    found = editions(spark, [(1, "a\nb"), (1, "a\nb"), (1, "c"), (None, "d"), (None, "d")])
    assert len(found) == 5 and len(found.drop_duplicates()) == 3
    alone = editions(spark, [(7, "one\ntwo\nsix")])
    assert alone.near_next.tolist() == [1.0]  # the next document is the first one again
    assert len(editions(spark, [])) == 0


def test_peeling_recovers_or_gives_up(spark):
    a, b = (F.transform(F.sequence(F.lit(low), F.lit(high)), lambda x: F.xxhash64(x)) for low, high in ((1, 40), (4, 42)))
    few = peel(subtract(table(a, 8), table(b, 8)), 8)
    many = peel(subtract(table(a, 4), table(F.array().cast("array<bigint>"), 4)), 4)
    assert spark.range(1).select(few, many).first()[:] == (5, None)
