"""Vector search, source mixing, language identification, scoring and the pipeline."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assaytrail.llm.exact_search import exact_top_k
from assaytrail.llm.language import languages_of_held_out, learn_languages, predict_languages
from assaytrail.llm.language_model import learn_vocabulary, score_texts, train
from assaytrail.llm.mixing import mix_sources, source_targets, take_mix
from assaytrail.llm.near_search import PROJECTED, chi_square_limit, index_rows, near_neighbours, search_index


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in clusters, with copies, a shorter and a longer one, and rows that can't take part."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 16))
    rows = [(i, (centers[i % 12] + 0.4 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(2000)]
    rows += [(2000 + i, rows[0][1]) for i in range(300)]
    odd = [(5001, None), (5002, []), (5003, [None] * 16), (5100, [float("nan")] * 16), (None, rows[1][1])]
    rows += [(5200, [1.0]), (5300, [*rows[2][1], 0.5])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, rank int")
    return [(i, v + [0.0] * (17 - len(v))) for i, v in rows], frame.repartition(3)


def _nearest(matrix, ids, every, k):
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        scores = (matrix[q] * matrix).sum(1)
        others = np.flatnonzero(ids != ids[q])
        out[int(ids[q])] = [int(ids[i]) for i in others[np.lexsort((ids[others], -scores[others]))[:k]]]
    return out


def _found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search_equals_brute_force(vectors):
    rows, frame = vectors
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    assert _found(exact_top_k(frame)) == _nearest(np.floor(1024 * matrix), ids, 100, 10)


def test_near_search_recall(vectors):
    rows, frame = vectors
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    expected, found = _nearest(matrix, ids, 20, 20), _found(near_neighbours(frame))
    assert set(found) == set(expected)
    assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_near_search_recall_on_stored_embeddings(spark):
    frame = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/embeddings.parquet")
    rows = frame.orderBy("vec_id").collect()
    matrix, ids = np.array([r["embedding"] for r in rows], float), np.array([r["vec_id"] for r in rows])
    expected, found = _nearest(matrix, ids, 20, 20), _found(near_neighbours(frame))
    assert expected.keys() == found.keys()
    met = sum(len(set(expected[q]) & set(found[q])) for q in expected)
    assert met >= 0.9 * sum(map(len, expected.values()))


def test_few_or_no_vectors(spark, vectors):
    _, frame = vectors
    few = frame.where("vec_id in (0, 1, 2)")
    assert _found(exact_top_k(few)).keys() == {0} and len(_found(near_neighbours(few))[0]) == 2
    assert exact_top_k(frame.where("vec_id < 0")).count() == near_neighbours(frame.where("vec_id < 0")).count() == 0


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 60), f"s{min(i % 12, 5)}") for i in range(3000)]
    rows += [(9000, None, "s1"), (9001, "two words", None), (9002, "three more words", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_targets(sources):
    rows = mix_sources(sources).collect()
    assert len(rows) == 3003
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 60 for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = mix_sources(sources.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5: `a` and the NULL source stop at twice their size, `b` and `c` share the rest 2 to 1.
    left = 1.5 * 2510 - 20 - 1000
    assert found == pytest.approx({"a": 20, None: 1000, "b": left * 2 / 3, "c": left / 3})


def test_mixed_rows(sources):
    copies = {r.doc_id: r.copies for r in mix_sources(sources).collect()}
    mixed = take_mix(sources.withColumn("copies", F.lit("own")))
    assert mixed.columns == [*sources.columns, "copies"]
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({d: n for d, n in copies.items() if n})
    assert take_mix(sources.where("doc_id < 0")).count() == 0


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_languages(documents):
    rows = languages_of_held_out(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95
    assert np.mean([r.rejected for r in rows]) <= 0.03
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_a_language(spark, documents):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "the " * 50)], "doc_id long, text string")
    found = {r.doc_id: r for r in predict_languages(rows.withColumn("score", F.lit(9)), learn_languages(documents)).collect()}
    assert [found[i].lang_pred == "und" and found[i].rejected for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert {r.lang_pred for r in predict_languages(rows, {}).collect()} == {"und"}
    assert learn_languages(documents.where("lang is null")) == {}


def test_base_scores_equal_counts(spark):
    texts = ["The cat the dog", "a cat", None, "", "unseen words here"]
    rows = spark.createDataFrame([(i, t, i == 4) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    split = [[*(t or "").lower().split(), "<end>"] for t in texts]
    counts = Counter(w for t in split[:4] for w in t)
    n, v = counts.total(), len(counts)
    for r in score_texts(rows).collect():
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert math.isfinite(r.score) and r.score < 0


def test_model_beats_word_counts(documents):
    rows = documents.withColumn("held_out", F.col("doc_id") % 5 == 0)
    total = score_texts(rows).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_model_is_normalised_and_learns():
    pairs = np.full((20, 20), 1.0)
    pairs[np.arange(20), (np.arange(20) + 1) % 20] = 500
    table = train(pairs)
    assert (10**table).sum(1) == pytest.approx(np.ones(20))
    assert (table.argmax(1) == (np.arange(20) + 1) % 20).all()


def test_scores_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    assert [r.train_tokens for r in score_texts(rows).collect()] == [0]
    assert score_texts(rows.where("doc_id < 0")).count() == 0


def test_pipeline_stages(spark, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == documents.columns, name
        docs = spark.createDataFrame(kept.collect(), documents.schema)
        assert docs.count() > 0.5 * documents.count(), name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert pieces.where("start = 0").count() == docs.count()


def test_scores_are_finite_without_training_texts(spark):
    counts = spark.createDataFrame([], "word long, n long")
    vocabulary = learn_vocabulary(counts)
    assert np.isfinite(vocabulary.class_total).all() and (vocabulary.n, vocabulary.distinct) == (0, 0)


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(30)]
    df = spark.createDataFrame(rows + rows[:5] + [(31, [3e20, 1.0])], "vec_id long, embedding array<double>")
    for found in (exact_top_k(df, k=10, query_every=100), near_neighbours(df.where("vec_id < 31"), k=10, query_every=100)):
        ids = [r.vec_id for r in found.orderBy("rank").collect()]
        assert len(ids) == len(set(ids)) == 10


def test_queries_pass_over_the_rows_in_groups():
    rng = np.random.default_rng(5)
    reads = []

    class Counted(np.ndarray):
        """Notes how many rows each look-up of positions fetches."""

        def __getitem__(self, key):
            if isinstance(key, np.ndarray) and self.ndim == 2:
                reads.append(len(key))
            return super().__getitem__(key)

    rows = rng.normal(size=(3000, 16))
    rows[2500:] = rows[7]  # equal vectors
    longest, limit = np.sqrt((rows**2).sum(1)).max(), chi_square_limit(0.95)
    ids, indexed = index_rows(np.arange(3000), rows, longest)
    asked = ids % 20 == 0
    query_ids, queries = ids[asked], indexed[asked, :-PROJECTED]
    none = np.full(len(queries), -np.inf)
    at, found, scores, checked = search_index(query_ids, queries, none, ids, indexed.view(Counted), 20, longest, limit)
    assert 0 < sum(reads) < 0.5 * checked.sum()
    best = _nearest(rows, np.arange(3000), 20, 20)
    assert np.mean([len(set(found[at == i]) & set(best[q])) / 20 for i, q in enumerate(query_ids)]) >= 0.9
    assert np.allclose(scores, (rows[query_ids[at]] * rows[found]).sum(1))
