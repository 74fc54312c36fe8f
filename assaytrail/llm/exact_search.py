"""Exact top-k search by term-at-a-time accumulation over integer vectors.

A component is a term, and a block's postings list for each term the rows that
have it with their weights. A query's terms are taken one after the other: each
adds its weighted postings to a dense array of scores. Nothing is pruned, so
the result is exact; the best of each block are merged by Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.vectors import best_of_row, search_blocks, to_blocks, usable_vectors

#: Queries whose dense score arrays are held at once.
QUERIES_AT_ONCE = 64
LARGEST = 1_000_000


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products (queries by rows) of two integer matrices, one term at a time."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(rows.shape[1]):
        asking, posted = np.flatnonzero(queries[:, term]), np.flatnonzero(rows[:, term])
        weights = rows[posted, term]
        for q in asking:
            if len(posted) == len(rows):
                scores[q] += queries[q, term] * weights
            else:
                scores[q, posted] += queries[q, term] * weights
    return scores


def exact_top_k(rows: DataFrame, k: int = 10, scale: int = 1024, query_every: int = 100) -> DataFrame:
    """The `k` rows of `rows` (vec_id, embedding) with the highest scores for each query.

    Components x count as floor(`scale` * x); a score is the integer inner
    product. Queries are the rows whose vec_id is divisible by `query_every`;
    their own id is no candidate. Columns: query_id, rank (from 1), vec_id,
    score; ties go to the smaller vec_id. Rows without an id, or whose vector is
    NULL, empty or has a NULL or non-finite component, take no part, nor do those
    with a component of a million or more, whose scores would pass 64 bits. Of rows
    with the same id, the one with the greatest vector counts.
    """

    def search(query_ids, queries, ids, matrix):
        at, found, scores = [], [], []
        for a in range(0, len(query_ids), QUERIES_AT_ONCE):
            for q, row in enumerate(accumulate(queries[a : a + QUERIES_AT_ONCE], matrix), a):
                others = np.flatnonzero(ids != query_ids[q])
                best = others[best_of_row(row[others], ids[others], k)]
                at.append(np.full(len(best), q)), found.append(ids[best]), scores.append(row[best])
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)

    vectors = usable_vectors(rows, "vec_id", "embedding").where(F.forall("vector", lambda x: F.abs(x) < LARGEST))

    def whole(matrix: np.ndarray) -> np.ndarray:
        return np.floor(scale * matrix).astype(np.int64)

    queries = vectors.where(F.col("id") % query_every == 0)
    return search_blocks(to_blocks(vectors, whole), to_blocks(queries, whole), search, np.int64, k, "long")
