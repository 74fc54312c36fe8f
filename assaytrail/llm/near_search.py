"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few Gaussian dimensions. The squared projected
distance of two points over their squared true distance follows a chi-square
law, so a query can check its projected neighbours in order, nearest first,
until a better one would, with a stated probability, have been met.

Inner products become distances by one more dimension that brings all vectors
to the length of the longest one; queries get 0 there.

The index is a table of blocks, each in the order of its own kd-tree. A query
searches the block that it lies in first; the score of its k-th neighbour there
is a bound that lets it skip most of the other blocks' points.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.vectors import BLOCK, search_blocks, to_blocks, usable_vectors
from assaytrail.session import stage_table

#: Projected dimensions (even, for a closed form of the chi-square law), and rows in a leaf of the tree.
PROJECTED, LEAF = 24, 64
#: Neighbours that a query checks before it tests whether to stop; each further run is twice as long.
FIRST_RUN = 256
#: Queries that go through the rows together; they are neighbours in the tree, so they need much the same leaves.
TOGETHER = 16


def chi_square_limit(p: float, degrees: int = PROJECTED) -> float:
    """The value that a chi-square variable with an even number of degrees exceeds with probability 1 - p."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - np.exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def projection(width: int) -> np.ndarray:
    """Gaussian axes for vectors of `width` components and the one that evens out their lengths."""
    return np.random.default_rng(0).standard_normal((width + 1, PROJECTED))


def tree_order(points: np.ndarray) -> np.ndarray:
    """Row order of a kd-tree whose leaves are the runs of `LEAF` rows: halves split at the median of the widest axis."""
    order, open_runs = np.arange(len(points)), [(0, len(points))]
    while open_runs:
        a, b = open_runs.pop()
        if b - a > LEAF:
            middle = a + LEAF * max(1, round((b - a) / 2 / LEAF))
            run = order[a:b]
            axis = np.ptp(points[run], axis=0).argmax()
            order[a:b] = run[np.argpartition(points[run, axis], min(middle - a, b - a - 1))]
            open_runs += [(a, middle), (middle, b)] if middle < b else []
    return order


def index_rows(ids: np.ndarray, rows: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows in the order of their kd-tree, with the projected point behind each row's components."""
    axes = projection(rows.shape[1])
    lifted = np.sqrt(np.maximum(longest**2 - (rows**2).sum(1), 0))
    points = rows @ axes[:-1] + lifted[:, None] * axes[-1]
    order = tree_order(points)
    return ids[order], np.hstack([rows, points])[order]


def search_index(query_ids, queries, floors, ids, indexed, k: int, longest: float, limit: float):
    """(query row, id, score, rows checked) of the `k` nearest rows found for each query by inner product.

    Neither a query's own id nor a score below its floor is among them. Rows of a query lie together, best first;
    `rows checked` is one number for each query.
    """
    rows, points = indexed[:, :-PROJECTED], np.ascontiguousarray(indexed[:, -PROJECTED:])
    edges = np.arange(0, len(ids), LEAF)
    low, high = np.minimum.reduceat(points, edges), np.maximum.reduceat(points, edges)
    squares = (points**2).sum(1)
    lengths = np.sqrt((queries**2).sum(1))
    scale = longest / lengths  # queries as long as the longest row: the order stays
    slack = 1e-12 * longest * lengths  # products of whole runs differ from single ones in the last digits
    asked = (queries * scale[:, None]) @ projection(rows.shape[1])[:-1]
    checked = np.zeros(len(queries), np.int64)
    found_at, found_ids, found_scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]

    def reach(i: int, score: float) -> float:
        """The greatest squared projected distance at which query `i` can still expect a row with a better score."""
        return limit * max(2 * longest**2 - 2 * scale[i] * (score - slack[i]), 0) + 1e-9 * longest**2

    for begin in range(0, len(queries), TOGETHER):
        group = range(begin, min(begin + TOGETHER, len(queries)))
        leaves = np.zeros(len(edges), bool)
        for i in group:
            gap = np.maximum(np.maximum(low - asked[i], asked[i] - high), 0)
            leaves |= (gap**2).sum(1) <= reach(i, floors[i])
        at = np.flatnonzero(np.repeat(leaves, LEAF)[: len(ids)])
        ids_at = ids[at]
        apart_of_group = squares[at] - 2 * (asked[group] @ points[at].T) + (asked[group] ** 2).sum(1)[:, None]
        scores_of_group = queries[group] @ rows[at].T  # one pass over the rows for the whole group

        for i, apart, scores in zip(group, apart_of_group, scores_of_group):
            query, floor, within = queries[i], floors[i], reach(i, floors[i])
            near = (apart <= within) & (ids_at != query_ids[i])
            apart, scores = apart[near], scores[near]
            ranked, run, met = np.sort(apart), FIRST_RUN, np.zeros(len(apart), bool)
            while checked[i] < len(ranked) and ranked[checked[i]] <= within:
                checked[i] = min(checked[i] + run, np.searchsorted(ranked, within, "right"))
                met = apart <= ranked[checked[i] - 1]
                better = scores[met & (scores >= floor)]
                if len(better) >= k:
                    floor = np.partition(better, -k)[-k]
                    within = reach(i, floor)
                run *= 2
            best = at[near][met & (scores >= floor - slack[i])]
            exact = (rows[best] * query).sum(1)  # the same for equal vectors, wherever they stand
            order = np.lexsort((ids[best], -exact))[:k]
            found_at.append(np.full(len(order), i))
            found_ids.append(ids[best[order]])
            found_scores.append(exact[order])
    return np.concatenate(found_at), np.concatenate(found_ids), np.concatenate(found_scores), checked


def near_neighbours(rows: DataFrame, k: int = 20, query_every: int = 20, certainty: float = 0.95) -> DataFrame:
    """The `k` rows of `rows` (vec_id, embedding) found nearest to each query by inner product.

    Queries are the rows whose vec_id is divisible by `query_every`; their own id
    is no candidate. A query stops when a row as near as its k-th would have been
    met with probability `certainty`. Columns: query_id, rank (from 1), vec_id,
    score (the exact inner product); ties go to the smaller vec_id. Rows without
    an id, or whose vector is NULL, empty, zero or has a NULL or non-finite
    component, take no part. Every other row is indexed; of rows with the same id,
    the one with the greatest vector.
    """
    vectors = usable_vectors(rows, "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, limit = vectors.agg(F.max(norm)).first()[0] or 1.0, chi_square_limit(certainty)

    def block_row(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"ids": pa.array([ids.tobytes()], pa.binary()), "matrix": pa.array([matrix.tobytes()], pa.binary())}
        )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), np.int64)
                yield ids, np.frombuffer(batch.column("matrix")[i].as_buffer(), np.float64).reshape(len(ids), -1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in read_blocks(batches):
            yield block_row(*index_rows(ids, matrix, longest))

    def ask_own_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of queries, with the score of the k-th neighbour in each one's own block behind its components."""
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for ids, indexed in read_blocks(batches):
            chosen = ids % query_every == 0
            query_ids, queries = ids[chosen], indexed[chosen, :-PROJECTED]
            floors = np.full(len(queries), -np.inf)
            at, _, scores, _ = search_index(query_ids, queries, floors, ids, indexed, k, longest, limit)
            found = np.bincount(at, minlength=len(queries))
            full = found == k
            floors[full] = scores[np.cumsum(found)[full] - 1]
            waiting.append((query_ids, np.column_stack([queries, floors])))
            if sum(len(x) for x, _ in waiting) >= BLOCK:
                yield block_row(*map(np.concatenate, zip(*waiting)))
                waiting = []
        if sum(len(x) for x, _ in waiting):
            yield block_row(*map(np.concatenate, zip(*waiting)))

    def search(query_ids, queries, ids, indexed):
        return search_index(query_ids, queries[:, :-1], queries[:, -1], ids, indexed, k, longest, limit)[:3]

    columns = "ids binary, matrix binary"
    index = stage_table(to_blocks(vectors).mapInArrow(build, columns), "vector-index")
    queries = stage_table(index.mapInArrow(ask_own_block, columns), "vector-queries")
    return search_blocks(index, queries, search, np.float64, k, "double")
