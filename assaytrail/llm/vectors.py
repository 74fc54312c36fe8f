"""Vectors in blocks: the unit in which a stated set of queries meets all rows.

A block holds up to `BLOCK` vectors as one row: their ids and one matrix. Every
task of a search then compares one block of candidates with one block of
queries, in bounded memory, and only block rows are ever paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
_BLOCK_COLUMNS = "ids binary, matrix binary"


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id long, vector array<double>) of rows that have both, without NULL, NaN or infinite components.

    Shorter vectors are filled up with zeros to the longest one, which leaves all inner products as they are.
    Of several rows with the same id, the one with the greatest vector counts. There are no more partitions than
    full blocks: in small ones every query would meet many small blocks and bring as many lists of neighbours.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & finite
    )
    count, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    whole = usable.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")).otherwise(filled))
    return whole.groupBy("id").agg(F.max("vector").alias("vector")).coalesce(count // BLOCK + 1)


def to_blocks(vectors: DataFrame, convert: Callable[[np.ndarray], np.ndarray] = lambda m: m) -> DataFrame:
    """Blocks (ids, matrix) of (id, vector); `convert` changes each matrix of doubles before it is stored."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                ids = np.asarray(part.column("id"))
                matrix = convert(np.asarray(part.column("vector").flatten()).reshape(len(ids), -1))
                yield pa.RecordBatch.from_pydict(
                    {"ids": pa.array([ids.tobytes()], pa.binary()), "matrix": pa.array([matrix.tobytes()], pa.binary())}
                )

    return vectors.mapInArrow(collect, _BLOCK_COLUMNS)


def search_blocks(
    candidates: DataFrame, queries: DataFrame, search: Callable, dtype: type, k: int, score_type: str
) -> DataFrame:
    """The `k` best candidates of every query: query_id, rank, vec_id, score, ties to the smaller vec_id.

    `search(query_ids, query_matrix, candidate_ids, candidate_matrix)` returns
    (query row, candidate id, score) arrays with at least the `k` best of the
    pair of blocks for each query; a query's own row must not be among them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c, x, q, y = (np.frombuffer(batch.column(i)[row].as_buffer(), t) for i, t in enumerate((np.int64, dtype) * 2))
                at, ids, scores = search(q, y.reshape(len(q), -1), c, x.reshape(len(c), -1))
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(q[at]), "vec_id": pa.array(ids), "score": pa.array(scores)})

    pairs = candidates.crossJoin(queries.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")))
    found = pairs.mapInArrow(compare, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_of_row(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` highest scores (all, if fewer), highest first, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
