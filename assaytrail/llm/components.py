"""Connected components of a link table, by union-find that runs in tasks and meets in rounds.

Each task joins the links it holds in a local union-find and passes on one link
per node, to the smallest node it knows. Rounds of large-star and small-star
steps then hang every node on the smallest node of its component. Links are
only ever grouped with partial aggregates, and each round is written to the
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.session import stage_table

#: Links that a task joins at once.
LINKS_AT_ONCE = 1_000_000


def smallest_of_group(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) over the links a-b."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node, from links (a long, b long) without NULLs.

    `component` is the smallest node reachable. Nodes without links, or linked
    to themselves alone, don't appear; no links give no rows.
    """

    def join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, np.int64)
        for batch in batches:
            a, b = np.concatenate([a, np.asarray(batch.column(0))]), np.concatenate([b, np.asarray(batch.column(1))])
            if len(a) >= LINKS_AT_ONCE:
                yield forest(a, b)
                a = b = np.zeros(0, np.int64)
        yield forest(a, b)

    def forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        node, root = smallest_of_group(a, b)
        far = node != root
        return pa.RecordBatch.from_pydict({"a": pa.array(node[far]), "b": pa.array(root[far])})

    pairs = links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(join_locally, "a long, b long")
    pairs = stage_table(pairs, "component-links")  # a > b throughout
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Large star: every larger neighbour of a node hangs on the smallest one.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: a node and its smaller neighbours hang on the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        pairs = stage_table(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "component-links")
        new = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        state = new
