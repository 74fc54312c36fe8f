"""Ranked lexical search for a set of query texts at once, by two trees.

A document's weight for a term grows with its occurrences and falls with the
document's length; a query's weight for it is its rarity. The score is their
inner product. Documents and queries form trees whose nodes hold the greatest
weight below them for each term, so the product of two nodes bounds the scores of
all pairs below. A pair of nodes is dropped when that bound is under the weakest
score that any of its queries would still take; all results are exact.

Only terms that occur in a query matter. A bitmap of fixed size picks them out of
the texts, and blocks of documents then meet blocks of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.llm.hash_filter import build_filter, passes
from assaytrail.llm.text import slices, span_hashes, text_bytes, word_spans
from assaytrail.session import stage_table

#: Documents in a leaf, leaves under a node, and documents whose tree is held at once.
LEAF, FANOUT, TREE = 16, 8, 2048
#: Queries in a leaf, and terms of all queries in one block (more only if one query has them; short ones count as `SHORT`).
QUERY_LEAF, BLOCK_TERMS, SHORT = 8, 16_384, 64
#: Cells of a dense array (documents or nodes by query terms) that is held at once.
CELLS = 1 << 23
#: Bytes to term bytes: A-Z are lower-cased, ASCII other than letters and digits separates.
_FOLD = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_FOLD[65:91] += 32
_EXACT = 2**53  # whole numbers up to here are exact as doubles


def text_terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, text, count, sizes): each text's distinct terms, by term and text, and all its terms with repeats.

    Terms are 64-bit hashes; those that `wanted` (a bitmap) turns away are left out.
    """
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    starts, ends, first = word_spans(data, offsets)
    terms, text = span_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))
    if wanted is not None:
        keep = passes(wanted, terms)
        terms, text = terms[keep], text[keep]
    order = np.lexsort((text, terms))
    terms, text = terms[order], text[order]
    begin = np.flatnonzero(np.concatenate([np.ones(min(1, len(terms)), bool), (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])]))
    return terms[begin].view(np.int64), text[begin], np.diff(np.append(begin, len(terms))), np.diff(first)


def document_blocks(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Blocks of documents: ids and sizes, their distinct terms with the documents that hold each, and the counts."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, text, count, sizes = text_terms(part.column("text"), bitmap.value)
                distinct, held_by = np.unique(terms, return_counts=True)
                arrays = np.asarray(part.column("doc_id")), sizes, terms, text.astype(np.int32), count.astype(np.int32)
                columns = [pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])]
                columns += [pa.array([x], pa.list_(pa.int64())) for x in (distinct, held_by)]
                columns += [pa.array([x.tobytes()], pa.binary()) for x in arrays]
                yield pa.RecordBatch.from_arrays(columns, _BLOCK_NAMES)

    return docs.select("doc_id", "text").mapInArrow(collect, _BLOCK_SCHEMA)


_BLOCK_NAMES = ["filled", "words", "distinct_terms", "held_by", "ids", "sizes", "terms", "text", "count"]
_BLOCK_SCHEMA = (
    "filled long, words long, distinct_terms array<long>, held_by array<long>, "
    "ids binary, sizes binary, terms binary, text binary, count binary"
)


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, item, term, count): the terms of every query; `item` is a hash of id and text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, text, count, _ = text_terms(part.column("text"))
                rows = part.select(["item_id", "item"]).take(pa.array(text))
                yield rows.append_column("term", pa.array(terms)).append_column("count", pa.array(count))

    rows = queries.select(F.col("item_id").cast("long"), F.xxhash64("item_id", "text").alias("item"), "text")
    return rows.dropDuplicates(["item_id", "item"]).mapInArrow(collect, "item_id long, item long, term long, count long")


def query_blocks(weighted: DataFrame) -> DataFrame:
    """Queries (item, terms, weights) packed into rows of about `BLOCK_TERMS` terms: block, items, sizes, terms, weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("terms")), np.int64)
            group = np.cumsum(np.maximum(sizes, SHORT)) // BLOCK_TERMS
            for g in np.unique(group):
                part = batch.slice(int(np.searchsorted(group, g)), int((group == g).sum()))
                items, size = np.asarray(part.column("item")), sizes[group == g]
                terms, weights = (np.asarray(part.column(c).flatten()) for c in ("terms", "weights"))
                columns = [pa.array([int(np.bitwise_xor.reduce(items))])]
                columns += [pa.array([x.tobytes()], pa.binary()) for x in (items, size, terms, weights)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "items", "item_sizes", "item_terms", "weights"])

    return weighted.mapInArrow(pack, "block long, items binary, item_sizes binary, item_terms binary, weights binary")


def tree_levels(leaves: np.ndarray, fanout: int = FANOUT) -> list[np.ndarray]:
    """Coordinate maxima of all nodes, top level first; `leaves` has a row for each leaf."""
    levels = [leaves]
    while len(levels[0]) > fanout:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), fanout)))
    return levels


#: Types of the arrays in a row where documents meet queries.
_MET = (np.int64, np.int64, np.int64, np.int32, np.int32, np.int64, np.int64, np.int64, np.int64)


class Queries:
    """A block of queries with their tree and, for each, the best documents so far."""

    def __init__(self, items: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, column = np.unique(terms, return_inverse=True)
        row = np.repeat(np.arange(len(items)), sizes)
        heaviest = np.zeros(len(items), np.int64)
        order = np.argsort(weights, kind="stable")
        heaviest[row[order]] = column[order]
        turn = np.argsort(heaviest, kind="stable")  # queries that share their rarest term lie together
        place = np.empty(len(items), np.int64)
        place[turn] = np.arange(len(items))
        largest = 1_000_000 * np.bincount(row, weights).max(initial=0)
        self.kind = np.float64 if largest < _EXACT else np.int64
        self.items, self.matrix = items[turn], np.zeros((len(items), len(self.terms)), self.kind)
        self.matrix[place[row], column] = weights
        self.rarity = self.matrix.max(0, initial=0)
        self.edges = np.arange(0, len(items), QUERY_LEAF)
        self.rows_at_once = max(1, CELLS // len(self.terms))
        self.levels = tree_levels(np.maximum.reduceat(self.matrix, self.edges))
        self.scores, self.ids = np.zeros((len(items), k), np.int64), np.full((len(items), k), np.iinfo(np.int64).max)

    def weakest(self, level: int) -> np.ndarray:
        """For each node of a level, the least score that one of its queries would still take."""
        least = np.minimum.reduceat(np.maximum(self.scores[:, -1], 1), self.edges)
        for _ in range(len(self.levels) - 1 - level):
            least = np.minimum.reduceat(least, np.arange(0, len(least), FANOUT))
        return least

    def offer(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take what is better from `scores` (queries `at` by documents); equal scores go to the smaller id."""
        k = self.scores.shape[1]
        found = np.concatenate([self.ids[at], np.broadcast_to(ids, scores.shape)], 1)
        scores = np.concatenate([self.scores[at], scores.astype(np.int64)], 1)
        keep = np.lexsort((found, -scores))[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, keep, 1), np.take_along_axis(found, keep, 1)

    def search(self, ids: np.ndarray, doc: np.ndarray, column: np.ndarray, impact: np.ndarray) -> None:
        """Meet up to `TREE` documents, given as (document, query term, weight) entries."""
        rarest = np.zeros(len(ids))
        np.maximum.at(rarest, doc, self.rarity[column] * len(self.terms) + column)
        turn = np.argsort(rarest, kind="stable")  # documents that share their rarest term lie together
        place = np.empty(len(ids), np.int64)
        place[turn] = np.arange(len(ids))
        ids, doc = ids[turn], place[doc]
        order = np.argsort(doc, kind="stable")
        doc, column, impact = doc[order], column[order], impact[order]
        leaves = np.zeros((-(-len(ids) // LEAF), len(self.terms)), self.kind)
        np.maximum.at(leaves, (doc // LEAF, column), impact)
        levels = tree_levels(leaves)

        # Down both trees at once: the shorter one stays at its leaves.
        open_pairs, steps = np.ones((len(levels[0]), len(self.levels[0])), bool), max(len(levels), len(self.levels))
        bounds = np.zeros((0, 0))
        for step in range(steps):
            d, q = min(step, len(levels) - 1), min(step, len(self.levels) - 1)
            if step and step < len(levels):
                open_pairs = np.repeat(open_pairs, FANOUT, 0)[: len(levels[d])]
            if step and step < len(self.levels):
                open_pairs = np.repeat(open_pairs, FANOUT, 1)[:, : len(self.levels[q])]
            rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
            bounds = np.zeros(open_pairs.shape, self.kind)
            bounds[np.ix_(rows, columns)] = levels[d][rows] @ self.levels[q][columns].T
            open_pairs &= bounds >= self.weakest(q)
        bounds[~open_pairs] = 0

        best = bounds.max(1, initial=0)
        promising = np.argsort(-best, kind="stable")[: np.count_nonzero(best)]
        edges = np.searchsorted(doc, np.arange(len(leaves) + 1) * LEAF)
        together = max(1, min(FANOUT, self.rows_at_once // LEAF))
        for a in range(0, len(promising), together):
            some = promising[a : a + together]
            asking = np.flatnonzero((bounds[some] >= self.weakest(len(self.levels) - 1)).any(0) & (bounds[some] > 0).any(0))
            if not len(asking):
                continue
            at = (asking[:, None] * QUERY_LEAF + np.arange(QUERY_LEAF)).ravel()
            at = at[at < len(self.items)]
            entries = np.concatenate([np.arange(edges[n], edges[n + 1]) for n in some])
            members = (some[:, None] * LEAF + np.arange(LEAF)).ravel()
            members = members[members < len(ids)]
            row = np.zeros(len(ids), np.int64)
            row[members] = np.arange(len(members))
            matrix = np.zeros((len(members), len(self.terms)), self.kind)
            matrix[row[doc[entries]], column[entries]] = impact[entries]
            self.offer(at, ids[members], self.matrix[at] @ matrix.T)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents (doc_id, text) for every query (item_id, text): item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; only A-Z are lower-cased. Equal scores go to the smaller doc_id;
    documents with score 0 are left out. NULL and empty texts have no terms: such
    documents count for nothing, such queries find nothing. Documents without an
    id are ignored; rows with a repeated id are documents of their own. Queries
    equal in id and text are one; those with equal ids but other texts have
    rankings of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = stage_table(query_terms(queries), "query-terms")
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    blocks = stage_table(document_blocks(known, build_filter(asked.select("term"))), "document-terms")
    filled, words = blocks.agg(F.sum("filled"), F.sum("words")).first()
    filled, words = filled or 0, max(words or 0, 1)

    counted = blocks.select(F.inline(F.arrays_zip("distinct_terms", "held_by")))
    counted = counted.groupBy(F.col("distinct_terms").alias("term")).agg(F.sum("held_by").alias("df"))
    rarity = F.floor(1000 * F.log((F.lit(2.0) * filled + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(counted, "term").select("item", F.struct("term", (F.col("count") * rarity).alias("weight")).alias("t"))
    vectors = weighted.groupBy("item").agg(F.collect_list("t").alias("t")).select("item", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    asking = stage_table(query_blocks(vectors.repartition(ceil((asked.count() + 1) / BLOCK_TERMS))), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Queries] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, terms, doc, count, *asking = (
                    np.frombuffer(batch.column(i)[row].as_buffer(), kind) for i, kind in enumerate(_MET)
                )
                block = batch.column("block")[row].as_py()
                if block not in held:
                    held[block] = Queries(*asking, k)
                q = held[block]
                column = np.minimum(np.searchsorted(q.terms, terms), len(q.terms) - 1)
                mine = q.terms[column] == terms
                column, doc, count = column[mine], doc[mine], count[mine].astype(np.int64)
                length = 25 + 75 * sizes * filled // words
                impact = 1_000_000_000 * count // (1000 * count + 8 * length[doc])
                order = np.argsort(doc, kind="stable")
                column, doc, impact = column[order], doc[order], impact[order]
                size = min(TREE, LEAF * q.rows_at_once)
                for a in range(0, len(ids), size):
                    own = slice(*np.searchsorted(doc, [a, a + size]))
                    if own.stop > own.start:
                        q.search(ids[a : a + size], doc[own] - a, column[own], impact[own])
        for q in held.values():
            item, place = np.nonzero(q.scores > 0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (q.items[item], q.ids[item, place], q.scores[item, place])], ["item", "doc_id", "score"])

    met = blocks.select("ids", "sizes", "terms", "text", "count").crossJoin(
        asking.select("items", "item_sizes", "item_terms", "weights", "block")
    )
    found = met.mapInArrow(search, "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id").distinct(), "item").select("item_id", "rank", "doc_id", "score")
