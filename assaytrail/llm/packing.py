"""Concatenate and cut: all documents end to end, sliced into sequences of one length.

Two passes give every document its place in the concatenation. The first
encodes the texts and writes the ids with each document's place in its write
task; sums over the tasks' totals then place the tasks. The second cuts each
document where a sequence ends and returns one boundary record per piece. Only
the very last sequence can be short, so there is no other padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.text import slices
from assaytrail.llm.token_files import shard_starts
from assaytrail.llm.token_ids import TextEncoder
from assaytrail.session import stage_table

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(shard, doc_id, shard_offset, n_tokens, ids) per document; `ids` are little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        shard, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                ids = encoder.all(part.column("text").to_pylist(), end)
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(np.full(len(ids), shard, np.int32)),
                        "doc_id": part.column("doc_id"),
                        "shard_offset": pa.array(done + np.cumsum(sizes) - sizes),
                        "n_tokens": pa.array(sizes),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                done += int(sizes.sum())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "shard int, doc_id long, shard_offset long, n_tokens long, ids binary"
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of `length` ids.

    One row per piece: doc_id, start (its document's ids before it), length,
    doc_tokens (the document's ids, end id included), sequence_id, offset (in
    the sequence, gapless from 0) and ids (little-endian unsigned 32-bit). A
    NULL or empty text is its end id alone; rows with a repeated or NULL doc_id
    are documents of their own. An empty table gives no rows.
    """
    encoded = stage_table(encode_documents(docs, tokenizer_json, end_id), "token-ids", compression="zstd")
    starts = shard_starts(encoded.groupBy("shard").agg(F.sum("n_tokens").alias("ids")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                first = np.asarray(part.column("first"))
                size = np.asarray(part.column("n_tokens"))
                pieces = (first + size - 1) // length - first // length + 1
                row = np.repeat(np.arange(len(first)), pieces)
                sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row] // length
                begin = np.maximum(sequence * length, first[row])
                end = np.minimum((sequence + 1) * length, first[row] + size[row])
                ids, start = part.column("ids").to_pylist(), begin - first[row]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(row)),
                        "start": pa.array(start),
                        "length": pa.array(end - begin),
                        "doc_tokens": pa.array(size[row]),
                        "sequence_id": pa.array(sequence),
                        "offset": pa.array(begin - sequence * length),
                        "ids": pa.array(
                            [ids[r][4 * a : 4 * b] for r, a, b in zip(row, start, start + end - begin)], pa.binary()
                        ),
                    }
                )

    placed = encoded.join(starts, "shard").select(
        "doc_id", "n_tokens", "ids", (F.col("shard_start") + F.col("shard_offset")).alias("first")
    )
    return placed.mapInArrow(cut, _PIECES)


def packed_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """The pieces of `pack_documents` with a checksum (unsigned CRC-32) in place of their ids."""
    pieces = pack_documents(docs, tokenizer_json, end_id, length)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
