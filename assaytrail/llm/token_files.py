"""Token-id files: whole documents as Simple-8b words, in ascending document order.

A file set is a Parquet folder. Each row is a segment of whole documents: their
ids and lengths, and all their token ids as one Simple-8b stream with block
offsets. Segments hold about `SEGMENT` ids (more only if one document does), so
a reader needs the memory of one segment. Spark writes and reads the rows, so
any store that Spark reaches will do, and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaytrail.llm import simple8b
from assaytrail.llm.text import slices
from assaytrail.llm.token_ids import text_encoder
from assaytrail.session import fresh_work_dir

SEGMENT = 262_144
_SEGMENT_COLUMNS = (
    "shard int, shard_start long, doc_ids array<long>, lengths array<int>, words binary, offsets binary, escapes binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text; other columns are ignored) into token files at `path`.

    A NULL or empty text gives the end id alone. NULL doc_ids come first;
    repeated ids are all kept, side by side. An empty table gives no segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        shard, done, held, ids = TaskContext.get().partitionId(), 0, 0, []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            words, offsets, escapes = simple8b.encode(np.frombuffer(b"".join(texts), "<u4"))
            row = {
                "shard": pa.array([shard], pa.int32()),
                "shard_start": pa.array([done], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int32())),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                "offsets": pa.array([offsets.astype("<i4").tobytes()], pa.binary()),
                "escapes": pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids.append(doc_id)
                    texts.append(encoder(text, end))
                    held += len(texts[-1]) // 4
                    if held >= SEGMENT:
                        yield segment()
                        done, held, ids, texts = done + held, 0, [], []
        if texts:
            yield segment()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, _SEGMENT_COLUMNS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, per_document) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and `value`.

    `per_document` turns a document's ids (unsigned 32-bit) into the long `value`.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                lengths = np.array(s["lengths"], np.int64)
                ends = np.cumsum(lengths)
                words, escapes = np.frombuffer(s["words"], "<u8"), np.frombuffer(s["escapes"], "<u8")
                ids = simple8b.decode(words, np.frombuffer(s["offsets"], "<i4"), escapes, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(np.full(len(ends), s["shard"], np.int32)),
                        "doc_id": pa.array(s["doc_ids"], pa.int64()),
                        "local_start": pa.array(s["shard_start"] + ends - lengths),
                        "n_tokens": pa.array(lengths),
                        "value": pa.array([per_document(ids[a:b]) for a, b in zip(ends - lengths, ends)], pa.int64()),
                    }
                )

    documents = spark.read.schema(_SEGMENT_COLUMNS).parquet(path).mapInArrow(
        decode, "shard int, doc_id long, local_start long, n_tokens long, value long"
    )
    shards = spark.read.schema(_SEGMENT_COLUMNS).parquet(path).groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids")
    )
    return documents.join(shard_starts(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("local_start")).alias("start"), "n_tokens", "value"
    )


def shard_starts(shards: DataFrame) -> DataFrame:
    """(shard, shard_start): the ids of all earlier shards, from (shard, ids).

    There is one small row per write task, so one task can add them up and
    every reader can hold them.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")))


def token_file_digest(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Write `docs` as token files, read them back, and return each document's place, length and checksum.

    Columns: doc_id, start, n_tokens (with the end id), ids_crc32 (unsigned
    CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """
    path = f"{fresh_work_dir(docs.sparkSession, 'token-files')}/data"
    write_token_files(docs, path, tokenizer_json, end_id)
    return read_token_files(docs.sparkSession, path, zlib.crc32).withColumnRenamed("value", "ids_crc32")
