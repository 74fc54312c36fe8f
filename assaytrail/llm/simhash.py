"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints become 32 counts: how many of each two neighbouring bits are set.
The Manhattan distance of two such vectors is at most the number of differing
bits. The counts are cut into parts, so few bits leave at least one part at
distance 0 or 1, and a part's vector is a cell of a grid: each fingerprint meets
those in its own cell and in the cells one step up. Pairs that the grid brings
together are then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.components import connected_components
from assaytrail.llm.text import slices
from assaytrail.session import stage_table

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = 256 * np.arange(8)
_EVEN = 0x5555555555555555
#: Shingles of a text that are hashed at once, so that very long texts take little memory.
_AT_ONCE = 20_000


def _signed(bits: int) -> int:
    """The long with these 64 bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash over XXH64 of all word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased. A text of fewer words than a shingle has one: all of it.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    seen, total = np.zeros(2048, np.int64), 0
    for block in batched(runs, _AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), seed) for r in block], "<u8")
        seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
        total += len(hashes)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint long) of whole texts (NULL: no words); the long holds the 64 bits as they are."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                found = np.array([fingerprint((t or "").encode(), shingle) for t in texts], np.uint64)
                yield part.select(["doc_id", "text_hash"]).append_column("fingerprint", pa.array(found.view(np.int64)))

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def near_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """(a, b) of all pairs of distinct fingerprints (fingerprint, node) at up to `most_bits` differing bits, by node."""
    parts = most_bits // 2 + 1  # distances of 2 or more in every part would exceed most_bits
    bits, shifted = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    one = bits.bitwiseXOR(shifted).bitwiseAND(F.lit(_EVEN))
    two = F.shiftleft(bits.bitwiseAND(shifted).bitwiseAND(F.lit(_EVEN)), 1)
    counts = one.bitwiseOR(two)  # 32 counts (0 to 2) of two bits each
    fields = np.array_split(np.arange(32), parts)
    own, up = [], []
    for i, part in enumerate(fields):
        cell = F.col("counts").bitwiseAND(F.lit(_signed(sum(3 << (2 * int(f)) for f in part))))
        own.append(F.struct(F.lit(i).alias("part"), cell.alias("cell"), F.lit(False).alias("step")))
        for f in map(int, part):
            count = F.shiftrightunsigned("counts", 2 * f).bitwiseAND(F.lit(3))
            more = F.when(count == 0, F.lit(1 << (2 * f))).when(count == 1, F.lit(_signed(3 << (2 * f))))
            step = F.struct(F.lit(i).alias("part"), cell.bitwiseXOR(more).alias("cell"), F.lit(True).alias("step"))
            up.append(F.when(count < 2, step))
    prints = prints.withColumn("counts", counts)
    cells = prints.select(F.col("fingerprint").alias("x"), F.col("node").alias("a"), F.inline(F.array(*own)))
    probes = prints.select(F.col("fingerprint").alias("y"), F.col("node").alias("b"), F.explode(F.array_compact(F.array(*own, *up))).alias("to"))
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= most_bits
    met = (F.col("part") == F.col("to.part")) & (F.col("cell") == F.col("to.cell"))
    return cells.join(probes, met & close & (F.col("to.step") | (F.col("a") < F.col("b")))).select("a", "b")


def _grouped(docs: DataFrame, shingle: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """`fingerprints` of `docs`, and (fingerprint, component): the smallest fingerprint that each one reaches."""
    prints = stage_table(fingerprints(docs, shingle), "fingerprints")
    distinct = stage_table(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    links = near_fingerprints(distinct.withColumn("node", F.col("fingerprint")), most_bits)
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(components, "fingerprint", "left")
    return prints, groups.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def simhash_groups(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint (16 hex digits), component_id.

    Groups are the connected components of links at up to `most_bits` differing
    bits; component_id is the smallest doc_id in the group. Texts without words
    (NULL, empty) have fingerprint 0 and link like any other. Equal fingerprints
    count as one node, so copies are never paired. Repeated doc_ids are kept as
    rows and link nothing; a NULL doc_id counts as smaller than all others in its
    group.
    """
    prints, groups = _grouped(docs, shingle, most_bits)
    least = prints.groupBy("fingerprint").agg(F.min(F.struct("doc_id")).alias("least"))
    named = stage_table(groups.join(least, "fingerprint"), "fingerprint-groups")
    labels = named.groupBy("component").agg(F.min("least").alias("label"))
    labels = named.join(labels, "component").select("fingerprint", F.col("label.doc_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id (NULL first) of each SimHash group, with the columns of `docs`.

    Documents are told apart by doc_id and text, so ids may be missing or repeated.
    """
    prints, groups = _grouped(docs, shingle, most_bits)
    rows = prints.groupBy("fingerprint", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    least = rows.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_hash", "copies")).alias("least"))
    first = groups.join(least, "fingerprint").groupBy("component").agg(F.min("least").alias("first"))
    first = stage_table(first.select("first.*"), "first-of-group").toDF("first_id", "first_hash", "copies")
    same = (F.xxhash64("text") == F.col("first_hash")) & F.col("doc_id").cast("long").eqNullSafe(F.col("first_id"))
    kept = docs.join(first, same, "left_semi")
    return kept if first.where("copies > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])
