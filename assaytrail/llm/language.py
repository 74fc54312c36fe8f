"""Language identification by compression.

Each language has a dictionary of raw text. A text belongs to the language
whose dictionary lets zstandard store it in the fewest bytes. When another
language comes within a few bytes, the text says too little and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.text import slices

UNDETERMINED = "und"
#: Each language's dictionary is made of about so many sampled texts, of so many characters each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 100, 2000
#: Places, from a text's beginning to its end, that its characters are taken from.
PLACES = 4
#: Texts are compressed in pieces of so many bytes, so that the dictionary counts in long texts as in short ones.
PIECE = 1024
_LETTER = regex.compile(r"\p{L}")
_GAP = regex.compile(r"[\W\d_]+")
#: Matches of four bytes count, which is about a syllable.
_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 4,
    "write_content_size": False,
}


def _plain(text: str) -> bytes:
    """Lower-cased letters with single spaces between words: case, digits and layout say nothing of the language."""
    return _GAP.sub(" ", text.lower()).encode()


def learn_languages(
    labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_characters: int = SAMPLE_CHARACTERS
) -> dict[str, bytes]:
    """Language -> dictionary, from the texts of `labelled` (doc_id, text, lang); NULL texts and langs are ignored.

    About `sample_texts` texts of each language, picked by a hash of doc_id,
    reach the driver with `sample_characters` characters each, taken from all over
    the text; equal samples count once.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 2 * sample_texts / n)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1e6
    picked = known.where(draw < F.element_at(share, F.col("lang")))
    texts: dict[str, set[bytes]] = {lang: set() for lang in counts}
    size, length = sample_characters // PLACES, F.length("text")
    starts = [F.floor((length - size) * i / (PLACES - 1)).cast("int") + 1 for i in range(PLACES)]
    sample = F.concat_ws(" ", *(F.substring("text", start, F.lit(size)) for start in starts))
    sample = F.when(length <= sample_characters, F.col("text")).otherwise(sample)
    for row in picked.select("lang", sample.alias("text")).toLocalIterator():
        texts[row["lang"]].add(_plain(row["text"]))
    return {
        lang: b"\n".join(sorted(found)[:: max(1, len(found) // sample_texts)][:sample_texts])
        for lang, found in sorted(texts.items())
        if found
    }


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 1.0) -> DataFrame:
    """`docs` (with a column text) and lang_pred, score and rejected, from the whole text alone.

    `lang_pred` is the language with the smallest compressed size (ties: first
    by name), or `und` for a NULL text, one without a letter, or no languages.
    `score` (0 to 1) is the best language's share when each byte saved doubles
    its odds. `rejected` says that the text is `und` or that the runner-up needs
    less than `margin` more bytes. Columns of these names are replaced.
    """
    own = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*own)
    names = [*dictionaries]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, parameters = [], zstandard.ZstdCompressionParameters(**_PARAMETERS)
        for content in dictionaries.values():
            held = zstandard.ZstdCompressionDict(content.ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=parameters)
            compressors.append(zstandard.ZstdCompressor(dict_data=held, compression_params=parameters))
        for batch in batches:
            for part in slices(batch):
                found: list[str] = []
                scores: list[float] = []
                rejected: list[bool] = []
                for text in part.column("text").to_pylist():
                    if not text or not names or not _LETTER.search(text):
                        found.append(UNDETERMINED), scores.append(0.0), rejected.append(True)
                        continue
                    data = _plain(text)
                    pieces = [data[a : a + PIECE] for a in range(0, len(data), PIECE)]
                    sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors])
                    best = int(sizes.argmin())
                    behind = np.delete(sizes, best) - sizes[best]
                    found.append(names[best])
                    scores.append(float(1 / (1 + np.exp2(-behind.clip(0, 1000.0)).sum())))
                    rejected.append(bool((behind < margin).any()))
                made = [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *own])

    return docs.mapInArrow(predict, _schema_with(docs, "lang_pred string, score double, rejected boolean"))


def _schema_with(docs: DataFrame, more: str):
    from pyspark.sql.types import StructType

    return StructType([*docs.schema.fields, *StructType.fromDDL(more).fields])


def languages_of_held_out(docs: DataFrame) -> DataFrame:
    """Predict every document; learn from those whose crc32(doc_id) mod 3 is not 1.

    Columns: doc_id, held_out (the remainder is 1), lang_pred, score, rejected.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = learn_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), dictionaries).drop("text")
