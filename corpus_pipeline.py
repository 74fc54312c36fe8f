"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept; its result is written as Parquet and read back as the next one's `docs`.
All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaytrail.llm.language import learn_languages, predict_languages
from assaytrail.llm.lines import drop_repeated_lines
from assaytrail.llm.mixing import take_mix
from assaytrail.llm.packing import pack_documents
from assaytrail.llm.simhash import keep_one_per_group
from assaytrail.llm.token_ids import read_tokenizer
from assaytrail.session import stage_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told; keep all if no document is labelled to learn from."""
    languages = learn_languages(docs)
    if not languages:
        return docs
    found = predict_languages(docs, languages)
    return found.where("not rejected").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all texts into sequences of 2048 tokens."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"), end_id=1, length=2048)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` of `folder`; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
