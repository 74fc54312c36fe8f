"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaytrail.llm.exact_search import exact_top_k
from assaytrail.llm.language import languages_of_held_out
from assaytrail.llm.language_model import scores_of_held_out
from assaytrail.llm.lines import line_report
from assaytrail.llm.mixing import mix_sources
from assaytrail.llm.near_search import near_neighbours
from assaytrail.llm.packing import packed_pieces
from assaytrail.llm.passages import passage_digest
from assaytrail.llm.phrases import mine_phrases
from assaytrail.llm.ranked_search import rank_documents
from assaytrail.llm.simhash import simhash_groups
from assaytrail.llm.sketches import compare_editions
from assaytrail.llm.token_files import token_file_digest
from assaytrail.llm.token_ids import read_tokenizer


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from `documents`."""
    return token_file_digest(_documents(spark, folder), read_tokenizer("byte_bpe_50k.json"), end_id=0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` cut into sequences of 2048 tokens: one row per piece."""
    return packed_pieces(_documents(spark, folder), read_tokenizer("word_bpe_49k.json"), end_id=1, length=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, a third of them held out from learning."""
    return languages_of_held_out(_documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at 150% of all words."""
    return mix_sources(_documents(spark, folder)).drop("text_hash")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring vectors for every hundredth of `embeddings`, by exhaustive search."""
    return exact_top_k(spark.read.parquet(f"{folder}/embeddings.parquet"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near neighbours of every twentieth of `embeddings`."""
    return near_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all `documents` and the groups that they form."""
    return simhash_groups(_documents(spark, folder))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all `documents` under a model learnt from six sevenths of them."""
    return scores_of_held_out(_documents(spark, folder))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each of the `documents` repeat, nearly or exactly, a line that came before."""
    return line_report(_documents(spark, folder))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the `documents` without passages of 50 words that an earlier one has."""
    return passage_digest(_documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each text of `benchmark` best, ranked by their shared words."""
    return rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language in `documents` whose words belong together most."""
    return mine_phrases(_documents(spark, folder))


def edition_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraph fingerprints of all `documents`, compared with an edited text and with the next document."""
    return compare_editions(_documents(spark, folder))
