"""A log-bilinear language model trained by noise-contrastive estimation, and scores of whole texts.

The model predicts a token's class from the previous one's: the frequent words
are classes of their own, all others fall into classes by their last letters,
which tell a good deal about their language and part of speech. Within a class
a word has its share of the training tokens. Class vectors are trained in numpy
on the counts of all neighbouring tokens of the training texts; one batched
matrix product then gives the normalised log-probabilities of all class pairs.

Counts of all words stay distributed. Tasks hold the frequent words' counts;
the other words of a text meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.llm.text import slices, span_hashes, text_bytes, word_spans
from assaytrail.session import stage_table

#: Words that are classes of their own, classes of the other words (a power of two), and words whose counts tasks hold.
OWN_CLASS, ENDINGS, FREQUENT = 960, 64, 65_536
VECTOR, NOISE, STEPS, RATE = 32, 20.0, 300, 0.03
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 1_000_000
END = np.int64(0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, ends): hashes of all lower-cased words, each text closed by END, and where each text ends.

    The low bits of a hash are the word's ending, so equal endings share a class.
    """
    data, offsets = text_bytes(texts)
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends).view(np.int64) & ~np.int64(ENDINGS - 1)
    last = data[ends - 1].astype(np.int64) * 7 + np.where(ends - starts > 1, data[ends - 2], 0)
    words = np.insert(hashes | (last % ENDINGS), first[1:], END)
    return words, first[1:] + np.arange(1, len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                found, n = np.unique(tokens(part.column("text"))[0], return_counts=True)
                both, at = np.unique(np.concatenate([words, found]), return_inverse=True)
                totals = np.bincount(at, np.concatenate([totals, n]), len(both)).astype(np.int64)
                words = both
                if len(words) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(totals)})
                    words, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(totals)})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with counts (sorted by hash), which of them are classes, and totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray  # class of each frequent word
    class_total: np.ndarray  # log10 of the weight that the words of each ending share
    n: int
    distinct: int

    @property
    def classes(self) -> int:
        return ENDINGS + int((self.own_class >= ENDINGS).sum())

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, count) of each word; the count of a word that isn't frequent is -1."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.own_class[at], words & (ENDINGS - 1)), np.where(held, self.counts[at], -1)


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Vocabulary of (word, n); only FREQUENT words and totals by ending reach the driver."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    if not len(words):
        words, n = np.array([END]), np.array([0])
    own = np.arange(len(words)) < OWN_CLASS
    total, distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    ending = F.col("word").bitwiseAND(F.lit(ENDINGS - 1))
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total[row["ending"]], distinct[row["ending"]] = row["n"], row["words"]
    n_all, distinct_all = int(total.sum()), int(distinct.sum())
    if not distinct_all:
        distinct[END & (ENDINGS - 1)] = 1  # without texts, the end is the only word
    ends = words & (ENDINGS - 1)
    rest = total + distinct - np.bincount(ends[own], n[own] + 1, ENDINGS)
    order = np.argsort(words)
    own_class = np.where(own, ENDINGS + np.arange(len(words)), ends)[order]
    return Vocabulary(words[order], n[order], own_class, np.log10(rest + 1.0), n_all, distinct_all)


def count_neighbours(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other in all texts; a text's first token follows END."""
    classes = vocabulary.classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            for part in slices(batch):
                now = vocabulary.look_up(tokens(part.column("text"))[0])[0]
                before = np.concatenate([vocabulary.look_up(np.array([END]))[0], now[:-1]])
                total += np.bincount(before * classes + now, minlength=classes * classes)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pair), "n": pa.array(total[pair])})

    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(classes * classes)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(classes, classes)


def train(pairs: np.ndarray, seed: int = 0) -> np.ndarray:
    """log10 P(next class | class) of a log-bilinear model fitted to pair counts.

    Noise-contrastive estimation: the model learns to tell each observed pair
    from `NOISE` draws of the overall class frequencies. With all pairs counted,
    every step uses the expectation over the draws.
    """
    classes = len(pairs)
    seen = pairs / max(pairs.sum(), 1)
    noise = (pairs.sum(0) + 1) / (pairs.sum() + classes)
    weight = np.outer(seen.sum(1), NOISE * noise)
    rng = np.random.default_rng(seed)
    context, target = (rng.normal(0, 0.1, (classes, VECTOR)) for _ in range(2))
    values = [context, target, np.log(noise)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        context, target, bias = values
        told = 1 / (1 + np.exp(np.log(NOISE * noise) - context @ target.T - bias))
        slope = seen * (1 - told) - weight * told
        slopes = [slope @ target, slope.T @ context, slope.sum(0)]
        for value, g, m, v in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    context, target, bias = values
    scores = context @ target.T + bias
    highest = scores.max(1, keepdims=True)
    return (scores - highest - np.log(np.exp(scores - highest).sum(1, keepdims=True))) / np.log(10)


def _score_parts(vocabulary: Vocabulary, table: np.ndarray) -> Callable:
    """Per text: what tasks can tell on their own, and the words whose counts they don't hold."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                words, ends = tokens(part.column("text"))
                now, n = vocabulary.look_up(words)
                before = np.concatenate([vocabulary.look_up(np.array([END]))[0], now[:-1]])
                shared, rare = now < ENDINGS, n < 0
                weight = np.log10(np.maximum(n, 0) + 1.0)
                model = table[before, now]
                model[shared] += weight[shared] - vocabulary.class_total[now[shared]]
                begins = np.concatenate([[0], ends[:-1]])
                cuts = np.concatenate([[0], np.cumsum(rare)[ends - 1]]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": pa.array(row + np.arange(len(ends))),
                        "doc_id": part.column("doc_id"),
                        "held_out": part.column("held_out"),
                        "n_tokens": pa.array(ends - begins),
                        "n_known": pa.array(np.add.reduceat((n > 0).astype(np.int64), begins)),
                        "base": pa.array(np.add.reduceat(weight, begins)),
                        "model": pa.array(np.add.reduceat(model, begins)),
                        "rare": pa.ListArray.from_arrays(pa.array(cuts), pa.array(words[rare])),
                    }
                )
                row += len(ends)

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score the texts of `docs` (doc_id, text, held_out boolean), learning from those not held out.

    Tokens are the lower-cased words and one end; a NULL text is its end alone.
    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one word frequencies) and score (the model),
    both log10 probabilities of the whole text. Every row is scored, repeated or
    NULL ids too. Without training texts all words count as unseen.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts = stage_table(count_words(training), "word-counts")
    vocabulary = learn_vocabulary(counts)
    table = train(count_neighbours(training, vocabulary))
    columns = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>"
    parts = stage_table(docs.mapInArrow(_score_parts(vocabulary, table), columns), "text-scores")
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_weight"), F.count("*").alias("rare_known"))
    )
    more = F.coalesce("rare_weight", F.lit(0.0))
    every = float(np.log10(vocabulary.n + vocabulary.distinct + 1))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(every)).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def scores_of_held_out(docs: DataFrame) -> DataFrame:
    """`score_texts` of all documents, holding out those whose crc32(doc_id) mod 7 is 2."""
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
