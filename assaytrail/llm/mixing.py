"""Mix sources to target weights by copying and leaving out whole documents.

A source's target over its size says how often the mix takes each of its
documents on average, say 1.3 times. Every document is taken once, and 0.3
further copies are still to be decided. Pivotal rounding decides them in pairs:
probability moves between two documents, in a random direction and so that
the expected number of words stays as it is, until one of them is settled at 0
or 1. Buckets of documents settle all but one of theirs; these residuals meet in
larger buckets, and so on up a tree; a source's very last one goes to the nearer
side, so the source misses its target by half a document at most. All draws are hashes of the documents, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.session import stage_table

#: Residuals that one bucket of the next level settles, about.
FAN_IN = 64
WORD = r"[^\x20\x09-\x0D]+"

# One document (item) meets the undecided one (open). `up` says that open gains and item loses;
# `first` says that open is the one to be settled. A settled document gets a copy if up = first.
_PAIR = """
aggregate(items,
  named_struct('done', cast(array() as array<struct<doc: struct<id: bigint, text: bigint>, copy: int>>), 'open', cast(null as struct<doc: struct<id: bigint, text: bigint>, weight: double, p: double>)),
  (state, item) -> if(state.open is null, named_struct('done', state.done, 'open', item),
    transform(transform(array(named_struct(
        'gain', least((1 - state.open.p) * state.open.weight, item.p * item.weight),
        'loss', least(state.open.p * state.open.weight, (1 - item.p) * item.weight),
        'draw', pmod(xxhash64(state.open.doc, item.doc, {seed}), 4294967296) / 4294967296D)),
      x -> named_struct('up', x.draw * (x.gain + x.loss) < x.loss, 'first', if(x.draw * (x.gain + x.loss) < x.loss,
          (1 - state.open.p) * state.open.weight <= item.p * item.weight,
          state.open.p * state.open.weight <= (1 - item.p) * item.weight))),
      x -> named_struct(
        'done', concat(state.done, array(named_struct('doc', if(x.first, state.open.doc, item.doc), 'copy', if(x.up = x.first, 1, 0)))),
        'open', if(x.first,
          named_struct('doc', item.doc, 'weight', item.weight, 'p', greatest(0D, least(1D,
            item.p + if(x.up, state.open.p - 1, state.open.p) * state.open.weight / item.weight))),
          named_struct('doc', state.open.doc, 'weight', state.open.weight, 'p', greatest(0D, least(1D,
            state.open.p + if(x.up, item.p, item.p - 1) * item.weight / state.open.weight)))))
    )[0]))
"""


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """(source, source_size, target) from (source, size): how many words the mix takes of each source.

    Sources in code-point order, NULL last, weigh `weights` in turn and share
    `share` times all words; none takes over `most` times its own. What a source
    can't take goes to the others by weight. In order of limit over weight the
    limited sources come first, so running sums give everyone's share at once.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    each = each.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = F.lit(share) * total - F.lit(most) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    each = each.withColumn("level", left / F.sum("weight").over(onward))
    limit = F.lit(most) * F.col("source_size")
    # Once a source stays below its limit, so do all after it, at the same level.
    free = F.when(F.col("level") * F.col("weight") < limit, F.col("level"))
    level = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(level * F.col("weight"), limit), limit)
    return each.select("source", "source_size", target.cast("double").alias("target"))


def settle_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """(doc, copy): round each p of (source, doc, weight, p) to 0 or 1, keeping each source's weighted sum.

    `doc` identifies a document by id and text hash; 0 < p < 1 and weight > 0.
    """
    most = items.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    levels = 0
    while FAN_IN ** (levels + 1) < most:
        levels += 1
    bucket = F.pmod(F.xxhash64("doc", F.lit(seed)), F.lit(FAN_IN**levels))
    items = items.select("source", bucket.alias("bucket"), F.struct("doc", "weight", "p").alias("item"))
    settled = []
    for level in range(levels + 1):
        grouped = items.groupBy("source", "bucket").agg(F.sort_array(F.collect_list("item")).alias("items"))
        state = stage_table(
            grouped.select("source", "bucket", F.expr(_PAIR.format(seed=seed + level)).alias("state")), "settled-copies"
        )
        settled.append(state.select(F.explode("state.done").alias("x")).select("x.doc", "x.copy"))
        items = state.select("source", F.expr(f"bucket div {FAN_IN}").alias("bucket"), F.col("state.open").alias("item"))
    last = items.select("item.doc", F.when(F.col("item.p") >= 0.5, 1).otherwise(0).alias("copy"))
    return reduce(DataFrame.union, settled, last)


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of `docs` (doc_id, source, text).

    Columns: doc_id, size (its words), source_size, target (its source's),
    copies, taken (copies times size). A NULL text has no words; a document
    without words is rounded as if it had one. Rows equal in doc_id, source and
    text are one item: each gets the same copies. NULL is a source like others.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text", "source").alias("text"))
    sizes = stage_table(docs.select("source", doc.alias("doc"), words.alias("size")), "document-sizes")
    targets = source_targets(sizes, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    sized = stage_table(
        sizes.alias("d")
        .join(targets.withColumn("rate", rate).alias("t"), F.expr("d.source <=> t.source"))
        .select("d.source", "doc", "size", "source_size", "target", F.floor("rate").alias("base"), (F.col("rate") % 1).alias("p")),
        "document-rates",
    )
    open_items = sized.where("p > 0").groupBy("source", "doc", "p").agg(F.sum(F.greatest("size", F.lit(1))).alias("weight"))
    copies = settle_copies(open_items.select("source", "doc", F.col("weight").cast("double").alias("weight"), "p"), seed)
    copies = copies.select(F.col("doc").alias("settled"), "copy")
    mixed = sized.join(copies, F.expr("doc.text = settled.text and doc.id <=> settled.id"), "left")
    taken = F.col("base") + F.coalesce("copy", F.lit(0))
    return mixed.select(
        F.col("doc.id").alias("doc_id"), "size", "source_size", "target", taken.alias("copies"), (taken * F.col("size")).alias("taken"),
        F.col("doc.text").alias("text_hash"),
    )


def take_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: rows of `docs`, left out or repeated as `mix_sources` says, with the columns of `docs`."""
    copies = mix_sources(docs, share, most, seed).where("copies > 0").select("doc_id", "text_hash", "copies").distinct()
    same = F.expr("xxhash64(d.text, d.source) = c.text_hash and cast(d.doc_id as bigint) <=> c.doc_id")
    each = F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int")))
    taken = docs.alias("d").join(copies.alias("c"), same).select("d.*", each)
    return taken.toDF(*docs.columns, "copy number of the row").drop("copy number of the row")
