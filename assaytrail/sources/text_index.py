"""An index of all texts in value cells, for looking up whole texts, beginnings and anything inside.

Every distinct text is stored once, in lower case, with the runs of three characters
in it. A term is looked up by its rarest run, and only texts that have it are
compared. Texts are stored with two end marks, so that runs cover their last
characters too, and a term of one or two characters is the beginning of some run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = ("value_string", "value_text", "value_numeric_text")
_RUN, _END = 3, "\x00"
_CELLS = "value_id string, parent_identity string, item_index int, value_key string, slot int, text_id binary"
_TEXTS = "text_id binary, text string"
_RUNS = "run string, text_id binary"
_SIZES = "run string, texts long"


def build_text_index(values: DataFrame, path: str) -> None:
    """Index the three text slots of all `values` under `path`."""
    spark = values.sparkSession
    slots = F.array(*(F.struct(F.lit(i).alias("slot"), F.lower(s).alias("text")) for i, s in enumerate(SLOTS)))
    cells = values.dropDuplicates(["id"]).select(F.col("id").alias("value_id"), "parent_identity", "item_index", "value_key", F.inline(slots))
    cells = cells.where("text is not null").withColumn("text_id", F.unhex(F.md5("text")))
    cells.select("value_id", "parent_identity", "item_index", "value_key", "slot", "text_id").write.parquet(f"{path}/cells")
    cells.groupBy("text_id").agg(F.first("text").alias("text")).write.parquet(f"{path}/texts")

    ended = F.concat("text", F.lit(_END * (_RUN - 1)))
    found = F.array_distinct(F.regexp_extract_all(ended, F.lit(f"(?s)(?=(.{{{_RUN}}}))"), F.lit(1)))
    runs = spark.read.schema(_TEXTS).parquet(f"{path}/texts").select(F.explode(found).alias("run"), "text_id")
    # In order of the runs, so that a look-up reads only the few row groups that can hold one.
    runs.repartitionByRange("run", "text_id").sortWithinPartitions("run").write.parquet(f"{path}/runs")
    runs = spark.read.schema(_RUNS).parquet(f"{path}/runs")
    runs.groupBy("run").agg(F.count("*").alias("texts")).write.parquet(f"{path}/sizes")


def find_text(spark: SparkSession, path: str, terms: list[str]) -> DataFrame:
    """One row per value and term that occurs in one of its texts, with the best match and the first slot that has it.

    Case is ignored, everything else is literal. Empty terms find nothing.
    """
    wanted = spark.createDataFrame([(t,) for t in sorted(set(terms)) if t], "term string").withColumn("low", F.lower("term"))
    lowered = {r.term: r.low for r in wanted.collect()}
    long = {t: [low[i : i + _RUN] for i in range(len(low) - _RUN + 1)] for t, low in lowered.items() if len(low) >= _RUN}
    sizes = spark.read.schema(_SIZES).parquet(f"{path}/sizes").where(F.col("run").isin(sorted({r for rs in long.values() for r in rs})))
    size = {r.run: r.texts for r in sizes.collect()}  # at most one row per run of the terms
    rarest = {t: min(rs, key=lambda r: size.get(r, 0)) for t, rs in long.items()}

    runs, texts = spark.read.schema(_RUNS).parquet(f"{path}/runs"), spark.read.schema(_TEXTS).parquet(f"{path}/texts")
    asked = [runs.where(F.col("run") == r).select(F.lit(t).alias("term"), "text_id") for t, r in rarest.items()]
    asked += [runs.where(F.col("run").startswith(low)).select(F.lit(t).alias("term"), "text_id").distinct() for t, low in lowered.items() if t not in long]
    asked.append(spark.createDataFrame([], "term string, text_id binary"))
    met = reduce(DataFrame.unionByName, asked).join(F.broadcast(wanted), "term").join(texts, "text_id")
    match = F.when(F.col("text") == F.col("low"), 0).when(F.startswith("text", "low"), 1).when(F.contains("text", "low"), 2)
    met = met.withColumn("match", match).where("match is not null").select("term", "text_id", "match")

    cells = spark.read.schema(_CELLS).parquet(f"{path}/cells").join(met, "text_id")
    best = cells.groupBy("value_id", "term").agg(F.min(F.struct("match", "slot", "parent_identity", "item_index", "value_key")).alias("best"))
    return best.select(
        "value_id",
        "term",
        F.get(F.array(*map(F.lit, ("equal", "prefix", "inside"))), "best.match").alias("match"),
        F.get(F.array(*map(F.lit, SLOTS)), "best.slot").alias("slot"),
        "best.parent_identity",
        "best.item_index",
        "best.value_key",
    )
