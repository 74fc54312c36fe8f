"""Streaming readers and the restartable "latest per key" sink.

Value deliveries arrive as Parquet files of `cor_parameter_value` rows.  No
watermark is set: the results must cover every row however late it arrives,
and a watermark would drop late rows.  State therefore grows with the number
of keys, which the state store keeps on disk.

Aggregated results are written in update mode by `foreachBatch`: each batch
appends its updated keys tagged with the batch id.  A batch replayed after a
failure writes the same rows under the same id, so reading back the newest
batch per key is exact, with no loss and no doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaytrail.sources.schemas import ID_COLUMNS, RAW_COLUMNS, SCHEMAS
from assaytrail.sources.tables import normalise, table_path


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming, normalised read of one table in `folder`, be it one Parquet file or a folder of part files."""
    # Given as a pattern, the path may be either; a plain path would have to be a folder.
    path = table_path(folder, name).removesuffix("t") + "[t]"
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalise(r.parquet(path), ID_COLUMNS.get(name, ()), RAW_COLUMNS.get(name, ()))


def write_latest_by_batch(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Run an aggregation in update mode, appending each batch's keys with its batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .parquet(f"{out}/_batch={batch_id}")
        )

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_latest_by_batch(spark: SparkSession, out: str, keys) -> DataFrame:
    """The newest batch's row for every key."""
    df = spark.read.option("basePath", out).parquet(f"{out}/_batch=*")
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != "_batch"]
    best = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in others]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])
