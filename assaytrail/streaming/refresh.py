"""Streaming refresh: changed rows of six tables drive the replacement of their plans' report rows.

Plans, tasks, samples, parameters, values and steps are read as streams of changed
rows and merged into one feed of notices with one checkpoint. Each micro-batch
traces its notices to plans, recomputes those plans from the current source
tables and replaces their rows. Notices and rows are both replaced by batch or
plan, so a batch replayed from the checkpoint after a failure leaves the same
tables: no loss, no doubling. There is no stream-stream join and no keyed state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.plans.changes import NOTICE_KEYS, notices, reached_plans
from assaytrail.plans.refresh import fresh_rows
from assaytrail.session import stage_table
from assaytrail.sources.sinks import read_report, replace_by_key, reset_report
from assaytrail.sources.tables import load_tables, unpacked
from assaytrail.streaming.feeds import read_table_stream

REACHED = "runset_id string, kind string, row_id binary, last_updated timestamp_ntz"


def change_feed(spark: SparkSession, feed: str) -> DataFrame:
    """One stream of notices from the changed rows of all six tables in folder `feed`."""
    return reduce(DataFrame.unionByName, (notices(name, read_table_stream(spark, feed, name)) for name in NOTICE_KEYS))


def start_stream_refresh(
    spark: SparkSession,
    root: str,
    target: str,
    work: str,
    cfg: ReportConfig = DEFAULT,
    available_now: bool = True,
    feed: str | None = None,
) -> StreamingQuery:
    """Follow the changed rows that arrive in `feed` (default: `root`) and keep the report at `target` current.

    `root` holds the source tables as they are now. What was reached is kept under
    `work`, for `read_reached`.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Links are found anew, so changes of tasks added since the last batch reach their plans.
        t = load_tables(spark, root)
        path = f"{work}/reached/batch={batch_id}"
        reached_plans(batch, t).write.mode("overwrite").option("compression", "zstd").parquet(path)
        plans = stage_table(spark.read.schema(REACHED).parquet(path).select("runset_id").distinct(), "reached-plans")
        if not plans.isEmpty():
            replace_by_key(spark, target, fresh_rows(t, plans, cfg), plans.select(F.col("runset_id").alias("task_plan_id")), cfg.backfill_step)

    w = change_feed(spark, feed or root).writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(per_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def reached_so_far(spark: SparkSession, work: str) -> DataFrame:
    """The stored rows of `reached_plans`, with packed row ids and as often as their notices came."""
    return spark.read.schema(REACHED).parquet(f"{work}/reached")


def read_reached(spark: SparkSession, work: str) -> DataFrame:
    """Every plan that a changed row has reached so far: runset_id, kind, row_id, last_updated."""
    return unpacked(reached_so_far(spark, work).distinct())


def run_stream_refresh(spark: SparkSession, root: str, work: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Create an empty report table, run the stream to the end of the available feed, twice.

    The second run restarts from the checkpoint and finds nothing new, which
    shows a restart neither loses nor doubles rows.
    """
    target = f"{work}/report"
    reset_report(spark, target)
    for _ in range(2):
        start_stream_refresh(spark, root, target, work, cfg).awaitTermination()
    return read_report(spark, target)
