"""Session settings and the shared work folder of write-back jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for; AQE re-plans joins and splits skewed partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Sets of up to this many keys are sent to the tables they narrow.
SMALL_SET = 2_000_000


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    b = SparkSession.builder.master(master).appName("assaytrail")
    b = b.config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), as the session names it.

    A session in one local process may leave it unset: a folder under its
    warehouse location then serves. On a cluster that folder could lie on one
    machine only, so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a write-back job."""
    return os.path.join(checkpoint_root(spark), "assaytrail", f"{job}-{uuid.uuid4().hex}")


def stage_table(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    Used for intermediate frames that several branches of a job reuse: the
    frame is computed once, later stages read compact columnar files with
    column pruning, the lineage (and the logical plan the optimizer must walk)
    is cut at this point, and a lost executor does not force recomputation
    from the source tables. `options` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = os.path.join(fresh_work_dir(spark, f"stage-{name}"), "data")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_if_small(keys: DataFrame) -> DataFrame:
    """`keys`, a stored column of distinct keys, marked to be sent to the rows it narrows if there are few enough.

    Those rows then need not be shuffled.
    """
    return F.broadcast(keys) if keys.count() <= SMALL_SET else keys
