"""Rows in one fixed order with gapless numbers, and loads that can be broken off and go on."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from assaytrail.session import stage_table

RANGE_STEP = 100
_PLAN = "range_start long, group_no int"
_DONE = "attempt string, run int"
#: monotonically_increasing_id has a row's place in its partition in so many low bits.
_PLACE_BITS = 33


def numbered_export(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write all `rows` to `path` in ascending `order` (NULL last), numbered from 1 in row_no, and read them back.

    Rows are dealt out by ranges of the order, and each range numbers its own rows.
    The ranges' counts, one small row for each, then give where each begins. No task
    sorts or counts more than its range. Taken by name, the files continue each other.
    """
    by = [F.col(c).asc_nulls_last() for c in order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())
    part = F.shiftright("place", _PLACE_BITS)
    placed = stage_table(placed.withColumn("part", part).withColumn("place", F.col("place") - F.shiftleft(part, _PLACE_BITS)), "export-order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = placed.join(F.broadcast(starts), "part").select((F.col("start") + F.col("place") + 1).alias("row_no"), *rows.columns)
    numbered.repartitionByRange("row_no").sortWithinPartitions("row_no").write.parquet(path)
    return rows.sparkSession.read.schema(numbered.schema).parquet(path)


def range_start(plan_id: Column | str) -> Column:
    """The first number in a plan ID, rounded down to a multiple of `RANGE_STEP`; NULL without one."""
    digits = F.regexp_extract(plan_id, "[0-9]+", 0)  # NULL and texts without digits have no number
    number = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    return (F.floor(number / RANGE_STEP) * RANGE_STEP).cast("long")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def plan_groups(rows: DataFrame, groups: int) -> DataFrame:
    """(range_start, group_no): ranges of plan numbers in ascending order, NULL last, in groups of similar size."""
    sizes = rows.groupBy(range_start("runset_id").alias("range_start")).agg(F.count("*").alias("n"))
    # One row per range of plan numbers.
    before = Window.orderBy(F.col("range_start").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n").over(before), F.lit(0))
    return sizes.select("range_start", (1 + F.floor(groups * earlier / F.sum("n").over(Window.partitionBy()))).cast("int").alias("group_no"))


def load_in_groups(rows: DataFrame, path: str, groups: int = 8, stop_after: int | None = None) -> None:
    """Load `rows` (with runset_id) into `path`, one group of plan ranges at a time; a later call skips what is loaded.

    The first call stores which range belongs to which group, so a load that goes on
    keeps to it. A group's rows count once its end is noted, so what a broken
    attempt leaves behind is never read. Ranges that appear after the first call
    are left to the next refresh. `stop_after` ends the call after that group. One
    load runs at a time.
    """
    spark = rows.sparkSession
    plan = _read(spark, f"{path}/plan", _PLAN)
    if plan is None:
        plan_groups(rows, groups).coalesce(1).write.parquet(f"{path}/plan")
        plan = _read(spark, f"{path}/plan", _PLAN)
    done = _read(spark, f"{path}/done", f"{_DONE}, group_no int")
    loaded = set() if done is None else {r.group_no for r in done.select("group_no").collect()}
    run = 1 if done is None else done.agg(F.max("run")).first()[0] + 1
    for group in range(1, (stop_after or groups) + 1):
        if group in loaded:
            continue
        attempt = uuid.uuid4().hex
        ranges = plan.where(F.col("group_no") == group).select(F.col("range_start").alias("_start"))
        own = rows.withColumn("range_start", range_start("runset_id")).join(F.broadcast(ranges), F.col("range_start").eqNullSafe(F.col("_start")), "left_semi")
        own.write.parquet(f"{path}/data/attempt={attempt}")
        spark.createDataFrame([(attempt, run)], _DONE).coalesce(1).write.parquet(f"{path}/done/group_no={group}")


def read_loaded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All loaded rows (`schema`) with range_start, group_no and the run that loaded them."""
    done = spark.read.schema(f"{_DONE}, group_no int").parquet(f"{path}/done")
    schema = StructType([*schema.fields, StructField("range_start", LongType()), StructField("attempt", StringType())])
    rows = spark.read.schema(schema).parquet(f"{path}/data")
    return rows.join(F.broadcast(done), "attempt").drop("attempt")


def loaded_ranges(loaded: DataFrame) -> DataFrame:
    """Per range of plan numbers: its group, the run that loaded it, its plans and rows."""
    return loaded.groupBy("range_start", "group_no", "run").agg(F.count_distinct("runset_id").alias("plans"), F.count("*").alias("loaded_rows"))
