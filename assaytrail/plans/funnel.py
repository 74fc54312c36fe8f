"""Where samples are lost on the way to an instrument reading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.operators.measurements import step_contexts
from assaytrail.sources.tables import Tables

STAGES = ("listed", "measured", "in_step", "in_packet")


def attribution_funnel(t: Tables, resolved: DataFrame, slots: DataFrame, results: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per sample: whether it has an instrument reading, which stages it passes, and where it is lost.

    `resolved` has the attributed packet rows (sample_row_id), `slots` the listed
    samples (token) and `results` the packet rows with a result (step_id). Each
    stage is judged by itself: a sample is listed in a task, measured (a measurement
    row is mapped to it, or carries its ID or name as typed), in_step (such a row
    belongs to an execution step) and in_packet (that step has a result).

    Measurement rows are summed up per key before they meet the samples, so a
    control sample with very many rows costs no more than any other.
    """
    steps = results.select("step_id").distinct().withColumn("in_packet", F.lit(True))
    rows = step_contexts(t.res_measurementsample, t.pex_proc_elem_exec, cfg).select("row_id", "step_id").join(steps, "step_id", "left")
    names = t.res_measurementsample.select(F.col("id").alias("row_id"), "mapped_sample_id", F.col("sample_id").alias("typed")).distinct()
    rows = rows.join(names, "row_id").select("mapped_sample_id", "typed", F.col("step_id").isNotNull().alias("in_step"), F.coalesce("in_packet", F.lit(False)).alias("in_packet"))

    out = t.sam_sample.select("id", "sample_id", "name")
    for key, column in (("id", "mapped_sample_id"), ("sample_id", "typed"), ("name", "typed")):
        found = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).agg(
            F.struct(F.lit(True).alias("measured"), F.max("in_step").alias("in_step"), F.max("in_packet").alias("in_packet")).alias(f"by_{key}")
        )
        out = out.join(found, key, "left")
    listed = slots.select(F.col("token").alias("sample_id")).distinct().withColumn("listed", F.lit(True))
    reading = resolved.select(F.col("sample_row_id").alias("id")).where("id is not null").distinct().withColumn("has_reading", F.lit(True))
    out = out.join(listed, "sample_id", "left").join(reading, "id", "left")

    passed = {c: F.coalesce(c, F.lit(False)) for c in ("has_reading", "listed")}
    for c in STAGES[1:]:
        passed[c] = F.coalesce(F.greatest(*(F.col(f"by_{key}.{c}") for key in ("id", "sample_id", "name"))), F.lit(False))
    out = out.select("id", "sample_id", *(v.alias(c) for c, v in passed.items()))
    lost = reduce(lambda case, c: case.when(~F.col(c), c), STAGES, F.when(F.col("has_reading"), F.lit(None).cast("string")))
    return out.withColumn("lost_at", lost.otherwise("position"))


def stage_summary(funnel: DataFrame) -> DataFrame:
    """Per stage: the share of samples with and without a reading that pass it, and the difference, largest first."""
    stages = funnel.select("has_reading", F.inline(F.array(*(F.struct(F.lit(c).alias("stage"), F.col(c).alias("passed")) for c in STAGES))))
    share = F.avg(F.col("passed").cast("int"))
    shares = stages.groupBy("stage").agg(
        F.avg(F.when(F.col("has_reading"), F.col("passed").cast("int"))).alias("with_reading"),
        F.avg(F.when(~F.col("has_reading"), F.col("passed").cast("int"))).alias("without_reading"),
        share.alias("all_samples"),
    )
    return shares.withColumn("difference", F.col("with_reading") - F.col("without_reading")).orderBy(F.desc_nulls_last("difference"), "stage")
