"""Measurement rows: their step, first mapping and rival row alignments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import dashed_uuid


def step_context(step_id: str, cfg: ReportConfig = DEFAULT) -> Column:
    """The context URN that names a step."""
    return F.concat(F.lit(cfg.context_prefix), dashed_uuid(step_id))


def step_urns(steps: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return steps.select(
        F.col("id").alias("step_id"),
        F.col("parent_id").alias("execution_id"),
        step_context("id", cfg).alias("context"),
    )


def step_contexts(rows: DataFrame, steps: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each distinct measurement row with the step its context URN names."""
    r = rows.dropDuplicates(["id"]).select(F.col("id").alias("row_id"), "measurement_id", "context")
    return r.join(step_urns(steps, cfg), "context", "left").select("row_id", "measurement_id", "step_id", "execution_id")


def first_mapping(rows: DataFrame) -> DataFrame:
    """Per context and row index, the mapped sample of the row with the lowest id (even NULL)."""
    first = F.min(F.struct(F.col("id"), F.col("mapped_sample_id")))
    return (
        rows.where(F.col("context").isNotNull() & F.col("row_index").isNotNull())
        .groupBy("context", "row_index")
        .agg(first.alias("f"))
        .select("context", "row_index", F.col("f.id").alias("row_id"), F.col("f.mapped_sample_id").alias("mapped_sample_id"))
    )


def row_alignment(rows: DataFrame) -> DataFrame:
    """Rival item indexes of each measurement row within its context.

    ordinal numbers rows by index, from_min subtracts the least index,
    by_rank and by_dense_rank count smaller indexes.  NULL indexes sort last
    and count 0.
    """
    r = rows.where(F.col("context").isNotNull()).dropDuplicates(["id"]).select(
        F.col("id").alias("row_id"), "context", "measurement_id", "row_index"
    )
    ctx = Window.partitionBy("context")
    by_index = ctx.orderBy(F.col("row_index").asc_nulls_last(), F.col("row_id"))
    ranked = ctx.orderBy(F.col("row_index").asc_nulls_last())
    has = F.col("row_index").isNotNull()
    return r.select(
        "row_id",
        "context",
        "measurement_id",
        "row_index",
        (F.row_number().over(by_index) - 1).cast("int").alias("ordinal"),
        (F.col("row_index") - F.min("row_index").over(ctx)).cast("int").alias("from_min"),
        F.when(has, F.rank().over(ranked) - 1).otherwise(0).cast("long").alias("by_rank"),
        F.when(has, F.dense_rank().over(ranked) - 1).otherwise(0).cast("long").alias("by_dense_rank"),
        F.count(F.lit(1)).over(ctx).alias("context_rows"),
        F.count(F.lit(1)).over(Window.partitionBy("context", "measurement_id")).alias("measurement_rows"),
    )
