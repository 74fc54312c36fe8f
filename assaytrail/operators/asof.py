"""As-of choice of a plan for a measured sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_context_asof(
    readings: DataFrame,
    slots: DataFrame,
    plans: DataFrame,
    now: Column | None = None,
    tie_break: tuple[str, ...] = (),
) -> DataFrame:
    """Newest plan created at or before the reading, else the newest later plan.

    `readings` has row_id, sample_id and measured_at (NULL means `now`);
    `slots` has token, task_row_id, task_id, plan_row_id and task_state.
    Only plans with a project and a project plan are candidates. Of plans created
    at the same time, the one with the lowest task ID counts, then the lowest task
    row ID. One reading is kept per row_id, the first by the `tie_break` columns.

    Readings and plans of a sample form one sequence in time, in which each reading
    takes the last plan before it, so no reading meets all plans of its sample. The
    sequence is cut by month, which spreads a control sample that is measured all
    the time over many tasks; the newest plan of earlier months is carried on.
    """
    now = F.localtimestamp() if now is None else now
    created = plans.where(F.col("project_name").isNotNull() & F.col("project_plan").isNotNull()).select(
        F.col("id").alias("plan_row_id"), "runset_id", F.col("date_created").alias("plan_created"), "project_name", "project_plan"
    )
    task = F.min(F.struct(F.col("task_id").isNull().alias("no_id"), "task_id", "task_row_id", "task_state", "plan_row_id", "runset_id", "project_name", "project_plan"))
    chosen = slots.join(created, "plan_row_id").groupBy(F.col("token").alias("sample_id"), "plan_created").agg(task.alias("task"))
    plan = F.struct("plan_created", "task").alias("plan")

    kept = F.struct(*(F.struct(F.col(c).isNull(), c) for c in tie_break), *readings.columns)
    rows = readings.groupBy("row_id").agg(F.min(kept).alias("kept")).select(*(F.col(f"kept.{c}").alias(c) for c in readings.columns))
    rows = rows.select("sample_id", F.coalesce("measured_at", now).alias("at"), F.struct(*readings.columns).alias("reading"))
    events = chosen.select("sample_id", F.col("plan_created").alias("at"), plan).unionByName(rows, allowMissingColumns=True)
    events = events.withColumn("month", F.date_trunc("month", "at"))

    so_far = Window.partitionBy("sample_id", "month").orderBy("at", F.col("reading").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    months = events.groupBy("sample_id", "month").agg(F.max("plan").alias("newest"))
    of_sample = Window.partitionBy("sample_id")
    earlier = F.last("newest", True).over(of_sample.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    months = months.select("sample_id", "month", F.coalesce(earlier, F.max("newest").over(of_sample)).alias("other"))
    found = events.withColumn("plan", F.last("plan", True).over(so_far)).where("reading is not null").join(months, ["sample_id", "month"])
    found = found.withColumn("plan", F.coalesce("plan", "other")).where("plan is not null")
    return found.select("reading.*", "plan.plan_created", *(f"plan.task.{c}" for c in ("task_id", "task_row_id", "task_state", "plan_row_id", "runset_id", "project_name", "project_plan")))
