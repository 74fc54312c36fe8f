"""Streaming current value of every instrument cell and per-plan delivery activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.operators.cells import group_or_one
from assaytrail.operators.tasks import task_executions
from assaytrail.sources.tables import Tables

CELL_KEY = ("parent_identity", "item_index", "group_index")


def latest_readings(values: DataFrame, params: DataFrame) -> DataFrame:
    """Newest numeric reading per step parameter, position and group (streaming or batch).

    `params` is static; the equality join to it is a stream-static join.  The
    newest row is a max over (last_updated, id), an aggregation Spark can
    keep as streaming state.
    """
    eq = params.where(F.col("type") == "Equipment").select(F.col("id").alias("parent_identity"))
    v = values.where(
        (F.col("value_key") == "A") & F.col("item_index").isNotNull() & F.col("value_numeric").isNotNull()
    ).join(eq, "parent_identity", "left_semi")
    best = F.max(F.struct(F.col("last_updated"), F.col("id"), F.col("value_numeric")))
    return v.groupBy("parent_identity", "item_index", group_or_one().alias("group_index")).agg(best.alias("b")).select(
        *CELL_KEY,
        F.col("b.id").alias("value_id"),
        F.col("b.value_numeric").alias("value_numeric"),
        F.col("b.last_updated").alias("last_updated"),
    )


def value_plans(t: Tables) -> DataFrame:
    """Static map from a value's parent to every plan it reaches (distinct pairs).

    A manual parameter reaches its task's plan; a step parameter reaches the
    plans of tasks linked to the step's execution.
    """
    task_plan = t.req_task.select(F.col("id").alias("task_row_id"), F.col("runset_id").alias("plan_row_id"))
    manual = t.cor_parameter.select(F.col("id").alias("parent_identity"), F.col("task_id").alias("task_row_id")).join(task_plan, "task_row_id")
    links = task_executions(t.req_task, t.pex_proc_elem_exec).join(task_plan, "task_row_id")
    steps = t.pex_proc_elem_exec.select(F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"))
    step_params = t.pex_proc_elem_exec_param.select(F.col("id").alias("parent_identity"), F.col("parent_id").alias("step_id"))
    instrument = step_params.join(steps, "step_id").join(links, "execution_id")
    plans = t.req_runset.select(F.col("id").alias("plan_row_id"), "runset_id")
    return (
        manual.select("parent_identity", "plan_row_id")
        .unionByName(instrument.select("parent_identity", "plan_row_id"))
        .join(plans, "plan_row_id")
        .select("parent_identity", "runset_id")
        .distinct()
    )


def plan_activity(values: DataFrame, t: Tables, streaming: bool = False) -> DataFrame:
    """Per plan: distinct value ids reaching it and the latest delivery time.

    Exact repeats are removed by id first (stateful de-duplication when
    streaming), so each value counts once per plan it reaches.
    """
    v = values.select("id", "parent_identity", "last_updated").dropDuplicates(["id"])
    return (
        v.join(value_plans(t), "parent_identity")
        .groupBy("runset_id")
        .agg(F.count(F.lit(1)).alias("value_ids"), F.max("last_updated").alias("last_value_at"))
    )
