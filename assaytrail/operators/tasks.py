"""Tasks, their executions and the sample positions ("slots") they define.

A value carries no sample key, only a position.  A task lists its samples as
comma-separated text; tasks that share an execution ("siblings") form one
global position space, ordered by task ID.  These operators turn that text
into rows that ordinary equi-joins can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import dashed_uuid, embedded_uuids, list_length, list_tokens


def is_active_task(cfg: ReportConfig = DEFAULT):
    """Released or completed, not soft-deleted, not a batch-named task."""
    return (
        F.col("life_cycle_state").isin(*cfg.active_states)
        & ~F.col("deleted").eqNullSafe(cfg.deleted_flag)
        & (F.col("task_name").isNull() | ~F.upper("task_name").startswith(cfg.batch_prefix))
    )


def active_tasks(tasks: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tasks.where(is_active_task(cfg)).select("id", "task_id", "runset_id", "life_cycle_state")


def executions(steps: DataFrame) -> DataFrame:
    """Distinct execution IDs, taken from the steps that point at them."""
    return steps.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("execution_id")).distinct()


def task_executions(tasks: DataFrame, steps: DataFrame) -> DataFrame:
    """Tasks linked to executions whose dashed UUID occurs in the work item.

    The substring condition is turned into an equi-join: every embedded UUID
    is extracted once per task, then joined to the executions' dashed form.
    """
    links = tasks.select(
        F.col("id").alias("task_row_id"),
        "task_id",
        F.explode(embedded_uuids("work_item")).alias("uuid"),
    )
    execs = executions(steps).select("execution_id", dashed_uuid("execution_id").alias("uuid"))
    return links.join(execs, "uuid").select("task_row_id", "task_id", "execution_id")


def explode_list(tasks: DataFrame) -> DataFrame:
    """One row per non-empty token of each task's list, with position and list length."""
    out = tasks.where(F.col("sample_list").isNotNull()).select(
        F.col("id").alias("task_row_id"),
        F.posexplode(list_tokens("sample_list")).alias("item_index", "token"),
        list_length("sample_list").alias("list_length"),
    )
    return out.select("task_row_id", F.col("item_index").cast("int"), "token", "list_length")


def linked_active_tasks(tasks: DataFrame, steps: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Active tasks with their executions and sibling offsets.

    The running sum is computed on task rows, before tokens are exploded, so
    the window only sees one row per task and execution.
    """
    act = tasks.where(is_active_task(cfg)).select(
        F.col("id").alias("task_row_id"),
        "task_id",
        F.col("runset_id").alias("plan_row_id"),
        F.col("life_cycle_state").alias("task_state"),
        "sample_list",
        "work_item",
    )
    links = task_executions(act.select(F.col("task_row_id").alias("id"), "task_id", "work_item"), steps)
    w = (
        Window.partitionBy("execution_id")
        .orderBy(F.col("task_id").asc_nulls_last(), F.col("task_row_id").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        act.drop("work_item", "task_id")
        .join(links, "task_row_id")
        .withColumn("list_length", list_length("sample_list"))
        .withColumn("offset", F.coalesce(F.sum(F.coalesce("list_length", F.lit(0))).over(w), F.lit(0)).cast("int"))
    )


def task_slots(
    tasks: DataFrame, steps: DataFrame, cfg: ReportConfig = DEFAULT, extra: bool = False, linked: DataFrame | None = None
) -> DataFrame:
    """Global positions across sibling tasks: offset plus local position.

    `linked` may pass a precomputed `linked_active_tasks` frame.
    """
    linked = linked_active_tasks(tasks, steps, cfg) if linked is None else linked
    slots = linked.select(
        "execution_id",
        "task_row_id",
        "task_id",
        "plan_row_id",
        "task_state",
        "offset",
        "list_length",
        F.posexplode(list_tokens("sample_list")).alias("item_index", "token"),
    )
    slots = slots.withColumn("item_index", F.col("item_index").cast("int")).withColumn(
        "global_index", (F.col("offset") + F.col("item_index")).cast("int")
    )
    cols = ["execution_id", "task_row_id", "task_id", "item_index", "global_index", "token", "list_length"]
    if extra:
        cols += ["plan_row_id", "task_state"]
    return slots.select(*cols)


def linked_tasks_in_states(tasks: DataFrame, steps: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Tasks in a reportable state linked to executions, without the deletion and batch-name screens.

    The earlier packet-first report used this looser task set.
    """
    act = tasks.where(F.col("life_cycle_state").isin(*cfg.active_states)).select(
        F.col("id").alias("task_row_id"),
        F.col("runset_id").alias("plan_row_id"),
        F.col("life_cycle_state").alias("task_state"),
        "sample_list",
        "work_item",
        "task_id",
    )
    links = task_executions(act.select(F.col("task_row_id").alias("id"), "task_id", "work_item"), steps)
    return act.drop("work_item", "task_id").join(links, "task_row_id")


def local_lists(linked: DataFrame) -> DataFrame:
    """Tokens of each linked task's own list at their local position, per execution."""
    return linked.select(
        "execution_id",
        "task_row_id",
        F.posexplode(list_tokens("sample_list")).alias("item_index", "token"),
    ).withColumn("item_index", F.col("item_index").cast("int"))
