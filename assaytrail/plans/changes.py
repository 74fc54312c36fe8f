"""Changed rows of six source tables, traced to the plans whose report they alter.

A notice is one changed row: the table it comes from, its id, the key that leads on
from it, and its time. Notices come from a scan of changed rows or from a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.functions.columns import pack_id
from assaytrail.sources.links import task_links
from assaytrail.sources.tables import Tables

# The key of each table's changed rows: plan, plan, listed sample, task, parameter, execution.
NOTICE_KEYS: dict[str, str] = {
    "req_runset": "id",
    "req_task": "runset_id",
    "sam_sample": "sample_id",
    "cor_parameter": "task_id",
    "cor_parameter_value": "parent_identity",
    "pex_proc_elem_exec": "parent_id",
}


def notices(name: str, rows: DataFrame) -> DataFrame:
    """(source, row_id, key, last_updated) of changed rows of table `name`, batch or streaming."""
    return rows.select(F.lit(name).alias("source"), F.col("id").alias("row_id"), F.col(NOTICE_KEYS[name]).alias("key"), "last_updated")


def reached_plans(changes: DataFrame, t: Tables, links: DataFrame | None = None) -> DataFrame:
    """(runset_id, kind, row_id, last_updated) for every plan that a notice reaches; `row_id` is packed.

    kind is plan, task, sample, manual (values and parameters of tasks), instrument
    (values of step parameters) or step. `links` are the tables' links if they are
    stored. No task state or deletion filter applies. Repeated notices stay repeated.

    The plans of every key are found first, so the notices, which are many more than
    the keys, move only once.
    """
    links = task_links(t.req_task, t.pex_proc_elem_exec) if links is None else links
    t = t.packed()
    plans = t.req_runset.select(F.col("id").alias("plan_row_id"), "runset_id")

    def linked(kind: str) -> DataFrame:
        found = links.where(F.col("kind") == kind).select(pack_id("linked_id").alias("key"), pack_id("plan_row_id").alias("plan_row_id"))
        return found.distinct().join(plans, "plan_row_id").select("key", "runset_id").distinct()

    def under(rows: DataFrame, parent: str, reached: DataFrame) -> DataFrame:
        """The plans of `rows`, by id, which are those of their parents."""
        return rows.select("id", F.col(parent).alias("key")).join(reached, "key").select(F.col("id").alias("key"), "runset_id")

    of_plan = plans.toDF("key", "runset_id")
    of_task = under(t.req_task, "runset_id", of_plan)
    of_execution = linked("execution")
    of_step = under(t.pex_proc_elem_exec, "parent_id", of_execution)
    found = [
        ("req_runset", "plan", of_plan),
        ("req_task", "task", of_plan),
        ("sam_sample", "sample", linked("sample")),
        ("cor_parameter", "manual", of_task),
        ("cor_parameter_value", "manual", under(t.cor_parameter, "task_id", of_task)),
        ("cor_parameter_value", "instrument", under(t.pex_proc_elem_exec_param, "parent_id", of_step)),
        ("pex_proc_elem_exec", "step", of_execution),
    ]
    parts = (rows.select(F.lit(source).alias("source"), "key", F.lit(kind).alias("kind"), "runset_id") for source, kind, rows in found)
    keys = reduce(DataFrame.unionByName, parts).distinct()
    packed = changes.select("source", pack_id("key").alias("key"), pack_id("row_id").alias("row_id"), "last_updated")
    return packed.join(keys, ["source", "key"]).select("runset_id", "kind", "row_id", "last_updated")


def summarise_reach(reached: DataFrame) -> DataFrame:
    """Per plan and kind of change: how many different rows reach the plan, and the latest time."""
    return reached.groupBy("runset_id", "kind").agg(F.count_distinct("row_id").alias("changes"), F.max("last_updated").alias("last_change_at"))
