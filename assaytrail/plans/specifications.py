"""Hand-entered results against specification limits, and the entries still to be made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.operators.cells import latest_cells
from assaytrail.operators.tasks import active_tasks, explode_list
from assaytrail.sources.tables import Tables

LIMITS = ("component", "target", "lower_limit", "upper_limit")


def applicable_limits(t: Tables) -> DataFrame:
    """(parameter_id, task_row_id, spec_id, component, target, lower_limit, upper_limit).

    A limit applies to a parameter's values in a task whose activity names the limit's method.
    """
    methods = t.req_activity.where("specification_method_id is not null").select(
        F.col("task_id").alias("task_row_id"), "specification_method_id"
    )
    limits = t.sam_spec_mthd_char.withColumnRenamed("id", "spec_id")
    tasks = t.cor_parameter.select(F.col("id").alias("parameter_id"), F.col("task_id").alias("task_row_id"))
    return limits.join(tasks, "parameter_id").join(methods, ["task_row_id", "specification_method_id"]).select(
        "parameter_id", "task_row_id", "spec_id", *LIMITS
    )


def spec_report(t: Tables, test: str, parameter: str) -> DataFrame:
    """Values of one parameter in the tasks of one test, with every limit that applies to them.

    Values without a sample, plan, activity, location or limit stay, with NULLs.
    """
    tasks = t.req_task.where(F.col("task_name").startswith(test)).select(
        F.col("id").alias("task_row_id"), "task_id", F.col("runset_id").alias("plan_row_id"), F.col("life_cycle_state").alias("task_status")
    )
    parameters = t.cor_parameter.where(F.col("name") == parameter).select(
        F.col("id").alias("parent_identity"), F.col("task_id").alias("task_row_id"), F.col("name").alias("characteristic")
    )
    values = (
        t.cor_parameter_value.where(F.col("value_key") == "A")
        .join(parameters.join(tasks, "task_row_id"), "parent_identity")
        .dropDuplicates(["id"])
        .withColumnRenamed("id", "value_id")
    )
    samples = t.sam_sample.select(F.col("id").alias("sample_row_id"), "sample_id", F.col("name").alias("sample_name"), "owner_name")
    places = t.res_location.select(
        F.col("sample_id").alias("sample_row_id"), F.col("name").alias("location"), F.col("description").alias("location_description")
    )
    activities = t.req_activity.select(
        F.col("task_id").alias("task_row_id"), F.col("name").alias("activity"), F.col("method_id").alias("activity_method_id")
    )
    listed = explode_list(t.req_task).select("task_row_id", "item_index", F.col("token").alias("sample_id")).join(samples, "sample_id")
    plans = t.req_runset.select(F.col("id").alias("plan_row_id"), "runset_id")
    limits = applicable_limits(t).withColumnRenamed("parameter_id", "parent_identity")
    return (
        values.join(listed, ["task_row_id", "item_index"], "left")
        .join(places, "sample_row_id", "left")
        .join(plans, "plan_row_id", "left")
        .join(activities, "task_row_id", "left")
        .join(limits, ["parent_identity", "task_row_id"], "left")
        .select(
            "value_id", "spec_id", "item_index", "sample_id", "sample_name", "owner_name", "location", "location_description",
            "runset_id", "task_id", "task_status", "activity", "activity_method_id", "characteristic", *LIMITS,
            F.col("value_numeric").alias("result"), F.col("value_text").alias("formatted_result"),
        )
    )


def judged_values(t: Tables) -> DataFrame:
    """The newest number of every hand-entered cell with a verdict: low, high, inside or unjudged.

    `limits` holds the applicable limits, so several of them never count a value twice.
    """
    parameters = t.cor_parameter.select(
        F.col("id").alias("parent_identity"), F.col("task_id").alias("task_row_id"), F.col("display_name").alias("characteristic")
    )
    values = latest_cells(t.cor_parameter_value).where((F.col("value_key") == "A") & F.col("value_numeric").isNotNull())
    limits = applicable_limits(t).groupBy(F.col("parameter_id").alias("parent_identity"), "task_row_id").agg(
        F.collect_list(F.struct("spec_id", *LIMITS)).alias("limits")
    )
    plans = t.req_task.select(F.col("id").alias("task_row_id"), F.col("runset_id").alias("plan_row_id")).join(
        t.req_runset.select(F.col("id").alias("plan_row_id"), "project_name"), "plan_row_id", "left"
    )
    value = F.col("value_numeric")

    def any_limit(test) -> Column:
        return F.coalesce(F.exists("limits", lambda x: F.coalesce(test(x), F.lit(False))), F.lit(False))

    verdict = (
        F.when(any_limit(lambda x: value < x["lower_limit"]), "low")
        .when(any_limit(lambda x: value > x["upper_limit"]), "high")
        .when(any_limit(lambda x: x["lower_limit"].isNotNull() | x["upper_limit"].isNotNull()), "inside")
        .otherwise("unjudged")
    )
    return (
        values.join(parameters, "parent_identity")
        .join(limits, ["parent_identity", "task_row_id"], "left")
        .join(plans, "task_row_id", "left")
        .select(
            "value_id", "task_row_id", "project_name", "characteristic", "last_updated", "value_numeric", "limits", verdict.alias("verdict")
        )
    )


def conformance(judged: DataFrame) -> DataFrame:
    """Counts of verdicts per project, characteristic and month; NULL names form groups of their own."""
    counts = {v: F.count_if(F.col("verdict") == v) for v in ("low", "high", "inside", "unjudged")}
    outside, measured = counts["low"] + counts["high"], F.count(F.lit(1)) - counts["unjudged"]
    return judged.groupBy("project_name", "characteristic", F.trunc("last_updated", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("value_count"),
        *[n.alias(f"{v}_count") for v, n in counts.items()],
        F.when(measured > 0, outside / measured).alias("outside_share"),
        F.avg(F.col("value_numeric").cast("double")).alias("mean_value"),
    )


def missing_entries(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each parameter and listed sample of the active tasks for which no reportable value was entered.

    reason: blank if there is a value row without text, else absent.
    """
    tasks = active_tasks(t.req_task, cfg).select(F.col("id").alias("task_row_id"), "task_id", F.col("runset_id").alias("plan_row_id"))
    parameters = t.cor_parameter.where(
        (F.col("display_name") != cfg.sample_parameter) & ~F.col("value_type").isin(*cfg.excluded_value_types)
    ).select(F.col("id").alias("parameter_id"), F.col("task_id").alias("task_row_id"), F.col("display_name").alias("characteristic"))
    listed = explode_list(t.req_task).select("task_row_id", "item_index", F.col("token").alias("sample_id"))
    listed = listed.join(t.sam_sample.select("sample_id").distinct(), "sample_id", "left_semi")
    cell = ["parameter_id", "item_index"]
    entries = t.cor_parameter_value.where(F.col("value_key") == "A").groupBy(F.col("parent_identity").alias("parameter_id"), "item_index")
    entries = entries.agg(F.count("value_string").alias("filled"))
    plans = t.req_runset.select(F.col("id").alias("plan_row_id"), "runset_id")
    wanted = parameters.join(tasks, "task_row_id").join(listed, "task_row_id")
    return (
        wanted.join(entries, cell, "left")
        .where(F.coalesce("filled", F.lit(0)) == 0)
        .join(plans, "plan_row_id", "left")
        .select(*cell, "task_id", "runset_id", "characteristic", "sample_id", F.when(F.col("filled").isNull(), "absent").otherwise("blank").alias("reason"))
    )
