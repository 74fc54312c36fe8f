"""Data-quality and diagnostic jobs.

They explain missing or misattributed results.  All run over whole tables;
`scope_to_keys` narrows any of them to a list of samples when needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import join_any_key, list_length
from assaytrail.operators.cells import PACKET_ROW, packet_metadata, select_result
from assaytrail.operators.measurements import row_alignment, step_contexts, step_urns
from assaytrail.operators.resolve import packet_rows, packet_slot_samples, resolve_samples
from assaytrail.operators.status import (
    sample_status,
    state_char,
    state_flags,
    status_acceptance_step,
    status_by_list_position,
    status_by_row_index,
    status_by_sorted_id,
    status_from_task,
    status_periodic,
)
from assaytrail.operators.tasks import explode_list, task_executions, task_slots
from assaytrail.sources.tables import Tables


def manual_values(params: DataFrame, values: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Reportable hand-entered values of any task, one row per value id."""
    p = params.where(
        F.col("display_name").isNotNull()
        & (F.col("display_name") != cfg.sample_parameter)
        & F.col("value_type").isNotNull()
        & ~F.col("value_type").isin(*cfg.excluded_value_types)
    ).select(F.col("id").alias("parent_identity"), F.col("task_id").alias("task_row_id"), F.col("display_name").alias("characteristic"))
    v = values.where((F.col("value_key") == "A") & F.col("value_string").isNotNull())
    return (
        v.join(p, "parent_identity")
        .select(F.col("id").alias("value_id"), "task_row_id", "item_index", "characteristic", "value_string", "value_text", "unit", "last_updated")
        .dropDuplicates(["value_id"])
    )


def manual_sample_values(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each manual value with the sample at its position in its own task's list (any task state)."""
    mv = manual_values(t.cor_parameter, t.cor_parameter_value, cfg)
    tokens = explode_list(t.req_task)
    s = t.sam_sample.select(F.col("sample_id").alias("token"), F.col("id").alias("sample_row_id"), "sample_id")
    return (
        mv.select("value_id", "task_row_id", "item_index")
        .join(tokens.select("task_row_id", "item_index", "token"), ["task_row_id", "item_index"])
        .join(s, "token")
        .select("value_id", "task_row_id", "item_index", "sample_row_id", "sample_id")
    )


def measured_samples(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Samples with any result evidence, flagged by manual value, packet slot and measurement mapping."""
    manual = manual_sample_values(t, cfg).select("sample_id").distinct().withColumn("manual", F.lit(True))
    slots = task_slots(t.req_task, t.pex_proc_elem_exec, cfg)
    packet = (
        packet_slot_samples(packet_rows(t.cor_parameter_value, t.pex_proc_elem_exec_param), t.pex_proc_elem_exec, slots, t.sam_sample)
        .where(F.col("sample_id").isNotNull())
        .select("sample_id")
        .distinct()
        .withColumn("packet", F.lit(True))
    )
    measured = (
        t.sam_sample.select(F.col("id").alias("mapped_sample_id"), "sample_id")
        .join(t.res_measurementsample.select("mapped_sample_id").distinct(), "mapped_sample_id", "left_semi")
        .select("sample_id")
        .distinct()
        .withColumn("measured", F.lit(True))
    )
    out = manual.join(packet, "sample_id", "full").join(measured, "sample_id", "full")
    return out.select(
        "sample_id",
        F.coalesce("manual", F.lit(False)).alias("manual"),
        F.coalesce("packet", F.lit(False)).alias("packet"),
        F.coalesce("measured", F.lit(False)).alias("measured"),
    )


def describe_packets(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each measurement's instrument, packet fields and whether they define the meter reading."""
    meter = cfg.meter_field.upper()
    rows = t.res_measurementsample.groupBy("measurement_id").agg(F.count_distinct("id").alias("rows"))
    m = t.res_measurement.select(
        F.col("id").alias("measurement_id"),
        "equipment_id",
        "measurement_type",
        F.array_join("packet_fields", ",").alias("fields"),
        F.size("packet_fields").cast("int").alias("field_count"),
        F.exists("packet_fields", lambda f: F.upper(F.replace(f, F.lit(" "), F.lit("_"))) == meter).alias("has_meter_reading"),
    )
    return m.join(rows, "measurement_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))


def find_value(values: DataFrame, targets: Sequence, tolerance=0) -> DataFrame:
    """Every value cell holding a target number within a tolerance, in its first matching slot.

    The targets are a short literal list, so each row is compared with their
    bounds inside the scan's stage; only the few rows that match are then
    shuffled, to drop repeats.
    """
    bounds = [(Decimal(str(x)), Decimal(str(x)) - Decimal(str(tolerance)), Decimal(str(x)) + Decimal(str(tolerance))) for x in dict.fromkeys(targets)]
    names = ("target", "low", "high")
    listed = F.array(*[F.struct(*[F.lit(str(v)).cast("decimal(38,18)").alias(n) for n, v in zip(names, b)]) for b in bounds])
    slots = ("value_numeric", "value_numeric_text", "value_text", "value_string")
    number = {s: F.col(s) if s == "value_numeric" else F.trim(s).try_cast("decimal(38,18)") for s in slots}
    v = values.select(
        F.col("id").alias("value_id"), "parent_identity", "item_index", "value_key", *[n.alias(s) for s, n in number.items()]
    )
    v = v.where(F.coalesce(*slots).isNotNull()).select("*", F.inline(listed))

    def near(slot):
        return F.coalesce(F.col(slot).between(F.col("low"), F.col("high")), F.lit(False))

    slot = F.coalesce(*[F.when(near(s), F.lit(s)) for s in slots]).alias("slot")
    found = v.select("value_id", "target", slot, "parent_identity", "item_index", "value_key")
    return found.where(F.col("slot").isNotNull()).dropDuplicates(["value_id", "target"])


def orphan_values(t: Tables) -> DataFrame:
    """Every value row, once per id, with the reason why it is unusable: no_parent, no_position or NULL."""
    task_params = t.cor_parameter.select(F.col("id").alias("parent_identity"), F.lit(True).alias("_tp"))
    step_params = t.pex_proc_elem_exec_param.select(F.col("id").alias("parent_identity"), F.lit(True).alias("_sp"))
    values = t.cor_parameter_value.dropDuplicates(["id"])
    j = values.join(task_params, "parent_identity", "left").join(step_params, "parent_identity", "left")
    reason = F.when(F.col("_tp").isNull() & F.col("_sp").isNull(), F.lit("no_parent")).when(
        (F.col("value_key") == "A") & F.col("item_index").isNull(), F.lit("no_position")
    )
    return j.select(*values.columns, reason.alias("reason"))


def plan_task_listing(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each plan with its live tasks; plans without one keep a row of NULL task columns."""
    live = t.req_task.where(~F.col("deleted").eqNullSafe(cfg.deleted_flag)).select(
        F.col("runset_id").alias("plan_row_id"),
        F.col("id").alias("task_row_id"),
        "task_id",
        F.col("life_cycle_state").alias("task_state"),
        list_length("sample_list").alias("list_length"),
    )
    plans = t.req_runset.select("runset_id", F.col("id").alias("plan_row_id"))
    return plans.join(live, "plan_row_id", "left").select(
        "runset_id", "plan_row_id", "task_row_id", "task_id", "task_state", "list_length"
    )


def trace_lineage(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each measurement row through measurement, step and execution to its linked tasks."""
    rows = t.res_measurementsample.dropDuplicates(["id"])
    ctx = step_contexts(rows, t.pex_proc_elem_exec, cfg)
    s = t.sam_sample.select(F.col("id").alias("mapped_sample_id"), "sample_id")
    meas = t.res_measurement.select(F.col("id").alias("measurement_id"), F.lit(True).alias("measurement_found"))
    links = task_executions(t.req_task, t.pex_proc_elem_exec).groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("linked_tasks")
    )
    return (
        rows.select(F.col("id").alias("row_id"), "measurement_id", "mapped_sample_id")
        .join(s, "mapped_sample_id", "left")
        .join(meas, "measurement_id", "left")
        .join(ctx.select("row_id", "step_id", "execution_id"), "row_id", "left")
        .join(links, "execution_id", "left")
        .select(
            "row_id",
            "sample_id",
            F.coalesce("measurement_found", F.lit(False)).alias("measurement_found"),
            "step_id",
            "execution_id",
            F.coalesce("linked_tasks", F.lit(0)).cast("long").alias("linked_tasks"),
        )
    )


def trace_measurements(t: Tables, terms: Sequence[str] | None = None) -> DataFrame:
    """The measurements of every sample, optionally only record names containing a term."""
    m = t.res_measurement
    if terms:
        cond = F.lit(False)
        for term in terms:
            cond = cond | F.coalesce(F.lower("record_name").contains(term.lower()), F.lit(False))
        m = m.where(cond)
    s = t.sam_sample.select(F.col("id").alias("mapped_sample_id"), "sample_id")
    rows = t.res_measurementsample.dropDuplicates(["id"]).select(
        F.col("id").alias("row_id"), "measurement_id", "row_index", F.col("sample_id").alias("instrument_sample_id"), "mapped_sample_id"
    )
    meas = m.select(F.col("id").alias("measurement_id"), "record_name", "measurement_type", "record_date")
    return rows.join(s, "mapped_sample_id").join(meas, "measurement_id").select(
        "sample_id", "row_id", "measurement_id", "record_name", "measurement_type", "row_index", "instrument_sample_id", "record_date"
    )


def trace_parameters(t: Tables, terms: Sequence[str], cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Task parameters whose name or display name contains a term, with their live values and samples."""
    cond = F.lit(False)
    for term in terms:
        low = term.lower()
        cond = cond | F.coalesce(F.lower("name").contains(low), F.lit(False)) | F.coalesce(
            F.lower("display_name").contains(low), F.lit(False)
        )
    p = t.cor_parameter.where(cond).select(
        F.col("id").alias("parent_identity"), F.col("task_id").alias("task_row_id"), "name", "display_name"
    )
    v = (
        t.cor_parameter_value.where((F.col("value_key") == "A") & ~F.col("deleted").eqNullSafe(cfg.deleted_flag))
        .select(F.col("id").alias("value_id"), "parent_identity", "item_index", "value_string", "last_updated")
        .dropDuplicates(["value_id"])
    )
    tasks = t.req_task.select(F.col("id").alias("task_row_id"), "task_id")
    tokens = explode_list(t.req_task).select("task_row_id", "item_index", "token")
    s = t.sam_sample.select(F.col("sample_id").alias("token"), "sample_id")
    return (
        v.join(p, "parent_identity")
        .join(tasks, "task_row_id", "left")
        .join(tokens, ["task_row_id", "item_index"], "left")
        .join(s, "token", "left")
        .select("sample_id", "task_id", "name", "display_name", "value_id", "item_index", "value_string", "last_updated")
    )


def profile_parameters(t: Tables) -> DataFrame:
    """Per manual characteristic: value rows, numeric rows, least and greatest number."""
    p = t.cor_parameter.select(F.col("id").alias("parent_identity"), F.col("display_name").alias("characteristic"))
    v = (
        t.cor_parameter_value.where(F.col("value_key") == "A")
        .select("id", "parent_identity", "value_numeric")
        .dropDuplicates(["id"])
    )
    return (
        v.join(p, "parent_identity")
        .groupBy("characteristic")
        .agg(
            F.count(F.lit(1)).alias("value_rows"),
            F.count("value_numeric").alias("numeric_rows"),
            F.min("value_numeric").alias("min_numeric"),
            F.max("value_numeric").alias("max_numeric"),
        )
    )


def _yes_no(c):
    return F.when(c, F.lit("Y")).otherwise(F.lit("N"))


def explain_missing(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Y/N per gate a packet row must pass: sample, task, list membership, numeric value.

    Rows resolved only by the typed instrument ID get no task, which is where
    the report silently loses them.
    """
    params, values = t.pex_proc_elem_exec_param, t.cor_parameter_value
    rows = packet_rows(values, params)
    meta = packet_metadata(values, params).select(*PACKET_ROW, "packet_sample_id")
    sel = select_result(values, params, cfg).select(*PACKET_ROW, F.lit(True).alias("_numeric"))
    slots = task_slots(t.req_task, t.pex_proc_elem_exec, cfg, extra=True)
    res = resolve_samples(
        rows.join(meta, PACKET_ROW, "left"), t.pex_proc_elem_exec, slots, t.res_measurementsample, t.sam_sample, cfg
    ).withColumn("report_task_row_id", F.coalesce("slot_task_row_id", "t2_task_row_id"))
    listed = slots.select(
        F.col("task_row_id").alias("report_task_row_id"), F.col("token").alias("sample_id"), F.lit(True).alias("_listed")
    ).distinct()
    out = res.join(listed, ["report_task_row_id", "sample_id"], "left").join(sel, PACKET_ROW, "left")
    return out.select(
        *PACKET_ROW,
        "sample_id",
        "tier",
        _yes_no(F.col("sample_row_id").isNotNull()).alias("sample_found"),
        _yes_no(F.col("report_task_row_id").isNotNull()).alias("task_found"),
        _yes_no(F.coalesce("_listed", F.lit(False))).alias("listed_in_task"),
        _yes_no(F.coalesce("_numeric", F.lit(False))).alias("numeric_value"),
    )


ALIGNMENT_RULES = ("row_index", "ordinal", "from_min", "rank", "dense_rank", "batch_offset", "list_position")


def aligned_rows(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each measurement row with its mapped sample and the item index that every rule in ALIGNMENT_RULES gives it."""
    rows = t.res_measurementsample
    samples = t.sam_sample.select(F.col("id").alias("mapped_sample_id"), F.col("sample_id").alias("mapped_sample"))
    mapped = rows.dropDuplicates(["id"]).select(F.col("id").alias("row_id"), "mapped_sample_id").join(samples, "mapped_sample_id", "left")
    times = t.res_measurement.select(F.col("id").alias("measurement_id"), F.col("last_updated").alias("measured_at"))
    out = row_alignment(rows).withColumnsRenamed({"by_rank": "rank", "by_dense_rank": "dense_rank"})
    out = out.join(mapped.drop("mapped_sample_id"), "row_id", "left").join(times, "measurement_id", "left")
    # Batch offset: the row index plus the rows of the context's earlier measurements.
    earlier = Window.partitionBy("context").orderBy(F.col("measured_at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.when(F.col("measured_at").isNotNull(), F.coalesce(F.sum("_n").over(earlier), F.lit(0))).otherwise(0)
    per_batch = out.groupBy("context", "measured_at").agg(F.count(F.lit(1)).alias("_n")).select("context", "measured_at", before.alias("_before"))
    out = out.join(
        per_batch.withColumnsRenamed({"context": "_context", "measured_at": "_at"}),
        (F.col("context") == F.col("_context")) & F.col("measured_at").eqNullSafe(F.col("_at")),
        "left",
    ).withColumn("batch_offset", F.col("row_index") + F.col("_before"))
    # List position: where the mapped sample first stands in the lists of the execution's tasks.
    listed = task_slots(t.req_task, t.pex_proc_elem_exec, cfg).groupBy("execution_id", F.col("token").alias("mapped_sample"))
    urn = step_urns(t.pex_proc_elem_exec, cfg).select("context", "execution_id")
    out = out.join(urn, "context", "left").join(
        listed.agg(F.min("global_index").alias("list_position")), ["execution_id", "mapped_sample"], "left"
    )
    return out.select("context", "row_id", "mapped_sample", *(F.col(r).cast("int").alias(r) for r in ALIGNMENT_RULES))


def compare_alignment(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each packet row with the sample listed at its position and the one that every alignment rule implies.

    A rule gives the measurement rows of the packet row's step an item index;
    the row that gets the packet row's own index (the lowest id of several)
    implies its mapped sample, `sample_by_<rule>`. `rows_by_<rule>` counts the
    rows with that index: 0 where the rule finds none, over 1 where it is ambiguous.
    """
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("item_index")) for r in ALIGNMENT_RULES))
    placed = aligned_rows(t, cfg).select("context", "row_id", "mapped_sample", F.inline(rules)).where("item_index is not null")
    implied = []
    for rule in ALIGNMENT_RULES:
        own = F.col("rule") == rule
        implied += [
            F.min(F.when(own, F.struct("row_id", "mapped_sample")))["mapped_sample"].alias(f"sample_by_{rule}"),
            F.count_if(own).alias(f"rows_by_{rule}"),
        ]
    implied = placed.groupBy("context", "item_index").agg(*implied)
    listed = task_slots(t.req_task, t.pex_proc_elem_exec, cfg).select(
        "execution_id", F.col("global_index").alias("item_index"), F.col("token").alias("listed_sample")
    )
    return (
        packet_rows(t.cor_parameter_value, t.pex_proc_elem_exec_param)
        .join(step_urns(t.pex_proc_elem_exec, cfg), "step_id", "left")
        .join(listed, ["execution_id", "item_index"], "left")
        .join(implied, ["context", "item_index"], "left")
        .na.fill(0, [f"rows_by_{r}" for r in ALIGNMENT_RULES])
        .select(*PACKET_ROW, "execution_id", "listed_sample", *(f"{p}_by_{r}" for r in ALIGNMENT_RULES for p in ("sample", "rows")))
    )


def compare_cohorts(t: Tables, cohorts: DataFrame, slots: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohorts of samples side by side through each attribution stage.

    `cohorts` has sample_id and cohort. A sample's measurement rows are those mapped
    to it and those that carry its ID or name as typed, since failing samples are
    often the unmapped ones. Samples with no measurement keep a row with NULL
    measurement columns.
    """
    s = t.sam_sample.select(F.col("id").alias("sample_row_id"), "sample_id", "name").join(cohorts, "sample_id")
    listed = slots.groupBy(F.col("token").alias("sample_id")).agg(
        F.count(F.lit(1)).alias("slots"), F.min("global_index").alias("first_global_index")
    )
    meas = t.res_measurementsample.dropDuplicates(["id"]).select(
        F.col("id").alias("row_id"), "measurement_id", "context", "row_index", "mapped_sample_id", F.col("sample_id").alias("instrument_sample_id")
    )
    keys = [("sample_row_id", "mapped_sample_id"), ("sample_id", "instrument_sample_id"), ("name", "instrument_sample_id")]
    ctx = step_urns(t.pex_proc_elem_exec, cfg).select("context", "step_id", "execution_id")
    return (
        join_any_key(s.join(listed, "sample_id", "left"), meas, keys, "sample_row_id", "row_id", "left")
        .join(ctx, "context", "left")
        .select(
            "cohort",
            "sample_id",
            F.coalesce("slots", F.lit(0)).alias("slots"),
            "first_global_index",
            "row_id",
            "measurement_id",
            "row_index",
            "instrument_sample_id",
            (F.col("mapped_sample_id") == F.col("sample_row_id")).alias("mapped"),
            "step_id",
            "execution_id",
        )
    )


def explain_status(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per slot and step: position, state character, lengths, parameter count and each rule's status."""
    slots = task_slots(t.req_task, t.pex_proc_elem_exec, cfg, extra=True)
    steps = t.pex_proc_elem_exec.select(
        F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"), "item_states", "process_number"
    )
    nparams = t.pex_proc_elem_exec_param.groupBy(F.col("parent_id").alias("step_id")).agg(F.count(F.lit(1)).alias("param_count"))
    flags = state_flags(t.req_task, t.pex_proc_elem_exec, t.pex_proc_elem_exec_param, t.cor_parameter_value, t.sam_sample, cfg)
    current = sample_status(slots, flags, t.sam_sample).select(
        "execution_id", "task_row_id", "item_index", F.col("status").alias("status_current")
    )
    by_list = status_by_list_position(t.req_task, t.pex_proc_elem_exec, t.sam_sample, cfg).select(
        "execution_id", "task_row_id", F.col("sample_id").alias("token"), F.col("status").alias("status_list_position")
    )
    by_id = status_by_sorted_id(t.req_task, t.pex_proc_elem_exec, t.sam_sample, cfg).select(
        "execution_id", F.col("sample_id").alias("token"), F.col("status").alias("status_sorted_id")
    )
    periodic = status_periodic(t.req_task, t.pex_proc_elem_exec, t.sam_sample, cfg).select(
        "execution_id", "task_row_id", F.col("sample_id").alias("token"), F.col("status").alias("status_periodic")
    )
    from_task = status_from_task(t.req_task, t.sam_sample, cfg).select(
        "task_row_id", "item_index", F.col("status").alias("status_from_task")
    )
    acceptance = status_acceptance_step(t.req_task, t.pex_proc_elem_exec, t.sam_sample, cfg).select(
        "execution_id", F.col("sample_id").alias("token"), F.col("status").alias("status_acceptance_step")
    )
    by_row = status_by_row_index(t.res_measurementsample, t.pex_proc_elem_exec, t.sam_sample, cfg).select(
        "execution_id", F.col("sample_id").alias("token"), F.col("status").alias("status_row_index")
    )
    known = t.sam_sample.select(F.col("sample_id").alias("token")).distinct()
    return (
        slots.join(known, "token", "left_semi")
        .join(steps, "execution_id")
        .join(nparams, "step_id", "left")
        .select(
            "execution_id",
            "task_row_id",
            F.col("token").alias("sample_id"),
            "item_index",
            "global_index",
            "step_id",
            "process_number",
            state_char(F.col("item_states"), F.col("global_index")).alias("state_char"),
            F.length("item_states").alias("states_length"),
            "list_length",
            F.coalesce("param_count", F.lit(0)).alias("param_count"),
            F.col("token"),
        )
        .join(current, ["execution_id", "task_row_id", "item_index"], "left")
        .join(by_list, ["execution_id", "task_row_id", "token"], "left")
        .join(by_id, ["execution_id", "token"], "left")
        .join(periodic, ["execution_id", "task_row_id", "token"], "left")
        .join(from_task, ["task_row_id", "item_index"], "left")
        .join(acceptance, ["execution_id", "token"], "left")
        .join(by_row, ["execution_id", "token"], "left")
        .drop("token")
    )


def entity_history(t: Tables) -> DataFrame:
    """Dated events per sample, numbered in time order: its own state, and its character in each step's states.

    The tables hold the latest revision of each row, so each row contributes one
    event. A sample's character stands at its global position in the execution.
    """
    own = t.sam_sample.select(
        "sample_id",
        F.col("last_updated").alias("event_time"),
        F.lit("sample").alias("event_type"),
        F.col("life_cycle_state").alias("state"),
        F.lit(None).cast("string").alias("step_id"),
    )
    slots = task_slots(t.req_task, t.pex_proc_elem_exec).select("execution_id", "global_index", F.col("token").alias("sample_id"))
    steps = t.pex_proc_elem_exec.where("item_states is not null").select(
        F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"), "item_states", "last_updated"
    )
    step_events = (
        slots.join(t.sam_sample.select("sample_id").distinct(), "sample_id", "left_semi")
        .join(steps, "execution_id")
        .select(
            "sample_id",
            F.col("last_updated").alias("event_time"),
            F.lit("step_state").alias("event_type"),
            state_char(F.col("item_states"), F.col("global_index")).alias("state"),
            "step_id",
        )
        .distinct()
    )
    order = Window.partitionBy("sample_id").orderBy("event_time", "event_type", "step_id", "state")
    return own.unionByName(step_events).withColumn("event", F.row_number().over(order))


def check_expectations(actual: DataFrame, expected: DataFrame, expected_count: int | None = None) -> DataFrame:
    """One pass/fail row per check: the result count, and a value for every expected sample and position.

    `actual` and `expected` both have execution_id, sample_id and item_index, once
    each; `actual` also has result.  Without `expected_count`, the count must equal the number of
    expected rows.
    """
    keys = ["execution_id", "sample_id", "item_index"]
    have = actual.where(F.col("result").isNotNull()).select(*keys).distinct()
    missing = expected.select(*keys).join(have, keys, "left_anti").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        actual.select(F.lit(1).alias("a"), F.lit(0).alias("e"))
        .unionByName(expected.select(F.lit(0).alias("a"), F.lit(1).alias("e")))
        .agg(F.sum("a").alias("a"), F.sum("e").alias("e"))
    )
    target = F.lit(expected_count) if expected_count is not None else F.col("e")
    return missing.select(
        F.lit("every_expected_has_value").alias("check"), (F.col("n") == 0).alias("passed"), F.col("n").cast("long").alias("detail")
    ).unionByName(
        counts.select(
            F.lit("result_count").alias("check"),
            (F.coalesce(F.col("a"), F.lit(0)) == F.coalesce(target, F.lit(0))).alias("passed"),
            F.coalesce(F.col("a"), F.lit(0)).cast("long").alias("detail"),
        )
    )
