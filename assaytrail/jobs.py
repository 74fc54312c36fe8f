"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables, and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Parameters that
a job needs beyond the tables (a change mark, search terms, a cohort list)
have documented defaults here and are arguments of the library functions
the jobs call.  Jobs that write (backfill, compaction, refresh, streams,
quarantine) write into a fresh folder under the session's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT
from assaytrail.operators import cells as C
from assaytrail.operators import field_names as FD
from assaytrail.operators import history as H
from assaytrail.operators import measurements as M
from assaytrail.operators import samples as SM
from assaytrail.operators import status as ST
from assaytrail.operators import tasks as TK
from assaytrail.operators.asof import pick_context_asof as _pick_context_asof
from assaytrail.operators.resolve import packet_rows, packet_slot_samples as _packet_slot_samples
from assaytrail.operators.resolve import resolve_samples as _resolve_samples
from assaytrail.plans import changes as CH
from assaytrail.plans import diagnostics as D
from assaytrail.plans import funnel as FN
from assaytrail.plans import readings as RD
from assaytrail.plans import refresh as R
from assaytrail.plans import specifications as SP
from assaytrail.plans.packet_first import PacketFirstReport
from assaytrail.plans.report import (
    ResultReport,
    label_report,
    latest_meter_readings,
    report_slice,
    zero_screened,
)
from assaytrail.plans.report import suppress_zeros as _suppress_zeros
from assaytrail.session import fresh_work_dir, stage_table
from assaytrail.sources import exports as EX
from assaytrail.sources import files as FL
from assaytrail.sources import links as LK
from assaytrail.sources import profiles as PF
from assaytrail.sources import sinks as SK
from assaytrail.sources import text_index as TX
from assaytrail.sources.schemas import SCHEMAS
from assaytrail.sources.tables import load_summary, load_tables, read_raw, unpacked
from assaytrail.streaming import feeds as SF
from assaytrail.streaming import readings as SR
from assaytrail.streaming import refresh as SRF

# Default change mark of the refresh jobs, and the run start they record.
DEFAULT_MARK = dt.datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_RUN_START = dt.datetime(2026, 3, 1, 0, 0, 0)
# Defaults of the lookup and spot-check jobs.
FIND_TARGETS = (Decimal("12.5"), Decimal("0"))
TRACE_TERMS = ("moisture",)
FIELD_LOOKUP = ("meter_number", "2")
TEXT_TERMS = ["odour", "LOT-0001", "14.1", "x"]
COHORTS = (("S0000000001", "good"), ("S0000000002", "good"), ("S0000000003", "failing"), ("S0000000004", "failing"))
SPEC_TEST, SPEC_PARAMETER = "Moisture check", "MOISTURE"
OUTDATED_SINCE = dt.datetime(2025, 1, 1)
SLICE_CHARACTERISTICS = ("Moisture", "ov_meter_reading")
PREVIEW_ROWS = 20


def _report(spark: SparkSession, root: str) -> ResultReport:
    return ResultReport(load_tables(spark, root), DEFAULT)


def _packed_report(spark: SparkSession, root: str) -> ResultReport:
    """For results without row IDs."""
    return ResultReport(load_tables(spark, root).packed(), DEFAULT)


# Reports -------------------------------------------------------------------


def result_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: manual, instrument and file-recovered results, 24 labelled columns."""
    return label_report(_packed_report(spark, root).report())


def equipment_results(spark: SparkSession, root: str) -> DataFrame:
    return label_report(_packed_report(spark, root).equipment_branch())


def file_results(spark: SparkSession, root: str) -> DataFrame:
    return label_report(_packed_report(spark, root).file_branch())


def report_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    return label_report(latest_meter_readings(_packed_report(spark, root).staged_report()))


def report_zero_screened(spark: SparkSession, root: str) -> DataFrame:
    return label_report(zero_screened(_packed_report(spark, root).staged_report()))


def suppress_zeros(spark: SparkSession, root: str) -> DataFrame:
    """The report with superseded zero meter readings dropped (entry time kept)."""
    return label_report(_suppress_zeros(_packed_report(spark, root).staged_report()))


def manual_results(spark: SparkSession, root: str) -> DataFrame:
    return _manual_results(_report(spark, root))


def _manual_results(r: ResultReport) -> DataFrame:
    rows = r.manual_rows().join(r.scoped.select(F.col("id").alias("sample_row_id")), "sample_row_id", "left_semi")
    plans = r.t.req_runset.select(F.col("id").alias("plan_row_id"), "runset_id")
    return rows.join(plans, "plan_row_id", "left").select(
        "value_id",
        "sample_id",
        "runset_id",
        "task_id",
        "characteristic",
        F.col("value_string").alias("result"),
        F.col("value_text").alias("formatted_result"),
        F.col("last_updated").alias("result_entered"),
        "uom",
    )


def report_packet_first(spark: SparkSession, root: str) -> DataFrame:
    """Earlier two-source distinct report attributing instrument rows by typed sample ID first."""
    return label_report(PacketFirstReport(_report(spark, root)).report())


def spec_report(spark: SparkSession, root: str) -> DataFrame:
    """Moisture values of the moisture checks with the specification limits that apply to them."""
    return SP.spec_report(load_tables(spark, root), SPEC_TEST, SPEC_PARAMETER)


def spec_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Judge all hand-entered numbers, write the failures with their limits, and return the summary."""
    judged = SP.judged_values(load_tables(spark, root))
    judged.where(F.col("verdict").isin("low", "high")).write.parquet(f"{fresh_work_dir(spark, 'conformance')}/failures")
    return SP.conformance(judged)


def missing_entries(spark: SparkSession, root: str) -> DataFrame:
    return SP.missing_entries(load_tables(spark, root), DEFAULT)


def instrument_measurements(spark: SparkSession, root: str) -> DataFrame:
    return RD.instrument_measurements(load_tables(spark, root), DEFAULT)


def reading_trend(spark: SparkSession, root: str) -> DataFrame:
    return RD.reading_trend(load_tables(spark, root), DEFAULT)


def reconcile_report(spark: SparkSession, root: str) -> DataFrame:
    """Compare a stored, outdated report of manual results with a fresh one, and list the plans to recompute.

    The outdated report lacks the values entered since the mark and counts open
    and cancelled tasks as completed.
    """
    work, t = fresh_work_dir(spark, "reconcile"), load_tables(spark, root)
    old = t.override(
        cor_parameter_value=t.cor_parameter_value.where(F.col("last_updated") <= R.as_ts(OUTDATED_SINCE)),
        req_task=t.req_task.withColumn(
            "life_cycle_state",
            F.when(F.col("life_cycle_state").isin("in progress", "cancelled"), "completed").otherwise(F.col("life_cycle_state")),
        ),
    )
    outdated = _manual_results(ResultReport(old, DEFAULT))
    outdated.write.parquet(f"{work}/stored")
    stored = spark.read.schema(outdated.schema).parquet(f"{work}/stored")
    plans = RD.reconcile(stored, _manual_results(ResultReport(t, DEFAULT)))
    plans.write.parquet(f"{work}/compared")
    plans = spark.read.schema(plans.schema).parquet(f"{work}/compared")
    plans.where(~F.col("in_step")).select("runset_id").write.parquet(f"{work}/to_refresh")
    return plans


def slice_report(spark: SparkSession, root: str) -> DataFrame:
    return label_report(report_slice(_packed_report(spark, root).report(), characteristics=SLICE_CHARACTERISTICS))


def preview_report(spark: SparkSession, root: str) -> DataFrame:
    """First rows of the report in a stated total order."""
    rep = _packed_report(spark, root).report()
    order = [F.col(c).asc_nulls_last() for c in ("task_plan_id", "sample_id", "characteristic", "result_entered", "result", "formatted_result", "result_source", "sample_status", "task_status")]
    return label_report(rep.orderBy(*order).limit(PREVIEW_ROWS))


def export_results(spark: SparkSession, root: str) -> DataFrame:
    """All hand-entered results in one order with gapless row numbers, written as files that continue each other."""
    path = f"{fresh_work_dir(spark, 'export')}/rows"
    return EX.numbered_export(manual_results(spark, root), ["runset_id", "sample_id", "characteristic", "result_entered", "value_id"], path)


def resumable_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all hand-entered results in eight groups of plan ranges, broken off after four and continued."""
    path = f"{fresh_work_dir(spark, 'load')}/results"
    rows = stage_table(manual_results(spark, root), "manual-results")
    EX.load_in_groups(rows, path, stop_after=4)
    EX.load_in_groups(rows, path)
    return EX.loaded_ranges(EX.read_loaded(spark, path, rows.schema))


# Storage and refresh ---------------------------------------------------------


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    return load_summary(spark, root)


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "backfill")
    return SK.backfill(_packed_report(spark, root).report(), f"{work}/report", DEFAULT.backfill_step)


def compact_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the full report, then rewrite it keeping the newest row per six-column key."""
    work = fresh_work_dir(spark, "compact")
    SK.write_report(_packed_report(spark, root).report(), f"{work}/report", DEFAULT.backfill_step)
    keys = ("task_plan_id", "sample_id", "characteristic", "result", "formatted_result", "result_source")
    return SK.compact(spark, f"{work}/report", f"{work}/compacted", keys)


def changed_values(spark: SparkSession, root: str) -> DataFrame:
    return R.changed_values(load_tables(spark, root).cor_parameter_value, DEFAULT_MARK, DEFAULT.lookback_minutes)


def changed_plans(spark: SparkSession, root: str) -> DataFrame:
    return R.changed_plans(load_tables(spark, root), DEFAULT_MARK, DEFAULT)


def _stored_report(spark: SparkSession, root: str, job: str):
    work = fresh_work_dir(spark, job)
    t = load_tables(spark, root)
    SK.backfill(ResultReport(t.packed(), DEFAULT).report(), f"{work}/report", DEFAULT.backfill_step)
    return work, t


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, store the mark, run one refresh and return the refreshed table."""
    work, t = _stored_report(spark, root, "refresh")
    R.advance_mark(spark, f"{work}/state", DEFAULT_MARK)
    R.refresh_report(spark, t, f"{work}/report", f"{work}/state", f"{work}/run", DEFAULT_RUN_START, DEFAULT)
    return SK.read_report(spark, f"{work}/report")


def advance_mark(spark: SparkSession, root: str) -> DataFrame:
    """Run a refresh over a stored report and return the state it leaves: the run's start time."""
    work, t = _stored_report(spark, root, "mark")
    R.advance_mark(spark, f"{work}/state", DEFAULT_MARK)
    R.refresh_report(spark, t, f"{work}/report", f"{work}/state", f"{work}/run", DEFAULT_RUN_START, DEFAULT)
    return SK.latest_version(spark, f"{work}/state", R.STATE)[1]


def replace_plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored rows of the changed plans by recomputed rows; returns the table."""
    work, t = _stored_report(spark, root, "replace")
    changed = stage_table(R.changed_plans(t, DEFAULT_MARK, DEFAULT), "changed-plans").select(F.col("runset_id").alias("task_plan_id"))
    fresh = R.fresh_rows(t, changed.select(F.col("task_plan_id").alias("runset_id")), DEFAULT)
    SK.replace_by_key(spark, f"{work}/report", fresh, changed, DEFAULT.backfill_step)
    return SK.read_report(spark, f"{work}/report")


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream_refresh")
    return SRF.run_stream_refresh(spark, root, work, DEFAULT)


def link_index(spark: SparkSession, root: str) -> DataFrame:
    """Index the tasks and steps from before the mark, update it with the later ones, and return all links."""
    work, t = fresh_work_dir(spark, "links"), load_tables(spark, root)
    early = F.col("last_updated") < R.as_ts(OUTDATED_SINCE)
    for rows in (early, ~early):
        LK.update_links(f"{work}/index", t.req_task.where(rows), t.pex_proc_elem_exec.where(rows))
    return LK.with_plan_ids(LK.read_links(spark, f"{work}/index"), t.req_runset)


def stream_change_notices(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored report from all changed rows, and say how many of each kind reached each plan."""
    work = fresh_work_dir(spark, "stream_notices")
    SRF.run_stream_refresh(spark, root, work, DEFAULT)
    return CH.summarise_reach(SRF.reached_so_far(spark, work))


def stream_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream_latest")
    t = load_tables(spark, root)
    stream = SF.read_table_stream(spark, root, "cor_parameter_value")
    q = SF.write_latest_by_batch(SR.latest_readings(stream, t.pex_proc_elem_exec_param), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return SF.read_latest_by_batch(spark, f"{work}/out", SR.CELL_KEY)


def stream_plan_activity(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream_activity")
    t = load_tables(spark, root)
    stream = SF.read_table_stream(spark, root, "cor_parameter_value")
    q = SF.write_latest_by_batch(SR.plan_activity(stream, t, streaming=True), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return SF.read_latest_by_batch(spark, f"{work}/out", ["runset_id"])


def orphan_values(spark: SparkSession, root: str) -> DataFrame:
    """Write whole value rows apart by usability, and return what is quarantined and why."""
    work = fresh_work_dir(spark, "quarantine")
    flagged = D.orphan_values(load_tables(spark, root)).withColumn("usable", F.col("reason").isNull())
    flagged.write.partitionBy("usable").parquet(f"{work}/values")
    q = spark.read.schema(flagged.schema).parquet(f"{work}/values").where(~F.col("usable"))
    return q.select(F.col("id").alias("value_id"), "parent_identity", "value_key", "reason")


# Tasks, slots and status ---------------------------------------------------------


def active_tasks(spark: SparkSession, root: str) -> DataFrame:
    return TK.active_tasks(load_tables(spark, root).req_task, DEFAULT)


def task_executions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return TK.task_executions(t.req_task, t.pex_proc_elem_exec)


def explode_list(spark: SparkSession, root: str) -> DataFrame:
    return TK.explode_list(load_tables(spark, root).req_task)


def task_slots(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return TK.task_slots(t.req_task, t.pex_proc_elem_exec, DEFAULT)


def state_flags(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.state_flags(t.req_task, t.pex_proc_elem_exec, t.pex_proc_elem_exec_param, t.cor_parameter_value, t.sam_sample, DEFAULT)


def sample_status(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return r.status.select("execution_id", "task_row_id", "item_index", "sample_id", "status")


def status_by_list_position(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.status_by_list_position(t.req_task, t.pex_proc_elem_exec, t.sam_sample, DEFAULT)


def status_by_sorted_id(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.status_by_sorted_id(t.req_task, t.pex_proc_elem_exec, t.sam_sample, DEFAULT)


def status_periodic(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.status_periodic(t.req_task, t.pex_proc_elem_exec, t.sam_sample, DEFAULT)


def status_from_task(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.status_from_task(t.req_task, t.sam_sample, DEFAULT)


def status_acceptance_step(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.status_acceptance_step(t.req_task, t.pex_proc_elem_exec, t.sam_sample, DEFAULT)


def status_by_row_index(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ST.status_by_row_index(t.res_measurementsample, t.pex_proc_elem_exec, t.sam_sample, DEFAULT)


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    return ST.state_summary(load_tables(spark, root).pex_proc_elem_exec)


def explain_status(spark: SparkSession, root: str) -> DataFrame:
    return D.explain_status(load_tables(spark, root), DEFAULT)


# Samples ---------------------------------------------------------------------------


def scoped_samples(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).scoped


def attach_master(spark: SparkSession, root: str) -> DataFrame:
    return SM.attach_master(load_tables(spark, root).sam_sample)


def sample_attributes(spark: SparkSession, root: str) -> DataFrame:
    return SM.sample_attributes(load_tables(spark, root).cor_property_value, DEFAULT)


def scope_to_keys(spark: SparkSession, root: str) -> DataFrame:
    return SM.scope_to_keys(spark, load_tables(spark, root).sam_sample, COHORTS)


def measured_samples(spark: SparkSession, root: str) -> DataFrame:
    return D.measured_samples(load_tables(spark, root), DEFAULT)


# Values and cells --------------------------------------------------------------------


def manual_values(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return D.manual_values(t.cor_parameter, t.cor_parameter_value, DEFAULT)


def manual_sample_values(spark: SparkSession, root: str) -> DataFrame:
    return D.manual_sample_values(load_tables(spark, root), DEFAULT)


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_cells(load_tables(spark, root).cor_parameter_value)


def collapse_cells(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.collapse_cells(t.cor_parameter_value, t.pex_proc_elem_exec_param)


def field_dictionary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.field_dictionary(t.cor_parameter_value, t.pex_proc_elem_exec_param)


def packet_fields_concat(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.packet_fields_concat(t.cor_parameter_value, t.pex_proc_elem_exec_param)


def packet_shape(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.packet_shape(t.cor_parameter_value, t.pex_proc_elem_exec_param)


def packet_metadata(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.packet_metadata(t.cor_parameter_value, t.pex_proc_elem_exec_param)


def select_result(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.select_result(t.cor_parameter_value, t.pex_proc_elem_exec_param, DEFAULT).select(
        *C.PACKET_ROW, "field_name", "value_numeric", "value_numeric_text", "unit", "last_updated"
    )


def packet_max_candidate(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.packet_max_candidate(t.cor_parameter_value, t.pex_proc_elem_exec_param, DEFAULT)


def render_results(spark: SparkSession, root: str) -> DataFrame:
    return C.render_results(load_tables(spark, root).cor_parameter_value)


def value_history(spark: SparkSession, root: str) -> DataFrame:
    return H.value_history(load_tables(spark, root).cor_parameter_value)


def packet_field_names(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FD.packet_field_names(
        t.cor_parameter_value, t.pex_proc_elem_exec_param, t.pex_proc_elem_exec, t.res_measurement, t.res_measurementsample, DEFAULT
    )


def rows_with_field(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.rows_with_field(t.cor_parameter_value, t.pex_proc_elem_exec_param, *FIELD_LOOKUP)


def pair_name_value(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.pair_name_value(t.cor_parameter_value, t.pex_proc_elem_exec_param, t.sam_sample)


def find_value(spark: SparkSession, root: str) -> DataFrame:
    return D.find_value(load_tables(spark, root).cor_parameter_value, FIND_TARGETS, 0)


def profile_parameters(spark: SparkSession, root: str) -> DataFrame:
    return D.profile_parameters(load_tables(spark, root))


# Packet attribution -----------------------------------------------------------------


def packet_slot_samples(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    slots = TK.task_slots(t.req_task, t.pex_proc_elem_exec, DEFAULT)
    rows = packet_rows(t.cor_parameter_value, t.pex_proc_elem_exec_param)
    return _packet_slot_samples(rows, t.pex_proc_elem_exec, slots, t.sam_sample)


def resolve_samples(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return _resolve_contract(r)


def _resolve_contract(r: ResultReport) -> DataFrame:
    t = r.t
    res = _resolve_samples(r.packets(), t.pex_proc_elem_exec, r.slots, t.res_measurementsample, t.sam_sample, DEFAULT)
    return res.select("step_id", "item_index", "group_index", "sample_id", "task_row_id", "tier")


def resolve_samples_packet_first(spark: SparkSession, root: str) -> DataFrame:
    return PacketFirstReport(_report(spark, root)).resolved()


def first_mapping(spark: SparkSession, root: str) -> DataFrame:
    return M.first_mapping(load_tables(spark, root).res_measurementsample)


def step_contexts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return M.step_contexts(t.res_measurementsample, t.pex_proc_elem_exec, DEFAULT)


def row_alignment(spark: SparkSession, root: str) -> DataFrame:
    return M.row_alignment(load_tables(spark, root).res_measurementsample)


def compare_alignment(spark: SparkSession, root: str) -> DataFrame:
    return D.compare_alignment(load_tables(spark, root), DEFAULT)


def explain_missing(spark: SparkSession, root: str) -> DataFrame:
    return D.explain_missing(load_tables(spark, root), DEFAULT)


def pick_context_asof(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    t = r.t
    rows = (
        t.res_measurementsample.where(F.col("mapped_sample_id").isNotNull())
        .dropDuplicates(["id"])
        .join(t.sam_sample.select(F.col("id").alias("mapped_sample_id"), "sample_id").withColumnRenamed("sample_id", "_sid"), "mapped_sample_id")
        .join(t.res_measurement.select(F.col("id").alias("measurement_id"), F.col("last_updated").alias("measured_at")), "measurement_id")
        .select(F.col("id").alias("row_id"), F.col("_sid").alias("sample_id"), "measured_at")
    )
    picked = _pick_context_asof(rows, r.slots, t.req_runset)
    return picked.select("row_id", "sample_id", "runset_id", "plan_created", "task_id")


# Files --------------------------------------------------------------------------------


def match_files(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FL.match_files(t.res_measurement, t.file_content)


def read_file_text(spark: SparkSession, root: str) -> DataFrame:
    return FL.read_file_text(load_tables(spark, root).file_content, None)


def parse_file_records(spark: SparkSession, root: str) -> DataFrame:
    return FL.parse_file_records(load_tables(spark, root).file_content)


def extract_file_readings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FL.extract_file_readings(t.res_measurementsample, t.res_measurement, t.file_content)


def fallback_scope(spark: SparkSession, root: str) -> DataFrame:
    return unpacked(_packed_report(spark, root).fallback_scope())


def fuzzy_file_matches(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FL.fuzzy_file_matches(t.res_measurement, t.file_content)


def files_by_name_part(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FL.files_by_name_part(t.res_measurement, t.file_content)


def audit_file_lines(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FL.audit_file_lines(t.res_measurementsample, t.res_measurement, t.file_content)


def locate_files(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return FL.locate_files(t.res_measurement, t.file_content)


# Diagnostics ---------------------------------------------------------------------------


def describe_packets(spark: SparkSession, root: str) -> DataFrame:
    return D.describe_packets(load_tables(spark, root), DEFAULT)


def find_text(spark: SparkSession, root: str) -> DataFrame:
    """Index the texts of all value cells, and look some up."""
    index = f"{fresh_work_dir(spark, 'text-index')}/index"
    TX.build_text_index(read_raw(spark, root, "cor_parameter_value"), index)
    return TX.find_text(spark, index, TEXT_TERMS)


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, distinct values, range and most frequent value of every column of every source table, as stored."""
    return PF.profile_tables({name: read_raw(spark, root, name) for name in SCHEMAS})


def trace_parameters(spark: SparkSession, root: str) -> DataFrame:
    return D.trace_parameters(load_tables(spark, root), TRACE_TERMS, DEFAULT)


def trace_measurements(spark: SparkSession, root: str) -> DataFrame:
    return D.trace_measurements(load_tables(spark, root), None)


def trace_lineage(spark: SparkSession, root: str) -> DataFrame:
    return D.trace_lineage(load_tables(spark, root), DEFAULT)


def plan_task_listing(spark: SparkSession, root: str) -> DataFrame:
    return D.plan_task_listing(load_tables(spark, root), DEFAULT)


def _funnel(r: ResultReport) -> DataFrame:
    t = r.t
    resolved = _resolve_samples(r.packets(), t.pex_proc_elem_exec, r.slots, t.res_measurementsample, t.sam_sample, DEFAULT)
    results = C.select_result(t.cor_parameter_value, t.pex_proc_elem_exec_param, DEFAULT)
    return stage_table(FN.attribution_funnel(t, resolved, r.slots, results, DEFAULT), "funnel")


def attribution_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Where each sample without an instrument reading is lost; what sets such samples apart is written to a table."""
    funnel = _funnel(_report(spark, root))
    FN.stage_summary(funnel).write.parquet(f"{fresh_work_dir(spark, 'funnel')}/stages")
    return funnel


def compare_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """All samples with an instrument reading beside all without one, with each of their measurement rows."""
    r = _report(spark, root)
    cohorts = _funnel(r).select("sample_id", F.when(F.col("has_reading"), "good").otherwise("failing").alias("cohort")).distinct()
    return D.compare_cohorts(r.t, cohorts, r.slots, DEFAULT)


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    return D.entity_history(load_tables(spark, root))


def check_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Every packet position with a listed sample should carry a selected instrument result."""
    r = _report(spark, root)
    t = r.t
    slots = r.slots.select("execution_id", "global_index", F.col("token").alias("sample_id"))
    steps = t.pex_proc_elem_exec.select(F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"))
    pr = packet_rows(t.cor_parameter_value, t.pex_proc_elem_exec_param).join(steps, "step_id")
    slots = slots.withColumnRenamed("global_index", "item_index")
    place = ["execution_id", "sample_id", "item_index"]
    expected = pr.join(slots, ["execution_id", "item_index"]).select(*place).distinct()
    sel = C.select_result(t.cor_parameter_value, t.pex_proc_elem_exec_param, DEFAULT).join(steps, "step_id")
    actual = sel.join(slots, ["execution_id", "item_index"]).groupBy(*place).agg(F.max("value_numeric").alias("result"))
    return D.check_expectations(actual, expected)

