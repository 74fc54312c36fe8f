"""The results report: manual, instrument and file-recovered results.

`ResultReport` builds one logical plan.  Shared intermediate frames (slots,
status, scoped samples, attributes, named cells) are built once per object
and reused by all three branches, so identical sub-plans appear once and
Spark reuses their exchanges.

Report columns are snake_case while the plan is built; `label_report`
applies the published labels in the last projection.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import decimal_text, fixed_scale_text
from assaytrail.operators.asof import pick_context_asof
from assaytrail.operators.cells import packet_results
from assaytrail.operators.resolve import resolve_samples
from assaytrail.operators.samples import sample_attributes, scoped_samples
from assaytrail.operators.status import sample_status, state_flags
from assaytrail.operators.tasks import linked_active_tasks, task_slots
from assaytrail.sources.files import extract_file_readings
from assaytrail.session import stage_table
from assaytrail.sources.tables import Tables

# Report columns in order: snake_case name used in stored tables, published label.
REPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("sample_name", "Sample Name"),
    ("sample_id", "Sample ID"),
    ("sample_status", "Sample Status"),
    ("master_sample_id", "Master Sample ID"),
    ("sampling_point", "Sampling point"),
    ("sampling_point_description", "Sampling point description"),
    ("line", "LINE-1"),
    ("owner", "Owner"),
    ("product_code", "Product Code"),
    ("product_description", "Product Description"),
    ("cig_product_code", "CIG_PRODUCT_CODE"),
    ("cig_product_description", "CIG_PRODUCT_DESCRIPTION"),
    ("spec_group", "Spec_Group"),
    ("task_plan_project", "Task Plan Project"),
    ("task_plan_id", "Task Plan ID"),
    ("task_plan_creation_date", "Task Plan Creation Date"),
    ("task_status", "Task Status"),
    ("characteristic", "Characteristic"),
    ("result", "Result"),
    ("formatted_result", "Formatted result"),
    ("result_entered", "Result entered"),
    ("result_source", "Result Source"),
    ("uom", "UOM"),
    ("task_plan_project_plan", "Task Plan Project Plan"),
)
COLUMNS: tuple[str, ...] = tuple(c for c, _ in REPORT_COLUMNS)
ATTRIBUTE_COLUMNS = (
    "sampling_point",
    "sampling_point_description",
    "line",
    "product_code",
    "product_description",
    "cig_product_code",
    "cig_product_description",
    "spec_group",
)


def label_report(report: DataFrame) -> DataFrame:
    """Apply the published column labels to a snake_case report."""
    return report.select(*[F.col(c).alias(label) for c, label in REPORT_COLUMNS if c in report.columns])


def unlabel_report(report: DataFrame) -> DataFrame:
    back = {label: c for c, label in REPORT_COLUMNS}
    return report.select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in report.columns])


def is_meter(cfg: ReportConfig = DEFAULT) -> Column:
    return F.lower(F.col("characteristic")) == cfg.meter_field


class ResultReport:
    """Builder of the report and its branches over one set of source tables."""

    def __init__(self, tables: Tables, cfg: ReportConfig = DEFAULT, now: Column | None = None, staged: bool = True):
        self.t = tables
        self.cfg = cfg
        self.now = now
        # Write frames that several branches reuse (slots, status, instrument
        # rows) once and read them back; False keeps one lazy plan.
        self.staged = staged

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage_table(df, name, compression="zstd") if self.staged else df

    # Shared frames -----------------------------------------------------

    @cached_property
    def values(self) -> DataFrame:
        return self.t.cor_parameter_value

    @cached_property
    def linked_tasks(self) -> DataFrame:
        """Active tasks with their executions and sibling offsets, computed once."""
        return self._stage(linked_active_tasks(self.t.req_task, self.t.pex_proc_elem_exec, self.cfg), "linked_tasks")

    @cached_property
    def slots(self) -> DataFrame:
        t = self.t
        return self._stage(
            task_slots(t.req_task, t.pex_proc_elem_exec, self.cfg, extra=True, linked=self.linked_tasks), "slots"
        )

    @cached_property
    def flags(self) -> DataFrame:
        """State flags of the samples in slots."""
        t = self.t
        return state_flags(
            t.req_task, t.pex_proc_elem_exec, t.pex_proc_elem_exec_param, self.values, t.sam_sample, self.cfg,
            executions=self.linked_tasks, listed=self.slots.select("execution_id", F.col("token").alias("sample_id")),
        )

    @cached_property
    def status(self) -> DataFrame:
        """Slot status, with the slot's plan and task state."""
        st = sample_status(self.slots, self.flags, self.t.sam_sample, keep=("plan_row_id", "task_state", "task_id"))
        return self._stage(st, "status")

    @cached_property
    def scoped(self) -> DataFrame:
        return scoped_samples(self.t.sam_sample, self.cfg)

    @cached_property
    def sample_dims(self) -> DataFrame:
        """Reportable samples with master, owner and attributes, keyed by sample row id."""
        s = self.t.sam_sample.select(
            F.col("id").alias("sample_row_id"),
            F.col("name").alias("sample_name"),
            F.col("owner_name").alias("owner"),
            F.col("life_cycle_state").alias("sample_state"),
        )
        sc = self.scoped.select(
            F.col("id").alias("sample_row_id"), "sample_id", "master_sample_id"
        )
        attrs = sample_attributes(self.t.cor_property_value, self.cfg)
        return self._stage(s.join(sc, "sample_row_id").join(attrs, "sample_row_id", "left"), "sample_dims")

    @cached_property
    def plan_dims(self) -> DataFrame:
        return self.t.req_runset.select(
            F.col("id").alias("plan_row_id"),
            F.col("project_name").alias("task_plan_project"),
            F.col("runset_id").alias("task_plan_id"),
            F.col("date_created").alias("task_plan_creation_date"),
            F.col("project_plan").alias("task_plan_project_plan"),
        )

    @cached_property
    def units(self) -> DataFrame:
        return self.t.cor_unit.select(F.col("id").alias("unit"), F.col("description").alias("uom"))

    def _enrich(self, rows: DataFrame) -> DataFrame:
        """Add sample and plan columns; rows must have sample_row_id and plan_row_id."""
        rows = rows.drop("sample_id")
        return rows.join(self.sample_dims, "sample_row_id").join(self.plan_dims, "plan_row_id", "left")

    # Manual branch -----------------------------------------------------

    def manual_values(self) -> DataFrame:
        """Reportable manual values, one row per value id."""
        cfg = self.cfg
        p = self.t.cor_parameter.where(
            F.col("display_name").isNotNull()
            & (F.col("display_name") != cfg.sample_parameter)
            & F.col("value_type").isNotNull()
            & ~F.col("value_type").isin(*cfg.excluded_value_types)
        ).select(F.col("id").alias("parent_identity"), F.col("task_id").alias("task_row_id"), F.col("display_name").alias("characteristic"))
        v = self.values.where((F.col("value_key") == "A") & F.col("value_string").isNotNull()).select(
            F.col("id").alias("value_id"),
            "parent_identity",
            "item_index",
            "value_string",
            "value_text",
            "unit",
            "last_updated",
        )
        # Copies of a value have its parameter too, so they already lie together after the join.
        return v.join(p, "parent_identity").dropDuplicates(["parent_identity", "value_id"])

    def manual_rows(self, slots: DataFrame | None = None) -> DataFrame:
        """Manual values with the slot at their local position, per linked execution.

        `slots` defaults to the slots of known samples; the report passes them with status.
        """
        if slots is None:
            known = self.t.sam_sample.select(F.col("sample_id").alias("token"), F.col("id").alias("sample_row_id"))
            slots = self.slots.join(known, "token").withColumnRenamed("token", "sample_id")
        extra = [c for c in ("status", "task_state") if c in slots.columns]
        slots = slots.select("execution_id", "task_row_id", "item_index", "sample_row_id", "sample_id", "plan_row_id", "task_id", *extra)
        return self.manual_values().join(slots, ["task_row_id", "item_index"]).join(self.units, "unit", "left")

    def manual_branch(self) -> DataFrame:
        rows = self.manual_rows(self.status).select(
            "sample_row_id",
            "plan_row_id",
            "sample_id",
            F.col("status").alias("sample_status"),
            F.col("task_state").alias("task_status"),
            "characteristic",
            F.col("value_string").alias("result"),
            F.col("value_text").alias("formatted_result"),
            F.col("last_updated").alias("result_entered"),
            F.lit("MANUAL").alias("result_source"),
            "uom",
        )
        return self._enrich(rows).select(*COLUMNS)

    # Instrument branch -------------------------------------------------

    def packets(self) -> DataFrame:
        return packet_results(self.values, self.t.pex_proc_elem_exec_param, self.cfg)

    def resolved(self) -> DataFrame:
        t = self.t
        return resolve_samples(
            self.packets().where(F.col("item_index").isNotNull()),
            t.pex_proc_elem_exec,
            self.slots,
            t.res_measurementsample,
            t.sam_sample,
            self.cfg,
            self._stage,
        )

    def equipment_rows(self) -> DataFrame:
        """Resolved packet rows joined to their task's executions and slot status."""
        r = self.resolved().where(F.col("sample_row_id").isNotNull()).withColumn(
            "report_task_row_id", F.coalesce("slot_task_row_id", "t2_task_row_id")
        )
        tm = self.linked_tasks.select(
            F.col("task_row_id").alias("report_task_row_id"),
            F.col("execution_id").alias("task_execution_id"),
            "plan_row_id",
            F.col("task_state").alias("task_status"),
        )
        st = self.status.select(
            F.col("execution_id").alias("task_execution_id"),
            F.col("task_row_id").alias("report_task_row_id"),
            "sample_id",
            F.col("status").alias("sample_status"),
        ).distinct()
        return (
            r.join(tm, "report_task_row_id")
            .join(st, ["task_execution_id", "report_task_row_id", "sample_id"])
            .join(self.units, "unit", "left")
        )

    def equipment_branch(self) -> DataFrame:
        rows = self.equipment_rows().where(F.col("value_numeric").isNotNull()).select(
            "sample_row_id",
            "plan_row_id",
            "sample_status",
            "task_status",
            F.col("field_name").alias("characteristic"),
            decimal_text("value_numeric").alias("result"),
            F.coalesce("value_numeric_text", "value_text", "value_string", decimal_text("value_numeric")).alias("formatted_result"),
            F.col("last_updated").alias("result_entered"),
            F.lit("EQUIPMENT").alias("result_source"),
            "uom",
        )
        out = self._enrich(rows).where(
            F.col("task_plan_project").isNotNull() & F.col("task_plan_project_plan").isNotNull()
        )
        return out.select(*COLUMNS).distinct()

    # File branch -------------------------------------------------------

    def fallback_scope(self, equipment: DataFrame | None = None) -> DataFrame:
        """Measurement rows of listed samples with no instrument meter reading yet."""
        cfg = self.cfg
        t = self.t
        equipment = self.equipment if equipment is None else equipment
        existing = equipment.where(is_meter(cfg)).select("sample_id").distinct()
        listed = self.slots.select(F.col("token").alias("sample_id")).distinct()
        s = t.sam_sample.select(F.col("id").alias("mapped_sample_id"), F.col("sample_id").alias("listed_sample_id")).join(
            listed.withColumnRenamed("sample_id", "listed_sample_id"), "listed_sample_id", "left_semi"
        )
        meter = cfg.meter_field.upper()
        m = t.res_measurement.where(
            (F.col("measurement_type") == cfg.measurement_type)
            & F.col("record_name").isNotNull()
            & F.lower("record_name").endswith(".csv")
            & F.exists("packet_fields", lambda f: F.upper(F.replace(f, F.lit(" "), F.lit("_"))) == meter)
        ).select(F.col("id").alias("measurement_id"), "record_name", F.col("last_updated").alias("measured_at"))
        rows = (
            t.res_measurementsample.where(F.col("sample_id").isNotNull())
            .dropDuplicates(["id"])
            .select(F.col("id").alias("row_id"), "measurement_id", F.col("sample_id").alias("instrument_sample_id"), "mapped_sample_id")
        )
        return (
            rows.join(s, "mapped_sample_id")
            .where(F.col("instrument_sample_id") != F.col("listed_sample_id"))
            .join(m, "measurement_id")
            .join(existing.withColumnRenamed("sample_id", "listed_sample_id"), "listed_sample_id", "left_anti")
            .select(
                "row_id",
                "measurement_id",
                "instrument_sample_id",
                F.col("mapped_sample_id").alias("sample_row_id"),
                F.col("listed_sample_id").alias("sample_id"),
                "record_name",
                "measured_at",
            )
        )

    def file_readings(self, equipment: DataFrame | None = None) -> DataFrame:
        scope = self._stage(self.fallback_scope(equipment), "fallback_scope")
        t = self.t
        meas = t.res_measurement.join(scope.select(F.col("measurement_id").alias("id")).distinct(), "id", "left_semi")
        mrows = scope.select(F.col("row_id").alias("id"), "measurement_id", F.col("instrument_sample_id").alias("sample_id"))
        # Files are parsed where they are read, and only their records are joined.
        found = extract_file_readings(mrows, meas, t.file_content)
        return scope.join(found, "row_id")

    def file_branch(self, equipment: DataFrame | None = None) -> DataFrame:
        cfg = self.cfg
        vals = self.file_readings(equipment).select(
            "row_id", "sample_row_id", "sample_id", "measured_at", "data_id", "meter_number", "reading", "file_id"
        )
        vals = self._stage(vals, "file_readings")
        # Few samples are read from files; the slots of all others have no part in the choice.
        slots = self.slots.join(vals.select(F.col("sample_id").alias("token")).distinct(), "token", "left_semi")
        picked = pick_context_asof(
            vals, slots, self.t.req_runset, self.now, tie_break=("reading", "data_id", "meter_number", "file_id")
        )
        rows = picked.select(
            "sample_row_id",
            "plan_row_id",
            "task_state",
            F.lit(cfg.meter_field).alias("characteristic"),
            decimal_text("reading").alias("result"),
            fixed_scale_text("reading", 4).alias("formatted_result"),
            F.col("measured_at").alias("result_entered"),
            F.lit("EQUIPMENT").alias("result_source"),
            F.lit(cfg.file_uom).alias("uom"),
        )
        out = self._enrich(rows).withColumn("sample_status", F.col("sample_state")).withColumn(
            "task_status", F.coalesce("task_state", "sample_state")
        )
        return out.select(*COLUMNS)

    # Whole report ------------------------------------------------------

    @cached_property
    def equipment(self) -> DataFrame:
        """The instrument branch, staged: the report shows it and the file branch screens against it."""
        return self._stage(self.equipment_branch(), "equipment")

    def staged_report(self) -> DataFrame:
        """The report written once, for jobs that read it several times (screens, dedups)."""
        return self._stage(self.report(), "report")

    def report(self) -> DataFrame:
        """All three sources, UNION ALL, snake_case columns."""
        equipment = self.equipment
        return self.manual_branch().unionByName(equipment).unionByName(self.file_branch(equipment))


def report_slice(report: DataFrame, samples=(), plans=(), characteristics=(), since=None, until=None) -> DataFrame:
    """Report rows of the given samples, plans and characteristics, entered from `since` to before `until`.

    An empty list, or None, leaves that column open.
    """
    for column, wanted in (("sample_id", samples), ("task_plan_id", plans), ("characteristic", characteristics)):
        if wanted:
            report = report.where(F.col(column).isin(*wanted))
    if since is not None:
        report = report.where(F.col("result_entered") >= F.lit(str(since)).cast("timestamp_ntz"))
    if until is not None:
        report = report.where(F.col("result_entered") < F.lit(str(until)).cast("timestamp_ntz"))
    return report


def latest_meter_readings(report: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Collapse meter-reading rows equal in all other columns to the newest entry time.

    Other rows pass through unchanged, duplicates included.
    """
    meter = F.coalesce(is_meter(cfg), F.lit(False))
    others = [c for c in COLUMNS if c != "result_entered"]
    newest = report.where(meter).groupBy(*others).agg(F.max("result_entered").alias("result_entered"))
    return report.where(~meter).unionByName(newest.select(*COLUMNS))


NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def suppress_zeros(report: DataFrame, keys=("task_plan_id", "sample_id"), cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Drop zero meter readings where the same plan and sample have a non-zero one.

    The non-zero keys are pre-aggregated to distinct pairs and anti-joined,
    so no group is ever collected into one task.  Rows with a NULL key never
    match and so stay, as do lone zeros.
    """
    keys = list(keys)
    # A number too large for the decimal type has no value here; it is neither zero nor evidence against one.
    numeric = F.coalesce(is_meter(cfg), F.lit(False)) & F.coalesce(F.col("result").rlike(NUMERIC_TEXT), F.lit(False))
    value = F.col("result").try_cast("decimal(38,18)")
    nonzero = report.where(numeric & (F.abs(value) != 0)).select(*keys).distinct()
    zero = numeric & F.coalesce(F.abs(value) == 0, F.lit(False))
    is_zero = report.where(zero)
    rest = report.where(~zero)
    return rest.unionByName(is_zero.join(nonzero, keys, "left_anti").select(*report.columns))


def zero_screened(report: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Report without superseded zeros and without the entry time, made distinct."""
    return suppress_zeros(report, cfg=cfg).drop("result_entered").distinct()
