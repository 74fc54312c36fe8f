"""Business literals of the results report, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportConfig:
    # Task states that make a task reportable, compared exactly.
    active_states: tuple[str, ...] = ("released", "completed")
    # Upper-cased task names starting with this are batch bookkeeping tasks.
    batch_prefix: str = "OV_BATCH"
    # Value of the soft-delete flag.
    deleted_flag: str = "Y"
    # Workspace of reportable samples.
    workspace_id: str = "73840F1B83DA70EA34D29339C8C018E6"
    # Business ID of the placeholder master sample whose children are not reported.
    planned_master: str = "planned"
    # Manual parameter display name that carries the sample itself, not a result.
    sample_parameter: str = "Sample"
    # Manual parameter value types that are never reported.
    excluded_value_types: tuple[str, ...] = ("Vocabulary",)
    # Instrument packet fields that describe the row rather than measure it.
    metadata_fields: tuple[str, ...] = (
        "sample_id",
        "data_id",
        "meter_number",
        "meter number",
        "sampling_point_time",
        "sampling point time",
        "sampling point time *",
    )
    # Field-name fragments of weighing fields, never chosen as the result.
    excluded_terms: tuple[str, ...] = ("weight", "mass", "tare", "gross")
    # The meter reading field and how file-recovered readings are labelled.
    meter_field: str = "ov_meter_reading"
    file_uom: str = "percent"
    measurement_type: str = "Data Packet"
    # Context URN prefix of a measurement row that names an execution step.
    context_prefix: str = "urn:pexelement:"
    # Refresh: rows updated at or after mark minus this many minutes count as changed.
    lookback_minutes: int = 10
    # Refresh de-duplication key (report column names).
    refresh_key: tuple[str, ...] = ("task_plan_id", "sample_id", "characteristic", "result_source")
    # Backfill partitions plans by ranges of this many plan numbers.
    backfill_step: int = 100
    # Attribute labels pivoted into report columns, in report order.
    attribute_labels: tuple[tuple[str, str], ...] = field(
        default=(
            ("sampling_point", "Sampling Point"),
            ("sampling_point_description", "Sampling Point Description"),
            ("line", "Line"),
            ("product_code", "Product Code"),
            ("product_description", "Product Description"),
            ("cig_product_code", "Cig Product Code"),
            ("cig_product_description", "Cig Product Description"),
            ("spec_group", "Spec Group"),
        )
    )


DEFAULT = ReportConfig()
