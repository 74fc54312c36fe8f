"""Declared schemas of the source tables, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, TS, DEC, BIN = StringType(), IntegerType(), LongType(), TimestampNTZType(), DecimalType(38, 18), BinaryType()


def _schema(*cols):
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "req_runset": _schema(
        ("id", S), ("runset_id", S), ("name", S), ("project_name", S), ("project_plan", S),
        ("life_cycle_state", S), ("date_created", TS), ("last_updated", TS),
    ),
    "req_task": _schema(
        ("id", S), ("task_id", S), ("task_name", S), ("runset_id", S), ("sample_list", S),
        ("work_item", S), ("life_cycle_state", S), ("deleted", S), ("last_updated", TS),
    ),
    "sam_sample": _schema(
        ("id", S), ("sample_id", S), ("name", S), ("life_cycle_state", S), ("master_sample_id", S),
        ("owner_name", S), ("workspace_id", S), ("last_updated", TS),
    ),
    "pex_proc_elem_exec": _schema(
        ("id", S), ("parent_id", S), ("item_states", S), ("source_position", I),
        ("process_number", I), ("state", S), ("last_updated", TS),
    ),
    "pex_proc_elem_exec_param": _schema(
        ("id", S), ("parent_id", S), ("source_position", I), ("type", S),
    ),
    "cor_parameter": _schema(
        ("id", S), ("task_id", S), ("name", S), ("display_name", S), ("value_type", S),
        ("last_updated", TS),
    ),
    "cor_parameter_value": _schema(
        ("id", S), ("parent_identity", S), ("value_key", S), ("value_type", S), ("item_index", I),
        ("group_index", I), ("value_string", S), ("value_text", S), ("value_numeric_text", S),
        ("value_numeric", DEC), ("unit", S), ("deleted", S), ("last_updated", TS),
    ),
    "cor_unit": _schema(("id", S), ("name", S), ("description", S)),
    "cor_property_value": _schema(
        ("object_identity_id", S), ("class_name", S), ("property_id", S), ("string_value", S),
        ("long_string_value", S), ("number_value", DEC),
    ),
    "res_measurement": _schema(
        ("id", S), ("record_name", S), ("measurement_type", S), ("equipment_id", S),
        ("packet_fields", ArrayType(S, True)), ("record_date", TS), ("date_created", TS),
        ("last_updated", TS),
    ),
    "res_measurementsample": _schema(
        ("id", S), ("measurement_id", S), ("context", S), ("row_index", I), ("sample_id", S),
        ("mapped_sample_id", S),
    ),
    "file_content": _schema(
        ("id", S), ("name", S), ("mime_type", S), ("file_size", L), ("content", BIN),
        ("date_created", TS), ("last_updated", TS),
    ),
    "file_metadata": _schema(
        ("id", S), ("name", S), ("storage_type", S), ("mime_type", S), ("file_size", L), ("date_created", TS),
        ("last_updated", TS),
    ),
    "req_activity": _schema(
        ("task_id", S), ("name", S), ("method_id", S), ("description", S), ("specification_method_id", S),
    ),
    "sam_spec_mthd_char": _schema(
        ("id", S), ("specification_method_id", S), ("parameter_id", S), ("component", S), ("target", DEC),
        ("lower_limit", DEC), ("upper_limit", DEC),
    ),
    "res_location": _schema(("sample_id", S), ("name", S), ("description", S)),
}

# Tables that only the specification reports read.
SPECIFICATION_TABLES = ("req_activity", "sam_spec_mthd_char", "res_location")
# The list of files kept outside the database, which no report reads.
OUTSIDE_FILES = "file_metadata"
SOURCE_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in (*SPECIFICATION_TABLES, OUTSIDE_FILES))

# Surrogate-key columns (32 hex digits) per table; they are upper-cased at load.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "req_runset": ("id",),
    "req_task": ("id", "runset_id"),
    "sam_sample": ("id", "master_sample_id", "workspace_id"),
    "pex_proc_elem_exec": ("id", "parent_id"),
    "pex_proc_elem_exec_param": ("id", "parent_id"),
    "cor_parameter": ("id", "task_id"),
    "cor_parameter_value": ("id", "parent_identity", "unit"),
    "cor_unit": ("id",),
    "cor_property_value": ("object_identity_id",),
    "res_measurement": ("id", "equipment_id"),
    "res_measurementsample": ("id", "measurement_id", "mapped_sample_id"),
    "file_content": ("id",),
    "file_metadata": ("id",),
    "req_activity": ("task_id", "specification_method_id"),
    "sam_spec_mthd_char": ("id", "specification_method_id", "parameter_id"),
    "res_location": ("sample_id",),
}

# Surrogate keys that only join rows, which `Tables.packed` stores in half the bytes.
# Keys whose text decides an order, or that take few values, are left out.
JOIN_KEYS: dict[str, tuple[str, ...]] = {
    "req_runset": ("id",),
    "req_task": ("id", "runset_id"),
    "sam_sample": ("id", "master_sample_id"),
    "pex_proc_elem_exec": ("id", "parent_id"),
    "pex_proc_elem_exec_param": ("id", "parent_id"),
    "cor_parameter": ("id", "task_id"),
    "cor_parameter_value": ("id", "parent_identity"),
    "cor_property_value": ("object_identity_id",),
    "res_measurement": ("id",),
    "res_measurementsample": ("measurement_id", "mapped_sample_id"),
}

# Enumerated columns that jobs compare only by equality (or null-safe
# inequality), where a blank and a NULL behave alike.  They are kept as stored
# so that those comparisons are pushed into the Parquet scan.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "req_task": ("life_cycle_state", "deleted"),
    "pex_proc_elem_exec_param": ("type",),
    "cor_parameter_value": ("value_key", "value_type", "deleted"),
    "cor_property_value": ("class_name", "property_id"),
    "res_measurement": ("measurement_type",),
}
