"""Column expressions shared by the jobs; all are Spark built-ins."""

from assaytrail.functions.columns import (
    blank_to_null,
    dashed_uuid,
    decimal_text,
    fixed_scale_text,
    list_length,
    list_tokens,
    normalise_hex_id,
    numeric_prefix,
    value_text,
)

__all__ = [
    "blank_to_null",
    "dashed_uuid",
    "decimal_text",
    "fixed_scale_text",
    "list_length",
    "list_tokens",
    "normalise_hex_id",
    "numeric_prefix",
    "value_text",
]
