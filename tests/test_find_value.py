"""Reverse value lookup against a plain-Python reading of the slots."""

import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from assaytrail import jobs

DATA_DIR = os.environ["TEST_DATA_DIR"]
PLAIN_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TARGETS = (Decimal("12.5"), Decimal("0"))


def _number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return Decimal(t) if PLAIN_DECIMAL.match(t) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_find_value(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    cols = ["id", "parent_identity", "item_index", "value_key", "value_numeric", "value_numeric_text", "value_text", "value_string"]
    rows = {r["id"]: r for r in pq.read_table(os.path.join(root, "cor_parameter_value.parquet"), columns=cols).to_pylist()}
    want = set()
    for r in rows.values():
        slots = [
            ("value_numeric", r["value_numeric"]),
            ("value_numeric_text", _number(r["value_numeric_text"])),
            ("value_text", _number(r["value_text"])),
            ("value_string", _number(r["value_string"])),
        ]
        for t in TARGETS:
            hit = next((name for name, v in slots if v is not None and abs(v - t) <= 0), None)
            if hit:
                want.add((r["id"], t.normalize(), hit))
    got = {(r.value_id, r.target.normalize(), r.slot) for r in jobs.find_value(spark, root).collect()}
    assert got == want
