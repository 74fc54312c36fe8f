"""File parsing and reading extraction against a plain-Python version of the rules."""

import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from assaytrail import jobs
from assaytrail.sources.files import parse_file_records
from assaytrail.sources.schemas import SCHEMAS
from assaytrail.sources.tables import load_summary

DATA_DIR = os.environ["TEST_DATA_DIR"]
READING = re.compile(r"^(-?[0-9]+(\.[0-9]+)?)")


def _blank(s):
    return s is None or s.strip(" \t\n\r\x0b\x0c") == ""


def brute_records(root):
    files = pq.read_table(os.path.join(root, "file_content.parquet"), columns=["id", "content"]).to_pylist()
    out = []
    for f in files:
        text = f["content"].decode("utf-8", errors="replace")
        for no, line in enumerate(text.split("\n"), start=1):
            line = line[:-1] if line.endswith("\r") else line
            fields = line.split(",")
            if len(fields) < 6 or fields[0].lower() != "data":
                continue
            vals = [x if x != "" else None for x in fields[2:6]]
            m = READING.match(vals[3] or "")
            reading = Decimal(m.group(1)) if m else None
            out.append((f["id"], no, *vals, reading))
    return out


def _normalised(counts):
    return Counter({tuple(x.normalize() if isinstance(x, Decimal) else x for x in k): v for k, v in counts.items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_file_records(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    got = Counter(tuple(r) for r in jobs.parse_file_records(spark, root).collect())
    want = Counter(brute_records(root))
    assert _normalised(got) == _normalised(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_file_readings(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    recs = brute_records(root)
    meas = pq.read_table(os.path.join(root, "res_measurement.parquet"), columns=["id", "record_name"]).to_pylist()
    files = pq.read_table(os.path.join(root, "file_content.parquet"), columns=["id", "name"]).to_pylist()
    rows = pq.read_table(os.path.join(root, "res_measurementsample.parquet"), columns=["id", "measurement_id", "sample_id"]).to_pylist()
    pairs = {}
    for m in meas:
        rn = m["record_name"]
        if _blank(rn):
            continue
        base = rn.rsplit("/", 1)[1] if "/" in rn else None
        pairs[m["id"]] = [f["id"] for f in files if f["name"] == rn or (base is not None and f["name"] == base)]
    want = {}
    for r in {r["id"]: r for r in rows}.values():
        if _blank(r["sample_id"]):
            continue
        for fid in pairs.get(r["measurement_id"], []):
            hits = [x for x in recs if x[0] == fid and x[3] is not None and x[3].lower() == r["sample_id"].lower() and x[6] is not None]
            if hits:
                h = min(hits, key=lambda x: x[1])
                want[(r["id"], fid)] = (h[1], h[2], h[4], h[6].quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP).normalize())
    got = {
        (r.row_id, r.file_id): (r.line_no, r.data_id, r.meter_number, r.reading.normalize())
        for r in jobs.extract_file_readings(spark, root).collect()
    }
    assert got == want


def _texts(root):
    files = pq.read_table(os.path.join(root, "file_content.parquet"), columns=["id", "name", "file_size", "content"]).to_pylist()
    return {f["id"]: (f["name"], f["file_size"], f["content"].decode("utf-8", errors="replace")) for f in files}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_read_file_text(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    files = pq.read_table(os.path.join(root, "file_content.parquet"), columns=["id", "name", "content"]).to_pylist()
    want = {f["id"]: (f["name"], len(f["content"]), f["content"].decode("utf-8", errors="replace")) for f in files}
    got = {r.file_id: (r.name, r.byte_length, r.text) for r in jobs.read_file_text(spark, root).collect()}
    assert got.keys() == want.keys()
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    # Invalid byte sequences become replacement characters; valid text is unchanged.
    for k, (_, _, text) in want.items():
        if "�" not in text:
            assert got[k][2] == text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_locate_files(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    texts = _texts(root)
    meas = pq.read_table(os.path.join(root, "res_measurement.parquet"), columns=["id", "record_name"]).to_pylist()
    want = set()
    for m in meas:
        rn = m["record_name"]
        if _blank(rn):
            continue
        keys = {rn.lower()} | ({rn.rsplit("/", 1)[1].lower()} if "/" in rn else set())
        for fid, (name, size, _) in texts.items():
            if name.lower() in keys:
                want.add((m["id"], rn, fid, name, size))
    got = {(r.measurement_id, r.record_name, r.file_id, r.file_name, r.file_size) for r in jobs.locate_files(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_file_lines(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    texts = _texts(root)
    meas = pq.read_table(os.path.join(root, "res_measurement.parquet"), columns=["id", "record_name"]).to_pylist()
    rows = pq.read_table(os.path.join(root, "res_measurementsample.parquet"), columns=["id", "measurement_id", "sample_id"]).to_pylist()
    matched = {}
    for m in meas:
        rn = m["record_name"]
        if _blank(rn):
            continue
        base = rn.rsplit("/", 1)[1] if "/" in rn else None
        matched[m["id"]] = [fid for fid, (name, _, _) in texts.items() if name == rn or (base is not None and name == base)]
    want = {}
    for r in {r["id"]: r for r in rows}.values():
        sid = r["sample_id"]
        if _blank(sid):
            continue
        for fid in matched.get(r["measurement_id"], []):
            text = texts[fid][2]
            lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
            if any(f.lower() == sid.lower() for ln in lines for f in ln.split(",")):
                presence = "field"
            elif sid.lower() in text.lower():
                presence = "substring"
            else:
                presence = "absent"
            want[(r["id"], fid)] = (sid, presence)
    got = {(r.row_id, r.file_id): (r.sample_id, r.presence) for r in jobs.audit_file_lines(spark, root).collect()}
    assert got == want


def test_only_one_carriage_return_is_removed(spark):
    rows = [("f", bytearray(b"Data,1,d,X1,1,14.1\r\r\nData,1,d,X2,1,5\r\n"))]
    files = spark.createDataFrame(rows, "id string, content binary").selectExpr("*", "id as name", "'text/csv' as mime_type", "length(content) as file_size")
    assert [r.reading_text for r in parse_file_records(files).orderBy("line_no").collect()] == ["14.1\r", "5"]


def test_rows_that_differ_in_microseconds_are_not_repeats(spark, tmp_path):
    time = dt.datetime(2025, 1, 1, microsecond=5)
    rows = [("u", "n", time), ("u", "n", time), ("u", "n", time.replace(microsecond=6))]
    read = SCHEMAS["req_runset"]
    df = spark.createDataFrame(rows, "id string, name string, last_updated timestamp_ntz")
    df.select(*(df[f.name] if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in read)).write.parquet(str(tmp_path / "req_runset.parquet"))
    summary = load_summary(spark, str(tmp_path), ["req_runset"]).first()
    assert (summary.rows_read, summary.repeated_rows) == (3, 1)
