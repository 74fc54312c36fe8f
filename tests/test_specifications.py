"""Specification reports, missing entries, instrument numbers and reconciling, against plain-Python versions."""

import os
from collections import Counter, defaultdict
from statistics import mean, stdev

import duckdb
import pytest

from assaytrail import jobs

ROOTS = [os.path.join(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.001", "odd")]


def _rows(root, name):
    found = duckdb.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    columns = [c[0] for c in found.description]
    return [{c: None if isinstance(v, str) and not v.strip() else v for c, v in zip(columns, r)} for r in found.fetchall()]


def _limits(root):
    """Applicable limit rows by (parameter, task)."""
    methods = {a["task_id"]: a["specification_method_id"] for a in _rows(root, "req_activity")}
    task_of = {p["id"]: p["task_id"] for p in _rows(root, "cor_parameter")}
    out = defaultdict(list)
    for limit in _rows(root, "sam_spec_mthd_char"):
        task = task_of.get(limit["parameter_id"])
        if limit["specification_method_id"] and methods.get(task) == limit["specification_method_id"]:
            out[limit["parameter_id"]].append(limit)
    return out


def _tokens(text):
    return [x for x in (text or "").split(",") if x]


@pytest.mark.parametrize("root", ROOTS)
def test_spec_report(spark, root):
    tasks = {t["id"]: t for t in _rows(root, "req_task")}
    samples = {s["sample_id"] for s in _rows(root, "sam_sample")}
    parameters = {p["id"]: p for p in _rows(root, "cor_parameter") if p["name"] == "MOISTURE"}
    limits, seen, expected = _limits(root), set(), Counter()
    for v in _rows(root, "cor_parameter_value"):
        task = tasks.get(parameters.get(v["parent_identity"], {}).get("task_id"))
        if v["value_key"] != "A" or not task or v["id"] in seen or not (task["task_name"] or "").startswith("Moisture check"):
            continue
        seen.add(v["id"])
        listed, at = _tokens(task["sample_list"]), v["item_index"]
        sample = listed[at] if at is not None and 0 <= at < len(listed) and listed[at] in samples else None
        for limit in limits[v["parent_identity"]] or [{"id": None, "upper_limit": None}]:
            expected[v["id"], limit["id"], sample, task["task_id"], v["value_numeric"], limit["upper_limit"]] += 1
    found = jobs.spec_report(spark, root).collect()
    assert Counter((r.value_id, r.spec_id, r.sample_id, r.task_id, r.result, r.upper_limit) for r in found) == expected
    assert expected


@pytest.mark.parametrize("root", ROOTS)
def test_conformance_counts(spark, root):
    limits, parameters = _limits(root), {p["id"] for p in _rows(root, "cor_parameter")}
    newest = {}
    for v in _rows(root, "cor_parameter_value"):
        if v["value_key"] == "A" and v["parent_identity"] in parameters:
            cell = v["parent_identity"], v["item_index"], v["group_index"] or 1
            newest[cell] = max(newest.get(cell, ("",)), (str(v["last_updated"] or ""), v["id"], v["value_numeric"]), key=lambda x: x[:2])
    expected = Counter()
    for (parameter, *_), (_, _, x) in newest.items():
        if x is None:
            continue
        lows = [s["lower_limit"] for s in limits[parameter] if s["lower_limit"] is not None]
        highs = [s["upper_limit"] for s in limits[parameter] if s["upper_limit"] is not None]
        low, high = any(x < y for y in lows), any(x > y for y in highs)
        expected["low" if low else "high" if high else "inside" if lows or highs else "unjudged"] += 1
    found = Counter()
    for r in jobs.spec_conformance(spark, root).collect():
        assert r.value_count == r.low_count + r.high_count + r.inside_count + r.unjudged_count
        found += Counter(low=r.low_count, high=r.high_count, inside=r.inside_count, unjudged=r.unjudged_count)
    assert found == expected


@pytest.mark.parametrize("root", ROOTS)
def test_missing_entries(spark, root):
    active = {r.id: r.task_id for r in jobs.active_tasks(spark, root).collect()}
    lists = {t["id"]: _tokens(t["sample_list"]) for t in _rows(root, "req_task")}
    samples = {s["sample_id"] for s in _rows(root, "sam_sample")}
    entered = defaultdict(set)
    for v in _rows(root, "cor_parameter_value"):
        if v["value_key"] == "A":
            entered[v["parent_identity"], v["item_index"]].add(v["value_string"] is not None)
    expected = set()
    for p in _rows(root, "cor_parameter"):
        if p["task_id"] in active and p["display_name"] not in (None, "Sample") and p["value_type"] not in (None, "Vocabulary"):
            for i, sample in enumerate(lists[p["task_id"]]):
                state = entered.get((p["id"], i), set())
                if sample in samples and True not in state:
                    expected.add((p["id"], i, sample, "blank" if state else "absent"))
    found = jobs.missing_entries(spark, root).collect()
    assert {(r.parameter_id, r.item_index, r.sample_id, r.reason) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("root", ROOTS)
def test_instrument_measurements_have_one_row_per_key(spark, root):
    found = jobs.instrument_measurements(spark, root)
    keys = ("step_id", "item_index", "group_index", "characteristic")
    assert found.count() == found.select(*keys).distinct().count() > 0
    assert found.where("value is null or characteristic in ('sample_id', 'data_id', 'meter_number')").count() == 0


def test_trend_baseline_is_the_thirty_days_before(spark):
    rows = defaultdict(dict)
    for r in jobs.reading_trend(spark, ROOTS[0]).collect():
        rows[r.line][r.day] = r
    checked = 0
    for days in rows.values():
        for day, r in days.items():
            before = [x for d, x in days.items() if 1 <= (day - d).days <= 30]
            assert r.baseline_readings == sum(x.readings for x in before)
            assert (r.baseline_stddev is None) == (r.baseline_readings < 2) == (r.drifting is None)
            if before and all(x.readings == 1 for x in before):
                means = [x.mean_reading for x in before]
                assert r.baseline_mean == pytest.approx(mean(means))
                assert len(means) < 2 or r.baseline_stddev == pytest.approx(stdev(means), abs=1e-6)
                checked += 1
    assert checked
