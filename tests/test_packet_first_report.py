"""Properties of the earlier packet-first report that hold whatever the data."""

import os

from assaytrail import jobs

DATA_DIR = os.environ["TEST_DATA_DIR"]


def test_rows_are_distinct_and_have_a_master(spark):
    df = jobs.report_packet_first(spark, os.path.join(DATA_DIR, "odd"))
    assert len(df.columns) == 24
    rows = df.collect()
    assert rows, "expected some rows"
    assert len(rows) == len(set(map(tuple, rows)))
    assert all(r["Master Sample ID"] is not None and r["Master Sample ID"] != "planned" for r in rows)
    assert {r["Result Source"] for r in rows} <= {"MANUAL", "EQUIPMENT"}


def test_instrument_rows_use_the_packet_first_attribution(spark):
    root = os.path.join(DATA_DIR, "sf0.001")
    res = jobs.resolve_samples_packet_first(spark, root)
    # Exactly one outcome class per packet row: either one tier with samples, or tier 0 alone.
    per_row = res.groupBy("step_id", "item_index", "group_index").agg({"tier": "max", "*": "count"}).collect()
    tiers = {(r.step_id, r.item_index, r.group_index): r["max(tier)"] for r in per_row}
    zero = res.where("tier = 0").select("step_id", "item_index", "group_index").collect()
    assert all(tiers[(z.step_id, z.item_index, z.group_index)] == 0 for z in zero)
    assert res.where("tier in (1, 2, 3) and task_row_id is not null").count() == 0
