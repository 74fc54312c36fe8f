"""Packed join keys and results found in one pass over the values (rows made up for the test)."""

import re
from decimal import Decimal as D

from assaytrail.functions.columns import dashed_uuid, id_text, pack_id
from assaytrail.operators import cells as C

HEX = "0123456789ABCDEF0123456789ABCDEF"
VALUES = (
    "id string, parent_identity string, value_key string, value_type string, item_index int, group_index int, value_string string, "
    "value_text string, value_numeric_text string, value_numeric decimal(38,18), unit string, last_updated timestamp_ntz"
)


def test_packed_keys_keep_every_text_apart(spark):
    texts = [HEX, HEX.lower(), "", "x", "0123456789abcdef", "é", HEX + "0", "Z" * 32, None]
    df = spark.createDataFrame([(t,) for t in texts], "id string").withColumn("packed", pack_id("id"))
    rows = df.select("id", "packed", id_text("packed").alias("text"), id_text("id").alias("same"), dashed_uuid("packed").alias("uuid")).collect()
    assert [r.text for r in rows] == [r.same for r in rows] == texts
    assert len({r.packed for r in rows}) == len(texts)
    assert len(rows[0].packed) == 16 and rows[0].uuid == "01234567-89ab-cdef-0123-456789abcdef"


def _values(spark):
    def cell(i, param, item, group=None, text=None, number=None, key="A", kind=None):
        return (f"v{i}", param, key, kind, item, group, text, None, None, number, None, None)

    names = {"p1": " Moisture ", "p2": "temp", "p3": "Sample_ID", "p4": "tare", "p5": "density"}
    rows = [cell(f"n{p}", p, None, text=n, key="AE", kind="Equipment") for p, n in names.items()]
    rows += [cell(i, "p1", i % 3, number=D(i)) for i in range(9)]  # delivered three times
    rows += [cell(f"t{i}", "p2", i, number=D(50 + i)) for i in range(5)]
    rows += [cell("s0", "p3", 0, text="S1"), cell("s4", "p3", 4, 1, text="S2"), cell("s9", "p3", 9, text="S3")]
    rows += [cell("w", "p4", 7, number=D(7)), cell("d", "p5", 1, number=D(-1)), cell("o", "p2", None, 2, number=D(3)), cell("m", "task", 0, text="5", number=D(5))]
    params = [("p1", "step", 2, "Equipment"), ("p2", "step", None, "Equipment"), ("p3", "step", 1, "Equipment"), ("p4", "step", 0, "Equipment"), ("p5", "step", 2, "Equipment")]
    return spark.createDataFrame(rows, VALUES), spark.createDataFrame(params, "id string, parent_id string, source_position int, type string")


def test_packet_results_are_the_selected_results_with_their_typed_sample(spark, monkeypatch):
    values, params = _values(spark)
    meta = C.packet_metadata(values, params).select(*C.PACKET_ROW, "packet_sample_id")
    expected = C.join_packet_rows(C.select_result(values, params), meta, "left")
    want = sorted(map(repr, expected.select(sorted(expected.columns)).collect()))
    assert len(want) == 6
    for busy in (C.BUSY_PARAMETER, 4):
        monkeypatch.setattr(C, "BUSY_PARAMETER", busy)
        found = C.packet_results(values, params)
        assert sorted(map(repr, found.select(sorted(expected.columns)).collect())) == want


def test_values_move_once_to_their_parameters_and_once_to_their_packet_rows(spark):
    values, params = _values(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = C.packet_results(values, params)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange hashpartitioning\(step_id", plan)) == 1
    # Besides the values: the count of busy parameters (twice, reused when run), their collapse, the fields and their names.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 7
