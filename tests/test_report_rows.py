"""The report's rows on tables small enough to work out by hand.

Two tasks share an execution: T001 lists S1 and S2, T002 lists S3, so S3 has global
position 2. A third task has an execution of its own, whose reading is in a file.
All rows are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from assaytrail.config import DEFAULT
from assaytrail.plans.report import ResultReport, latest_meter_readings, report_slice, suppress_zeros, zero_screened
from assaytrail.sources.schemas import SCHEMAS
from assaytrail.sources.tables import Tables

DAY = [dt.datetime(2025, 1, d) for d in range(1, 29)]
E1, E2 = "E" * 31 + "1", "E" * 31 + "2"
STEP = {n: "A" * 31 + str(n) for n in (1, 2, 3)}


def dashed(i):
    return f"{i[:8]}-{i[8:12]}-{i[12:16]}-{i[16:20]}-{i[20:]}".lower()


def made_up_rows():
    rows = {name: [] for name in SCHEMAS}

    def add(table, **columns):
        rows[table].append(tuple(columns.get(f.name) for f in SCHEMAS[table].fields))

    for n in (1, 2, 3):
        add("req_runset", id=f"plan{n}", runset_id=f"TP{n}", name="p", project_name="Leaf", project_plan="Daily", date_created=DAY[n], last_updated=DAY[n])
    for n, plan, samples, execution in ((1, 1, "S1,S2", E1), (2, 2, "S3", E1), (3, 3, "S6", E2)):
        add("req_task", id=f"task{n}", task_id=f"T00{n}", runset_id=f"plan{plan}", sample_list=samples, work_item=dashed(execution), life_cycle_state="released", last_updated=DAY[1])
    for n in (1, 2, 3, 4, 6):
        add("sam_sample", id=f"sample{n}", sample_id=f"S{n}", name=f"Sample {n}", life_cycle_state="available", workspace_id=DEFAULT.workspace_id, last_updated=DAY[1])
    for n, execution in ((1, E1), (2, E1), (3, E2)):
        add("pex_proc_elem_exec", id=STEP[n], parent_id=execution, source_position=n, process_number=n, last_updated=DAY[1])

    def field(step, position, name, cells, day):
        """A packet field with its values, given as {item index: value}."""
        param = f"field{step}{position}"
        add("pex_proc_elem_exec_param", id=param, parent_id=STEP[step], source_position=position, type="Equipment")
        add("cor_parameter_value", id=f"{param}n", parent_identity=param, value_key="AE", value_type="Equipment", value_string=name, last_updated=day)
        for item, value in cells.items():
            slot = {"value_string": value} if isinstance(value, str) else {"value_numeric": Decimal(value)}
            add("cor_parameter_value", id=f"{param}v{item}", parent_identity=param, value_key="A", value_type="Equipment", item_index=item, last_updated=day, **slot)

    # Position 5 is in no list; its measurement row is mapped to S1. Position 7 only has a typed ID.
    field(1, 0, "Sample_ID", {0: "S2", 7: "S4"}, DAY[10])
    field(1, 1, "OV_Meter_Reading", {0: 11, 1: 12, 5: 15, 7: 17}, DAY[10])
    field(2, 1, "ov_meter_reading", {0: 11, 1: 0, 2: 0}, DAY[12])
    add("res_measurementsample", id="row1", measurement_id="m1", context=f"urn:pexelement:{dashed(STEP[1])}", row_index=5, mapped_sample_id="sample1")

    for task, item, value in ((1, 1, "7.5"), (2, 0, "8.5")):
        add("cor_parameter", id=f"param{task}", task_id=f"task{task}", name="moisture", display_name="Moisture", value_type="Numeric", last_updated=DAY[1])
        add("cor_parameter_value", id=f"hand{task}", parent_identity=f"param{task}", value_key="A", value_type="Numeric", item_index=item, value_string=value, unit="u", last_updated=DAY[5])
    add("cor_unit", id="u", name="pct", description="percent")

    add("res_measurement", id="m6", record_name="line/run.csv", measurement_type="Data Packet", equipment_id="e", packet_fields=["ov_meter_reading"], date_created=DAY[8], last_updated=DAY[8])
    add("res_measurementsample", id="row6", measurement_id="m6", sample_id="X9", mapped_sample_id="sample6")
    content = b"Type,Time,Data_Id,Sample_Id,Meter_Number,OV_Meter_Reading\r\nData,1,d,X8,1,13\r\nData,2,d,X9,1,14.25\r\nData,3,d,X9,1,99\r\n"
    add("file_content", id="file", name="run.csv", mime_type="text/csv", file_size=len(content), content=content, date_created=DAY[8], last_updated=DAY[8])
    return rows


@pytest.fixture(scope="module")
def built(spark):
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made_up_rows().items()}
    return ResultReport(Tables(spark, "").override(**frames))


@pytest.fixture(scope="module")
def report(built):
    return built.staged_report()


def shown(df):
    return sorted((r.sample_id, r.task_plan_id, r.characteristic, r.result) for r in df.collect())


METER = "ov_meter_reading"
BY_INSTRUMENT = [
    ("S1", "TP1", METER, "11"),
    ("S1", "TP1", METER, "11"),  # delivered again two days later
    ("S1", "TP1", METER, "15"),  # through the measurement row
    ("S2", "TP1", METER, "0"),
    ("S2", "TP1", METER, "12"),
    ("S3", "TP2", METER, "0"),  # the sibling task's sample, at global position 2
]
BY_HAND = [("S2", "TP1", "Moisture", "7.5"), ("S3", "TP2", "Moisture", "8.5")]
FROM_FILE = [("S6", "TP3", METER, "14.25")]


def test_instrument_results(built):
    assert shown(built.equipment) == BY_INSTRUMENT


def test_tiers_of_attribution(built):
    tiers = {(r.step_id, r.item_index): (r.tier, r.sample_id) for r in built.resolved().collect()}
    first, second = STEP[1], STEP[2]
    assert tiers == {
        (first, 0): (1, "S1"),  # the position counts, not the ID typed there
        (first, 1): (1, "S2"),
        (first, 5): (2, "S1"),
        (first, 7): (3, "S4"),
        (second, 0): (1, "S1"),
        (second, 1): (1, "S2"),
        (second, 2): (1, "S3"),
    }


def test_file_results_for_samples_without_a_reading(built):
    assert [r.row_id for r in built.fallback_scope().collect()] == ["row6"]
    assert shown(built.file_branch(built.equipment)) == FROM_FILE


def test_whole_report(report):
    assert shown(report) == sorted(BY_INSTRUMENT + BY_HAND + FROM_FILE)
    row = report.where("result = '7.5'").first()
    assert (row.uom, row.sample_status, row.task_status, row.result_source, row.result_entered) == ("percent", "released", "released", "MANUAL", DAY[5])
    assert (row.sample_name, row.task_plan_project, row.task_plan_creation_date) == ("Sample 2", "Leaf", DAY[1])


def test_newest_of_repeated_readings(report):
    newest = latest_meter_readings(report)
    assert shown(newest) == sorted({*BY_INSTRUMENT, *BY_HAND, *FROM_FILE})
    assert [r.result_entered for r in newest.where("result = '11'").collect()] == [DAY[12]]


def test_superseded_zeros_go_and_lone_ones_stay(report):
    left = [r for r in BY_INSTRUMENT + BY_HAND + FROM_FILE if r != ("S2", "TP1", METER, "0")]
    assert shown(suppress_zeros(report)) == sorted(left)
    assert shown(zero_screened(report)) == sorted(set(left))


def test_slice(report):
    assert shown(report_slice(report, samples=["S3"], characteristics=["Moisture"])) == [BY_HAND[1]]
    assert shown(report_slice(report, plans=["TP1"], since=DAY[12])) == [("S1", "TP1", METER, "11"), ("S2", "TP1", METER, "0")]
