"""Rival alignments of packet rows on hand-built tables (made up for the test)."""

from datetime import datetime

from assaytrail.plans.diagnostics import compare_alignment
from assaytrail.sources.schemas import SCHEMAS
from assaytrail.sources.tables import Tables

RUN, STEP = "A" * 32, "B" * 32


def _dashed(x):
    return "-".join((x[:8], x[8:12], x[12:16], x[16:20], x[20:])).lower()


def _tables(spark, **rows):
    """Tables of the given rows (dicts); columns left out are NULL, tables left out are empty."""
    frames = {
        name: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])], schema)
        for name, schema in SCHEMAS.items()
    }
    return Tables(spark, "").override(**frames)


def test_each_rule_implies_its_own_sample(spark):
    task = {"life_cycle_state": "released", "work_item": f"run {_dashed(RUN)}"}
    context = f"urn:pexelement:{_dashed(STEP)}"
    tables = _tables(
        spark,
        req_task=[{"id": "t1", "task_id": "T1", "sample_list": "S1,S2", **task}, {"id": "t2", "task_id": "T2", "sample_list": "S3", **task}],
        sam_sample=[{"id": f"s{i}", "sample_id": f"S{i}"} for i in (1, 2, 3)],
        pex_proc_elem_exec=[{"id": STEP, "parent_id": RUN}],
        pex_proc_elem_exec_param=[{"id": "p", "parent_id": STEP, "type": "Equipment"}],
        cor_parameter_value=[{"id": f"v{i}", "parent_identity": "p", "value_key": "A", "item_index": i} for i in (0, 1, 2, 3)],
        res_measurement=[{"id": "m1", "last_updated": datetime(2024, 1, 1)}, {"id": "m2", "last_updated": datetime(2024, 1, 2)}],
        # Instrument rows 1, 1 and 3 hold the samples in reverse order; the last one is of a later measurement.
        res_measurementsample=[
            {"id": "r1", "measurement_id": "m1", "context": context, "row_index": 1, "mapped_sample_id": "s3"},
            {"id": "r2", "measurement_id": "m1", "context": context, "row_index": 1, "mapped_sample_id": "s2"},
            {"id": "r3", "measurement_id": "m2", "context": context, "row_index": 3, "mapped_sample_id": "s1"},
        ],
    )
    found = {r.item_index: r for r in compare_alignment(tables).collect()}
    assert sorted(found) == [0, 1, 2, 3]

    def column(name):
        return [found[i][name] for i in range(4)]

    assert column("listed_sample") == ["S1", "S2", "S3", None]
    assert column("sample_by_row_index") == [None, "S3", None, "S1"]
    assert column("rows_by_row_index") == [0, 2, 0, 1]
    assert column("sample_by_ordinal") == ["S3", "S2", "S1", None]
    assert column("sample_by_from_min") == ["S3", None, "S1", None]
    assert column("sample_by_rank") == ["S3", None, "S1", None]
    assert column("sample_by_dense_rank") == ["S3", "S1", None, None]
    assert column("sample_by_batch_offset") == [None, "S3", None, None]  # the last row moves on to 3 + 2
    assert column("sample_by_list_position") == ["S1", "S2", "S3", None]
