"""Status rules on hand-built rows (made up for the test)."""

from assaytrail.operators.status import status_periodic


def test_periodic_rule_falls_back_to_the_sample_state(spark):
    one, two = "A" * 32, "B" * 32
    dashed = {e: "-".join((e[:8], e[8:12], e[12:16], e[16:20], e[20:])).lower() for e in (one, two)}
    tasks = spark.createDataFrame(
        [("t1", "T1", "S1,S2", f"run {dashed[one]}", "released", None, "a", "r"), ("t2", "T2", "S1", f"run {dashed[two]}", "released", None, "b", "r")],
        "id string, task_id string, sample_list string, work_item string, life_cycle_state string, deleted string, task_name string, runset_id string",
    )
    steps = spark.createDataFrame(
        [("p1", one, "D-DX", 0, 1), ("p2", two, "_", 0, 1)],
        "id string, parent_id string, item_states string, source_position int, process_number int",
    )
    samples = spark.createDataFrame([("S1", "new"), ("S2", "old")], "sample_id string, life_cycle_state string")
    found = {(r.task_row_id, r.sample_id): r.status for r in status_periodic(tasks, steps, samples).collect()}
    assert found == {("t1", "S1"): "completed", ("t1", "S2"): "abandoned", ("t2", "S1"): "new"}
