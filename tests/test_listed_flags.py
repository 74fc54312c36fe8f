"""State flags of listed samples when other samples share their names (rows made up for the test)."""

from assaytrail.operators.status import state_flags


def test_only_listed_samples_get_a_flag(spark):
    steps = spark.createDataFrame([("step", "run", "XD")], "id string, parent_id string, item_states string")
    params = spark.createDataFrame([("label", "step")], "id string, parent_id string")
    cells = [("label", "A", 0, "LOT-1"), ("label", "A", 1, "LOT-2")]
    values = spark.createDataFrame(
        [(*c, None, None, None) for c in cells],
        "parent_identity string, value_key string, item_index int, value_string string, value_text string, value_numeric_text string, value_numeric decimal(38,18)",
    )
    samples = spark.createDataFrame([("S1", "LOT-1"), ("S2", "LOT-2"), ("S3", "LOT-1"), ("S3", "LOT-2"), ("S4", "LOT-1")], "sample_id string, name string")
    runs = spark.createDataFrame([("run",)], "execution_id string")
    listed = spark.createDataFrame([("run", "S2"), ("run", "S3"), ("other", "S4")], "execution_id string, sample_id string")

    def flags(**how):
        return {r.sample_id: r.flag for r in state_flags(None, steps, params, values, samples, executions=runs, **how).collect()}

    assert flags() == {"S1": "abandoned", "S2": "completed", "S3": "abandoned", "S4": "abandoned"}
    assert flags(listed=listed) == {"S2": "completed", "S3": "abandoned"}
