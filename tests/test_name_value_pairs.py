"""Numbers of step parameters paired with the samples whose names their packet rows spell (rows made up for the test)."""

import re
from decimal import Decimal

from assaytrail.operators.cells import pair_name_value

VALUES = "id string, parent_identity string, value_key string, item_index int, group_index int, value_string string, value_text string, value_numeric_text string, value_numeric decimal(38,18), unit string, last_updated timestamp_ntz"


def _pairs(spark):
    rows = [("name", 0, "LOT-1", None), ("name", 1, "LOT-2", None), ("name", 2, "LOT-9", None), ("moisture", 0, None, 3), ("moisture", 1, None, 5), ("moisture", 2, None, 8)]
    values = [(f"V{i}", p, "A", item, None, text, None, None, number and Decimal(number), None, None) for i, (p, item, text, number) in enumerate(rows)]
    values.append(("V9", "moisture", "AE", None, None, "Moisture", None, None, None, None, None))
    params = spark.createDataFrame([("name", "step"), ("moisture", "step")], "id string, parent_id string")
    samples = spark.createDataFrame([("S1", "LOT-1"), ("S2", "LOT-1"), ("S3", "LOT-1"), ("S3", "LOT-2"), ("S4", None)], "sample_id string, name string")
    return pair_name_value(spark.createDataFrame(values, VALUES), params, samples)


def test_every_sample_of_a_spelled_name_gets_the_greatest_number(spark):
    got = sorted((r.param_id, r.sample_id, r.name, int(r.result)) for r in _pairs(spark).collect())
    assert got == [("moisture", "S1", "Moisture", 3), ("moisture", "S2", "Moisture", 3), ("moisture", "S3", "Moisture", 5)]


def test_samples_sharing_a_name_are_not_shuffled_with_the_cells(spark):
    plan = _pairs(spark)._jdf.queryExecution().optimizedPlan().toString()
    # One aggregation by sample is left: that of the few samples with several names.
    assert len(re.findall(r"Aggregate \[param_id#\d+, sample_id#\d+\]", plan)) == 1
    assert re.search(r"Aggregate \[param_id#\d+, spelled#\d+\]", plan)
