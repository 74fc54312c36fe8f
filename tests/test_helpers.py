"""Small column and join helpers on hand-built rows (made up for the test)."""

from assaytrail.functions.columns import join_any_key
from assaytrail.operators.cells import canonical_field, classify_fields


def test_canonical_field_folds_spelling(spark):
    df = spark.createDataFrame([(" Meter  Number ", None), ("meter-number", "mm"), ("OV_Meter_Reading", "%")], "n string, u string")
    got = [r[0] for r in df.select(canonical_field("n", "u")).collect()]
    assert got == ["meter_number", "meter_number [mm]", "ov_meter_reading [%]"]


def test_classify_fields(spark):
    df = spark.createDataFrame([(None,), ("sample_id",), ("moisture",)], "field_name string")
    got = [r.field_class for r in classify_fields(df).collect()]
    assert got == ["LABEL", "METADATA", "CANDIDATE_RESULT"]


def test_join_any_key_matches_each_pair_once(spark):
    left = spark.createDataFrame([("L1", "a", "x"), ("L2", "b", "y"), ("L3", "c", "z")], "lid string, name string, code string")
    right = spark.createDataFrame([("R1", "a", "x"), ("R2", "q", "y")], "rid string, rname string, rcode string")
    out = join_any_key(left, right, [("name", "rname"), ("code", "rcode")], "lid", "rid", how="left")
    pairs = sorted((r.lid, r.rid) for r in out.collect())
    assert pairs == [("L1", "R1"), ("L2", "R2"), ("L3", None)]
