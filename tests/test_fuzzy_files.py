"""Candidate-file ranking on hand-built record and file names.

The names below are made up for the test; they follow the instrument's
folder/OV_<date>_op<n>_<seq>.csv convention.
"""

import datetime as dt
import random

from assaytrail.operators.containment import contained_terms
from assaytrail.sources.files import files_by_name_part, fuzzy_file_matches

T0 = dt.datetime(2025, 1, 1)


def _frames(spark):
    meas = spark.createDataFrame(
        [
            ("M1", "line1/OV_20250101_op07_001.csv"),
            ("M2", "OV_20250102_op08_002.csv"),
            ("M3", "line2/OV_20250103_op09_003.csv"),
            ("M4", None),
        ],
        "id string, record_name string",
    )
    files = spark.createDataFrame(
        [
            ("F1", "line1/OV_20250101_op07_001.csv", 10, T0),
            ("F2", "OV_20250101_op07_001.csv", 11, T0),
            ("F3", "OV_20250102_op08_002.csv", 12, T0),
            ("F4", "OV_20250102_OP08_002.CSV", 13, T0),
            ("F5", "archive/line2/OV_20250103_op09_003.csv", 14, T0),
            ("F6", "line2/other.csv", 15, T0 + dt.timedelta(days=1)),
            ("F7", "XY_20250109_op01_009.csv", 16, T0),
        ],
        "id string, name string, file_size int, date_created timestamp_ntz",
    )
    return meas, files


def test_pair_reasons_take_the_strongest(spark):
    meas, files = _frames(spark)
    out = fuzzy_file_matches(meas, files)
    pairs = {(r.measurement_id, r.file_id): r.match_reason for r in out.where("rank not in (4, 5)").collect()}
    assert pairs[("M1", "F1")] == "EXACT_RECORD_NAME"
    assert pairs[("M1", "F2")] == "BASENAME_AFTER_SLASH"
    assert pairs[("M2", "F3")] == "EXACT_RECORD_NAME"
    # Case differs, so only the case-insensitive date and operator token matches.
    assert pairs[("M2", "F4")] == "DATE_OPERATOR_TOKEN"
    assert pairs[("M3", "F5")] == "DATE_OPERATOR_TOKEN"
    assert not any(m == "M4" for m, _ in pairs)
    # Each pair appears once.
    assert out.where("rank not in (4, 5)").groupBy("measurement_id", "file_id").count().where("count > 1").count() == 0


def test_weak_reasons_are_summarised_not_paired(spark):
    meas, files = _frames(spark)
    rows = fuzzy_file_matches(meas, files).where("rank in (4, 5)").collect()
    by = {(r.measurement_id, r.match_reason): r for r in rows}
    # Files whose folder is line2: F6 only (F5 sits under archive/line2).
    assert by[("M3", "PREFIX_BEFORE_SLASH")].candidate_files == 1
    assert by[("M3", "PREFIX_BEFORE_SLASH")].file_id == "F6"
    # The five OV files share the head token; one summary row per record.
    head = by[("M1", "TOKEN_AFTER_SLASH")]
    assert head.candidate_files == 5
    assert len([r for r in rows if r.measurement_id == "M1" and r.match_reason == "TOKEN_AFTER_SLASH"]) == 1


def test_all_files_of_a_weak_reason_can_be_reached(spark):
    meas, files = _frames(spark)
    rows = fuzzy_file_matches(meas, files).where("rank in (4, 5)")
    listed = rows.select("measurement_id", "match_reason", "name_part", "candidate_files").join(
        files_by_name_part(meas, files), ["match_reason", "name_part"]
    )
    found = {}
    for r in listed.collect():
        found.setdefault((r.measurement_id, r.match_reason, r.candidate_files), set()).add(r.file_id)
    assert len(found) == rows.count() and all(n == len(ids) for (_, _, n), ids in found.items())
    assert len(found["M1", "TOKEN_AFTER_SLASH", 5]) == 5


def test_a_token_is_found_in_the_middle_of_a_name(spark):
    meas = spark.createDataFrame([("M1", "lab/RCB_0007.csv"), ("M2", "_x.csv"), ("M3", None)], "id string, record_name string")
    names = ["scan-rcb-final.csv", "old/RCB.csv", "r-c-b.csv", None]
    files = spark.createDataFrame([(f"F{i}", n, i, T0) for i, n in enumerate(names)], "id string, name string, file_size int, date_created timestamp_ntz")
    row = fuzzy_file_matches(meas, files).where("rank = 5").collect()
    assert [(r.measurement_id, r.name_part, r.candidate_files, r.file_id) for r in row] == [("M1", "rcb", 2, "F1")]


def test_contained_terms_equal_a_comparison_of_all(spark):
    draw = random.Random(3)
    names = ["".join(draw.choices("ab.é\n", k=draw.randint(0, 12))) for _ in range(300)] + [None, "a+b", "𝔘ab"]
    terms = ["".join(draw.choices("ab.é\n", k=draw.randint(0, 5))) for _ in range(80)] + [None, "", "a+", "𝔘", "𝔘a", "zzz"]
    found = contained_terms(
        spark.createDataFrame([(t, 1) for t in terms], "term string, run int"), spark.createDataFrame([(n, 1) for n in names], "name string, run int")
    )
    pairs = [tuple(r) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(t, n) for t in terms if t for n in names if n and t in n}
