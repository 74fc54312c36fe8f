"""Numbered exports, broken-off loads, text look-ups, column profiles and the attribution funnel."""

import glob
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assaytrail import jobs
from assaytrail.plans.funnel import attribution_funnel, stage_summary
from assaytrail.session import fresh_work_dir
from assaytrail.sources.exports import load_in_groups, loaded_ranges, numbered_export, read_loaded
from assaytrail.sources.schemas import SCHEMAS
from assaytrail.sources.tables import load_tables
from assaytrail.sources.text_index import build_text_index, find_text

DATA_DIR = os.environ["TEST_DATA_DIR"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def small_partitions(spark):
    """Keep all partitions, as with data that fill them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_export_files_continue_each_other(spark, small_partitions):
    path = f"{fresh_work_dir(spark, 'test')}/rows".removeprefix("file:")
    values = [(None if i % 17 == 0 else i * 7919 % 500, f"r{i % 3}") for i in range(3000)]
    df = spark.createDataFrame(values, "a int, b string").repartition(7)
    numbered = numbered_export(df, ["a", "b"], path)
    expected = sorted(values, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert rows(numbered) == sorted(((i, a, b) for i, (a, b) in enumerate(expected, 1)), key=str)
    files = [pq.read_table(f).column("row_no").to_pylist() for f in sorted(glob.glob(f"{path}/*.parquet"))]
    assert sum(files, []) == list(range(1, 3001)) and len([f for f in files if f]) > 1
    assert numbered_export(df.limit(0), ["a"], f"{path}-empty").count() == 0


def test_a_broken_load_goes_on(spark):
    path = f"{fresh_work_dir(spark, 'test')}/load"
    plans = [f"TP{n}" for n in (1, 99, 100, 250, 2000, 2001, 31000)] + ["TP-MIGRATED-AB", None, "TP100-R2"]
    df = spark.createDataFrame([(p, i) for p in plans for i in range(5)], "runset_id string, n int")
    load_in_groups(df, path, groups=4, stop_after=2)
    first = rows(read_loaded(spark, path, df.schema))
    assert 0 < len(first) < 50
    # What a broken attempt leaves behind is never read.
    df.withColumns({"range_start": F.lit(0).cast("long")}).write.parquet(f"{path}/data/attempt=broken")
    # A plan that appears later doesn't change the groups.
    load_in_groups(df.unionByName(spark.createDataFrame([("TP777777", 1)], df.schema)), path, groups=4)
    loaded = read_loaded(spark, path, df.schema)
    assert rows(loaded.select("runset_id", "n")) == rows(df)
    assert rows(loaded.where("run = 1")) == first
    ranges = {r.range_start: (r.plans, r.loaded_rows) for r in loaded_ranges(loaded).collect()}
    assert ranges == {0: (2, 10), 100: (2, 10), 200: (1, 5), 2000: (2, 10), 31000: (1, 5), None: (1, 10)}
    load_in_groups(df, path, groups=4)
    assert loaded_ranges(read_loaded(spark, path, df.schema)).agg(F.sum("loaded_rows")).first()[0] == 50


def test_text_index_equals_a_plain_scan(spark):
    texts = ["Odour", "no odour here", "odo", "ab", "b", "", " ", "100% a_b", "100 a_b", "É", "e", "line\nbreak", "x" * 5000 + "needle", "𝔘ni", None]
    cells = [(f"v{i}", "p", i, "A", t, texts[-1 - i], None if i % 2 else t) for i, t in enumerate(texts)]
    columns = "id string, parent_identity string, item_index int, value_key string, value_string string, value_text string, value_numeric_text string"
    index = f"{fresh_work_dir(spark, 'test')}/index"
    build_text_index(spark.createDataFrame(cells + cells[:4], columns), index)
    terms = ["odour", "ODO", "b", "a", " ", "% ", "a_b", "é", "e", "needle", "e\nb", "xxxneedle", "absent", "𝔘", "ni", "", "b", "100%"]
    expected = set()
    for value_id, parent, item, key, *slots in cells:
        for term in set(terms) - {""}:
            low = term.lower()
            found = [(0 if s.lower() == low else 1 if s.lower().startswith(low) else 2, i) for i, s in enumerate(slots) if s and low in s.lower()]
            if found:
                match, slot = min(found)
                expected.add((value_id, term, ("equal", "prefix", "inside")[match], ("value_string", "value_text", "value_numeric_text")[slot], parent, item, key))
    found = rows(find_text(spark, index, terms))
    assert len(found) == len(expected) and set(found) == expected
    assert rows(find_text(spark, index, [""])) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_equal_one_query_per_column(spark, folder):
    root, con = os.path.join(DATA_DIR, folder), duckdb.connect()
    expected = []
    for table in SCHEMAS:
        path = os.path.join(root, f"{table}.parquet")
        for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall():
            text = {"BLOB": "NULL", "VARCHAR[]": "NULL", "TIMESTAMP": "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"}.get(kind, "CAST({} AS VARCHAR)")
            if kind.startswith("DECIMAL"):
                text = r"regexp_replace(regexp_replace(CAST({} AS VARCHAR), '0+$', ''), '\.$', '')"
            sql = f"""
                SELECT count(*), count(*) - count({name}), count(DISTINCT {name}),
                       coalesce((SELECT max(n) FROM (SELECT count({name}) AS n FROM '{path}' GROUP BY {name})), 0),
                       {text.format(f'min({name})')}, {text.format(f'max({name})')} FROM '{path}'"""
            expected.append((table, name, *con.execute(sql).fetchone()))
    assert rows(jobs.profile_tables(spark, root)) == sorted(expected, key=str)


def test_profile_of_an_empty_table(spark):
    from assaytrail.sources.profiles import profile_table

    empty = spark.createDataFrame([], "a int, b array<string>")
    assert rows(profile_table(empty, "t")) == [("t", "a", 0, 0, 0, 0, None, None), ("t", "b", 0, 0, 0, 0, None, None)]


def test_each_stage_of_the_funnel(spark):
    """Six samples, each lost one stage later than the one before; the last one has a reading."""
    step, stray = "A" * 32, "B" * 32

    def urn(s):
        return f"urn:pexelement:{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}".lower()

    samples = [(f"{i}" * 32, f"S{i}", f"name {i}", None) for i in range(1, 7)]
    mrows = [
        ("r3", "m", None, 0, "S3", None),  # typed ID alone, without a step
        ("r4", "m", urn(stray), 0, "name 4", None),  # typed name, in a step without a result
        ("r5", "m", urn(step), 0, None, "5" * 32),
        ("r6", "m", urn(step), 1, None, "6" * 32),
    ]
    t = load_tables(spark, DATA_DIR).override(
        sam_sample=spark.createDataFrame(samples, "id string, sample_id string, name string, master_sample_id string"),
        res_measurementsample=spark.createDataFrame(
            mrows + mrows, "id string, measurement_id string, context string, row_index int, sample_id string, mapped_sample_id string"
        ),
        pex_proc_elem_exec=spark.createDataFrame([(step, "E"), (stray, "E")], "id string, parent_id string"),
    )
    slots = spark.createDataFrame([(f"S{i}",) for i in range(2, 7)], "token string")
    resolved = spark.createDataFrame([("6" * 32,), (None,)], "sample_row_id string")
    funnel = attribution_funnel(t, resolved, slots, spark.createDataFrame([(step,)], "step_id string"))
    lost = {r.sample_id: r.lost_at for r in funnel.collect()}
    assert lost == {"S1": "listed", "S2": "measured", "S3": "in_step", "S4": "in_packet", "S5": "position", "S6": None}
    summary = {r.stage: (r.with_reading, r.without_reading) for r in stage_summary(funnel).collect()}
    assert summary == {"listed": (1.0, 0.8), "measured": (1.0, 0.6), "in_step": (1.0, 0.4), "in_packet": (1.0, 0.2)}


def test_cohorts_find_measurements_by_typed_id(spark):
    root = os.path.join(DATA_DIR, "sf0.001")
    found = jobs.compare_cohorts(spark, root).where("row_id is not null and not coalesce(mapped, false)")
    assert found.count() > 0
