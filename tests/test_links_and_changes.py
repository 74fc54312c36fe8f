"""The stored link index, its use in a refresh, and the stream of changes."""

import datetime as dt
import os
import re
import uuid
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from assaytrail.plans.changes import NOTICE_KEYS, notices, reached_plans, summarise_reach
from assaytrail.sources.tables import load_tables

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
E1, E2 = "A" * 32, "B" * 31 + "1"
TASK = "id string, task_id string, runset_id string, sample_list string, work_item string"
STEP = "id string, parent_id string"


def dashed(execution):
    return str(uuid.UUID(execution))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def small_copy(spark, tmp_path):
    """The source tables in a folder of their own, and a function that replaces one."""
    source = load_tables(spark, SMALL)
    root = str(tmp_path / "tables")

    def put(name, df):
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    for name in ("req_runset", "req_task", "sam_sample", "pex_proc_elem_exec", "pex_proc_elem_exec_param", "cor_parameter",
                 "cor_parameter_value", "cor_unit", "cor_property_value", "res_measurement", "res_measurementsample", "file_content"):
        put(name, source[name])
    return root, put


def test_notices_move_once_and_repeated_ones_count_once(spark):
    t = load_tables(spark, SMALL)
    found = reduce(DataFrame.unionByName, (notices(name, t[name]) for name in NOTICE_KEYS))
    changes = spark.createDataFrame(found.toArrow().to_pandas(), found.schema)
    reached = reached_plans(changes, t)
    plan = reached._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Scan ExistingRDD\S*\[source|LocalTableScan \[source", plan)) == 1
    once, twice = summarise_reach(reached), summarise_reach(reached_plans(changes.unionByName(changes), t))
    assert rows(once) == rows(twice) and {r.kind for r in once.collect()} == {"plan", "task", "sample", "manual", "instrument", "step"}
