"""Every job that has an SQL statement of its result matches it row for row,
on the small table set and on the copy with nulls and repeated keys."""

import os

import pytest

from assaytrail import jobs
from assaytrail.expected_sql import expected_sql
from oracle import assert_same_rows

SQL = expected_sql()
DATA_DIR = os.environ["TEST_DATA_DIR"]
FOLDERS = {"small": os.path.join(DATA_DIR, "sf0.001"), "odd": os.path.join(DATA_DIR, "odd")}


@pytest.mark.parametrize("folder", sorted(FOLDERS))
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    root = FOLDERS[folder]
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, SQL[name], root)
