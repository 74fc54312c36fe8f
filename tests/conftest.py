"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
sets; `odd` beside them holds a small copy with nulls and repeated rows.
"""

import os
import tempfile

import pytest

from assaytrail.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="assaytrail-tests-")
    s = build_session(
        master="local[4]",
        shuffle_partitions=4,
        **{
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
