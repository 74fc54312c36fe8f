"""The stored report: whole loads, safe replacement, the change mark, and streams over files and folders."""

import datetime as dt
import os

import pytest

from assaytrail import jobs
from assaytrail.sources.tables import table_path
from assaytrail.streaming.feeds import read_table_stream

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_streams_read_files_and_folders(spark, tmp_path):
    name = "cor_parameter_value"
    values = spark.read.parquet(table_path(ROOT, name))
    values.repartition(3).write.parquet(table_path(str(tmp_path), name))
    counts = []
    for folder in (ROOT, str(tmp_path)):
        seen = []
        stream = read_table_stream(spark, folder, name).writeStream.trigger(availableNow=True)
        stream = stream.option("checkpointLocation", str(tmp_path / f"state{len(counts)}"))
        stream.foreachBatch(lambda batch, _: seen.append(batch.count())).start().awaitTermination()
        counts.append(sum(seen))
    assert counts == [values.count()] * 2


def test_numbers_print_alike_without_ansi_mode(spark):
    expected = sorted(map(tuple, jobs.render_results(spark, ROOT).collect()))
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert sorted(map(tuple, jobs.render_results(spark, ROOT).collect())) == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
