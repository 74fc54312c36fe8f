"""Compare a Spark result with an SQL statement of the expected rows, run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from assaytrail.sources.schemas import SOURCE_TABLES


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("dec", Decimal(repr(v)).normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return ("ts", v.isoformat())
    if isinstance(v, bytes | bytearray):
        return ("bin", bytes(v))
    return ("v", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, root: str) -> int:
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, root)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"{sum((a - b).values())} rows only in Spark, e.g. {only_spark}; {sum((b - a).values())} only in SQL, e.g. {only_sql}"
    return len(s_rows)
