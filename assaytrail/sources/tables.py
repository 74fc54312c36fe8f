"""Typed, normalised reads of the source tables.

`load_tables` reads each table with its declared schema and normalises it
once: hex identifiers are upper-cased and empty or all-white-space strings
become NULL (except the equality-compared enumerations in RAW_COLUMNS).  Reads are lazy, so Catalyst prunes columns and pushes filters
into each Parquet scan of every job built on top.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from assaytrail.functions.columns import blank_to_null, id_text, normalise_hex_id, pack_id
from assaytrail.sources.schemas import ID_COLUMNS, JOIN_KEYS, RAW_COLUMNS, SCHEMAS, SOURCE_TABLES


# JSON options under which rows that differ in any value differ as text: times keep their microseconds.
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_WHOLE_VALUES = {"ignoreNullFields": "false", "timestampFormat": _MICROSECONDS, "timestampNTZFormat": _MICROSECONDS}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table exactly as stored, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def normalise(df: DataFrame, id_columns: Iterable[str] = (), raw_columns: Iterable[str] = ()) -> DataFrame:
    ids = set(id_columns)
    raw = set(raw_columns)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType) and f.name not in raw:
            c = blank_to_null(c)
            if f.name in ids:
                c = normalise_hex_id(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Tables:
    """Lazily read, normalised source tables, by attribute or by name."""

    def __init__(self, spark: SparkSession, root: str, normalised: bool = True):
        self.spark = spark
        self.root = root
        self.normalised = normalised
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = read_raw(self.spark, self.root, name)
            if self.normalised:
                df = normalise(df, ID_COLUMNS.get(name, ()), RAW_COLUMNS.get(name, ()))
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. by a scoped or changed version."""
        t = Tables(self.spark, self.root, self.normalised)
        t._frames = dict(self._frames)
        t._frames.update(frames)
        return t

    def packed(self) -> "Tables":
        """A copy whose join keys are packed, for jobs that join much and show no row IDs."""
        frames = {}
        for name, keys in JOIN_KEYS.items():
            texts = [c for c in keys if isinstance(self[name].schema[c].dataType, StringType)]
            frames[name] = self[name].withColumns({c: pack_id(c) for c in texts}) if texts else self[name]
        return self.override(**frames)

    def register(self, names: Iterable[str] = SOURCE_TABLES) -> None:
        """Register the normalised tables as temporary views for SQL users."""
        for n in names:
            self[n].createOrReplaceTempView(n)


def unpacked(df: DataFrame) -> DataFrame:
    """`df` with packed keys as text again."""
    return df.select(*(id_text(f.name).alias(f.name) if isinstance(f.dataType, BinaryType) else F.col(f.name) for f in df.schema.fields))


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def load_summary(spark: SparkSession, root: str, names: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """What was read, one row per table, and the normalised tables registered.

    rows_read counts every row, distinct_first the distinct non-null values of
    the first column, repeated_rows the rows beyond the distinct whole rows and
    null_first the rows with a NULL first column.  One grouping by the first
    column and a digest of the row gives all four, so each table is scanned once
    and file contents are never shuffled.
    """
    tables = load_tables(spark, root)
    parts = []
    for name in names:
        raw = read_raw(spark, root, name)
        first = raw.columns[0]
        whole = F.sha2(F.to_json(F.struct(*raw.columns), _WHOLE_VALUES), 256).alias("_row")
        grouped = raw.select(first, whole).groupBy(first, "_row").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.sum("_n").alias("rows_read"),
                F.count_distinct(F.col(first)).alias("distinct_first"),
                (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
                F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).alias("null_first"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    tables.register(names)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.col("distinct_first").cast("long"),
        F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        F.col("null_first").cast("long"),
    )
