"""Profiles of all columns of any table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DecimalType, TimestampNTZType, TimestampType

from assaytrail.functions.columns import decimal_text


def _as_text(value: Column, kind: DataType) -> Column:
    """A least or greatest value as text; lists and binary contents have none."""
    if isinstance(kind, (ArrayType, BinaryType)):
        return F.lit(None).cast("string")
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return decimal_text(value) if isinstance(kind, DecimalType) else value.cast("string")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, rows with the most frequent value, least and greatest value.

    All columns are melted into (column, value) rows and counted together. Values
    travel as 128-bit digests, so long texts and file contents are never shuffled,
    and a value that fills a column is counted where it is read.
    """
    digests = []
    for i, field in enumerate(df.schema.fields):
        value = F.to_json(F.struct(field.name)) if isinstance(field.dataType, ArrayType) else F.col(field.name)
        digest = F.struct(F.xxhash64(value).alias("a"), F.xxhash64(value, F.lit(1)).alias("b"))
        digests.append(F.struct(F.lit(i).alias("column"), F.when(F.col(field.name).isNotNull(), digest).alias("digest")))
    counts = df.select(F.inline(F.array(*digests))).groupBy("column", "digest").agg(F.count("*").alias("n"))
    filled = F.when(F.col("digest").isNotNull(), F.col("n"))
    counts = counts.groupBy("column").agg(F.count(filled).alias("distinct_count"), F.max(filled).alias("top_count"))

    ordered = [f for f in df.schema.fields if not isinstance(f.dataType, (ArrayType, BinaryType))]
    ends = [end(f.name).alias(f"{end.__name__} {f.name}") for f in ordered for end in (F.min, F.max)]
    whole = df.agg(F.count("*").alias("rows of all"), *(F.count(f.name).alias(f"filled {f.name}") for f in df.schema.fields), *ends)
    rows = [
        F.struct(
            F.lit(i).alias("column"),
            F.lit(f.name).alias("column_name"),
            F.col("rows of all").alias("row_count"),
            (F.col("rows of all") - F.col(f"filled {f.name}")).alias("null_count"),
            *(_as_text(F.col(f"{end} {f.name}") if f in ordered else F.lit(None), f.dataType).alias(f"{end}_value") for end in ("min", "max")),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    profile = whole.select(F.inline(F.array(*rows))).join(counts, "column", "left")
    return profile.select(
        F.lit(name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        F.coalesce("top_count", F.lit(0)).cast("long").alias("top_count"),
        "min_value",
        "max_value",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """`profile_table` of every table, in one frame."""
    return reduce(DataFrame.unionByName, (profile_table(df, name) for name, df in tables.items()))
