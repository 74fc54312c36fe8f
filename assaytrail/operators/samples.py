"""Samples: masters, reporting scope and pivoted custom attributes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import decimal_text


def attach_master(samples: DataFrame) -> DataFrame:
    """Each sample with its master's business ID (NULL when unset or unknown)."""
    masters = samples.select(F.col("id").alias("master_row_id"), F.col("sample_id").alias("master_sample_id"))
    return samples.select("id", "sample_id", F.col("master_sample_id").alias("master_row_id")).join(
        masters, "master_row_id", "left"
    ).select("id", "sample_id", "master_row_id", "master_sample_id")


def scoped_samples(samples: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Samples of the reported workspace whose master, if any, is not the planned placeholder."""
    return (
        samples.where(F.col("workspace_id") == cfg.workspace_id)
        .select("id")
        .join(attach_master(samples), "id")
        .where(~F.col("master_sample_id").eqNullSafe(cfg.planned_master))
        .select("id", "sample_id", "master_sample_id")
    )


def sample_attributes(attrs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Eight attribute columns per sample, cleaned as the report shows them.

    Conflicting values resolve to the greatest text.  The pivot is one
    aggregation with conditional maxima over a filtered input.
    """
    labels = dict(cfg.attribute_labels)
    with_number = {labels["sampling_point"], labels["line"], labels["product_code"], labels["cig_product_code"]}
    without_number = {labels["sampling_point_description"], labels["product_description"], labels["cig_product_description"]}
    label = F.col("property_id")
    long_text = F.substring("long_string_value", 1, 4000)
    text = (
        F.when(label.isin(*with_number), F.coalesce("string_value", long_text, decimal_text("number_value")))
        .when(label.isin(*without_number), F.coalesce("string_value", long_text))
        .when(label == labels["spec_group"], F.regexp_replace("string_value", "^PK-", ""))
    )
    rows = attrs.where((F.col("class_name") == "sam_sample")).select("object_identity_id", "property_id", text.alias("text"))
    pivot = rows.groupBy(F.col("object_identity_id").alias("sample_row_id")).agg(
        *[F.max(F.when(label == lab, F.col("text"))).alias(name) for name, lab in cfg.attribute_labels]
    )
    desc = F.regexp_replace(F.translate("sampling_point_description", "\r\n", ""), r"\s*\[[0-9]+\]\s*$", "")
    return pivot.withColumn("sampling_point_description", F.trim(desc)).select(
        "sample_row_id", *[name for name, _ in cfg.attribute_labels]
    )


def scope_to_keys(spark: SparkSession, samples: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Samples whose business ID is listed, once per cohort listing it."""
    schema = StructType([StructField("sample_id", StringType()), StructField("cohort", StringType())])
    keys = spark.createDataFrame(list(pairs), schema).distinct()
    return samples.select("id", "sample_id").join(F.broadcast(keys), "sample_id").select("id", "sample_id", "cohort")
