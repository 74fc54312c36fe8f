"""Names of instrument fields, from the cells themselves, the packet's definition or a sibling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.operators.cells import field_dictionary
from assaytrail.operators.measurements import step_contexts


def defined_fields(mrows: DataFrame, measurements: DataFrame, steps: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """(step_id, packet_fields) of the measurement with the lowest id that has a row in the step's context."""
    rows = step_contexts(mrows, steps, cfg).where("step_id is not null").select("step_id", "measurement_id").distinct()
    packets = measurements.select(F.col("id").alias("measurement_id"), "packet_fields")
    first = F.min(F.struct("measurement_id", "packet_fields")).alias("first")
    return rows.join(packets, "measurement_id").groupBy("step_id").agg(first).select("step_id", "first.packet_fields")


def packet_field_names(
    values: DataFrame, params: DataFrame, steps: DataFrame, measurements: DataFrame, mrows: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Every instrument step parameter with its name, where that comes from, and whether the definition disagrees.

    A sibling is another parameter of the step at the same position. Of several, the
    one with the greatest name counts.
    """
    equipment = params.where(F.col("type") == "Equipment").select(F.col("id").alias("param_id"), F.col("parent_id").alias("step_id"), "source_position")
    own = field_dictionary(values, params).select("param_id", F.nullif("field_name", F.lit("")).alias("own_name"))
    named = equipment.join(own, "param_id", "left").join(defined_fields(mrows, measurements, steps, cfg), "step_id", "left")
    defined = F.when(F.col("source_position") >= 0, F.get("packet_fields", F.col("source_position")))
    named = named.withColumn("defined_name", F.nullif(F.lower(F.trim(defined)), F.lit("")))

    place = Window.partitionBy("step_id", "source_position")
    greatest = F.max("own_name").over(place)
    named = named.withColumn("greatest", greatest).withColumns(
        {
            "with_greatest": F.sum((F.col("own_name") == F.col("greatest")).cast("int")).over(place),
            "second": F.max(F.when(F.col("own_name") < F.col("greatest"), F.col("own_name"))).over(place),
        }
    )
    alone = (F.col("own_name") == F.col("greatest")) & (F.col("with_greatest") == 1)
    named = named.withColumn("sibling_name", F.when(alone, F.col("second")).otherwise(F.col("greatest")))
    source = F.when(F.col("own_name").isNotNull(), "own").when(F.col("defined_name").isNotNull(), "definition")
    differ = F.replace("own_name", F.lit(" "), F.lit("_")) != F.replace("defined_name", F.lit(" "), F.lit("_"))
    return named.select(
        "param_id",
        "step_id",
        "source_position",
        "own_name",
        "defined_name",
        "sibling_name",
        F.coalesce("own_name", "defined_name", "sibling_name").alias("field_name"),
        source.when(F.col("sibling_name").isNotNull(), "sibling").otherwise("none").alias("name_source"),
        F.coalesce(differ, F.lit(False)).alias("conflict"),
    )
