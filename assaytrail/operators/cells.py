"""Value cells: collapsing, naming and choosing the instrument result.

`cor_parameter_value` is the largest table.  Its rows belong either to a
manual task parameter or to an instrument step parameter; an instrument
packet row is (step, item_index, group_index) and each of its fields is one
step parameter.  Everything here is a filter followed by an aggregation with
partial (map-side) combine, so the hot monitor field, which holds a large
share of all rows, is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import decimal_text, fixed_scale_text



def group_or_one() -> F.Column:
    """group_index with NULL read as 1."""
    return F.coalesce(F.col("group_index"), F.lit(1)).cast("int")


PACKET_ROW = ["step_id", "item_index", "group_index"]
# Parameters with more values than this are collapsed before their values move to them.
BUSY_PARAMETER = 100_000


def join_packet_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two frames on the packet row; rows without a position match each other."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in PACKET_ROW})
    same = F.col("step_id") == F.col("_step_id")
    same = same & F.col("item_index").eqNullSafe(F.col("_item_index")) & (F.col("group_index") == F.col("_group_index"))
    return left.join(right, same, how).drop(*[f"_{c}" for c in PACKET_ROW])


def distinct_values(values: DataFrame) -> DataFrame:
    """Value rows with exact repeats removed (rows equal in id are copies)."""
    return values.dropDuplicates(["id"])


def step_parameter_ids(params: DataFrame, equipment_only: bool = False) -> DataFrame:
    p = params
    if equipment_only:
        p = p.where(F.col("type") == "Equipment")
    return p.select(
        F.col("id").alias("param_id"),
        F.col("parent_id").alias("step_id"),
        "source_position",
        "type",
    )


def latest_cells(values: DataFrame) -> DataFrame:
    """Newest delivery of each cell key; NULL times lose, ties go to the greatest id.

    A max over a struct keeps this an aggregation, so a cell key holding many
    re-deliveries is combined map-side instead of sorted in one task.
    """
    best = F.max(F.struct(F.col("last_updated"), F.col("id"), F.col("value_string"), F.col("value_numeric")))
    return (
        values.groupBy("parent_identity", "item_index", group_or_one().alias("group_index"), "value_key")
        .agg(best.alias("b"))
        .select(
            "parent_identity",
            "item_index",
            "group_index",
            "value_key",
            F.col("b.id").alias("value_id"),
            F.col("b.value_string").alias("value_string"),
            F.col("b.value_numeric").alias("value_numeric"),
            F.col("b.last_updated").alias("last_updated"),
        )
    )


def collapse_cells(values: DataFrame, params: DataFrame) -> DataFrame:
    """One cell per step parameter, item and group; each column maximised on its own."""
    step_params = params.select(F.col("id").alias("param_id"))
    # Aggregate first: re-deliveries of a hot field collapse map-side to one
    # row per position before the join with the parameters is shuffled.
    return (
        values.where(F.col("value_key") == "A")
        .groupBy(F.col("parent_identity").alias("param_id"), "item_index", group_or_one().alias("group_index"))
        .agg(
            F.max("value_string").alias("value_string"),
            F.max("value_text").alias("value_text"),
            F.max("value_numeric_text").alias("value_numeric_text"),
            F.max("value_numeric").alias("value_numeric"),
            F.max("unit").alias("unit"),
            F.max("last_updated").alias("last_updated"),
        )
        .join(step_params, "param_id", "left_semi")
    )


def field_dictionary(values: DataFrame, params: DataFrame) -> DataFrame:
    """Field name of each step parameter: greatest Equipment-typed AE string, trimmed, lower-cased."""
    names = (
        values.where(F.col("value_key") == "AE")
        .groupBy("parent_identity")
        .agg(F.max(F.when(F.col("value_type") == "Equipment", F.col("value_string"))).alias("raw"))
    )
    return params.select(
        F.col("id").alias("parent_identity"), F.col("parent_id").alias("step_id"), "source_position"
    ).join(names, "parent_identity").select(
        F.col("parent_identity").alias("param_id"),
        "step_id",
        "source_position",
        F.lower(F.trim("raw")).alias("field_name"),
    )


def named_cells(values: DataFrame, params: DataFrame) -> DataFrame:
    """Collapsed cells with their step, field position and field name (NULL when unnamed)."""
    where = params.select(F.col("id").alias("param_id"), F.col("parent_id").alias("step_id"), "source_position")
    names = field_dictionary(values, params).select("param_id", "field_name")
    return collapse_cells(values, params).join(where, "param_id").join(names, "param_id", "left")


def packet_fields_concat(values: DataFrame, params: DataFrame) -> DataFrame:
    """Per step, its non-null field names in packet order as one comma-joined text."""
    names = field_dictionary(values, params).where(F.col("field_name").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("source_position", "field_name")))
    return names.groupBy("step_id").agg(ordered.alias("o")).select(
        "step_id",
        F.array_join(F.transform("o", lambda x: x["field_name"]), ",").alias("fields"),
        F.size("o").cast("int").alias("field_count"),
    )


def packet_shape(values: DataFrame, params: DataFrame) -> DataFrame:
    """Greatest item index and number of distinct items of each instrument step."""
    eq = step_parameter_ids(params, equipment_only=True).select(F.col("param_id").alias("parent_identity"), "step_id")
    return (
        values.where((F.col("value_key") == "A") & F.col("item_index").isNotNull())
        .select("parent_identity", "item_index")
        .distinct()
        .join(eq, "parent_identity")
        .groupBy("step_id")
        .agg(F.max("item_index").alias("max_item_index"), F.count_distinct("item_index").alias("distinct_items"))
        .withColumn("multi_row", F.col("distinct_items") > 1)
    )


def cell_text():
    return F.coalesce("value_string", "value_text", "value_numeric_text", decimal_text("value_numeric"))


def packet_metadata(values: DataFrame, params: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Per packet row, the typed sample ID, data ID and meter number from its metadata fields."""
    cells = named_cells(values, params) if cells is None else cells
    text = cell_text()
    f = F.col("field_name")
    return cells.groupBy(*PACKET_ROW).agg(
        F.max(F.when(f == "sample_id", text)).alias("packet_sample_id"),
        F.max(F.when(f == "data_id", text)).alias("data_id"),
        F.max(F.when(f.isin("meter_number", "meter number"), text)).alias("meter_number"),
    )


def is_result_field(cfg: ReportConfig = DEFAULT):
    f = F.col("field_name")
    cond = f.isNotNull() & ~f.isin(*cfg.metadata_fields)
    for term in cfg.excluded_terms:
        cond = cond & ~f.contains(term)
    return cond


def is_candidate(cfg: ReportConfig = DEFAULT, numeric_only: bool = True):
    cond = is_result_field(cfg)
    if numeric_only:
        return cond & F.col("value_numeric").isNotNull()
    return cond & (
        F.col("value_numeric").isNotNull()
        | F.col("value_numeric_text").isNotNull()
        | F.col("value_text").isNotNull()
        | F.col("value_string").isNotNull()
    )


def select_result(values: DataFrame, params: DataFrame, cfg: ReportConfig = DEFAULT, cells: DataFrame | None = None) -> DataFrame:
    """One numeric result per packet row: lowest field position, then lowest field name.

    Exact ties on both keys take the per-column maximum over the tied cells.
    The rank window is partitioned by packet row, whose size is bounded by
    the number of fields of one packet.
    """
    cells = named_cells(values, params) if cells is None else cells
    cand = cells.where(is_candidate(cfg))
    w = Window.partitionBy(*PACKET_ROW).orderBy(F.col("source_position").asc_nulls_last(), F.col("field_name").asc())
    top = cand.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    return top.groupBy(*PACKET_ROW).agg(
        F.max("field_name").alias("field_name"),
        F.max("value_numeric").alias("value_numeric"),
        F.max("value_numeric_text").alias("value_numeric_text"),
        F.max("value_text").alias("value_text"),
        F.max("value_string").alias("value_string"),
        F.max("unit").alias("unit"),
        F.max("last_updated").alias("last_updated"),
        F.max("source_position").alias("source_position"),
    )


def packet_results(values: DataFrame, params: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """`select_result` with the sample ID typed in the packet row (packet_sample_id), from one pass over the values.

    Values move once, to their parameters, and are collapsed there. Only cells of
    fields that may hold the result or the sample ID go on to their packet row.
    """
    columns = ("value_string", "value_text", "value_numeric_text", "value_numeric", "unit", "last_updated")
    greatest = [F.max(c).alias(c) for c in columns]
    cells = values.where(F.col("value_key") == "A").select(
        F.col("parent_identity").alias("param_id"), "item_index", group_or_one().alias("group_index"), *columns
    )
    # A busy parameter's re-deliveries collapse where they are read, so they never meet in one task.
    busy = F.broadcast(cells.groupBy("param_id").count().where(F.col("count") > BUSY_PARAMETER).select("param_id"))
    collapsed = cells.join(busy, "param_id", "left_semi").groupBy("param_id", "item_index", "group_index").agg(*greatest)
    cells = cells.join(busy, "param_id", "left_anti").unionByName(collapsed)

    typed = F.col("field_name") == "sample_id"
    fields = field_dictionary(values, params).where(is_result_field(cfg) | typed)
    cells = cells.join(fields, "param_id").groupBy("param_id", "source_position", "field_name", *PACKET_ROW).agg(*greatest)
    cells = cells.withColumn("candidate", is_candidate(cfg)).where(F.col("candidate") | typed)
    order = Window.partitionBy(*PACKET_ROW).orderBy(F.desc("candidate"), F.col("source_position").asc_nulls_last(), "field_name")
    chosen = F.col("candidate") & (F.col("place") == 1)
    return (
        cells.withColumn("place", F.rank().over(order))
        .groupBy(*PACKET_ROW)
        .agg(
            *(F.max(F.when(chosen, F.col(c))).alias(c) for c in ("field_name", *columns, "source_position")),
            F.max(F.when(typed, cell_text())).alias("packet_sample_id"),
        )
        .where(F.col("value_numeric").isNotNull())
    )


def packet_max_candidate(values: DataFrame, params: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Earlier result choice: each column's maximum over all candidate fields of a packet row."""
    cells = named_cells(values, params)
    return (
        cells.where(is_candidate(cfg, numeric_only=False))
        .groupBy(*PACKET_ROW)
        .agg(
            F.max("field_name").alias("field_name"),
            F.max("value_numeric").alias("value_numeric"),
            F.max("value_numeric_text").alias("value_numeric_text"),
            F.max("value_text").alias("value_text"),
            F.max("value_string").alias("value_string"),
        )
    )


def render_results(values: DataFrame) -> DataFrame:
    """Shortest decimal text and fixed four-decimal text of every numeric value."""
    return (
        values.where(F.col("value_numeric").isNotNull())
        .select(F.col("id").alias("value_id"), "value_numeric")
        .dropDuplicates(["value_id"])
        .select("value_id", decimal_text("value_numeric").alias("result_text"), fixed_scale_text("value_numeric", 4).alias("formatted_4"))
    )


def rows_with_field(values: DataFrame, params: DataFrame, field: str, value: str) -> DataFrame:
    """Every cell of the packet rows in which one named field has the given text."""
    cells = named_cells(values, params).withColumn("cell_text", cell_text())
    hits = cells.where((F.col("field_name") == field.strip().lower()) & (F.col("cell_text") == value)).select(*PACKET_ROW).distinct()
    return join_packet_rows(cells, hits, "left_semi").select(*PACKET_ROW, "param_id", "field_name", "cell_text")


def pair_name_value(values: DataFrame, params: DataFrame, samples: DataFrame) -> DataFrame:
    """Early instrument logic: per step parameter and named sample, greatest string and number.

    The sample is the one whose name a packet row's cells spell. The greatest
    string of a parameter, over its values and the cells holding its field name,
    serves as the name; groups with no number are dropped.

    Many samples may share a name. Numbers are therefore reduced per spelled name,
    and the samples of that name join last, with nothing to shuffle after them.
    """
    steps = params.select(F.col("id").alias("param_id"), F.col("parent_id").alias("step_id"))
    numbers = collapse_cells(values.where(F.col("value_numeric").isNotNull()), params).join(steps, "param_id")
    texts = collapse_cells(values.where(F.col("value_string").isNotNull()), params).join(steps, "param_id")
    named = samples.where(F.col("name").isNotNull()).groupBy("sample_id").agg(F.collect_set("name").alias("names"))
    spelled = texts.select(*PACKET_ROW, F.col("value_string").alias("spelled")).join(
        samples.select(F.col("name").alias("spelled")).distinct(), "spelled", "left_semi"
    )
    strings = values.groupBy(F.col("parent_identity").alias("param_id")).agg(F.max("value_string").alias("name"))
    found = (
        numbers.select("param_id", *PACKET_ROW, "value_numeric")
        .join(spelled.distinct(), PACKET_ROW)
        .groupBy("param_id", "spelled")
        .agg(F.max("value_numeric").alias("result"))
        .join(strings, "param_id")
    )

    def of_samples(which):
        return found.join(named.where(which).select("sample_id", F.explode("names").alias("spelled")), "spelled")

    # Only a sample with several names can be found more than once for a parameter.
    several = of_samples(F.size("names") > 1).groupBy("param_id", "sample_id").agg(F.max("name").alias("name"), F.max("result").alias("result"))
    columns = ["param_id", "sample_id", "name", "result"]
    return of_samples(F.size("names") == 1).select(*columns).unionByName(several.select(*columns))


def classify_fields(cells: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Tag each named cell: LABEL (no field name), METADATA (a row-describing field) or CANDIDATE_RESULT."""
    f = F.col("field_name")
    return cells.withColumn(
        "field_class",
        F.when(f.isNull(), F.lit("LABEL")).when(f.isin(*cfg.metadata_fields), F.lit("METADATA")).otherwise(F.lit("CANDIDATE_RESULT")),
    )


def canonical_field(c, unit=None) -> F.Column:
    """One spelling per characteristic: trimmed, lower-cased, runs of spaces, dashes and
    underscores folded to one underscore; with `unit`, labelled `name [unit]`."""
    col = F.col(c) if isinstance(c, str) else c
    name = F.regexp_replace(F.lower(F.trim(col)), r"[\s_\-]+", "_")
    if unit is None:
        return name
    u = F.col(unit) if isinstance(unit, str) else unit
    return F.when(u.isNull(), name).otherwise(F.concat(name, F.lit(" ["), u, F.lit("]")))
