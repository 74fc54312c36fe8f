"""Attributing instrument packet rows to samples and tasks.

A packet row's item_index is a global position across the sibling tasks of
its step's execution.  The cascade tries, in order: the slot at that
position, the measurement row at that index in the step's context, and the
sample ID typed at the instrument.  Each tier is a guarded left equi-join,
applied only to rows the earlier tiers missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.operators.cells import group_or_one
from assaytrail.operators.measurements import first_mapping, step_context, step_urns


def packet_rows(values: DataFrame, params: DataFrame) -> DataFrame:
    """Distinct (step, item, group) over Equipment-typed step parameter values with a position."""
    eq = params.where(F.col("type") == "Equipment").select(
        F.col("id").alias("parent_identity"), F.col("parent_id").alias("step_id")
    )
    return (
        values.where((F.col("value_key") == "A") & F.col("item_index").isNotNull())
        .select("parent_identity", "item_index", group_or_one().alias("group_index"))
        .distinct()
        .join(eq, "parent_identity")
        .select("step_id", "item_index", "group_index")
        .distinct()
    )


def packet_slot_samples(rows: DataFrame, steps: DataFrame, slots: DataFrame, samples: DataFrame) -> DataFrame:
    """Each packet row with the slot at its global position in the step's execution."""
    st = steps.select(F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"))
    sl = slots.select("execution_id", F.col("global_index").alias("item_index"), "task_row_id", "token")
    known = samples.select(F.col("sample_id").alias("token"), F.col("sample_id"))
    return (
        rows.join(st, "step_id", "left")
        .join(sl, ["execution_id", "item_index"], "left")
        .join(known, "token", "left")
        .select("step_id", "item_index", "group_index", "execution_id", "task_row_id", "token", "sample_id")
    )


def resolve_samples(
    packets: DataFrame,
    steps: DataFrame,
    slots: DataFrame,
    mrows: DataFrame,
    samples: DataFrame,
    cfg: ReportConfig = DEFAULT,
    stage: Callable[[DataFrame, str], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Cascade attribution of packet rows.

    The first tier settles most rows, and only the rest goes on to the others.
    `stage` may write the first tier's result, which is read twice, and read it back.

    `packets` has step_id, item_index, group_index and packet_sample_id (and
    may carry more columns, which pass through).  Output adds execution_id,
    sample_row_id, sample_id, tier (1, 2, 3 or 0), task_row_id (the tier's
    task: the slot's in tier 1, every slot listing the sample in the same
    execution in tier 2, NULL otherwise) and slot_task_row_id (the task of
    the slot at the position, whichever tier matched).
    """
    known = steps.select(F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"), F.lit(True).alias("known_step"))
    sl = slots.select("execution_id", "global_index", "task_row_id", "token")
    s_bid = samples.select(F.col("sample_id").alias("_bid"), F.col("id").alias("_rid"))

    p = packets.join(known, "step_id", "left")
    # Tier 1: the slot at the packet row's global position.
    p = p.join(
        sl.select(
            "execution_id",
            F.col("global_index").alias("item_index"),
            F.col("task_row_id").alias("slot_task_row_id"),
            F.col("token").alias("slot_token"),
        ),
        ["execution_id", "item_index"],
        "left",
    )
    p = p.join(
        s_bid.select(F.col("_bid").alias("slot_token"), F.col("_rid").alias("s1_row_id")), "slot_token", "left"
    )
    p = stage(p, "first-tier")
    settled = p.where("s1_row_id is not null").select(
        *packets.columns,
        "execution_id",
        "slot_task_row_id",
        F.col("slot_task_row_id").alias("task_row_id"),
        F.lit(None).alias("t2_task_row_id"),
        F.col("s1_row_id").alias("sample_row_id"),
        F.col("slot_token").alias("sample_id"),
        F.lit(1).alias("tier"),
    )
    rest = p.where("s1_row_id is null").drop("s1_row_id", "slot_token")
    rest = rest.withColumn("context", F.when(F.col("known_step"), step_context("step_id", cfg)))

    # Tier 2: first mapped sample at this row index in the step's context.
    mapped = first_mapping(mrows).join(samples.select(F.col("id").alias("mapped_sample_id"), F.col("sample_id").alias("s2_sample_id")), "mapped_sample_id")
    mapped = mapped.select("context", F.col("row_index").alias("item_index"), F.col("mapped_sample_id").alias("s2_row_id"), "s2_sample_id")
    rest = rest.join(mapped, ["context", "item_index"], "left")
    listing = sl.select("execution_id", F.col("token").alias("s2_sample_id"), F.col("task_row_id").alias("t2_task_row_id"))
    rest = rest.join(listing, ["execution_id", "s2_sample_id"], "left")
    # Tier 3: the sample ID typed at the instrument.
    typed = samples.select(F.col("sample_id").alias("_pid"), F.col("id").alias("s3_row_id"))
    rest = rest.join(typed, (F.col("packet_sample_id") == F.col("_pid")) & F.col("s2_row_id").isNull(), "left")
    tier = F.when(F.col("s2_row_id").isNotNull(), 2).when(F.col("s3_row_id").isNotNull(), 3).otherwise(0)
    rest = rest.select(
        *packets.columns,
        "execution_id",
        "slot_task_row_id",
        F.col("t2_task_row_id").alias("task_row_id"),
        "t2_task_row_id",
        F.coalesce("s2_row_id", "s3_row_id").alias("sample_row_id"),
        F.coalesce("s2_sample_id", "_pid").alias("sample_id"),
        tier.alias("tier"),
    )
    return settled.unionByName(rest)


def context_ordinals(mrows: DataFrame) -> DataFrame:
    """Measurement rows numbered 0, 1, ... within their context by row index (NULLs last), then id."""
    r = mrows.where(F.col("context").isNotNull()).dropDuplicates(["id"])
    w = Window.partitionBy("context").orderBy(F.col("row_index").asc_nulls_last(), F.col("id"))
    return r.select("context", (F.row_number().over(w) - 1).cast("int").alias("ordinal"), "mapped_sample_id")


def resolve_samples_packet_first(
    packets: DataFrame,
    steps: DataFrame,
    mrows: DataFrame,
    samples: DataFrame,
    task_lists: DataFrame,
    shape: DataFrame,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Earlier attribution cascade, trusting the instrument's typed sample ID first.

    Tiers, each tried only when the earlier ones find no sample:
    1. the sample whose business ID the instrument typed (packet_sample_id);
    2. for multi-row packets (greatest item index above 0), the mapped
       sample of the measurement row whose ordinal in the step's context
       equals item_index;
    3. for single-row packets, every sample mapped by any measurement row
       of the step's context;
    4. the sample at the packet row's item_index in the local list of each
       task linked to the step's execution.

    `packets` has step_id, item_index, group_index and packet_sample_id
    (rows without an item_index are left out: they have no position);
    `task_lists` has execution_id, task_row_id, item_index and token;
    `shape` has step_id and max_item_index.  Output: the packet row,
    execution_id, sample_row_id, sample_id, task_row_id (tier 4 only) and
    tier (0 when nothing matched).  Tiers that may offer several samples
    (3 and 4) give one row per distinct sample.  Candidates of tiers 1-3 are
    unioned and the lowest tier kept per packet row with one aggregation;
    tier 4 only runs on the rows left over.
    """
    key = ["step_id", "item_index", "group_index"]
    urn = step_urns(steps, cfg)
    p = (
        packets.where(F.col("item_index").isNotNull())
        .select(*key, "packet_sample_id")
        .distinct()
        .join(urn, "step_id", "left")
        .join(shape.select("step_id", "max_item_index"), "step_id", "left")
        .withColumn("_multi", F.coalesce(F.col("max_item_index"), F.lit(0)) > 0)
    )
    by_bid = samples.select(F.col("sample_id"), F.col("id").alias("sample_row_id"))
    by_rid = samples.select(F.col("id").alias("mapped_sample_id"), F.col("id").alias("sample_row_id"), "sample_id")
    cand_cols = [*key, "sample_row_id", "sample_id", "tier"]

    t1 = p.join(by_bid.withColumnRenamed("sample_id", "packet_sample_id"), "packet_sample_id").select(
        *key, "sample_row_id", F.col("packet_sample_id").alias("sample_id"), F.lit(1).alias("tier")
    )
    ords = context_ordinals(mrows)
    t2 = (
        p.where(F.col("_multi"))
        .join(ords.withColumnRenamed("ordinal", "item_index"), ["context", "item_index"])
        .join(by_rid, "mapped_sample_id")
        .select(*key, "sample_row_id", "sample_id", F.lit(2).alias("tier"))
    )
    in_context = ords.where(F.col("mapped_sample_id").isNotNull()).select("context", "mapped_sample_id").distinct()
    t3 = (
        p.where(~F.col("_multi"))
        .join(in_context, "context")
        .join(by_rid, "mapped_sample_id")
        .select(*key, "sample_row_id", "sample_id", F.lit(3).alias("tier"))
    )
    cands = t1.unionByName(t2).unionByName(t3).distinct()
    best = cands.groupBy(*key).agg(F.min("tier").alias("tier"))
    chosen = cands.join(best, [*key, "tier"]).select(*cand_cols, F.lit(None).cast("string").alias("task_row_id"))

    rest = p.join(best.select(*key), key, "left_anti")
    lists = task_lists.select("execution_id", "task_row_id", "item_index", F.col("token").alias("sample_id"))
    t4 = (
        rest.join(lists, ["execution_id", "item_index"])
        .join(by_bid, "sample_id")
        .select(*key, "sample_row_id", "sample_id", F.lit(4).alias("tier"), "task_row_id")
        .distinct()
    )
    found = chosen.unionByName(t4)
    none = (
        rest.join(t4.select(*key).distinct(), key, "left_anti")
        .select(
            *key,
            F.lit(None).cast("string").alias("sample_row_id"),
            F.lit(None).cast("string").alias("sample_id"),
            F.lit(0).alias("tier"),
            F.lit(None).cast("string").alias("task_row_id"),
        )
    )
    exec_of = urn.select("step_id", "execution_id")
    return (
        found.unionByName(none)
        .join(exec_of, "step_id", "left")
        .select(*key, "execution_id", "sample_row_id", "sample_id", "task_row_id", F.col("tier").cast("int"))
    )
