"""Sample status derived from step state strings.

A step's `item_states` holds one character per global position: X abandoned,
D done, anything else neither.  Every rule below reads characters at some
position and reduces them so that any X gives abandoned, otherwise any D
gives completed.  The rules differ in which position and which steps they
read; the current one is `state_flags` + `sample_status`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.config import DEFAULT, ReportConfig
from assaytrail.functions.columns import decimal_text
from assaytrail.operators.tasks import explode_list, linked_active_tasks


def state_char(states, index):
    """Character at 0-based `index` of a state string; NULL outside the string."""
    return F.when(
        (index >= 0) & (index < F.length(states)), F.substring(states, index + 1, 1)
    )


def reduce_flags(char_col):
    """Aggregate expression: abandoned if any X, else completed if any D, else NULL."""
    return F.when(F.max((char_col == "X").cast("int")) == 1, F.lit("abandoned")).when(
        F.max((char_col == "D").cast("int")) == 1, F.lit("completed")
    )


def _flag_from_bits(any_x, any_d):
    return F.when(any_x, F.lit("abandoned")).when(any_d, F.lit("completed"))


def state_flags(
    tasks: DataFrame,
    steps: DataFrame,
    params: DataFrame,
    values: DataFrame,
    samples: DataFrame,
    cfg: ReportConfig = DEFAULT,
    executions: DataFrame | None = None,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Per execution and sample: the flag read at the positions of cells naming the sample.

    Only executions linked to an active task are read, or those listed in
    `executions` (execution_id) when given.  Cells are first reduced to
    (execution, text) with two booleans, which bounds the fan-out of the
    name join: sample names need not be unique.

    `listed` (execution_id, sample_id) names the only flags that are wanted. Each
    listed sample then looks up its own name, so samples that share a name with
    one of the execution add no rows.
    """
    if executions is None:
        execs = linked_active_tasks(tasks, steps, cfg).select("execution_id").distinct()
    else:
        execs = executions.select("execution_id").distinct()
    live_steps = (
        steps.where(F.col("item_states").isNotNull())
        .select(F.col("id").alias("step_id"), F.col("parent_id").alias("execution_id"), "item_states")
        .join(execs, "execution_id", "left_semi")
    )
    step_params = params.select(F.col("id").alias("parent_identity"), F.col("parent_id").alias("step_id"))
    cells = values.where((F.col("value_key") == "A") & F.col("item_index").isNotNull()).select(
        "parent_identity",
        "item_index",
        F.coalesce("value_text", "value_string", "value_numeric_text", decimal_text("value_numeric")).alias("text"),
    )
    named = samples.select(F.col("name").alias("text"), "sample_id")
    # Few cells spell a sample's name; the others stop here, before any join with steps.
    per_text = (
        cells.join(named.select("text").distinct(), "text", "left_semi")
        .distinct()
        .join(step_params, "parent_identity")
        .join(live_steps, "step_id")
        .withColumn("ch", state_char(F.col("item_states"), F.col("item_index")))
        .groupBy("execution_id", "text")
        .agg(
            F.bool_or(F.coalesce(F.col("ch") == "X", F.lit(False))).alias("any_x"),
            F.bool_or(F.coalesce(F.col("ch") == "D", F.lit(False))).alias("any_d"),
        )
    )
    if listed is None:
        found = per_text.join(named, "text")
    else:
        found = listed.join(named, "sample_id").join(per_text, ["execution_id", "text"])
    return (
        found.groupBy("execution_id", "sample_id")
        .agg(F.bool_or("any_x").alias("any_x"), F.bool_or("any_d").alias("any_d"))
        .select("execution_id", "sample_id", _flag_from_bits(F.col("any_x"), F.col("any_d")).alias("flag"))
    )


def sample_status(slots: DataFrame, flags: DataFrame, samples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status of every slot naming a known sample: flag, else task state, else sample state.

    `slots` must carry task_state (task_slots(..., extra=True)); its columns in `keep` pass through.
    """
    s = samples.select(
        F.col("sample_id").alias("token"),
        F.col("id").alias("sample_row_id"),
        F.col("life_cycle_state").alias("sample_state"),
    )
    return (
        slots.join(s, "token")
        .join(flags.withColumnRenamed("sample_id", "token"), ["execution_id", "token"], "left")
        .select(
            "execution_id",
            "task_row_id",
            "item_index",
            F.col("token").alias("sample_id"),
            "sample_row_id",
            F.coalesce("flag", "task_state", "sample_state").alias("status"),
            *keep,
        )
    )


def _known_slots(tasks, steps, samples, cfg):
    linked = linked_active_tasks(tasks, steps, cfg)
    slots = linked.select(
        "execution_id",
        "task_row_id",
        "task_id",
        "offset",
        "list_length",
        F.posexplode(F.regexp_extract_all("sample_list", F.lit("[^,]+"), 0)).alias("item_index", "token"),
    ).withColumn("item_index", F.col("item_index").cast("int"))
    known = samples.select(F.col("sample_id").alias("token")).distinct()
    return slots.join(known, "token", "left_semi")


def _exec_steps(steps):
    return steps.where(F.col("item_states").isNotNull()).select(
        F.col("id").alias("step_id"),
        F.col("parent_id").alias("execution_id"),
        "item_states",
        "source_position",
        "process_number",
    )


def status_by_list_position(
    tasks: DataFrame, steps: DataFrame, samples: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Older rule: the state at the sample's position in its own task list."""
    slots = _known_slots(tasks, steps, samples, cfg)
    return (
        slots.join(_exec_steps(steps), "execution_id")
        .groupBy("execution_id", "task_row_id", F.col("token").alias("sample_id"))
        .agg(reduce_flags(state_char(F.col("item_states"), F.col("item_index"))).alias("status"))
    )


def status_by_sorted_id(
    tasks: DataFrame, steps: DataFrame, samples: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Rival rule: the position is the sample's rank by ID, as stored, within the execution; state case is ignored."""
    slots = _known_slots(tasks, steps, samples, cfg)
    per_exec = slots.select("execution_id", F.col("token").alias("sample_id")).distinct()
    w = Window.partitionBy("execution_id").orderBy("sample_id")
    ranked = per_exec.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    return (
        ranked.join(_exec_steps(steps), "execution_id")
        .groupBy("execution_id", "sample_id", "position")
        .agg(reduce_flags(F.upper(state_char(F.col("item_states"), F.col("position")))).alias("status"))
    )


def status_periodic(
    tasks: DataFrame, steps: DataFrame, samples: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Rival rule: positions i, i+N, i+2N, ... for list length N; strings with `_` are skipped.

    Where no character tells, the status is the sample's own state.
    """
    slots = _known_slots(tasks, steps, samples, cfg).where(F.col("list_length") > 0)
    st = _exec_steps(steps).where(~F.col("item_states").contains("_"))
    chars = slots.join(st, "execution_id", "left").select(
        "execution_id",
        "task_row_id",
        F.col("token").alias("sample_id"),
        F.filter(
            F.transform(
                F.sequence(F.col("item_index"), F.greatest(F.length("item_states") - 1, F.col("item_index")), F.col("list_length")),
                lambda p: state_char(F.col("item_states"), p),
            ),
            lambda c: c.isNotNull(),
        ).alias("chars"),
    )
    flags = (
        chars.select("execution_id", "task_row_id", "sample_id", F.explode_outer("chars").alias("ch"))
        .groupBy("execution_id", "task_row_id", "sample_id")
        .agg(reduce_flags(F.col("ch")).alias("flag"))
    )
    state = samples.groupBy("sample_id").agg(F.max("life_cycle_state").alias("sample_state"))
    return flags.join(state, "sample_id", "left").select(
        "execution_id", "task_row_id", "sample_id", F.coalesce("flag", "sample_state").alias("status")
    )


def status_from_task(tasks: DataFrame, samples: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Rival rule ignoring state strings: task state when reportable, else the sample's state."""
    slots = explode_list(tasks).join(
        tasks.select(F.col("id").alias("task_row_id"), F.col("life_cycle_state").alias("task_state")), "task_row_id"
    )
    s = samples.select(F.col("sample_id").alias("token"), F.col("life_cycle_state").alias("sample_state"))
    return slots.join(s, "token").select(
        "task_row_id",
        "item_index",
        F.col("token").alias("sample_id"),
        F.when(F.col("task_state").isin(*cfg.active_states), F.col("task_state"))
        .otherwise(F.col("sample_state"))
        .alias("status"),
    )


def state_summary(steps: DataFrame) -> DataFrame:
    """Per execution, the greatest `process_number:item_states` among steps flagging X or D."""
    return (
        steps.where(F.col("item_states").rlike("[XD]"))
        .groupBy(F.col("parent_id").alias("execution_id"))
        .agg(F.max(F.concat(F.col("process_number").cast("string"), F.lit(":"), F.col("item_states"))).alias("summary"))
    )


def status_acceptance_step(
    tasks: DataFrame, steps: DataFrame, samples: DataFrame, cfg: ReportConfig = DEFAULT, acceptance_position: int = 0
) -> DataFrame:
    """Rival rule reading only the acceptance step (the step at `acceptance_position`).

    The position is the number of co-run samples of the execution with a
    smaller business ID (binary order).  The character, upper-cased, gives
    abandoned (X) or completed (D); otherwise the sample's own state.  An
    execution with several acceptance steps counts any X first, then any D.
    """
    slots = _known_slots(tasks, steps, samples, cfg)
    per_exec = slots.select("execution_id", F.col("token").alias("sample_id")).distinct()
    w = Window.partitionBy("execution_id").orderBy("sample_id")
    ranked = per_exec.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    accept = _exec_steps(steps).where(F.col("source_position") == acceptance_position)
    flags = (
        ranked.join(accept, "execution_id")
        .groupBy("execution_id", "sample_id")
        .agg(reduce_flags(F.upper(state_char(F.col("item_states"), F.col("position")))).alias("flag"))
    )
    state = samples.select("sample_id", F.col("life_cycle_state").alias("sample_state")).groupBy("sample_id").agg(
        F.max("sample_state").alias("sample_state")
    )
    return (
        ranked.join(flags, ["execution_id", "sample_id"], "left")
        .join(state, "sample_id", "left")
        .select("execution_id", "sample_id", "position", F.coalesce("flag", "sample_state").alias("status"))
    )


def status_by_row_index(
    mrows: DataFrame, steps: DataFrame, samples: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Earliest rule: the position is the measurement row's own row index in its context step.

    Per execution and mapped sample, only the greatest character counts: X
    gives abandoned, D completed, anything else the sample's state.
    """
    from assaytrail.operators.measurements import step_urns

    rows = mrows.where(F.col("context").isNotNull() & F.col("mapped_sample_id").isNotNull()).dropDuplicates(["id"])
    st = step_urns(steps, cfg).join(
        steps.select(F.col("id").alias("step_id"), "item_states").where(F.col("item_states").isNotNull()), "step_id"
    )
    s = samples.select(F.col("id").alias("mapped_sample_id"), "sample_id", F.col("life_cycle_state").alias("sample_state"))
    top = F.max(state_char(F.col("item_states"), F.col("row_index")))
    return (
        rows.select("context", "row_index", "mapped_sample_id")
        .join(st, "context")
        .join(s, "mapped_sample_id")
        .groupBy("execution_id", "sample_id")
        .agg(top.alias("top_char"), F.max("sample_state").alias("sample_state"))
        .select(
            "execution_id",
            "sample_id",
            F.when(F.col("top_char") == "X", F.lit("abandoned"))
            .when(F.col("top_char") == "D", F.lit("completed"))
            .otherwise(F.col("sample_state"))
            .alias("status"),
        )
    )
