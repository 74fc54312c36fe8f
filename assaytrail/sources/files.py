"""Stored instrument files: decoding, matching to measurements, parsing records.

Each file is decoded and split into lines once; records are then plain rows,
so finding a sample's reading is an equi-join on (file, lower-cased
instrument ID) instead of one regular-expression scan per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaytrail.functions.columns import numeric_prefix
from assaytrail.operators.containment import contained_terms


def decoded_text(content) -> F.Column:
    """UTF-8 text of a binary column; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(content).cast("string"))


def read_file_text(files: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Decode stored files, optionally skipping those over `max_bytes` bytes."""
    out = files.select(
        F.col("id").alias("file_id"), "name", F.length("content").cast("long").alias("byte_length"), "content"
    )
    if max_bytes is not None:
        out = out.where(F.col("byte_length") <= max_bytes)
    return out.select("file_id", "name", "byte_length", decoded_text("content").alias("text"))


def basename_after_slash(c) -> F.Column:
    c = F.col(c)
    return F.when(c.contains("/"), F.substring_index(c, "/", -1))


def match_files(measurements: DataFrame, files: DataFrame) -> DataFrame:
    """Measurement-to-file pairs by full record name or by the part after the last slash.

    Both candidate names are exploded and equi-joined; a pair found both ways
    is kept once, as `full`.
    """
    cands = measurements.where(F.col("record_name").isNotNull()).select(
        F.col("id").alias("measurement_id"),
        "record_name",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("record_name").alias("file_name"), F.lit("full").alias("match")),
                    F.when(
                        F.col("record_name").contains("/"),
                        F.struct(basename_after_slash("record_name").alias("file_name"), F.lit("basename").alias("match")),
                    ),
                )
            )
        ).alias("c"),
    ).select("measurement_id", "record_name", F.col("c.file_name").alias("file_name"), F.col("c.match").alias("match"))
    f = files.select(F.col("id").alias("file_id"), F.col("name").alias("file_name"))
    return (
        cands.join(f, "file_name")
        .groupBy("measurement_id", "file_id", "record_name", "file_name")
        .agg(F.max("match").alias("match"))
        .select("measurement_id", "file_id", "record_name", "file_name", "match")
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Every line of every file: file_id, 1-based line_no (header included), text without CR."""
    t = read_file_text(files)
    return t.select("file_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Data records of every file with typed fields and the numeric reading prefix."""
    lines = file_lines(files).withColumn("f", F.split("line", ",", -1))
    rec = lines.where((F.size("f") >= 6) & (F.lower(F.col("f")[0]) == "data"))
    def field(i):
        return F.when(F.col("f")[i] != "", F.col("f")[i])

    return rec.select(
        "file_id",
        "line_no",
        field(2).alias("data_id"),
        field(3).alias("instrument_sample_id"),
        field(4).alias("meter_number"),
        field(5).alias("reading_text"),
    ).withColumn("reading", numeric_prefix("reading_text"))


def extract_file_readings(mrows: DataFrame, measurements: DataFrame, files: DataFrame) -> DataFrame:
    """Per measurement row and matched file, the first record with its instrument ID and a reading."""
    rows = (
        mrows.where(F.col("sample_id").isNotNull())
        .dropDuplicates(["id"])
        .select(F.col("id").alias("row_id"), "measurement_id", "sample_id")
    )
    pairs = rows.join(match_files(measurements, files).select("measurement_id", "file_id"), "measurement_id")
    recs = parse_file_records(files).where(F.col("reading").isNotNull())
    first = F.min(F.struct("line_no", "data_id", "meter_number", "reading"))
    return (
        pairs.withColumn("_key", F.lower("sample_id"))
        .join(recs.withColumn("_key", F.lower("instrument_sample_id")), ["file_id", "_key"])
        .groupBy("row_id", "file_id")
        .agg(first.alias("r"))
        .select(
            "row_id",
            "file_id",
            F.col("r.line_no").alias("line_no"),
            F.col("r.data_id").alias("data_id"),
            F.col("r.meter_number").alias("meter_number"),
            F.round(F.col("r.reading"), 6).cast("decimal(38,18)").alias("reading"),
        )
    )


def audit_file_lines(mrows: DataFrame, measurements: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each row's instrument ID is in its matched file as a field, a substring, or absent."""
    rows = (
        mrows.where(F.col("sample_id").isNotNull())
        .dropDuplicates(["id"])
        .select(F.col("id").alias("row_id"), "measurement_id", "sample_id")
    )
    pairs = rows.join(match_files(measurements, files).select("measurement_id", "file_id"), "measurement_id")
    fields = (
        file_lines(files)
        .select("file_id", F.explode(F.split("line", ",", -1)).alias("field"))
        .select("file_id", F.lower("field").alias("_key"))
        .distinct()
    )
    searched = pairs.withColumn("_key", F.lower("sample_id")).join(fields.withColumn("_hit", F.lit(True)), ["file_id", "_key"], "left")
    rest = searched.where("_hit is null")
    # Whole texts are only needed for what no field equals, and once for each file and ID.
    text = read_file_text(files).select("file_id", F.lower("text").alias("_text"))
    inside = rest.select("file_id", "_key").distinct().join(text, "file_id").where(F.contains("_text", "_key")).select("file_id", "_key", F.lit("substring").alias("_in"))
    rest = rest.join(inside, ["file_id", "_key"], "left").withColumn("presence", F.coalesce("_in", F.lit("absent")))
    found = searched.where("_hit").withColumn("presence", F.lit("field"))
    return found.select("row_id", "file_id", "sample_id", "presence").unionByName(rest.select("row_id", "file_id", "sample_id", "presence"))


def locate_files(measurements: DataFrame, files: DataFrame, preview_chars: int = 200) -> DataFrame:
    """Files whose lower-cased name equals the record name or its basename, ignoring case."""
    m = measurements.where(F.col("record_name").isNotNull()).select(
        F.col("id").alias("measurement_id"),
        "record_name",
        F.explode(
            F.array_distinct(
                F.array_compact(F.array(F.lower("record_name"), F.lower(basename_after_slash("record_name"))))
            )
        ).alias("_key"),
    )
    f = files.select(
        F.col("id").alias("file_id"),
        F.col("name").alias("file_name"),
        "file_size",
        F.substring(decoded_text("content"), 1, preview_chars).alias("preview"),
        F.lower("name").alias("_key"),
    )
    return m.join(f, "_key").select("measurement_id", "record_name", "file_id", "file_name", "file_size", "preview").dropDuplicates(
        ["measurement_id", "file_id"]
    )


# Date-and-operator part of an instrument file name: a date (8 digits or
# MM-DD-YYYY), a dash or underscore, then the operator's tag.
DATE_OPERATOR_PATTERN = r"([0-9]{8}|[0-9]{2}-[0-9]{2}-[0-9]{4})[-_][A-Za-z]+[0-9]*"


def name_parts(c) -> dict[str, F.Column]:
    """Parts of a record or file name used to find candidate files, lower-cased except the stored basename."""
    name = F.lower(F.col(c))
    base = F.substring_index(name, "/", -1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    token = F.regexp_extract(base, DATE_OPERATOR_PATTERN, 0)
    return {
        "lname": name,
        "base": base,
        "base_as_stored": F.substring_index(F.col(c), "/", -1),
        "prefix": F.when(name.contains("/"), F.expr(f"lower(substring({c}, 1, length({c}) - length(substring_index({c}, '/', -1)) - 1))")),
        "date_operator": F.when(token != "", token),
        "head": F.when(stem.contains("_"), F.substring_index(stem, "_", 1)),
    }


# Match reasons, strongest first.
MATCH_REASONS = (
    "EXACT_RECORD_NAME",
    "BASENAME_AFTER_SLASH",
    "DATE_OPERATOR_TOKEN",
    "PREFIX_BEFORE_SLASH",
    "TOKEN_AFTER_SLASH",
    "SLASH_AS_WILDCARD",
)


def fuzzy_file_matches(measurements: DataFrame, files: DataFrame) -> DataFrame:
    """Candidate stored files for each measurement's record name, ranked by reason.

    Every reason is an equi-join on a part of the name, so no record is
    compared with every file.  The pair reasons (exact name, basename, the record with its
    slashes as wildcards matched against files of the same basename, and
    the date-and-operator token) list each candidate file once, under its
    strongest reason.  The two weak reasons (the folder before the slash,
    the token before the first underscore, anywhere in a file's name) are shared by many files, so
    they are summarised per record: the number of such files, the newest of
    them and the shared name_part, under which files_by_name_part lists them
    all.  name_part is NULL for the pair reasons.  rank is the reason's place in MATCH_REASONS, from 1.
    """
    rp = name_parts("record_name")
    rec = measurements.where(F.col("record_name").isNotNull()).select(
        F.col("id").alias("measurement_id"),
        "record_name",
        F.col("record_name").alias("_exact"),
        *[v.alias(f"r_{k}") for k, v in rp.items()],
    )
    fp = name_parts("name")
    fl = files.select(
        F.col("id").alias("file_id"),
        F.col("name").alias("file_name"),
        "file_size",
        "date_created",
        *[v.alias(f"f_{k}") for k, v in fp.items()],
    )
    out_cols = ["measurement_id", "record_name", "file_id", "file_name", "file_size", "date_created"]

    def pairs(rank, left_key, right_key, extra=None):
        j = rec.join(fl, rec[left_key] == fl[right_key])
        if extra is not None:
            j = j.where(extra)
        return j.select(*out_cols, F.lit(rank).alias("rank"))

    wildcard = F.concat(F.lit("%"), F.replace(F.col("r_lname"), F.lit("/"), F.lit("%")), F.lit("%"))
    pair_rows = (
        rec.join(fl, F.col("_exact") == F.col("file_name")).select(*out_cols, F.lit(1).alias("rank"))
        .unionByName(pairs(2, "r_base_as_stored", "file_name"))
        .unionByName(pairs(6, "r_base", "f_base", F.col("r_prefix").isNotNull() & F.like(F.col("f_lname"), wildcard)))
        .unionByName(pairs(3, "r_date_operator", "f_date_operator"))
    )
    best = pair_rows.groupBy("measurement_id", "file_id").agg(F.min("rank").alias("rank"))
    pair_rows = pair_rows.join(best, ["measurement_id", "file_id", "rank"]).dropDuplicates(["measurement_id", "file_id"])
    pair_rows = pair_rows.withColumn("candidate_files", F.lit(1).cast("long")).withColumn("name_part", F.lit(None).cast("string"))

    by_part = files_by_name_part(measurements, files)

    def summary(rank, part):
        newest = F.max(F.struct("date_created", "file_id", "file_name", "file_size"))
        per_part = (
            by_part.where(F.col("match_reason") == MATCH_REASONS[rank - 1])
            .groupBy(F.col("name_part").alias("_part"))
            .agg(F.count(F.lit(1)).alias("candidate_files"), newest.alias("n"))
        )
        return rec.join(per_part, rec[f"r_{part}"] == per_part["_part"]).select(
            "measurement_id",
            "record_name",
            F.col("n.file_id").alias("file_id"),
            F.col("n.file_name").alias("file_name"),
            F.col("n.file_size").alias("file_size"),
            F.col("n.date_created").alias("date_created"),
            F.lit(rank).alias("rank"),
            "candidate_files",
            F.col("_part").alias("name_part"),
        )

    reasons = F.element_at(F.array(*[F.lit(r) for r in MATCH_REASONS]), F.col("rank"))
    return (
        pair_rows.unionByName(summary(4, "prefix"))
        .unionByName(summary(5, "head"))
        .select("measurement_id", "record_name", reasons.alias("match_reason"), F.col("rank").cast("int"), *out_cols[2:], "candidate_files", "name_part")
    )


def files_by_name_part(measurements: DataFrame, files: DataFrame) -> DataFrame:
    """Every stored file under the name parts that the weak reasons of fuzzy_file_matches compare.

    A file is listed under its folder, and under each record's token that its name
    contains, wherever it stands. Joined to a record's row by match_reason and
    name_part, these are all of its candidates.
    """
    listed = files.select(
        name_parts("name")["prefix"].alias("prefix"), F.lower("name").alias("name"), F.col("id").alias("file_id"), F.col("name").alias("file_name"), "file_size", "date_created"
    )
    tokens = measurements.select(name_parts("record_name")["head"].alias("term"))
    by_token = contained_terms(tokens, listed).join(listed, "name").withColumnRenamed("term", "name_part")
    by_folder = listed.where("prefix is not null").withColumnRenamed("prefix", "name_part")
    columns = ["name_part", "file_id", "file_name", "file_size", "date_created"]
    return by_folder.select(F.lit(MATCH_REASONS[3]).alias("match_reason"), *columns).unionByName(
        by_token.select(F.lit(MATCH_REASONS[4]).alias("match_reason"), *columns)
    )


__all__ = [
    "audit_file_lines",
    "extract_file_readings",
    "fuzzy_file_matches",
    "file_lines",
    "files_by_name_part",
    "locate_files",
    "match_files",
    "parse_file_records",
    "read_file_text",
]
