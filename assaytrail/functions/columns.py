"""Column expressions for the laboratory data's text conventions.

Each helper returns a Column built from Spark built-ins, so every use stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_ID_PATTERN = r"^[0-9A-Fa-f]{32}$"
DASHED_UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
READING_PREFIX_PATTERN = r"^(-?[0-9]+(\.[0-9]+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or all-white-space text, the text itself otherwise.

    The regular expression only runs on text that is empty or starts with a
    control or space character (code point 32 or below).
    """
    c = _col(c)
    maybe_blank = F.ascii(c) <= 32
    return F.when(maybe_blank & c.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(c)


def normalise_hex_id(c: Column | str) -> Column:
    """Upper-case a 32-digit hex identifier; other text passes unchanged.

    Identifiers are nearly always stored upper-case already; that case is
    settled by one comparison, and only the rest reaches the pattern test.
    """
    c = _col(c)
    up = F.upper(c)
    return F.when(up == c, c).when(c.rlike(HEX_ID_PATTERN), up).otherwise(c)


def pack_id(c: Column | str) -> Column:
    """An upper-case 32-digit hex identifier as its 16 bytes, which halves what joins on it move.

    Any other text keeps its bytes and gets 17 more, so it never equals another identifier.
    """
    c = _col(c)
    packed = F.when((F.length(c) == 32) & (F.upper(c) == c), F.unhex(c))
    return F.coalesce(packed, F.concat(F.encode(c, "utf-8"), F.lit(bytes(17))))


def id_text(c: Column | str) -> Column:
    """The text of an identifier, packed by `pack_id` or not."""
    c = _col(c)
    other = F.decode(F.substring(c.cast("binary"), F.lit(1), F.length(c) - 17), "utf-8")
    return F.when(F.typeof(c) == "binary", F.when(F.length(c) == 16, F.hex(c)).otherwise(other)).otherwise(c.cast("string"))


def dashed_uuid(c: Column | str) -> Column:
    """An identifier's 32 hex digits, packed or not, as a lower-case dashed UUID (8-4-4-4-12)."""
    c = id_text(c)
    return F.lower(
        F.concat_ws(
            "-",
            F.substring(c, 1, 8),
            F.substring(c, 9, 4),
            F.substring(c, 13, 4),
            F.substring(c, 17, 4),
            F.substring(c, 21, 12),
        )
    )


def embedded_uuids(c: Column | str) -> Column:
    """Every lower-case dashed UUID occurring in a text, overlapping ones included.

    A zero-width look-ahead finds a match at every start position, which makes
    the result equal to substring containment.
    """
    return F.array_distinct(
        F.regexp_extract_all(_col(c), F.lit(f"(?=({DASHED_UUID_PATTERN}))"), 1)
    )


def decimal_text(c: Column | str) -> Column:
    """Shortest plain decimal text: no exponent, no trailing fractional zeros.

    Sessions without ANSI mode print numbers below 0.000001 with an exponent;
    their digits are then written out from the number's last places.
    """
    c = _col(c)
    places = F.lpad((F.abs(c.cast("decimal(38,18)")) * F.lit(10**18).cast("decimal(19,0)")).cast("decimal(18,0)").cast("string"), 18, "0")
    tiny = F.concat(F.when(c < 0, F.lit("-0.")).otherwise(F.lit("0.")), places)
    s = c.cast("string")
    s = F.when(s.contains("E"), tiny).otherwise(s)
    return F.when(
        s.contains("."),
        F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", ""),
    ).otherwise(s)


def fixed_scale_text(c: Column | str, scale: int = 4) -> Column:
    """Value rounded half away from zero, printed with exactly `scale` decimals."""
    return F.round(_col(c), scale).cast(f"decimal(38,{scale})").cast("string")


def list_tokens(c: Column | str) -> Column:
    """Non-empty comma-separated tokens, untrimmed, in list order."""
    return F.regexp_extract_all(_col(c), F.lit("[^,]+"), 0)


def list_length(c: Column | str) -> Column:
    """Number of commas plus one; NULL for a NULL list."""
    c = _col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(","), F.lit(""))) + 1).cast("int")


def value_text(*slots: Column | str) -> Column:
    """First non-null of the given value slots (pass decimals through decimal_text)."""
    return F.coalesce(*[_col(s) for s in slots])


def numeric_prefix(c: Column | str) -> Column:
    """Longest leading `-?digits(.digits)?` of a text as a decimal, else NULL."""
    c = _col(c)
    m = F.regexp_extract(c, READING_PREFIX_PATTERN, 1)
    return F.when(m != "", m.try_cast("decimal(38,18)"))


def join_any_key(left, right, pairs, left_id: str, right_id: str, how: str = "inner"):
    """Join on a disjunction of keys (e.g. name or ID) as a union of equi-joins.

    Each (left column, right column) pair is its own equi-join, so no pair of
    rows is compared outside a key match; a row pair found through several
    keys appears once.  With how="left", left rows matching no key are kept
    with NULL right columns.
    """
    rcols = [c for c in right.columns if c not in left.columns]
    parts = [left.join(right, left[lk] == right[rk], "inner").select(left["*"], *[right[c] for c in rcols]) for lk, rk in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.dropDuplicates([left_id, right_id])
    if how == "left":
        missed = left.join(out.select(left_id).distinct(), left_id, "left_anti")
        out = out.unionByName(missed, allowMissingColumns=True)
    return out
