"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraphs.

A text's paragraphs are hashed, and each digest is added to three cells of a small
table: a cell holds how many digests it got, and the XOR of them and of their
checks. Subtracting two tables cancels what the texts share. A cell left with one
digest gives it away; taken out of its other cells, it uncovers more, until all
paragraphs that differ are known. If too many differ for the table, the digests
go to more tables of the same kind, each with a share of them, until all give way.

Everything here is made of SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaytrail.session import stage_table

#: Lines are paragraphs; long ones are cut after the first sentence end past so many characters.
PARAGRAPH = r"[^\n]{1,120}[^\n.!?]*[.!?]*"
#: Cells of each of a table's three parts: in a fingerprint, and in the larger tables for what it can't resolve.
SMALL, LARGE = 4, 8
#: Digests of both texts that share a larger table, on average.
SHARE = 10
_CELL = "struct<n:int,digest:bigint,check:bigint>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """The distinct hashes of a text's paragraphs, in order of appearance; all are even, which leaves a bit to mark them."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.shiftleft(F.xxhash64(p), 1)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1))


def _is_at(digest: Column, cell: Column, cells: int, turn: int) -> Column:
    """Whether `digest` belongs into `cell`; it has one in each part, and each `turn` of larger tables deals anew."""
    part = F.floor(cell / cells).cast("int")
    return F.pmod(F.xxhash64(digest, part, F.lit(turn)), F.lit(cells)) == cell % cells


def _xor_all(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(of(x)))


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def table(digests: Column, cells: int, turn: int = 0) -> Column:
    """The cells of all three parts of a table, one part after the other."""

    def cell(all_digests: Column, i: Column) -> Column:
        own = F.filter(all_digests, lambda d: _is_at(d, i, cells, turn))
        return _let(own, lambda x: _cell(F.size(x), _xor_all(x, lambda d: d), _xor_all(x, _check)))

    return _let(digests, lambda d: F.transform(F.sequence(F.lit(0), F.lit(3 * cells - 1)), lambda i: cell(d, i)))


def subtract(a: Column, b: Column) -> Column:
    """The cells of what two tables don't share."""
    return F.zip_with(
        a, b, lambda x, y: _cell(x["n"] - y["n"], x["digest"].bitwiseXOR(y["digest"]), x["check"].bitwiseXOR(y["check"]))
    )


def peel(cells: Column, size: int, turn: int = 0, rounds: int = 8) -> Column:
    """How many digests a table of differences holds, or NULL if they can't all be recovered in `rounds`."""

    def single(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (_check(c["digest"]) == c["check"])

    def without(c: Column, i: Column, found: Column) -> Column:
        gone = F.filter(found, lambda d: _is_at(d["digest"], i, size, turn))
        return _let(
            gone,
            lambda x: _cell(
                c["n"] - F.aggregate(x, F.lit(0), lambda a, d: a + d["n"]),
                c["digest"].bitwiseXOR(_xor_all(x, lambda d: d["digest"])),
                c["check"].bitwiseXOR(_xor_all(x, lambda d: _check(d["digest"]))),
            ),
        )

    def one_round(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"))))
        after = _let(
            found,
            lambda d: F.struct(
                F.transform(state["cells"], lambda c, i: without(c, i, d)).alias("cells"), (state["found"] + F.size(d)).alias("found"), (F.size(d) > 0).alias("going")
            ),
        )
        return F.when(state["going"], after).otherwise(state)

    def outcome(state: Column) -> Column:
        return F.when(F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0)), state["found"])

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))
    start = start.cast(f"struct<cells:array<{_CELL}>,found:int,going:boolean>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, one_round, outcome)


def fingerprint_text(cells: Column) -> Column:
    """A table as text: 40 hex digits for each cell."""

    def digits(x: Column, n: int) -> Column:
        return F.lpad(F.hex(x), n, "0")

    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(digits(c["n"], 8), digits(c["digest"], 16), digits(c["check"], 16))), ""))


def next_documents(docs: DataFrame) -> DataFrame:
    """Each distinct document's doc_id, key (k1, k2) and n_chars, with the key (next_k1, next_k2) of the next one.

    Order is that of doc_id, NULL first; the first follows the last. Ranges of ids
    are numbered by task. Within each, a window finds the next; one row per task
    then tells where the next range begins.
    """
    ranges = docs.select("doc_id", "k1", "k2", "n_chars").distinct().repartitionByRange(F.col("doc_id").asc_nulls_first(), "k1", "k2")
    ranges = stage_table(ranges.withColumn("range", F.spark_partition_id()), "document-order")
    key = F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "k1", "k2")
    first = ranges.groupBy("range").agg(F.min(key).alias("first"))
    after = first.select("range", F.lead("first").over(Window.orderBy("range")).alias("after"))
    very_first = first.agg(F.min("first").alias("very_first"))
    within = Window.partitionBy("range").orderBy(key)
    rows = ranges.withColumn("next", F.lead(key).over(within)).join(F.broadcast(after), "range").crossJoin(F.broadcast(very_first))
    rows = rows.withColumn("next", F.coalesce("next", "after", "very_first"))
    return rows.select("doc_id", "k1", "k2", "n_chars", F.col("next.k1").alias("next_k1"), F.col("next.k2").alias("next_k2"))


def count_differences(pairs: DataFrame) -> DataFrame:
    """(p1, p2, found): how many digests differ between the arrays a and b of each pair (p1, p2, a, b).

    The digests of a pair are dealt out over as many tables as they need; those of
    a table that still can't be resolved are dealt out again over more.
    """
    sides = F.concat("a", F.transform("b", lambda d: d.bitwiseOR(F.lit(1))))  # odd ones are from b
    into = F.ceil((F.size("a") + F.size("b")) / SHARE)
    rows, solved = pairs.select("p1", "p2", F.lit(0).cast("long").alias("share"), into.alias("into"), sides.alias("sides")), []
    while not solved or not rows.isEmpty():
        turn = len(solved) + 1
        digests = rows.select("p1", "p2", "share", "into", F.explode("sides").alias("digest"))
        share = F.xxhash64("share", F.pmod(F.xxhash64(F.lit(turn), F.shiftright("digest", 1)), F.col("into")))
        groups = digests.groupBy("p1", "p2", share.alias("share")).agg(F.collect_list("digest").alias("sides"))
        a = F.filter("sides", lambda d: d % 2 == 0)
        b = F.transform(F.filter("sides", lambda d: d % 2 != 0), lambda d: d.bitwiseXOR(F.lit(1)))
        tried = groups.withColumn("found", peel(subtract(table(a, LARGE, turn), table(b, LARGE, turn)), LARGE, turn))
        tried = stage_table(tried.withColumn("sides", F.when(F.col("found").isNull(), F.col("sides"))), "differences", compression="zstd")
        solved.append(tried.where("found is not null").select("p1", "p2", "found"))
        rows = tried.where("found is null").select("p1", "p2", "share", F.lit(4).cast("long").alias("into"), "sides")
    return reduce(DataFrame.unionByName, solved).groupBy("p1", "p2").agg(F.sum("found").alias("found"))


def likeness(differing: Column, a: Column, b: Column) -> Column:
    """Shared paragraphs over all paragraphs of two texts that have `a` and `b`; 1 if neither has any."""
    return F.when(a + b == 0, F.lit(1.0)).otherwise((a + b - differing) / (a + b + differing))


def compare_editions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text) and of an edited text, with how alike they are.

    The edited text lacks the last quarter of the characters and has as many from
    the start of the next document (by doc_id; after the last comes the first).
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness, 0 to 1, to the edited text and to the next
    document). A NULL text is empty. NULL ids come first. Rows equal in id and text
    count as one document and get equal rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns({"k1": F.xxhash64("doc_id", "text"), "k2": F.xxhash64("text", "doc_id"), "n_chars": F.length("text").cast("long")})
    order = stage_table(next_documents(docs), "next-documents")
    asked = order.select(
        F.col("next_k1").alias("k1"), F.col("next_k2").alias("k2"), F.col("k1").alias("for1"), F.col("k2").alias("for2"), "doc_id", "n_chars"
    )
    take = F.floor(F.col("n_chars") / 4).cast("int")
    start = F.struct("doc_id", "n_chars", F.substring("text", F.lit(1), take).alias("start"), paragraph_digests(F.col("text")).alias("digests"))
    # Both joins take the same columns of the texts, so that these are shuffled once.
    by_key = docs.select("k1", "k2", "text")
    given = by_key.join(asked, ["k1", "k2"]).select(F.col("for1").alias("k1"), F.col("for2").alias("k2"), start.alias("next"))
    given = given.groupBy("k1", "k2").agg(F.first("next").alias("next"))
    texts = by_key.join(given, ["k1", "k2"]).select("k1", "k2", "text", "next", "next.doc_id", "next.n_chars")
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - take).cast("int"))
    texts = texts.withColumn("edited", F.concat(kept, "next.start"))
    digests = {"own": paragraph_digests(F.col("text")), "edited": paragraph_digests(F.col("edited")), "next": F.col("next.digests")}
    texts = texts.select(
        "doc_id", "k1", "k2", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *(d.alias(name) for name, d in digests.items())
    )
    texts = stage_table(texts, "paragraph-digests", compression="zstd")

    small = texts.withColumns({f"{name} table": table(F.col(name), SMALL) for name in digests})
    for other in ("edited", "next"):
        found = peel(subtract(F.col("own table"), F.col(f"{other} table")), SMALL)
        small = small.withColumns({f"{other} found": found, f"{other} size": F.size(other)})
    tables = {"fingerprint": "own table", "edited_fingerprint": "edited table"}
    small = small.withColumns({"own size": F.size("own"), **{name: F.unhex(fingerprint_text(F.col(cells))) for name, cells in tables.items()}})
    unsolved = F.col("edited found").isNull() | F.col("next found").isNull()
    small = small.withColumns({name: F.when(unsolved, F.col(name)) for name in digests}).drop(*(f"{name} table" for name in digests))
    # The last bit of a pair's second key tells which of its two other texts is meant.
    small = stage_table(small.withColumn("pair", F.shiftleft("k2", 1)), "fingerprints", compression="zstd")

    hard = [
        small.where(F.col(f"{other} found").isNull()).select(F.col("k1").alias("p1"), F.col("pair").bitwiseOR(F.lit(i)).alias("p2"), F.col("own").alias("a"), F.col(other).alias("b"))
        for i, other in enumerate(("edited", "next"))
    ]
    more = count_differences(hard[0].unionByName(hard[1]).dropDuplicates(["p1", "p2"]))
    is_next = F.col("p2").bitwiseAND(F.lit(1)) == 1
    more = more.groupBy(F.col("p1").alias("k1"), F.col("p2").bitwiseAND(F.lit(-2)).alias("pair")).agg(
        F.max(F.when(~is_next, F.col("found"))).alias("edited more"), F.max(F.when(is_next, F.col("found"))).alias("next more")
    )
    rows = small.drop("own", "edited", "next").join(more, ["k1", "pair"], "left")
    near = {
        f"near_{other}": likeness(F.coalesce(f"{other} found", f"{other} more"), F.col("own size"), F.col(f"{other} size"))
        for other in ("edited", "next")
    }
    return rows.withColumns({**near, **{name: F.lower(F.hex(name)) for name in tables}}).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
