"""Which names hold which terms, anywhere within them, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = 3


def _runs(text: Column, size: int) -> Column:
    """All runs of `size` characters in a text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))


def contained_terms(terms: DataFrame, names: DataFrame) -> DataFrame:
    """Every pair (term, name) in which the text `name` contains the text `term`, once.

    A term meets only the names that share its rarest run of three characters, and
    is then looked for in them. A shorter term is a run itself. Case counts. NULLs
    and empty terms find nothing.
    """
    name_runs = F.array_distinct(F.flatten(F.array(*(_runs(F.col("name"), n) for n in range(1, _RUN + 1)))))
    in_names = names.select("name").distinct().select("name", F.explode(name_runs).alias("run"))
    term_runs = F.when(F.length("term") < _RUN, F.array("term")).otherwise(F.array_distinct(_runs(F.col("term"), _RUN)))
    in_terms = terms.where("term != ''").select("term").distinct().select("term", F.explode(term_runs).alias("run"))

    sizes = in_names.join(in_terms.select("run").distinct(), "run", "left_semi").groupBy("run").agg(F.count("*").alias("names"))
    # A run that no name has makes its term hopeless, so it counts as the rarest.
    rarest = in_terms.join(sizes, "run", "left").groupBy("term").agg(F.min(F.struct(F.coalesce("names", F.lit(0)), "run")).alias("r"))
    met = rarest.select("term", F.col("r.run").alias("run")).join(in_names, "run")
    return met.where(F.contains("name", "term")).select("term", "name")
