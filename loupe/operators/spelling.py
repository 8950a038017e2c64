"""Finding misspelt values and mapping them to the usual spelling.

Spellings that differ in a few characters become equal once the right ones
are deleted from both. So each spelling is joined on all texts that deleting
a few of its characters can give, and only pairs that share one are compared.
No spelling is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.session import scratch_path
from loupe.sources.io import write_table

#: One more edit is allowed for each four characters, up to the most.
CHARACTERS_PER_EDIT, MOST_EDITS = 4, 2


def _edits(text: Column) -> Column:
    return F.least(F.floor(F.length(text) / CHARACTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def _shorter_by_one(text: Column) -> Column:
    """All texts that deleting one character gives."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _reductions(text: Column) -> Column:
    """The text itself and what deleting as many characters as it has edits can give."""
    once = F.when(_edits(text) >= 1, _shorter_by_one(text)).otherwise(F.array().cast("array<string>"))
    twice = F.when(_edits(text) >= 2, F.flatten(F.transform(once, _shorter_by_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(text), once, twice))


def better_spellings(counts: DataFrame, spelling: str, weight: str) -> DataFrame:
    """For each spelling that has one, the highest-ranked alike spelling that outranks it.

    ``counts`` has each spelling once with its ``weight``. Two are alike if at most
    as many characters must be inserted, deleted or replaced as the shorter one
    allows. The greater weight ranks higher, then the smaller text. The number of reductions
    grows with the square of a spelling's length, so this is for names, not for prose.

    Returns ``spelling`` and ``better``.
    """
    keyed = counts.where(F.col(spelling).isNotNull()).select(
        F.struct((-F.col(weight)).alias("less"), F.col(spelling).alias("text")).alias("rank"),
        F.explode(_reductions(F.col(spelling))).alias("key"))
    other = keyed.select(F.col("rank").alias("above"), "key")
    text, above = F.col("rank.text"), F.col("above.text")
    alike = F.levenshtein(text, above) <= F.least(_edits(text), _edits(above))
    return (keyed.join(other, "key").where(F.col("above") < F.col("rank")).where(alike)
            .groupBy("rank").agg(F.min("above").alias("above"))
            .select(F.col("rank.text").alias(spelling), F.col("above.text").alias("better")))


def unify_spellings(values: DataFrame, column: str, count: str = "n") -> DataFrame:
    """Each spelling in ``column`` with its number of rows and the usual spelling it stands for.

    A spelling points to a better one (see :func:`better_spellings`), that one may
    point further, and the end of the chain is the usual spelling. NULL and empty
    values are left out. Returns ``column``, ``count`` and ``usual``.
    """
    def stored(df: DataFrame) -> DataFrame:
        return df.sparkSession.read.parquet(write_table(df, scratch_path(df.sparkSession, "spellings")))

    counts = stored(values.where(F.col(column) != "").groupBy(column).agg(F.count(F.lit(1)).alias(count)))
    found = stored(counts.join(better_spellings(counts, column, count), column, "left")
                   .select(column, count, F.coalesce("better", column).alias("usual")))
    while True:  # each step doubles the length of chain that is followed
        further = found.select(F.col(column).alias("usual"), F.col("usual").alias("__next"))
        ahead = stored(found.join(further, "usual").select(column, count, "usual", "__next"))
        if ahead.where(F.col("usual") != F.col("__next")).isEmpty():
            return found
        found = ahead.select(column, count, F.col("__next").alias("usual"))
