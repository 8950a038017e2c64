"""Combining tables: checked joins, stacking by name and Venn regions of key sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assert_unique(df: DataFrame, keys: Sequence[str], label: str = "table") -> None:
    """Raise ``ValueError`` if ``keys`` repeat in ``df`` (one distributed count)."""
    repeated = df.groupBy(*keys).count().where("count > 1").limit(1).count()
    if repeated:
        raise ValueError(f"{', '.join(keys)} is not unique in {label}")


def merge_tables(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                 validate: str | None = None) -> DataFrame:
    """Equi-join with an optional key-uniqueness check (``one_to_one``,
    ``one_to_many``, ``many_to_one``), which runs eagerly before the join."""
    if validate in ("one_to_one", "many_to_one"):
        assert_unique(right, on, "right table")
    if validate in ("one_to_one", "one_to_many"):
        assert_unique(left, on, "left table")
    return left.join(right, list(on), how)


def attribute_events(units: DataFrame, events: DataFrame, unit: str, start: str, ts: str, days: int) -> DataFrame:
    """Each unit with its events in ``[start, start + days)``; units without any have one row of NULLs.

    ``units`` has one row per unit. Rows meet by unit and day, so a very active unit's events
    stay spread over tasks, and if the units are few, no event is shuffled before the join.
    Exact copies of an event count once and are removed among the attributed events only.
    """
    end = F.col(start) + F.make_dt_interval(F.lit(days))
    by_day = units.withColumn("__day", F.explode(F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY"))))
    found = (events.withColumn("__day", F.to_date(ts)).join(by_day, [unit, "__day"])
             .where((F.col(ts) >= F.col(start)) & (F.col(ts) < end)).drop("__day").distinct())
    idle = units.join(found.select(unit).distinct(), unit, "left_anti")
    return found.unionByName(idle, allowMissingColumns=True)


def union_tables(dfs: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack tables by column name; columns missing from a table become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.distinct() if distinct else out


def venn_regions(sets: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Size of every non-empty region of the named key sets.

    Each set's keys are tagged with one bit, the tagged rows are stacked and
    OR-ed per key, then keys are counted per bit mask: one shuffle by key in
    place of repeated intersections and differences. Returns one boolean
    ``in_<name>`` column per set and ``n``.
    """
    names = list(sets)
    tagged = None
    for i, name in enumerate(names):
        part = sets[name].select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()) \
            .select("__k", F.lit(1 << i).alias("__bit"))
        tagged = part if tagged is None else tagged.unionByName(part)
    masks = tagged.groupBy("__k").agg(F.bit_or("__bit").alias("__mask"))
    counts = masks.groupBy("__mask").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*[((F.col("__mask").bitwiseAND(F.lit(1 << i))) > 0).alias(f"in_{n}")
                           for i, n in enumerate(names)], "n")


def shared_members(rows: DataFrame, member: str, group: str, piece: int = 256) -> DataFrame:
    """Every two groups with members in common: how many, and their share of all members of the two.

    A member's groups are paired in pieces of ``piece`` groups, which are dealt over the tasks, so a
    member of very many groups doesn't hold up one task. Pairs are counted inside each task before the
    shuffle. Each pair is listed from both sides as ``group``, other, common and similarity.
    """
    members = rows.select(member, group).distinct()
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    sets = members.groupBy(member).agg(F.sort_array(F.collect_list(group)).alias("all")).where(F.size("all") > 1)
    pieces = (sets.select("all", F.explode(F.sequence(F.lit(0), F.size("all") - 1, F.lit(piece))).alias("from"))
              .repartition(F.xxhash64("all", "from")))
    first = pieces.select("all", "from", F.posexplode(F.slice("all", F.col("from") + 1, piece)).alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("from") + F.col("at") + 2, F.size("all"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    sized = (counts.join(sizes.toDF("a", "__a"), "a").join(sizes.toDF("b", "__b"), "b")
             .withColumn("similarity", F.col("common") / (F.col("__a") + F.col("__b") - F.col("common"))))
    sides = F.array(*[F.struct(F.col(x).alias(group), F.col(y).alias("other")) for x, y in (("a", "b"), ("b", "a"))])
    return sized.select(F.explode(sides).alias("s"), "common", "similarity").select("s.*", "common", "similarity")
