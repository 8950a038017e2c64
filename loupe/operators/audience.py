"""Distinct users of any period or segment, from small summaries that merge.

A log is read once. Afterwards, figures for a week, a month or a coarser segment
come from the stored summaries: sketches where an estimate will do, bitmaps where
the count must be exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Log2 of the HyperLogLog registers: a standard error of 0.4% in 64 KB or less.
USER_SKETCH = 16
#: Size of the quantile sketches: a rank error below 0.2%.
VALUE_SKETCH = 2000


def summarise_days(events: DataFrame, orders: DataFrame, user: str = "user_id", day: str = "day",
                   revenue: str = "revenue") -> DataFrame:
    """One row per day with events: sketches of users, buyers and order values, and exact sums.

    ``events`` are those of known users, ``orders`` has one row per order with its
    user, day and revenue in a decimal of two places. Sketches are built inside each
    task and merged, so a day's events never meet in one task.
    """
    users = events.groupBy(day).agg(F.hll_sketch_agg(user, USER_SKETCH).alias("users"))
    bought = orders.groupBy(day).agg(
        F.hll_sketch_agg(user, USER_SKETCH).alias("buyers"), F.count(F.lit(1)).alias("orders"),
        F.count(revenue).alias("priced_orders"), F.sum(revenue).cast("decimal(28,2)").alias("revenue"),
        F.kll_sketch_agg_bigint((F.col(revenue) * 100).cast("bigint"), VALUE_SKETCH).alias("values"))
    return users.join(bought, day, "left")


def merge_periods(days: DataFrame, grains: Sequence[str] = ("day", "week", "month"), day: str = "day") -> DataFrame:
    """Figures of every day, week and month from the summaries of :func:`summarise_days` alone.

    Weeks start on Monday. Returns grain, period (its first day), users_est, buyers_est, orders,
    priced_orders, revenue, median_est and p90_est.
    """
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), F.to_date(F.date_trunc(g, day)).alias("period")) for g in grains])
    merged = days.withColumn("__p", F.explode(periods)).groupBy("__p.grain", "__p.period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_est"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers_est"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("priced_orders"), F.lit(0)).alias("priced_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.kll_merge_agg_bigint(F.when(F.col("priced_orders") > 0, F.col("values"))).alias("__values"))
    value = lambda p: F.when(F.col("priced_orders") > 0, (
        F.kll_sketch_get_quantile_bigint("__values", F.lit(p)) / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)"))
    return merged.select("grain", "period", "users_est", "buyers_est", "orders", "priced_orders", "revenue",
                         value(0.5).alias("median_est"), value(0.9).alias("p90_est"))


def group_sketches(events: DataFrame, by: str, user: str = "user_id") -> DataFrame:
    """One theta sketch of the known users of each value of ``by``, NULL being a value of its own."""
    return (events.where(F.col(user).isNotNull()).groupBy(by)
            .agg(F.theta_sketch_agg(user, USER_SKETCH).alias("users")))


def shared_users(sketches: DataFrame, by: str) -> DataFrame:
    """Estimated users of every two groups, and of both at once, from the sketches of :func:`group_sketches`.

    The error of ``both_est`` is about 0.4% of all users of the two groups. Groups without a name
    are left out. Returns ``by`` followed by _a and _b, users_a_est, users_b_est and both_est.
    """
    named = sketches.where(F.col(by).isNotNull())
    names = named.agg(F.sort_array(F.collect_set(by)).alias("names"))  # one short name per group
    pairs = (names.select("names", F.posexplode("names").alias("at", "a"))
             .select("a", F.explode(F.slice("names", F.col("at") + 2, F.greatest(F.size("names"), F.lit(1)))).alias("b")))
    members = pairs.select("a", "b", F.explode(F.array("a", "b")).alias(by))
    size = lambda which: F.max(F.when(F.col(by) == F.col(which), F.theta_sketch_estimate("users"))).alias(f"users_{which}_est")
    return (members.join(named, by).groupBy("a", "b")
            .agg(size("a"), size("b"), F.theta_sketch_estimate(F.theta_intersection_agg("users")).alias("both_est"))
            .select(F.col("a").alias(f"{by}_a"), F.col("b").alias(f"{by}_b"), "users_a_est", "users_b_est", "both_est"))


def user_bitmaps(events: DataFrame, by: Sequence[str], groups: dict[str, Column], user: str = "user_id") -> DataFrame:
    """Per combination of ``by``, one bitmap of user ids for each named condition in ``groups``.

    A bitmap covers 32,768 neighbouring ids (column ``block``), so ids should be
    numbered without large gaps. Rows of unknown users are left out. Bitmaps are
    built inside each task and merged, whatever share of the log a combination has.
    """
    place = F.bitmap_bit_position(user)
    return (events.where(F.col(user).isNotNull()).groupBy(*by, F.bitmap_bucket_number(user).alias("block"))
            .agg(*[F.bitmap_construct_agg(F.when(wanted, place)).alias(name) for name, wanted in groups.items()]))


def count_at_every_level(bitmaps: DataFrame, by: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Exact distinct users for every subset of ``by`` from the bitmaps of :func:`user_bitmaps`.

    Columns outside a subset are NULL. ``level_id`` has one bit for each of them, the
    first column's the highest. Each level is merged from the smallest one below it, so the
    finest bitmaps are read once for each column, not for each subset.
    """
    keys, levels = list(by), {0: bitmaps}
    for level in range(1, 1 << len(keys)):
        gone = level & -level  # take away one column from the level that still has it
        kept = [k for i, k in enumerate(reversed(keys)) if not level >> i & 1]
        levels[level] = levels[level ^ gone].groupBy(*kept, "block").agg(*[F.bitmap_or_agg(g).alias(g) for g in groups])
    counted = []
    for level, cells in levels.items():
        kept = [k for i, k in enumerate(reversed(keys)) if not level >> i & 1]
        sums = cells.groupBy(*kept).agg(*[F.sum(F.bitmap_count(g)).alias(g) for g in groups])
        counted.append(sums.select(F.lit(level).alias("level_id"), *[
            F.col(k) if k in kept else F.lit(None).cast(bitmaps.schema[k].dataType).alias(k) for k in keys], *groups))
    return reduce(DataFrame.unionByName, counted)
