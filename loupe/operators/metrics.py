"""Business metrics over an activity log: DAU, conversion, order value, LTV, retention.

Every metric first reduces the log to a small grain (user-day, order) with
map-side partial aggregation, so a single very active account never becomes
one huge group; distinct counts are then plain row counts of that grain.
Column names are arguments, so the operators know nothing of a particular table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_orders(events: DataFrame, order_id: str, keep: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``order_id`` with the ``keep`` columns of its first event by ``order_by``.

    All columns come from that one event, so an order with several events gives the
    same row in every run. The shuffle is by order id and carries only order rows.
    """
    first = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)], *[F.col(c).alias(f"k_{c}") for c in keep]))
    return (events.where(F.col(order_id).isNotNull()).groupBy(order_id).agg(first.alias("__first"))
            .select(order_id, *[F.col(f"__first.k_{c}").alias(c) for c in keep]))


def user_day_facts(events: DataFrame, user: str = "user_id", day: str = "day",
                   is_order: Column | str = "is_order", order_id: str = "order_id",
                   revenue: str = "revenue", commission: str | None = "commission",
                   by: Sequence[str] = (), event_id: str | None = None) -> DataFrame:
    """One row per (day, by..., user) of known users with their distinct orders and money.

    Orders are distinct ``order_id`` of rows where ``is_order`` holds; revenue and
    commission are summed once per order, so redelivered copies count once.
    With ``event_id``, ``events`` counts the user-day's distinct events.
    """
    by = list(by)
    money = [revenue] + ([commission] if commission else [])
    ev = [F.count_distinct(event_id).alias("__ev")] if event_id else []
    per_order = (events.where(F.col(user).isNotNull())
                 .select(day, *by, user, *([event_id] if event_id else []),
                         F.when(_c(is_order), F.col(order_id)).alias("__order"),
                         *[F.when(_c(is_order), F.col(m)).alias(m) for m in money])
                 .groupBy(day, *by, user, "__order")
                 .agg(*[F.max(m).alias(m) for m in money], *ev))
    return (per_order.groupBy(day, *by, user)
            .agg(F.count("__order").alias("orders"),
                 F.count(F.when(F.col("__order").isNotNull(), F.col(revenue))).alias("priced_orders"),
                 *[F.sum(m).alias(m) for m in money],
                 *([F.sum("__ev").alias("events")] if event_id else [])))


def kpis_from_facts(facts: DataFrame, group: Sequence[str], commission: bool = True,
                    revenue: str = "revenue") -> DataFrame:
    """DAU, buyers, orders, revenue, conversion and order value per ``group``."""
    money = [revenue] + (["commission"] if commission else [])
    agg = facts.groupBy(*group).agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.sum("orders").alias("orders"),
        F.sum("priced_orders").alias("__priced"),
        *[F.sum(m).alias(m) for m in money])
    return _kpi_ratios(agg, money, revenue)


def _kpi_ratios(agg: DataFrame, money: Sequence[str], revenue: str) -> DataFrame:
    zero = F.lit(0).cast("decimal(28,2)")
    out = agg
    for m in money:
        out = out.withColumn(m, F.coalesce(F.col(m), zero).cast("decimal(28,2)"))
    return (out.withColumn("conversion_rate", F.try_divide(F.col("buyers").cast("double"),
                                                           F.col("dau").cast("double")))
               .withColumn("aov", F.when(F.col("__priced") > 0,
                                         F.col(revenue).cast("double") / F.col("__priced")))
               .drop("__priced"))


def kpis_grouping_sets(facts: DataFrame, keys: Sequence[str], sets: Sequence[Sequence[str]],
                       user: str = "user_id", revenue: str = "revenue") -> DataFrame:
    """KPI measures at several drill levels, each recomputed from its own rows.

    ``facts`` is at (keys..., user) grain. Distinct users are counted per cell,
    never summed from finer cells; ``level_id`` has one bit per rolled-up key,
    the first key the highest bit.
    """
    keys = list(keys)
    out = (facts.groupingSets([[F.col(k) for k in level] for level in sets], *keys)
           .agg(F.grouping_id(*keys).cast("int").alias("level_id"),
                F.count_distinct(user).alias("dau"),
                F.count_distinct(F.when(F.col("orders") > 0, F.col(user))).alias("buyers"),
                F.sum("orders").alias("orders"), F.sum("priced_orders").alias("__priced"),
                F.sum(revenue).alias(revenue))
           .select("level_id", *keys, "dau", "buyers", "orders", "__priced", revenue))
    return _kpi_ratios(out, [revenue], revenue)


def dau(events: DataFrame, user: str = "user_id", day: str = "day", event_id: str | None = None,
        by: Sequence[str] = (), exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per day (and segment), optionally the distinct events too.

    The exact path reduces the log to one row per user-day first; since an
    event belongs to a single user-day, distinct events add up across users.
    With ``exact=False`` users are estimated by HyperLogLog++ with relative
    standard deviation ``rsd``; its sketches merge map-side, so memory per
    group stays fixed however many users a day has.
    """
    known = events.where(F.col(user).isNotNull())
    if not exact:
        return known.groupBy(day, *by).agg(F.approx_count_distinct(user, rsd).alias("dau_est"))
    per_user = known.groupBy(day, *by, user).agg(
        *([F.count_distinct(event_id).alias("__ev")] if event_id else [F.count(F.lit(1)).alias("__ev")]))
    aggs = [F.count(F.lit(1)).alias("dau")] + ([F.sum("__ev").alias("events")] if event_id else [])
    return per_user.groupBy(day, *by).agg(*aggs)


def conversion_rate(events: DataFrame, is_goal: Column | str, user: str = "user_id",
                    period: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Share of active users of each period who reach the goal."""
    per_user = (events.where(F.col(user).isNotNull())
                .groupBy(period, *by, user).agg(F.max(_c(is_goal).cast("int")).alias("__goal")))
    return (per_user.groupBy(period, *by)
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.count_if(F.col("__goal") == 1).alias("buyers"))
            .withColumn("conversion_rate", F.try_divide(F.col("buyers").cast("double"),
                                                        F.col("active_users").cast("double"))))


def average_order_value(orders: DataFrame, group: Sequence[str], revenue: str = "revenue",
                        commission: str | None = "commission") -> DataFrame:
    """Orders, priced orders, revenue (and commission) and AOV per group of distinct orders."""
    money = [revenue] + ([commission] if commission else [])
    return (orders.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(revenue).alias("priced_orders"),
                 *[F.sum(m).cast("decimal(28,2)").alias(m) for m in money])
            .withColumn("aov", F.when(F.col("priced_orders") > 0,
                                      F.col(revenue).cast("double") / F.col("priced_orders"))))


def first_activity(events: DataFrame, user: str = "user_id", ts: str = "event_ts",
                   tiebreak: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Per known user: the first event's timestamp, and ``carry`` columns of that event.

    The first event is the least (``ts``, ``tiebreak``); taking ``min`` of a
    struct merges map-side, unlike a window over each user's whole history.
    """
    order = [ts] + ([tiebreak] if tiebreak else [])
    first = F.min(F.struct(*order, *carry)).alias("__first")
    return (events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
                  .groupBy(user).agg(first)
                  .select(user, *[F.col(f"__first.{c}").alias(c) for c in order + list(carry)]))


def month_age(later: Column, earlier: Column) -> Column:
    """Calendar months between two dates: 12 * year difference + month difference."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def retention(active: DataFrame, user: str, period: str, max_age: int,
              step: str = "day", pooled: bool = False) -> DataFrame:
    """Share of users active exactly N periods after their first period.

    ``active`` holds distinct (user, period) pairs; only ages whose period is
    not after the last period in ``active`` are observable and get a row. Per cohort the rows
    are ``cohort, age, cohort_size, retained, retention``; pooled, they are
    ``age, eligible, retained, retention``.
    """
    start = active.groupBy(user).agg(F.min(period).alias("cohort"))
    span = _period_diff(F.col(period), F.col("cohort"), step)
    returns = (active.join(start, user)
               .withColumn("age", span)
               .where((F.col("age") >= 0) & (F.col("age") <= max_age))
               .groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("retained")))
    sizes = start.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max(period).alias("__last"))
    grid = (sizes.crossJoin(F.broadcast(last))
                 .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_age))))
                 .where(_period_add(F.col("cohort"), F.col("age"), step) <= F.col("__last"))
                 .drop("__last"))
    per_cohort = (grid.join(returns, ["cohort", "age"], "left")
                  .withColumn("retained", F.coalesce("retained", F.lit(0)).cast("long")))
    if not pooled:
        return per_cohort.withColumn(
            "retention", F.col("retained").cast("double") / F.col("cohort_size"))
    return (per_cohort.groupBy("age")
            .agg(F.sum("cohort_size").alias("eligible"), F.sum("retained").alias("retained"))
            .withColumn("retention", F.col("retained").cast("double") / F.col("eligible")))


def _period_diff(later: Column, earlier: Column, step: str) -> Column:
    if step == "day":
        return F.datediff(later, earlier)
    if step == "week":
        return (F.datediff(later, earlier) / 7).cast("int")
    if step == "month":
        return month_age(later, earlier)
    raise ValueError(step)


def _period_add(start: Column, n: Column, step: str) -> Column:
    if step == "day":
        return F.date_add(start, n)
    if step == "week":
        return F.date_add(start, n * 7)
    if step == "month":
        return F.add_months(start, n)
    raise ValueError(step)
