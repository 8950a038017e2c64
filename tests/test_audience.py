"""Stored summaries against exact figures from all rows."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loupe.operators.audience import count_at_every_level, group_sketches, merge_periods, shared_users, summarise_days, user_bitmaps
from loupe.operators.combine import venn_regions


def test_periods_merged_from_days_equal_exact_figures(spark):
    # Made-up activity of 60,000 users over ten weeks; every third row is an order, some without a price.
    days = F.date_add(F.lit("2024-01-29").cast("date"), F.pmod(F.xxhash64("id"), F.lit(70)).cast("int"))
    events = spark.range(400_000).select(
        F.pmod(F.hash("id"), F.lit(60_000)).cast("long").alias("user_id"), days.alias("day"),
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("order_id"),
        F.when(F.col("id") % 7 > 0, F.pow(F.rand(3) * 9, 4) + 1).cast("decimal(18,2)").alias("revenue")).cache()
    orders = events.where("order_id is not null")
    found = {(r.grain, r.period): r for r in merge_periods(summarise_days(events, orders)).collect()}
    exact = 0
    for grain in ("day", "week", "month"):
        period = F.to_date(F.date_trunc(grain, "day")).alias("period")
        users = events.groupBy(period).agg(F.count_distinct("user_id").alias("users")).collect()
        bought = {r.period: r for r in orders.groupBy(period).agg(
            F.count_distinct("user_id").alias("buyers"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
            F.sort_array(F.collect_list("revenue")).alias("values")).collect()}
        for r in users:
            got, all_orders = found[grain, r.period], bought[r.period]
            assert got.users_est == pytest.approx(r.users, rel=0.02) and got.buyers_est == pytest.approx(all_orders.buyers, rel=0.02)
            assert (got.orders, got.priced_orders, got.revenue) == (all_orders.orders, len(all_orders["values"]), all_orders.revenue)
            for value, p in ((got.median_est, 0.5), (got.p90_est, 0.9)):
                ranks = [i for i, v in enumerate(all_orders["values"], 1) if v == value]
                n = len(all_orders["values"])
                assert min(abs(i - p * n) for i in ranks) <= max(1, 0.01 * n)
            exact += 1
    assert exact == len(found) > 80
    events.unpersist()


def test_a_day_without_orders_has_zeros_and_no_median(spark):
    events = spark.sql("select 1L user_id, date'2024-05-01' day, null order_id, cast(null as decimal(18,2)) revenue")
    for orders in (events.limit(0), events):
        day = merge_periods(summarise_days(events, orders), ["day"]).first()
        assert (day.users_est, day.priced_orders, day.revenue, day.median_est, day.p90_est) == (1, 0, 0, None, None)


def test_bitmaps_count_exactly_at_every_level(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, rng.randrange(100_000)]), rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.random() < 0.3)
            for _ in range(5000)]
    log = spark.createDataFrame(rows, "user_id long, city string, size int, is_order boolean")
    cells = user_bitmaps(log, ["city", "size"], {"users": F.lit(True), "buyers": F.col("is_order")})
    found = {tuple(r) for r in count_at_every_level(cells, ["city", "size"], ["users", "buyers"]).collect()}
    expected = set()
    for kept in [k for n in range(3) for k in combinations((0, 1), n)]:
        users, buyers = defaultdict(set), defaultdict(set)
        for user, *place, order in rows:
            if user is not None:
                cell = (2 * (0 not in kept) + (1 not in kept), *[v if i in kept else None for i, v in enumerate(place)])
                users[cell].add(user)
                if order:
                    buyers[cell].add(user)
        expected |= {(*cell, len(ids), len(buyers[cell])) for cell, ids in users.items()}
    assert found == expected


def test_shared_users_are_close_to_the_exact_overlap(spark):
    # Made-up channels with 40,000, 30,000 and 10 users; the last one shares none.
    log = spark.sql("""select id user_id, 'ads' source from range(40000) union all select id + 25000, 'mail' from range(30000)
                       union all select id + 900000, 'new' from range(10) union all select null, 'ads' union all select 5, null""")
    found = {(r.source_a, r.source_b): r for r in shared_users(group_sketches(log, "source"), "source").collect()}
    regions = venn_regions({s: log.where(F.col("source") == s) for s in ("ads", "mail")}, "user_id")
    exact = regions.where("in_ads and in_mail").first().n
    assert set(found) == {("ads", "mail"), ("ads", "new"), ("mail", "new")}
    assert found["ads", "mail"].both_est == pytest.approx(exact, abs=0.02 * 55_000)
    assert found["ads", "mail"].users_a_est == pytest.approx(40_000, rel=0.02)
    assert found["ads", "new"].both_est == 0 and found["mail", "new"].users_b_est == 10
    assert shared_users(group_sketches(log.limit(0), "source"), "source").count() == 0
