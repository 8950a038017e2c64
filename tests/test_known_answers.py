"""Orders, visits, retention, channel cost, filled gaps and sequential bounds on made-up rows."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from loupe.plans import delivery, shop_test, startups
from tests.test_departures import _tables

T = lambda day, hour=0, minute=0: dt.datetime(2023, 6, day, hour, minute)


def _event(event_id, user, at, order=None, money=None, **more):
    return {"event_id": event_id, "user_id": user, "event_ts": at, "received_ts": at, "page_url": "/", "source": "Ads ",
            "event_name": " ORDER" if order else "menu", "order_id": order, "revenue": money, "commission": money} | more


@pytest.fixture(scope="module")
def shop(spark):
    m = Decimal("10.00")
    events = [_event(1, 1, T(1, 23, 50)), _event(2, 1, T(2, 0, 10), 21, m, rest_id=5), _event(2, 1, T(2, 0, 10), 21, m, rest_id=5),
              _event(3, 1, T(2, 0, 40)), _event(4, 1, T(2, 1, 11), 22, None, rest_id=6), _event(5, 1, T(4, 9), 20, m),
              _event(6, 2, T(2, 8), source="other"), _event(7, None, T(5, 8), 30, m), _event(8, 2, T(3, 8), 40, m), _event(9, 2, T(3, 9), 40, m)]
    rest = {"rest_id": 5, "chain": "C", "cuisine": "thai", "city": "X", "commission_rate": 0.1, "joined_at": T(1)}
    spend = [{"spend_id": 1, "day": dt.date(2023, 6, 9), "source": "ads", "cost": Decimal("4.00")}] * 2
    spend += [{"spend_id": 2, "day": dt.date(2023, 7, 1), "source": "ads", "cost": None}]
    return _tables(spark, app_events=events, restaurants=[rest], ad_spend=spend), rest


def test_order_facts(spark, shop):
    folder, rest = shop
    out = {r.order_id: r for r in delivery.order_facts(spark, folder).collect()}
    assert {k: r.order_no for k, r in out.items()} == {21: 1, 22: 2, 20: 3, 40: 1, 30: None}
    assert (out[21].chain, out[21].rest_found, out[22].rest_found, out[20].rest_found) == ("C", True, False, False)
    assert out[40].event_id == 8
    twice = _tables(spark, app_events=[_event(1, 1, T(1), 1)], restaurants=[rest, rest])
    with pytest.raises(ValueError, match="rest_id"):
        delivery.order_facts(spark, twice)


def test_visits_cross_midnight_and_end_after_the_gap(spark, shop):
    out = {(r.user_id, r.started_at): r for r in delivery.app_sessions(spark, shop[0]).collect()}
    assert set(out) == {(1, T(1, 23, 50)), (1, T(2, 1, 11)), (1, T(4, 9)), (2, T(2, 8)), (2, T(3, 8)), (2, T(3, 9))}
    first = out[1, T(1, 23, 50)]
    assert (first.ended_at, first.n_events, first.orders, first.revenue) == (T(2, 0, 40), 3, 1, Decimal("10.00"))
    assert out[1, T(2, 1, 11)].revenue == 0


def test_rolling_retention(spark, shop):
    out = {(r.cohort.day, r.age): (r.cohort_size, r.retained, r.retained_rolling) for r in delivery.retention_rolling(spark, shop[0]).collect()}
    assert out == {(1, 0): (1, 1, 1), (1, 1): (1, 1, 1), (1, 2): (1, 0, 1), (1, 3): (1, 1, 1), (1, 4): (1, 0, 0),
                   (2, 0): (1, 1, 1), (2, 1): (1, 1, 1), (2, 2): (1, 0, 0), (2, 3): (1, 0, 0)}


def test_rolling_retention_agrees_with_the_classic_rate(spark, sf001):
    both = delivery.retention_rolling(spark, sf001).join(
        delivery.retention_by_cohort(spark, sf001).select("cohort", "age", F.col("retained").alias("classic")), ["cohort", "age"], "left")
    assert both.where("(age <= 30 and retained <> classic) or retained_rolling < retained or (age = 0 and rolling_retention <> 1)").count() == 0


def test_channel_cost(spark, shop):
    out = {(r.source, r.month.month): r for r in delivery.channel_ltv_to_cac(spark, shop[0]).collect()}
    assert set(out) == {("ads", 6), ("ads", 7), ("other", 6)}
    ads = out["ads", 6]
    assert (ads.users, ads.spend, ads.commission, ads.cac, ads.ltv_to_cac) == (1, 4, 20, 4.0, 5.0)
    assert (out["ads", 7].users, out["ads", 7].cac, out["other", 6].ltv_to_cac) == (0, None, None)


def test_filled_attributes(spark):
    rows = [(1, "web", "USA", "Rome", 10), (2, "web", "ITA", " rome", 30), (3, "web", "ITA", "ROME", None), (4, None, "n/a", "Rome", None),
            (5, "", None, "Oslo", 2), (6, "bio", "USA", None, None), (7, "web", " ", "", 20)]
    folder = _tables(spark, startups=[{"company_id": i, "category_code": c, "country_code": k, "city": t, "employees": e,
                                       "status": "operating", "updated_at": T(1)} for i, c, k, t, e in rows])
    out = {r.company_id: tuple(r)[1:] for r in startups.startups_fill_attributes(spark, folder).collect()}
    assert out == {1: ("web", "USA", 10.0, 0), 2: ("web", "ITA", 30.0, 0), 3: ("web", "ITA", 20.0, 1), 4: ("unknown", "ITA", 2.0, 3),
                   5: ("unknown", "ITA", 2.0, 2), 6: ("bio", "USA", 15.5, 1), 7: ("web", "USA", 20.0, 1)}


def test_sequential_monitor_ends_at_the_whole_test(spark, sf001):
    rows = shop_test.sequential_ab_monitor(spark, sf001).orderBy("day").collect()
    whole = shop_test.funnel_z_test(spark, sf001).where("step = 'purchase'").first()
    assert rows[-1].z == pytest.approx(whole.z) and rows[-1].f == 1.0
    assert rows[-1].alpha_spent == pytest.approx(0.05, abs=1e-5)
