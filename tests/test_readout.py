"""Experiment and mart jobs on small made-up tables with known answers."""

import datetime as dt

import numpy as np
import pytest

from loupe.operators.association import spearman_pairs
from loupe.plans import delivery, realty, shop_test
from tests.test_departures import _tables

D = lambda day, month=12: dt.datetime(2024, month, day)


@pytest.fixture(scope="module")
def trial(spark):
    """Forty users in two groups; of A every fourth buys, of B every second."""
    test = shop_test.TEST
    users = [{"user_id": u, "first_date": D(7 + u % 5), "region": "EU", "device": "PC"} for u in range(40)]
    users += [{"user_id": 50, "first_date": D(23), "region": "EU", "device": "PC"}, {"user_id": 51, "first_date": D(9), "region": "APAC", "device": "PC"}]
    people = [{"test_name": test, "user_id": u, "grp": " a" if u % 2 else "B"} for u in range(40)]
    people += [{"test_name": test, "user_id": u, "grp": g} for u, g in ((50, "A"), (50, "B"), (51, "A"), (51, "B"), (99, "A"))]
    events = [{"user_id": u, "event_ts": D(12), "event_name": "login"} for u in range(40)]
    events += [{"user_id": u, "event_ts": D(13), "event_name": "purchase", "details": 5.0} for u in range(40) if u % 4 == 0 or u % 8 == 1]
    events += [{"user_id": 3, "event_ts": D(30), "event_name": "purchase", "details": 9.0}]  # after the horizon
    promo = [{"name": "p", "regions": "EU, CIS", "start_dt": dt.date(2025, 1, 4), "finish_dt": dt.date(2025, 1, 9)},
             {"name": "q", "regions": "APAC", "start_dt": dt.date(2024, 12, 9), "finish_dt": dt.date(2024, 12, 9)}]
    return _tables(spark, test_users=users, test_participants=people, test_events=events, promo_calendar=promo)


def test_readout(spark, trial):
    out = {r.metric: r for r in shop_test.ab_readout(spark, trial).collect()}
    buys = out["purchase"]
    assert buys.effect == pytest.approx(10 / 20 - 5 / 20) and not buys.overlap_free and buys.split_ok
    assert buys.p_value == pytest.approx(0.1025, abs=1e-3) and buys.p_holm >= buys.p_value and not buys.significant
    assert out["revenue"].effect == pytest.approx(5 * 0.25) and out["login"].effect == 0


def test_monitor_counts_up_to_each_day(spark, trial):
    out = {(r.day.isoformat(), r.grp): r for r in shop_test.ab_monitor(spark, trial).collect()}
    assert (out["2024-12-07", "A"].enrolled, out["2024-12-11", "A"].enrolled) == (4, 20)
    assert (out["2024-12-12", "B"].converted, out["2024-12-13", "B"].converted, out["2024-12-31", "A"].converted) == (0, 10, 5)


def test_influence_of_the_other_test(spark, trial):
    alone = shop_test.concurrent_test_influence(spark, trial).collect()
    assert {(r.grp, r.other_grp, r.units, r.conversion, r.chi2) for r in alone} == {("A", "none", 20, 0.25, None), ("B", "none", 20, 0.5, None)}
    users = [{"user_id": u, "first_date": D(7), "region": "EU", "device": "PC"} for u in range(40)]
    people = [{"test_name": shop_test.TEST, "user_id": u, "grp": "AB"[u % 2]} for u in range(40)]
    people += [{"test_name": shop_test.OTHER_TEST, "user_id": u, "grp": g} for u, g in [(0, "A"), (0, "b "), *((u, "B") for u in range(1, 39, 2))]]
    folder = _tables(spark, test_users=users, test_participants=people, test_events=[{"user_id": 1, "event_ts": D(8), "event_name": "login"}])
    out = {(r.grp, r.other_grp): r for r in shop_test.concurrent_test_influence(spark, folder).collect()}
    assert {k: r.units for k, r in out.items()} == {("A", "none"): 19, ("B", "none"): 1, ("A", "both"): 1, ("B", "both"): 0, ("A", "B"): 0, ("B", "B"): 19}
    row = out["B", "both"]
    assert row.chi2 == pytest.approx(2 * 9 ** 2 / 10 + 2 * 0.5 + 2 * 9.5) and row.flagged and row.share == 0 and row.conversion is None


def test_random_splits_seldom_raise_an_alarm(spark, sf001):
    rows = delivery.aa_test_simulation(spark, sf001, splits=200).collect()
    assert sorted(r.split for r in rows) == list(range(1, 201))
    assert {r.n_a + r.n_b for r in rows} == {delivery.user_ltv(spark, sf001).count()}
    assert rows[0].false_alarm_rate == sum(r.significant for r in rows) / 200 < 0.12


def test_audit(spark, trial):
    out = {r.check: r.value for r in shop_test.participant_audit(spark, trial).collect()}
    assert out == {"participants": 43, "unknown_users": 1, "non_eu": 1, "late_registered": 1, "both_groups": 2, "in_other_test": 0,
                   "eu_share": pytest.approx(41 / 40), "promo_overlaps": 1}


def test_sample_sizes_grow_as_the_lift_shrinks(spark, sf001):
    for job, lift in ((delivery.order_sample_size, "delta"), (delivery.revenue_sample_size, "effect")):
        rows = job(spark, sf001).orderBy(lift).collect()
        sizes = [r.n_per_group for r in rows]
        assert sizes == sorted(sizes, reverse=True) and all(r.n_total == 2 * r.n_per_group > 0 for r in rows)


def test_mart_totals_are_those_of_all_adverts(spark, sf001):
    mart = realty.realty_dashboard_mart(spark, sf001).toPandas()
    counts = [c for c in mart if c.startswith("n_")]
    assert counts and mart[counts[0]].max() == realty.adverts_in_settlements(spark, sf001).count()


def test_rank_correlation_with_ties_and_gaps(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, 500).astype(float)
    y = x + rng.integers(0, 9, 500)
    rows = [(float(a), None if i % 7 == 0 else float(b), 1.0) for i, (a, b) in enumerate(zip(x, y))]
    out = {(r.col_x, r.col_y): r for r in spearman_pairs(spark.createDataFrame(rows, "x double, y double, c double"), [("x", "y"), ("x", "c")]).collect()}
    keep = np.arange(500) % 7 != 0
    rank = lambda v: np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v])
    assert out["x", "y"].n == keep.sum() and out["x", "c"].value is None
    assert out["x", "y"].value == pytest.approx(np.corrcoef(rank(x[keep]), rank(y[keep]))[0, 1])
