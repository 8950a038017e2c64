"""Business metrics and cleaning on small logs with known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loupe.operators import metrics as M
from loupe.operators.combine import venn_regions
from loupe.operators.prepare import duplicate_report, fill_with_median, latest_per_key
from loupe.plans.delivery import daily_kpis_frame, prepare_log
from loupe.plans.startups import conform_startups
from loupe.sources.tables import SCHEMAS

T = dt.datetime


def _log(spark):
    # Made-up app events: three users over three days, one anonymous row.
    rows = [
        (1, 1, T(2024, 1, 1, 9), "view", None, None),
        (2, 1, T(2024, 1, 1, 10), "order", 502, Decimal("10.00")),
        (3, 1, T(2024, 1, 1, 23, 59, 59), " ORDER ", 503, Decimal("30.00")),
        (3, 1, T(2024, 1, 1, 23, 59, 59), " ORDER ", 503, Decimal("30.00")),  # redelivered copy
        (4, 2, T(2024, 1, 1, 12), "view", None, None),
        (5, 1, T(2024, 1, 2, 0), "view", None, None),
        (6, 3, T(2024, 1, 2, 8), "view", None, None),
        (7, None, T(2024, 1, 2, 9), "view", None, None),
        (8, 2, T(2024, 1, 3, 10), "order", 508, Decimal("50.00")),
        (9, 3, T(2024, 1, 3, 11), "view", None, None),
    ]
    full = [(e, u, ts, ts, n, "/", "City", "Mobile", "organic", None, o, r, r)
            for e, u, ts, n, o, r in rows]
    return prepare_log(spark.createDataFrame(full, SCHEMAS["app_events"]))


def test_daily_kpis_known_answer(spark):
    out = {r["day"]: r for r in daily_kpis_frame(_log(spark)).collect()}
    d1, d2, d3 = (dt.date(2024, 1, d) for d in (1, 2, 3))
    assert (out[d1]["dau"], out[d1]["buyers"], out[d1]["orders"]) == (2, 1, 2)
    assert out[d1]["revenue"] == Decimal("40.00") and out[d1]["aov"] == pytest.approx(20.0)
    assert out[d2]["orders"] == 0 and out[d2]["revenue"] == Decimal("0.00")
    assert out[d2]["aov"] is None and out[d2]["conversion_rate"] == 0.0
    assert out[d3]["conversion_rate"] == 0.5 and out[d3]["aov"] == pytest.approx(50.0)


def test_retention_pooled_known_answer(spark):
    active = _log(spark).where(F.col("user_id").isNotNull()).select("user_id", "day").distinct()
    out = {r["age"]: r for r in M.retention(active, "user_id", "day", 30, pooled=True).collect()}
    assert [out[a]["retention"] for a in (0, 1, 2)] == pytest.approx([1.0, 2 / 3, 1 / 2])
    assert out[2]["eligible"] == 2 and 3 not in out


def test_retention_age_zero_is_one(spark):
    active = _log(spark).where(F.col("user_id").isNotNull()).select("user_id", "day").distinct()
    rows = M.retention(active, "user_id", "day", 30).where("age = 0").collect()
    assert rows and all(r["retention"] == 1.0 for r in rows)


def test_user_ltv(spark):
    facts = M.user_day_facts(_log(spark))
    ltv = {r["user_id"]: r["rev"] for r in facts.groupBy("user_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("rev")).collect()}
    assert ltv == {1: Decimal("40.00"), 2: Decimal("50.00"), 3: Decimal("0.00")}


def test_dau_exact_and_estimate(spark):
    log = _log(spark)
    exact = {r["day"]: (r["dau"], r["events"]) for r in M.dau(log, event_id="event_id").collect()}
    assert exact[dt.date(2024, 1, 1)] == (2, 4)
    est = {r["day"]: r["dau_est"] for r in M.dau(log, exact=False).collect()}
    assert est == {d: v[0] for d, v in exact.items()}


def _raw_startups(spark):
    # Made-up crawler records: copies, a newer version, bad dates and placeholders.
    rows = [
        (1, " Software ", "10,5", "01.02.2020", T(2020, 1, 1)),
        (1, " Software ", "10,5", "01.02.2020", T(2020, 1, 1)),
        (2, "SOFTWARE", "n/a", "31.02.2020", T(2020, 1, 1)),
        (3, "software", "20,5", None, T(2020, 1, 1)),
        (4, "Медиа", "NaN", "15.06.2021", T(2020, 1, 1)),
        (5, "", "1000", "01.01.2019", T(2020, 1, 1)),
        (5, "", "1000", "01.01.2019", T(2019, 1, 1)),
    ]
    out = []
    for cid, cat, amount, founded, updated in rows:
        out.append((cid, "name", cat, "operating", founded, None, "USA", "c", amount, 1, 1, 1,
                    None, updated))
    return spark.createDataFrame(out, SCHEMAS["startups"])


def test_conform_and_fill(spark):
    clean = conform_startups(_raw_startups(spark))
    rows = {r["company_id"]: r for r in clean.collect()}
    assert len(rows) == 5
    assert rows[1]["category"] == "software" and rows[1]["funding_total"] == 10.5
    assert rows[1]["founded"] == dt.date(2020, 2, 1)
    assert rows[2]["founded"] is None and rows[2]["funding_total"] is None
    assert rows[2]["n_bad"] == 2
    assert rows[4]["category"] == "медиа"
    assert rows[5]["category"] is None and rows[5]["n_bad"] == 1
    filled = {r["company_id"]: r for r in fill_with_median(
        clean.select("company_id", "category", "funding_total"), "funding_total",
        ["category"]).collect()}
    assert filled[2]["funding_total"] == 15.5 and filled[2]["filled"]
    assert filled[4]["funding_total"] == 20.5 and filled[4]["filled"]
    assert filled[1]["filled"] is False
    again = fill_with_median(fill_with_median(clean.select("company_id", "category", "funding_total"),
                                              "funding_total", ["category"], None),
                             "funding_total", ["category"], None)
    assert sorted(again.collect()) == sorted(
        fill_with_median(clean.select("company_id", "category", "funding_total"),
                         "funding_total", ["category"], None).collect())


def test_latest_per_key_ignores_order(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 1, "x")],
                               "k long, ts long, v string")
    a = sorted(latest_per_key(df, ["k"], ["ts"]).collect())
    b = sorted(latest_per_key(df.repartition(5), ["k"], ["ts"]).collect())
    assert a == b and a[0]["v"] == "new"


def test_duplicate_report_counts_versions(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, None, 1), (2, None, 1)],
                               "k long, v string, ts long")
    out = {r["k"]: r for r in duplicate_report(df, ["k"], "ts").collect()}
    assert (out[1]["n_rows"], out[1]["n_versions"]) == (3, 2)
    assert (out[2]["n_rows"], out[2]["n_versions"]) == (2, 1)


def test_venn_regions_add_up(spark):
    s = lambda ids: spark.createDataFrame([(i,) for i in ids], "id long")
    out = venn_regions({"a": s([1, 2, 3]), "b": s([3, 4]), "c": s([3, 5, 5])}, "id").collect()
    assert sum(r["n"] for r in out) == 5
    assert {(r["in_a"], r["in_b"], r["in_c"]): r["n"] for r in out}[(True, True, True)] == 1


def test_jobs_leave_declared_schemas_alone(spark, sf001):
    from loupe.plans.realty import listings_ingest
    before = {name: s.simpleString() for name, s in SCHEMAS.items()}
    listings_ingest(spark, sf001).count()
    listings_ingest(spark, sf001).count()
    assert {name: s.simpleString() for name, s in SCHEMAS.items()} == before


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from loupe.plans.startups import merge_latest, read_merged
    raw = _raw_startups(spark)
    table = str(tmp_path / "merged")
    assert merge_latest(spark, raw.where("company_id <> 5"), table, buckets=8) >= 1
    # Company 5 alone: one bucket rewritten; its older version then changes nothing.
    assert merge_latest(spark, raw.where("company_id = 5 AND year(updated_at) = 2020"),
                        table, buckets=8) == 1
    merge_latest(spark, raw.where("company_id = 5 AND year(updated_at) = 2019"), table, buckets=8)
    got = {r["company_id"]: r["updated_at"] for r in read_merged(spark, table).collect()}
    want = {r["company_id"]: r["updated_at"] for r in conform_startups(raw).collect()}
    assert got == want and got[5] == T(2020, 1, 1)
