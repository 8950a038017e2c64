"""Rules that the sample tables rarely put to the test, on small made-up rows."""

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from loupe.operators.quantiles import exact_percentiles
from loupe.plans import delivery, realty, shop_test, startups
from loupe.session import scratch_path
from loupe.sources.io import file_ranges, load_table, write_clustered, write_table
from loupe.sources.published import publish, read_published
from loupe.sources.tables import SCHEMAS, read_table


def _tables(spark, **rows):
    """A folder of Parquet tables; columns that a row leaves out are NULL."""
    folder = scratch_path(spark, "tables")
    for name, dicts in rows.items():
        fields = SCHEMAS[name].names
        spark.createDataFrame([tuple(d.get(f) for f in fields) for d in dicts], SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
def test_text_reads_back_unchanged(spark, fmt):
    texts = [None, "", " padded ", 'say "so"', "two\nlines", "\\N.", "a,b"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    path = scratch_path(spark, f"text_{fmt}")
    write_table(df, path, fmt)
    assert [r.t for r in load_table(spark, path, fmt, df.schema).orderBy("i").collect()] == texts


def test_listing_ingest_replaces_the_whole_table(spark, sf001):
    raw, towns = read_table(spark, sf001, "listings"), read_table(spark, sf001, "settlements")
    out = scratch_path(spark, "listings_again")
    realty.ingest_listings(spark, raw, towns, out, out + "_bad")
    again = realty.ingest_listings(spark, raw.where("year(first_day_exposition) = 2016"), towns, out, out + "_bad")
    for table in (again, read_published(spark, out), read_published(spark, out + "_bad")):
        assert {r[0] for r in table.select(F.year("first_day_exposition")).distinct().collect()} == {2016}


def test_publishing_deletes_nothing(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for n in (5, 2):
        assert publish(spark.range(n), str(tmp_path), "numbers").count() == n
    assert read_published(spark, str(tmp_path)).count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"
    with pytest.raises(ValueError):
        write_table(spark.range(1), str(tmp_path), mode="overwrite")


def test_zero_area_has_no_price_per_metre(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, 4.0)], "last_price double, total_area double")
    assert [r[0] for r in df.select(realty.price_m2()).collect()] == [None, 2.5]


def test_copies_that_differ_in_the_null_column_are_not_identical(spark):
    at = dt.datetime(2023, 6, 1)
    row = {"event_id": 1, "event_ts": at, "received_ts": at, "event_name": "order", "page_url": "/"}
    folder = _tables(spark, app_events=[row | {"rest_id": 7}, row | {"order_id": 7}, row | {"event_id": 2}, row | {"event_id": 2}])
    assert {r.event_id: r.identical for r in delivery.events_duplicate_report(spark, folder).collect()} == {1: False, 2: True}


def test_reading_hours_of_all_rows_are_summed(spark):
    hours = [("Verhnegorsk", u, h) for u in (1, 2, 3) for h in (1.0 * u, 2.5)]
    hours += [("Novolinsk", 10 + u, 5.0 * u) for u in (1, 2)] + [("Novolinsk", 3, 1.0)]
    folder = _tables(spark, reading_activity=[{"city": c, "user_id": u, "hours": h} for c, u, h in hours])
    row = shop_test.reading_hours_hypothesis(spark, folder).first()
    assert (row.n_a, row.n_b, row.n_excluded, row.mean_a, row.mean_b) == (2, 2, 1, 4.0, 7.5)


def test_equal_update_time_leaves_the_stored_company(spark):
    at = dt.datetime(2020, 1, 1)
    batch = lambda status, when: spark.createDataFrame(
        [tuple({"company_id": 1, "status": status, "updated_at": when}.get(f) for f in SCHEMAS["startups"].names)],
        SCHEMAS["startups"])
    table = scratch_path(spark, "merge_tie")
    for status, when in (("acquired", at), ("operating", at), ("closed", at - dt.timedelta(1))):
        startups.merge_latest(spark, batch(status, when), table)
        assert startups.read_merged(spark, table).first().status == "acquired"
    with pytest.raises(ValueError, match="buckets"):
        startups.merge_latest(spark, batch("ipo", at), table, buckets=8)


def test_percentiles_of_a_large_group_with_ties_are_exact(spark):
    rng = np.random.default_rng(0)
    values = {"big": np.round(rng.lognormal(3, 2, 30_000), 1), "ties": np.repeat([1.0, 2.0, 9.0], 10), None: np.array([4.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("big", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]
    for accuracy in (200, 10_000):
        got = {(r.g, r.p): r.value for r in exact_percentiles(df, "v", probs, ["g"], accuracy).collect()}
        assert got == pytest.approx({(g, p): np.quantile(v, p) for g, v in values.items() for p in probs})


def _listing(listing_id, **given):
    return {"listing_id": listing_id, "settlement_id": 1, "first_day_exposition": dt.datetime(2018, 3, 5), "last_price": 5e6,
            "total_area": 50.0, "rooms": 2, "floor": 1, "open_plan": False} | given


TOWNS = [{"settlement_id": 1, "name": "A", "region": "capital", "population": 9},
         {"settlement_id": 2, "name": "B", "settlement_type": "city", "region": "oblast", "population": 9}]


def test_a_bad_row_is_quarantined_even_if_a_good_one_has_its_id(spark):
    rows = [_listing(1), _listing(1), _listing(1, last_price=-1.0), _listing(1, last_price=-1.0), _listing(1, floor=0),
            _listing(2, total_area=0.0), _listing(3), _listing(3, rooms=4), _listing(4, settlement_id=9)]
    folder, out = _tables(spark, listings=rows, settlements=TOWNS), scratch_path(spark, "listings_made_up")
    good = realty.listings_ingest(spark, folder, out).collect()
    assert sorted((r.listing_id, r.rooms, r.pub_month) for r in good) == [(1, 2, dt.date(2018, 3, 1)), (3, 2, dt.date(2018, 3, 1))]
    bad = read_published(spark, out + "_quarantine").collect()
    assert sorted((r.listing_id, r.reason) for r in bad) == [(1, "floor"), (1, "price"), (2, "area"), (4, "settlement")]


def test_adverts_of_an_unknown_settlement_type_stay_in_reports(spark):
    rows = [_listing(i, last_price=float(i), settlement_id=1 + i % 2) for i in range(1, 21)]
    folder = _tables(spark, listings=rows, settlements=TOWNS)
    assert realty.price_iqr_outliers(spark, folder).count() == 20
    summary = {r.settlement_type: r.median_price for r in realty.settlement_type_summary(spark, folder).collect()}
    assert summary == {None: 11.0, "city": 10.0}


def test_companies_without_status_have_a_median(spark):
    rows = [{"company_id": i, "funding_total": t, "updated_at": dt.datetime(2013, 1, 1)} for i, t in enumerate(["1,5", "3", "5d", "7f", "Infinity"])]
    folder = _tables(spark, startups=rows)
    assert startups.startup_status_summary(spark, folder).first().median_funding == 2.25
    assert {r.company_id: r.funding_total for r in startups.startups_conform(spark, folder).collect()} == {0: 1.5, 1: 3.0, 2: None, 3: None, 4: None}


def test_orders_without_cuisine_have_a_row_in_the_pivot(spark):
    event = lambda i, rest, month: {"event_id": i, "user_id": 1, "event_ts": dt.datetime(2023, month, 2), "received_ts": dt.datetime(2023, month, 2),
                                    "event_name": "order", "page_url": "", "order_id": i, "rest_id": rest, "commission": decimal.Decimal(10 * i)}
    places = [{"rest_id": 1, "city": "a", "commission_rate": 0.1, "joined_at": dt.datetime(2020, 1, 1)},
              {"rest_id": 2, "city": "a", "cuisine": "thai", "commission_rate": 0.1, "joined_at": dt.datetime(2020, 1, 1)}]
    folder = _tables(spark, app_events=[event(1, 1, 5), event(2, 2, 6), event(3, 1, 8)], restaurants=places)
    found = {r.cuisine: (r.m2023_05, r.m2023_06, r.total) for r in delivery.cuisine_month_pivot(spark, folder).collect()}
    assert found == {None: (10, None, 40), "thai": (None, 20, 20)}


def test_lags_do_not_depend_on_the_session_time_zone(spark):
    # The clocks in New York change between these two times.
    event = {"event_id": 1, "event_ts": dt.datetime(2023, 3, 12, 1), "received_ts": dt.datetime(2023, 3, 12, 4), "event_name": "menu", "page_url": ""}
    folder = _tables(spark, app_events=[event])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert delivery.late_arrival_report(spark, folder).first().max_lag_s == 10_800
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_percentiles_leave_the_rows_of_a_large_table_in_place(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 5).alias("g"), F.col("id").cast("double").alias("v"))
    plan = exact_percentiles(rows, "v", [0.5], ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_clustered_export_lets_readers_skip_files(spark):
    rows = spark.range(50_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("capital")).otherwise(F.concat(F.lit("town"), F.pmod(F.hash("id"), F.lit(20)))).alias("city"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("at"), "id")
    path = write_clustered(rows, scratch_path(spark, "clustered"), ("city", "at"), 40)
    files = file_ranges(spark.read.parquet(path), ("city", "at")).collect()
    assert sum(f.n_rows for f in files) == 50_000 and 30 <= len(files) <= 40
    wanted = (F.col("city") == "capital") & F.col("at").between(100, 149)
    needed = [f for f in files if f.min_city <= "capital" <= f.max_city and f.min_at <= 149 and f.max_at >= 100]
    assert len(needed) <= 4
    key = lambda df: sorted(r.id for r in df.where(wanted).collect())
    assert key(spark.read.parquet(*[f"{path}/{f.file}" for f in needed])) == key(rows)
