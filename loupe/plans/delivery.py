"""Jobs over the food-delivery app log (``app_events``) and its ``restaurants``.

Shared rules: rows sharing ``event_id`` are one event (redelivered copies);
a day is the date of ``event_ts`` (arrival time plays no part); rows with a
NULL ``user_id`` are ignored by user metrics; event names compare trimmed
(non-breaking spaces included) and lower-cased; the city key is trimmed,
inner white space collapsed and lower-cased. An order is an ``order`` event
with an ``order_id``, counted once per ``order_id``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.stats import (holm_adjust, normal_p_two_sided, normal_quantile,
                                   t_p_two_sided)
from loupe.functions.text import canonical_text, canonical_token
from loupe.operators import experiments as X
from loupe.operators import metrics as M
from loupe.operators.combine import merge_tables, shared_members
from loupe.operators.keys import attach_global, null_safe_join
from loupe.operators.prepare import latest_per_key
from loupe.operators.quantiles import exact_percentiles_wide
from loupe.operators.reporting import calendar, metric_trend, pivot_table, top_k
from loupe.session import scratch_path
from loupe.sources.io import file_ranges, load_table, write_clustered, write_table
from loupe.sources.published import publish
from loupe.sources.tables import SCHEMAS, read_table

# The seven event names the app sends, after normalisation.
EVENT_NAMES = ("main_page", "menu", "search", "cart", "checkout", "order", "authorization")
# Steps of the ordering funnel, in order.
FUNNEL_STEPS = ("main_page", "menu", "cart", "checkout", "order")


def is_order() -> F.Column:
    """An order event: normalised name ``order`` with an ``order_id``."""
    return (F.col("name") == "order") & F.col("order_id").isNotNull()


def app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with normalised ``name``, ``city_key``, ``day`` and ``is_order``."""
    return prepare_log(read_table(spark, data_dir, "app_events"))


def prepare_log(events: DataFrame) -> DataFrame:
    return events.withColumns({
        "name": canonical_token("event_name"),
        "city_key": canonical_text("city"),
        "day": F.to_date("event_ts"),
    }).withColumn("is_order", is_order())


def _facts(ev: DataFrame, by: tuple[str, ...] = (), event_id: bool = False) -> DataFrame:
    return M.user_day_facts(ev, by=by, event_id="event_id" if event_id else None)


def _orders(ev: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Distinct orders of all users (NULL users kept), one row per order_id."""
    return M.distinct_orders(ev.where(F.col("is_order")), "order_id", keep, ("event_ts", "event_id"))


# --- Activity -----------------------------------------------------------------

def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and distinct events per day."""
    return M.dau(app_log(spark, data_dir), event_id="event_id").select("day", "dau", "events")


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per day and city (1% relative error)."""
    ev = app_log(spark, data_dir).withColumn("city", F.col("city_key"))
    out = M.dau(ev, by=("city",), exact=False, rsd=0.01)
    return out.select("day", "city", F.col("dau_est").cast("long").alias("dau_est"))


def conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active users who placed an order."""
    return M.conversion_rate(app_log(spark, data_dir), "is_order").select(
        "day", "active_users", "buyers", "conversion_rate")


def aov_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, commission and average order value per month and city."""
    ev = app_log(spark, data_dir).withColumns({
        "month": F.trunc("event_ts", "month"), "city": F.col("city_key")})
    orders = _orders(ev, ("month", "city", "revenue", "commission"))
    return M.average_order_value(orders, ("month", "city")).select(
        "month", "city", "orders", "priced_orders", "revenue", "commission", "aov")


def daily_kpis_frame(ev: DataFrame) -> DataFrame:
    """Daily dashboard figures from a prepared log (see :func:`prepare_log`)."""
    return M.kpis_from_facts(_facts(ev), ("day",)).select(
        "day", "dau", "buyers", "orders", "revenue", "commission", "conversion_rate", "aov")


def daily_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily KPIs, written as a dashboard table and read back."""
    return publish(daily_kpis_frame(app_log(spark, data_dir)), out_dir, "daily_kpis")


def city_kpis_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """KPIs at (day, city), (day), (city) and overall, each from its own rows."""
    ev = app_log(spark, data_dir).withColumn("city", F.col("city_key"))
    facts = M.user_day_facts(ev, by=("city",), commission=None)
    mart = M.kpis_grouping_sets(facts, ("day", "city"),
                                [("day", "city"), ("day",), ("city",), ()])
    mart = mart.select("level_id", "day", "city", "dau", "buyers", "orders", "revenue",
                       "conversion_rate", "aov")
    return publish(mart, out_dir, "city_kpis_mart")


def user_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised revenue and commission per user since their first day."""
    zero = F.lit(0).cast("decimal(28,2)")
    return (_facts(app_log(spark, data_dir)).groupBy("user_id")
            .agg(F.min("day").alias("first_day"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue"), zero).cast("decimal(28,2)").alias("revenue"),
                 F.coalesce(F.sum("commission"), zero).cast("decimal(28,2)").alias("commission")))


def ltv_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per user of monthly first-activity cohorts by month of age."""
    facts = _facts(app_log(spark, data_dir)).withColumn("month", F.trunc("day", "month"))
    cohorts = facts.groupBy("user_id").agg(F.min("month").alias("cohort"))
    last = facts.agg(F.max("month").alias("__last"))
    size = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    rev = (facts.where(F.col("orders") > 0).join(cohorts, "user_id")
           .withColumn("age", M.month_age(F.col("month"), F.col("cohort")))
           .groupBy("cohort", "age").agg(F.sum("revenue").alias("__rev")))
    grid = (attach_global(size, last)
            .withColumn("age", F.explode(F.sequence(
                F.lit(0), M.month_age(F.col("__last"), F.col("cohort")))))
            .drop("__last"))
    w = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(28,2)")
    return (grid.join(rev, ["cohort", "age"], "left")
            .withColumn("revenue_to_age",
                        F.coalesce(F.sum("__rev").over(w), zero).cast("decimal(28,2)"))
            .select("cohort", F.col("age").cast("int").alias("age"), "cohort_size",
                    "revenue_to_age",
                    (F.col("revenue_to_age").cast("double") / F.col("cohort_size")).alias("ltv")))


def _active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = app_log(spark, data_dir)
    return ev.where(F.col("user_id").isNotNull()).select("user_id", "day").distinct()


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention (N = 0..30) of each daily first-activity cohort."""
    out = M.retention(_active_days(spark, data_dir), "user_id", "day", 30)
    return out.select("cohort", F.col("age").cast("int").alias("age"), "cohort_size",
                      "retained", "retention")


def retention_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention pooled over all users whose age N is observable."""
    out = M.retention(_active_days(spark, data_dir), "user_id", "day", 30, pooled=True)
    return out.select(F.col("age").cast("int").alias("age"), "eligible", "retained", "retention")


def retention_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily cohort active on day N, and on day N or any later day."""
    active = _active_days(spark, data_dir)
    users = active.groupBy("user_id").agg(F.min("day").alias("cohort"), F.max("day").alias("__last"))
    by_age = lambda df, day, n: (df.groupBy("cohort", F.datediff(day, "cohort").alias("age"))
                                 .agg(F.count(F.lit(1)).alias(n)))
    end = read_table(spark, data_dir, "app_events").agg(F.max(F.to_date("event_ts")).alias("__end"))
    grid = (attach_global(users.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")), end)
            .select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.datediff("__end", "cohort"))).alias("age")))
    onwards = Window.partitionBy("cohort").orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = (grid.join(by_age(active.join(users, "user_id"), "day", "retained"), ["cohort", "age"], "left")
           .join(by_age(users, "__last", "__left"), ["cohort", "age"], "left")
           .withColumn("retained", F.coalesce("retained", F.lit(0)))
           .withColumn("retained_rolling", F.coalesce(F.sum("__left").over(onwards), F.lit(0))))
    return out.select("cohort", "age", "cohort_size", "retained", "retained_rolling",
                      (F.col("retained") / F.col("cohort_size")).alias("retention"),
                      (F.col("retained_rolling") / F.col("cohort_size")).alias("rolling_retention"))


def user_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's active users as new, retained and returned ones, and those lost since the week before."""
    weeks = (app_log(spark, data_dir).where(F.col("user_id").isNotNull())
             .select("user_id", F.trunc("day", "week").alias("week")).distinct())
    of_user = Window.partitionBy("user_id").orderBy("week")
    gap = lambda a, b: F.datediff(b, a) > 7
    near = weeks.select("week", F.lag("week").over(of_user).alias("before"), F.lead("week").over(of_user).alias("after"))
    # A user who skips the next week, or never comes back, is counted there as lost.
    kind = (F.when(F.col("before").isNull(), "new").when(gap("before", "week"), "returned").otherwise("retained"))
    seen = F.struct("week", kind.alias("kind"))
    lost = F.when(F.col("after").isNull() | gap("week", "after"), F.struct(F.date_add("week", 7).alias("week"), F.lit("lost").alias("kind")))
    counts = near.select(F.explode(F.array_compact(F.array(seen, lost))).alias("e")).groupBy("e.week").agg(
        *[F.count_if(F.col("e.kind") == k).alias(k) for k in ("new", "retained", "returned", "lost")])
    bounds = weeks.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    filled = calendar(spark, bounds, "lo", "hi", "week", "week").join(counts, "week", "left").select(
        "week", n("new").alias("new_users"), *[n(c).alias(c) for c in ("retained", "returned", "lost")])
    came = F.col("new_users") + F.col("returned")
    return filled.select("week", (came + F.col("retained")).alias("active"), "new_users", "retained", "returned", "lost",
                         F.try_divide(came.cast("double"), F.col("lost").cast("double")).alias("quick_ratio"))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily revenue with change, running total and 7-day moving mean."""
    ev = app_log(spark, data_dir)
    per_day = (_orders(ev, ("day", "revenue")).groupBy("day")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    bounds = ev.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = calendar(spark, bounds, "lo", "hi", "day", "day")
    zero = F.lit(0).cast("decimal(28,2)")
    series = (days.join(per_day, "day", "left")
              .select("day", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue")))
    out = metric_trend(series, "day", "revenue", 7, "change", "running_revenue", "mean_7d")
    return out.select("day", "orders", "revenue", "change", "running_revenue", "mean_7d")


# --- Restaurants -------------------------------------------------------------

def _restaurant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = app_log(spark, data_dir).withColumn("month", F.trunc("event_ts", "month"))
    orders = _orders(ev, ("rest_id", "month", "revenue", "commission"))
    rest = read_table(spark, data_dir, "restaurants")
    return orders.join(rest.select("rest_id", "chain", "cuisine", "city"), "rest_id")


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten restaurants by revenue in each city (ties share a rank, all kept)."""
    per_rest = (_restaurant_orders(spark, data_dir)
                .groupBy("city", "rest_id", "chain")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    ranked = top_k(per_rest, [F.col("revenue").desc_nulls_last()], 10, by=("city",))
    return ranked.select("city", "rest_id", "chain", "orders", "revenue",
                         F.col("rank").cast("int").alias("rank"))


def cuisine_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform commission by cuisine and month of 2023 (May to July) with totals."""
    orders = _restaurant_orders(spark, data_dir)
    months = {"m2023_05": "2023-05-01", "m2023_06": "2023-06-01", "m2023_07": "2023-07-01"}
    out = pivot_table(orders, ["cuisine"], F.col("month").cast("string"), months,
                      F.col("commission"), total="total")
    return out.select("cuisine", *[F.col(c).cast("decimal(28,2)").alias(c)
                                   for c in list(months) + ["total"]])


def restaurant_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to restaurants after a key-uniqueness check; unmatched counts.

    Raises ``ValueError`` when ``rest_id`` repeats in ``restaurants``: joining on
    a non-unique key would silently multiply events.
    """
    rest = read_table(spark, data_dir, "restaurants").select("rest_id")
    ev = (app_log(spark, data_dir).where(F.col("rest_id").isNotNull())
          .select("event_id", "name", "rest_id").distinct())
    marked = merge_tables(ev, rest.withColumn("__hit", F.lit(True)), ["rest_id"], "left", validate="many_to_one")
    per_name = (marked.groupBy(F.col("name").alias("event_name"))
                .agg(F.count(F.lit(1)).alias("n_events"),
                     F.count("__hit").alias("n_matched"),
                     F.count_if(F.col("__hit").isNull()).alias("n_unmatched")))
    unused = (rest.join(ev.select("rest_id").distinct(), "rest_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("n_unmatched"))
              .select(F.lit(None).cast("string").alias("event_name"),
                      F.lit(0).cast("long").alias("n_events"),
                      F.lit(0).cast("long").alias("n_matched"), "n_unmatched"))
    return per_name.unionByName(unused)


def order_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order with its restaurant and its number in the customer's history, as a table.

    An order's first event counts. A customer's orders are numbered day by day
    and shifted by those of earlier days, so a corporate account with much of
    the log is spread over its days. Raises ``ValueError`` before writing when
    ``rest_id`` repeats in ``restaurants``.
    """
    events = (app_log(spark, data_dir).where(F.col("is_order"))
              .select("order_id", "event_ts", "event_id", "user_id", F.col("city_key").alias("city"),
                      "rest_id", "revenue", "commission", "day"))
    orders = latest_per_key(events, ["order_id"], ["event_ts", "event_id"], latest=False)
    known = orders.where(F.col("user_id").isNotNull())
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    shift = (known.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("__n"))
             .select("user_id", "day", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    of_day = F.row_number().over(Window.partitionBy("user_id", "day").orderBy("event_ts", "order_id"))
    numbered = (known.withColumn("order_no", of_day).join(shift, ["user_id", "day"])
                .withColumn("order_no", F.col("order_no") + F.col("__before")).drop("__before"))
    unknown = orders.where(F.col("user_id").isNull()).withColumn("order_no", F.lit(None).cast("long"))
    places = read_table(spark, data_dir, "restaurants").select(
        "rest_id", "chain", "cuisine", F.col("city").alias("rest_city"), F.lit(True).alias("__found"))
    out = merge_tables(numbered.unionByName(unknown), places, ["rest_id"], "left", validate="many_to_one").select(
        "order_id", "event_id", "user_id", F.col("event_ts").alias("ordered_at"), "city", "rest_id", "chain",
        "cuisine", "rest_city", F.coalesce("__found", F.lit(False)).alias("rest_found"), "revenue", "commission", "order_no")
    return publish(out, out_dir, "order_facts")


def app_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits: runs of a known user's events with at most ``gap_minutes`` between them.

    Events are compared within a day; a small table of each user's days tells
    when the day before ended and which visit was open, so no task needs a
    user's whole history.
    """
    events = (app_log(spark, data_dir).where(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
              .select("user_id", "day", "event_ts", "event_id", F.when(F.col("is_order"), F.col("order_id")).alias("order_id"),
                      F.when(F.col("is_order"), F.col("revenue")).alias("revenue")))
    days = events.groupBy("user_id", "day").agg(F.max("event_ts").alias("__end"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day", F.lag("__end").over(by_day).alias("__before"))
    inside = Window.partitionBy("user_id", "day").orderBy("event_ts", "event_id")
    previous = F.coalesce(F.lag("event_ts").over(inside), "__before")
    marked = events.join(days, ["user_id", "day"]).withColumn("__previous", previous)
    starts = F.col("__previous").isNull() | (F.col("event_ts") > F.col("__previous") + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    marked = marked.withColumn("started_at", F.last(F.when(starts, F.col("event_ts")), ignorenulls=True).over(inside))
    # Events before a day's first start belong to the visit that the last day left open.
    open_visit = (marked.groupBy("user_id", "day").agg(F.max("started_at").alias("__start"))
                  .select("user_id", "day", F.last("__start", ignorenulls=True).over(
                      by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("__open")))
    visits = marked.join(open_visit, ["user_id", "day"]).withColumn("started_at", F.coalesce("started_at", "__open"))
    zero = F.lit(0).cast("decimal(28,2)")
    return visits.groupBy("user_id", "started_at").agg(
        F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("revenue").cast("decimal(28,2)"), zero).alias("revenue"))


# --- Extracts and exports ---------------------------------------------------

def events_period_extract(spark: SparkSession, data_dir: str,
                          start: datetime = datetime(2023, 6, 1),
                          end: datetime = datetime(2023, 7, 1)) -> DataFrame:
    """Distinct order events with ``start <= event_ts < end`` and report columns.

    The period bounds compare with the raw timestamp, so Parquet skips row
    groups outside the period.
    """
    raw = read_table(spark, data_dir, "app_events")
    period = raw.where((F.col("event_ts") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
                       & (F.col("event_ts") < F.lit(end.isoformat()).cast("timestamp_ntz"))
                       & F.col("order_id").isNotNull())
    ev = prepare_log(period).where(F.col("is_order"))
    return (ev.select("order_id", "event_id", "user_id", "event_ts",
                      F.col("city_key").alias("city"), "rest_id", "revenue", "commission")
              .dropDuplicates(["event_id"]))


def normalised_log(events: DataFrame) -> DataFrame:
    """The log with normalised name and city, ``day`` and ``late``; copies stay."""
    return events.withColumns({
        "event_name": canonical_token("event_name"),
        "city": canonical_text("city"),
        "day": F.to_date("event_ts"),
        "late": F.col("received_ts") > F.col("event_ts") + F.expr("INTERVAL 1 HOUR"),
    })


def clean_log(events: DataFrame) -> DataFrame:
    """One row per event_id of the normalised log."""
    return normalised_log(events.dropDuplicates(["event_id"]))


CLEAN_COLUMNS = ["event_id", "user_id", "event_ts", "received_ts", "event_name", "page_url",
                 "city", "device_type", "source", "rest_id", "order_id", "revenue",
                 "commission", "day", "late"]


def ingest_app_log(spark: SparkSession, source: DataFrame, out_dir: str,
                   quarantine_dir: str) -> DataFrame:
    """Write the clean log partitioned by day and unknown event names to quarantine.

    Both writes replace only the days present in this run (dynamic partition
    overwrite), so running again, or after a stop, yields the same tables.
    """
    clean = clean_log(source).select(*CLEAN_COLUMNS)
    known = F.col("event_name").isin(*EVENT_NAMES)
    write_table(clean.where(known), out_dir, partition_by=("day",), mode="overwrite")
    write_table(clean.where(~known | F.col("event_name").isNull()), quarantine_dir,
                partition_by=("day",), mode="overwrite")
    return load_table(spark, out_dir, "parquet", _clean_schema()).select(*CLEAN_COLUMNS)


def _clean_schema():
    from pyspark.sql import types as T
    base = {f.name: f for f in SCHEMAS["app_events"].fields}
    fields = [base[c] for c in CLEAN_COLUMNS if c in base]
    fields += [T.StructField("late", T.BooleanType()), T.StructField("day", T.DateType())]
    return T.StructType(fields)


def app_events_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the app log into a day-partitioned table with a quarantine beside it."""
    out_dir = out_dir or scratch_path(spark, "app_events_clean")
    return ingest_app_log(spark, read_table(spark, data_dir, "app_events"), out_dir,
                          out_dir.rstrip("/") + "_quarantine")


def export_roundtrip(spark: SparkSession, clean: DataFrame, path: str, fmt: str = "parquet",
                     overwrite: bool = False) -> DataFrame:
    """Export ``clean`` partitioned by day in ``fmt``, read it back, count rows per day.

    An existing target fails unless ``overwrite`` is asked for. The read uses the
    declared schema, so text formats come back with the same types.
    """
    write_table(clean, path, fmt, partition_by=("day",), mode="overwrite" if overwrite else "error")
    back = load_table(spark, path, fmt, _clean_schema())
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))


def events_export_roundtrip(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                            path: str | None = None) -> DataFrame:
    """Export the clean log and count what reads back per day."""
    clean = clean_log(read_table(spark, data_dir, "app_events")).where(
        F.col("event_name").isin(*EVENT_NAMES)).select(*CLEAN_COLUMNS)
    return export_roundtrip(spark, clean, path or scratch_path(spark, f"export_{fmt}"), fmt)


# --- Funnel, users and channels ---------------------------------------------

def app_events_clustered(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 64) -> DataFrame:
    """Export the log sorted by city and time, so that reports on a city's period read few files.

    Writes one row per event to ``out_dir`` and returns what each file covers.
    """
    log = app_log(spark, data_dir).dropDuplicates(["event_id"]).select(
        "event_id", "user_id", "event_ts", "name", F.col("city_key").alias("city"), "rest_id", "order_id", "revenue", "commission")
    by = ("city", "event_ts")
    path = write_clustered(log, out_dir or scratch_path(spark, "app_events_clustered"), by, files)
    return file_ranges(load_table(spark, path, schema=log.schema), by)


def app_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching each funnel step per day with step-to-step conversion."""
    ev = app_log(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = ev.groupBy("day", "user_id").agg(
        *[F.max((F.col("name") == s).cast("int")).alias(s) for s in FUNNEL_STEPS])
    per_day = per_user.groupBy("day").agg(*[F.sum(s).alias(s) for s in FUNNEL_STEPS])
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("step"),
                               F.col(s).cast("long").alias("users"),
                               (F.col(FUNNEL_STEPS[i - 1]) if i else F.lit(None)).cast("long")
                               .alias("prev"))
                      for i, s in enumerate(FUNNEL_STEPS)])
    rows = per_day.select("day", F.col(FUNNEL_STEPS[0]).alias("__first"),
                          F.explode(steps).alias("s"))
    return rows.select(
        "day", "s.step", "s.users",
        F.try_divide(F.col("s.users").cast("double"), F.col("__first").cast("double"))
        .alias("share_of_first"),
        F.when(F.col("s.prev") > 0, F.col("s.users") / F.col("s.prev")).alias("share_of_previous"))


def _user_profile(ev: DataFrame) -> DataFrame:
    """Per known user: first event (by time, then id) with its source, month and city."""
    first = M.first_activity(ev, "user_id", "event_ts", "event_id", carry=("source", "city_key"))
    totals = _facts(ev).groupBy("user_id").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("commission").alias("commission"))
    return first.join(totals, "user_id", "left")


def ltv_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and commission per user by first-touch channel and cohort month."""
    prof = _user_profile(app_log(spark, data_dir)).withColumn("cohort",
                                                              F.trunc("event_ts", "month"))
    zero = F.lit(0).cast("decimal(28,2)")
    agg = (prof.groupBy("source", "cohort")
           .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("orders") > 0).alias("buyers"),
                F.coalesce(F.sum("revenue"), zero).cast("decimal(28,2)").alias("revenue"),
                F.coalesce(F.sum("commission"), zero).cast("decimal(28,2)").alias("commission")))
    return agg.select("source", "cohort", "users", "buyers", "revenue", "commission",
                      (F.col("revenue").cast("double") / F.col("users")).alias("ltv"),
                      (F.col("commission").cast("double") / F.col("users"))
                      .alias("commission_per_user"))


def channel_ltv_to_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission earned from each channel's new users of a month against what the channel cost."""
    users = (_user_profile(app_log(spark, data_dir))
             .groupBy(canonical_token("source").alias("source"), F.trunc("event_ts", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("users"), F.sum("commission").alias("commission")))
    spend = (read_table(spark, data_dir, "ad_spend").dropDuplicates(["spend_id"])
             .groupBy(canonical_token("source").alias("source"), F.trunc("day", "month").alias("month"))
             .agg(F.coalesce(F.sum("cost"), F.lit(0)).alias("spend")))
    # Stacked, not joined: either side may lack a channel and month.
    both = (users.unionByName(spend, allowMissingColumns=True).groupBy("source", "month")
            .agg(F.coalesce(F.sum("users"), F.lit(0)).alias("users"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("spend", "commission")]))
    per_user = lambda c: F.try_divide(F.col(c).cast("double"), F.col("users").cast("double"))
    return (both.withColumns({"cac": per_user("spend"), "commission_per_user": per_user("commission")})
            .withColumn("ltv_to_cac", F.try_divide("commission_per_user", "cac")))


def buyer_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first-time buyers ordering again in each later week (Monday weeks)."""
    ev = app_log(spark, data_dir)
    facts = _facts(ev)
    weeks = (facts.where(F.col("orders") > 0)
             .select("user_id", F.date_trunc("week", "day").cast("date").alias("week"))
             .distinct())
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort"))
    last = facts.agg(F.date_trunc("week", F.max("day")).cast("date").alias("__last"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("buyers"))
    grid = (attach_global(sizes, last)
            .withColumn("__max_age", (F.datediff("__last", "cohort") / 7).cast("int"))
            .where(F.col("__max_age") >= 1)
            .withColumn("age", F.explode(F.sequence(F.lit(1), F.col("__max_age")))))
    repeats = (weeks.join(cohort, "user_id")
               .withColumn("age", (F.datediff("week", "cohort") / 7).cast("int"))
               .where(F.col("age") >= 1)
               .groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("repeat_buyers")))
    out = grid.join(repeats, ["cohort", "age"], "left")
    return out.select("cohort", F.col("age").cast("int").alias("age"), "buyers",
                      F.coalesce("repeat_buyers", F.lit(0)).cast("long").alias("repeat_buyers"),
                      (F.coalesce("repeat_buyers", F.lit(0)) / F.col("buyers")).alias("rate"))


def city_conversion_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of ordering users against all other cities, Holm-adjusted."""
    prof = _user_profile(app_log(spark, data_dir)).where(F.col("city_key").isNotNull())
    per_city = (prof.groupBy(F.col("city_key").alias("city"))
                .agg(F.count(F.lit(1)).alias("users"),
                     F.count_if(F.col("orders") > 0).alias("buyers")))
    totals = per_city.agg(F.sum("users").alias("__n"), F.sum("buyers").alias("__b"))
    t = attach_global(per_city, totals)
    n_rest = F.col("__n") - F.col("users")
    p_city = F.col("buyers") / F.col("users")
    p_rest = F.try_divide((F.col("__b") - F.col("buyers")).cast("double"), n_rest.cast("double"))
    pp = F.col("__b") / F.col("__n")
    se = F.sqrt(pp * (1 - pp) * (1.0 / F.col("users") + F.try_divide(F.lit(1.0), n_rest)))
    z = F.when((pp > 0) & (pp < 1) & (n_rest > 0), (p_city - p_rest) / se)
    out = (t.select("city", "users", "buyers", p_city.alias("p_city"), p_rest.alias("p_rest"),
                    z.alias("z"))
            .withColumn("p_value", normal_p_two_sided("z")))
    return holm_adjust(out, "p_value", "p_holm")


def heavy_users_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most active users (ties at the cut kept) with their shares."""
    per_user = (_facts(app_log(spark, data_dir), event_id=True).groupBy("user_id")
                .agg(F.sum("events").alias("n_events"), F.sum("orders").alias("orders"),
                     F.count(F.lit(1)).alias("active_days")))
    total = per_user.agg(F.sum("n_events").alias("__all"))
    ranked = top_k(per_user, [F.col("n_events").desc()], 20)
    return (attach_global(ranked, total)
            .select("user_id", "n_events", (F.col("n_events") / F.col("__all")).alias("share_events"),
                    "orders", "active_days", F.col("rank").cast("int").alias("rank")))


def device_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users by device type within each source channel, NULLs included."""
    ev = app_log(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = ev.groupBy("source", "device_type", "user_id").agg(
        F.count_distinct("event_id").alias("__ev"))
    cells = per_user.groupBy("source", "device_type").agg(
        F.sum("__ev").alias("n_events"), F.count(F.lit(1)).alias("n_users"))
    w = Window.partitionBy("source")
    return cells.select("source", "device_type", "n_events", "n_users",
                        (F.col("n_events") / F.sum("n_events").over(w)).alias("share_events"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of each city with its event count and canonical flag."""
    raw = read_table(spark, data_dir, "app_events").select("event_id", "city")
    per_raw = (raw.groupBy(F.col("city").alias("raw_city"))
               .agg(F.count_distinct("event_id").alias("n_events"))
               .withColumn("canonical", canonical_text("raw_city")))
    w = Window.partitionBy("canonical").orderBy(F.col("n_events").desc(),
                                                F.col("raw_city").asc_nulls_first())
    return (per_raw.withColumn("__top", F.first("raw_city").over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("raw_city", "canonical", "n_events",
                    F.col("raw_city").eqNullSafe(F.col("__top")).alias("is_canonical_form")))


def events_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids stored more than once, whether the copies are identical, their day.

    Rows are compared through two independent 64- and 32-bit hashes of all
    columns, so the shuffle carries a few numbers per row, not whole rows. A
    hash skips NULLs, so which columns are NULL is hashed as well.
    """
    raw = read_table(spark, data_dir, "app_events")
    cols = [x for c in raw.columns for x in (F.col(c), F.col(c).isNull())]
    row = F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))
    per_id = (raw.groupBy("event_id")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("__lo"),
                   F.max(row).alias("__hi"),
                   F.min(F.struct("received_ts", "event_ts")).alias("__first"))
              .where(F.col("n_rows") > 1))
    return per_id.select("event_id", "n_rows", (F.col("__lo") == F.col("__hi")).alias("identical"),
                         F.to_date("__first.event_ts").alias("event_day"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag per event day: late share, maximum and exact 99th percentile."""
    raw = read_table(spark, data_dir, "app_events").select("event_id", "event_ts", "received_ts")
    ev = (raw.dropDuplicates(["event_id"])
          .select(F.to_date("event_ts").alias("day"),
                  # A difference of timestamps without zone, so a session's clock change doesn't count.
                  (F.col("received_ts") - F.col("event_ts")).cast("interval second")
                  .cast("decimal(18,6)").cast("double").alias("lag")))
    per_day = ev.groupBy("day").agg(F.count(F.lit(1)).alias("n_events"),
                                    F.count_if(F.col("lag") > 3600).alias("n_late"),
                                    F.max("lag").alias("max_lag_s"))
    p99 = exact_percentiles_wide(ev, "lag", {"p99_lag_s": 0.99}, ["day"])
    return (null_safe_join(per_day, p99, ["day"], "left")
            .select("day", "n_events", "n_late",
                    (F.col("n_late") / F.col("n_events")).alias("share_late"),
                    "max_lag_s", "p99_lag_s"))


# --- Test design from history ------------------------------------------------

ALPHA, POWER = 0.05, 0.8


def _user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_facts(app_log(spark, data_dir)).groupBy("user_id")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))


def order_sample_size(spark: SparkSession, data_dir: str,
                      deltas: tuple[float, ...] = (0.01, 0.02, 0.05)) -> DataFrame:
    """Users per group to detect absolute lifts in the share of ordering users."""
    base = _user_history(spark, data_dir).agg(
        (F.count_if(F.col("orders") > 0) / F.count(F.lit(1))).alias("p0"))
    za, zb = normal_quantile(1 - ALPHA / 2), normal_quantile(POWER)
    rows = base.select("p0", F.explode(F.array(*[F.lit(float(d)) for d in deltas])).alias("delta"))
    p0, p1 = F.col("p0"), F.col("p0") + F.col("delta")
    pbar = (p0 + p1) / 2
    n = ((F.lit(za) * F.sqrt(2 * pbar * (1 - pbar))
          + F.lit(zb) * F.sqrt(p0 * (1 - p0) + p1 * (1 - p1))) ** 2) / (F.col("delta") ** 2)
    valid = (p0 > 0) & (p0 < 1) & (p1 > 0) & (p1 < 1)
    n_per = F.when(valid, F.ceil(n)).cast("long")
    return rows.select("delta", "p0", p1.alias("p1"), n_per.alias("n_per_group"),
                       (n_per * 2).alias("n_total"))


def revenue_sample_size(spark: SparkSession, data_dir: str,
                        effects: tuple[float, ...] = (0.05, 0.10)) -> DataFrame:
    """Users per group to detect relative lifts in revenue per user."""
    hist = _user_history(spark, data_dir).select(
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("rev"))
    base = hist.agg(F.avg("rev").alias("mean"), F.stddev_samp("rev").alias("sigma"))
    za, zb = normal_quantile(1 - ALPHA / 2), normal_quantile(POWER)
    rows = base.select("mean", "sigma",
                       F.explode(F.array(*[F.lit(float(e)) for e in effects])).alias("effect"))
    delta = F.col("effect") * F.col("mean")
    n = F.lit(2 * (za + zb) ** 2) * F.col("sigma") ** 2 / delta ** 2
    n_per = F.when(delta != 0, F.ceil(n)).cast("long")
    return rows.select("effect", "mean", "sigma", delta.alias("delta"),
                       n_per.alias("n_per_group"), (n_per * 2).alias("n_total"))


def aa_test_simulation(spark: SparkSession, data_dir: str, splits: int = 1000) -> DataFrame:
    """False alarms of the revenue test when past users are split at random ``splits`` times.

    Each user's revenue is dealt to a group of every split and summed up where
    it lies, so only one row per task and split is shuffled.
    """
    users = _user_history(spark, data_dir).select(
        "user_id", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("rev"))
    dealt = users.select("user_id", "rev", F.explode(F.sequence(F.lit(1), F.lit(splits))).alias("split"))
    _, grp = X.group_of(F.col("user_id"), F.concat(F.lit("aa_"), F.col("split").cast("string")), {"A": 0.5, "B": 0.5})
    stats = dealt.withColumn("grp", grp).groupBy("split").agg(*[
        agg(F.when(F.col("grp") == g, F.col("rev"))).alias(f"{name}_{g.lower()}")
        for name, agg in (("n", F.count), ("mean", F.avg), ("var", F.var_samp)) for g in ("A", "B")])
    t, dof = X.welch_t(*[F.col(f"{c}_{g}") for g in ("a", "b") for c in ("n", "mean", "var")])
    tested = (stats.withColumns({"t": t, "df": dof}).withColumn("p_value", t_p_two_sided("t", "df"))
              .withColumn("significant", F.col("p_value") < ALPHA))
    every = Window.partitionBy(F.lit(0))  # one row per split
    return tested.select("split", "n_a", "n_b", "mean_a", "mean_b", "p_value", "significant",
                         F.avg(F.col("significant").cast("int")).over(every).alias("false_alarm_rate"))


def test_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of traffic to reach each planned sample, naively and in distinct users."""
    designs = (order_sample_size(spark, data_dir)
               .select(F.lit("conversion").alias("metric"), F.col("delta").alias("effect"),
                       "n_total")
               .unionByName(revenue_sample_size(spark, data_dir)
                            .select(F.lit("revenue").alias("metric"), "effect", "n_total")))
    daily = dau(spark, data_dir)
    mean_dau = daily.agg(F.avg("dau").alias("__m"), F.min("day").alias("__first"))
    firsts = (_active_days(spark, data_dir).groupBy("user_id").agg(F.min("day").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("__new")))
    cum = firsts.select("day", F.sum("__new").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"))
    # designs is a handful of rows, so the range join against the day series is
    # a broadcast nested loop over that handful.
    reach = (F.broadcast(designs).join(cum, F.col("__cum") >= F.col("n_total"))
             .groupBy("metric", "effect").agg(F.min("day").alias("__reach")))
    out = null_safe_join(designs, reach, ["metric", "effect"], "left")
    out = attach_global(out, mean_dau)
    return out.select(
        "metric", "effect", "n_total",
        F.ceil(F.col("n_total") / F.col("__m")).cast("long").alias("days_naive"),
        F.when(F.col("n_total").isNotNull(),
               F.datediff("__reach", "__first") + 1).cast("long").alias("days_unique"))


def similar_restaurants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` restaurants that share most customers with each restaurant.

    Similarity is the share of the two restaurants' customers that ordered at both.
    """
    visits = (app_log(spark, data_dir).where(F.col("is_order") & F.col("user_id").isNotNull() & F.col("rest_id").isNotNull())
              .select("user_id", "rest_id"))
    shared = shared_members(visits, "user_id", "rest_id")
    top = top_k(shared, [F.col("similarity").desc(), F.col("other").asc()], k, by=("rest_id",), ties="row_number")
    return top.select("rest_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("similar_rest_id"), "common", "similarity")
