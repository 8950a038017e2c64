"""Jobs for the online shop's experiments and the reading service's hypothesis test.

The recommender test enrols new users; a unit is a registered user placed in
exactly one group of that test. Events count for a unit from its registration
until fourteen days later. Group names compare trimmed and upper-cased.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.stats import chi2_p_upper, holm_adjust, t_p_two_sided
from loupe.functions.text import strip_space
from loupe.operators import combine
from loupe.operators import experiments as X
from loupe.operators.keys import attach_global
from loupe.operators.quantiles import exact_percentiles_wide
from loupe.operators.resampling import resampled_sums
from loupe.session import scratch_path
from loupe.sources.io import write_table
from loupe.sources.published import publish
from loupe.sources.tables import read_table

TEST = "recommender_system_test"
OTHER_TEST = "interface_eu_test"
CONTROL, TREATMENT = "A", "B"
HORIZON_DAYS = 14
PERIOD = (date(2024, 12, 7), date(2025, 1, 4))
REGISTRATION_CUTOFF = date(2024, 12, 22)
PLANNED_EU_SHARE = 0.15
FUNNEL = ("login", "product_page", "product_cart", "purchase")
UNIT_METRICS = ("n_events", "viewed", "carted", "purchased", "n_purchases", "revenue")


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test participation rows with normalised group names."""
    return read_table(spark, data_dir, "test_participants").withColumn(
        "grp", F.upper(strip_space("grp")))


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users in exactly one group of the test, with their attributes."""
    p = participants(spark, data_dir)
    mine = (p.where(F.col("test_name") == TEST).groupBy("user_id")
            .agg(F.count_distinct("grp").alias("__g"), F.max("grp").alias("grp"))
            .where(F.col("__g") == 1).drop("__g"))
    other = (p.where(F.col("test_name") == OTHER_TEST).select("user_id").distinct()
             .withColumn("in_other_test", F.lit(True)))
    users = read_table(spark, data_dir, "test_users")
    return (mine.join(users, "user_id")
            .join(other, "user_id", "left")
            .withColumn("in_other_test", F.coalesce("in_other_test", F.lit(False))))


def attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit with its events inside the horizon; one NULL-event row if it has none."""
    return combine.attribute_events(units(spark, data_dir), read_table(spark, data_dir, "test_events"),
                                    "user_id", "first_date", "event_ts", HORIZON_DAYS)


def attribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with their attributed events (NULL event columns for units without any)."""
    return attributed(spark, data_dir).select("user_id", "grp", "first_date", "event_ts",
                                              "event_name", "details")


def _unit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    a = attributed(spark, data_dir)
    has = lambda name: F.coalesce(F.max(F.col("event_name") == name), F.lit(False))
    return a.groupBy("user_id", "grp", "in_other_test", "first_date").agg(
        F.count("event_ts").alias("n_events"), has("login").alias("login"),
        has("product_page").alias("viewed"), has("product_cart").alias("carted"),
        has("purchase").alias("purchased"),
        F.count_if(F.col("event_name") == "purchase").alias("n_purchases"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.col("details"))),
                   F.lit(0.0)).alias("revenue"),
        F.min(F.when(F.col("event_name") == "purchase", F.to_date("event_ts")))
        .alias("first_purchase_day"))


def unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of outcome metrics per unit, zeros for units without events."""
    return _unit_table(spark, data_dir).select(
        "user_id", "grp", "n_events", "viewed", "carted", "purchased", "n_purchases", "revenue",
        "in_other_test")


def _funnel(t: DataFrame) -> DataFrame:
    flags = {"login": "login", "product_page": "viewed", "product_cart": "carted",
             "purchase": "purchased"}
    per_grp = t.groupBy("grp").agg(F.count(F.lit(1)).alias("units"),
                                   *[F.count_if(F.col(c)).alias(s) for s, c in flags.items()])
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("users"),
                               (F.col(FUNNEL[i - 1]) if i else F.lit(None)).cast("long")
                               .alias("prev")) for i, s in enumerate(FUNNEL)])
    return per_grp.select("grp", "units", F.explode(steps).alias("s")).select(
        "grp", "s.step", "s.users", "units", "s.prev")


def funnel_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units reaching each step within the horizon, per group."""
    f = _funnel(_unit_table(spark, data_dir))
    return f.select("grp", "step", "users", "units",
                    (F.col("users") / F.col("units")).alias("share_of_units"),
                    F.when(F.col("prev") > 0, F.col("users") / F.col("prev"))
                    .alias("share_of_previous"))


def _side_by_side(t: DataFrame) -> DataFrame:
    stats = X.group_stats(t, "grp", UNIT_METRICS)
    return X.against_control(stats, CONTROL, TREATMENT)


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group means per unit metric with difference and lift against control."""
    s = _side_by_side(_unit_table(spark, data_dir))
    diff = F.col("mean_b") - F.col("mean_a")
    return s.select("metric", "n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b",
                    diff.alias("diff"),
                    F.when(F.col("mean_a") != 0, diff / F.col("mean_a")).alias("lift"))


def revenue_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and Student t-tests of revenue and events per unit."""
    s = _side_by_side(_unit_table(spark, data_dir)).where(F.col("metric").isin("revenue", "n_events"))
    return X.t_tests(s).select("metric", "method", "t", "df", "p_value")


def funnel_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test per funnel step."""
    return _funnel_z(_unit_table(spark, data_dir))


def _funnel_z(t: DataFrame) -> DataFrame:
    f = _funnel(t)
    wide = f.groupBy("step").agg(
        *[F.max(F.when(F.col("grp") == g, F.col(c))).alias(f"{c}_{s}")
          for g, s in ((CONTROL, "a"), (TREATMENT, "b")) for c in ("users", "units")])
    z = X.two_proportion_z(F.col("users_a"), F.col("units_a"), F.col("users_b"), F.col("units_b"))
    return wide.select("step", *[c.alias(k) for k, c in z.items()])


def ab_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects, raw and Holm-adjusted p-values, significance and validity flags.

    The unit table is computed once and stored, as several tests read it.
    """
    path = write_table(_unit_table(spark, data_dir), scratch_path(spark, "units"))
    t = spark.read.parquet(path)
    steps = _funnel_z(t).select(
        F.col("step").alias("metric"), F.col("diff").alias("effect"), "p_value")
    side = _side_by_side(t).where(F.col("metric") == "revenue")
    rev = X.t_tests(side, ("welch",)).join(side, "metric").select(
        "metric", (F.col("mean_b") - F.col("mean_a")).alias("effect"), "p_value")
    rows = holm_adjust(steps.unionByName(rev), "p_value", "p_holm")
    split = (split_balance(spark, data_dir).where(F.col("test_name") == TEST)
             .agg(F.coalesce(~F.max("flagged"), F.lit(True)).alias("split_ok")))
    overlap = (group_overlap(spark, data_dir)
               .where((F.col("scope") == "group") & (F.col("test_name") == TEST))
               .agg((F.count(F.lit(1)) == 0).alias("overlap_free")))
    out = attach_global(attach_global(rows, split), overlap)
    return out.select("metric", "effect", "p_value", "p_holm",
                      (F.col("p_holm") < 0.05).alias("significant"), "split_ok", "overlap_free")


def revenue_bootstrap_ci(spark: SparkSession, data_dir: str, resamples: int = 10_000) -> DataFrame:
    """The test's effect on revenue per user and on order value, with 95% bootstrap intervals.

    Each group is drawn anew ``resamples`` times, so no shape of the revenue distribution is assumed.
    """
    sums = ["units", "revenue", "n_purchases"]
    t = publish(_unit_table(spark, data_dir).where(F.col("grp").isin(CONTROL, TREATMENT))
                .select("user_id", "grp", F.lit(1.0).alias("units"), "revenue", F.col("n_purchases").cast("double").alias("n_purchases")),
                None, "units")
    observed = t.groupBy("grp").agg(F.lit(-1).alias("resample"), *[F.sum(c).alias(c) for c in sums])
    both = observed.unionByName(resampled_sums(t, "user_id", "grp", sums, resamples)).groupBy("resample").agg(*[
        F.max(F.when(F.col("grp") == g, F.col(c))).alias(f"{c}_{s}") for c in sums for g, s in ((CONTROL, "a"), (TREATMENT, "b"))])
    real, units = F.col("resample") < 0, lambda s: F.coalesce(F.max(f"units_{s}"), F.lit(0)).cast("long").alias(f"n_{s}")
    metrics = {}
    for name, per in (("revenue_per_user", "units"), ("order_value", "n_purchases")):
        effect = F.try_divide("revenue_b", f"{per}_b") - F.try_divide("revenue_a", f"{per}_a")
        drawn = F.percentile(F.when(~real, effect), F.array(F.lit(0.025), F.lit(0.975)))
        metrics[name] = F.struct(F.lit(name).alias("metric"), F.max(F.when(real, effect)).alias("effect"), drawn.alias("ci"))
    out = both.agg(units("a"), units("b"), F.array(*metrics.values()).alias("m")).select("n_a", "n_b", F.explode("m").alias("m"))
    low, high = F.col("m.ci")[0], F.col("m.ci")[1]
    return out.select("m.metric", "n_a", "n_b", "m.effect", low.alias("ci_low"), high.alias("ci_high"),
                      ((low > 0) | (high < 0)).alias("significant"))


def events_per_user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of attributed events per unit in each group."""
    t = _unit_table(spark, data_dir)
    stats = t.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("n_events").alias("mean"),
        F.stddev_samp("n_events").alias("std"), F.min("n_events").alias("min"),
        F.max("n_events").alias("max"),
        F.avg((F.col("n_events") == 0).cast("double")).alias("share_zero"))
    q = exact_percentiles_wide(t, "n_events", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["grp"])
    return stats.join(q, "grp").select("grp", "n", "mean", "std", "min", "q1", "median", "q3",
                                       "max", "share_zero")


def daily_events_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed events and active units per day, group and event name."""
    a = attributed(spark, data_dir).where(F.col("event_ts").isNotNull())
    return a.groupBy(F.to_date("event_ts").alias("day"), "grp", "event_name").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"))


def assign_groups(spark: SparkSession, data_dir: str,
                  experiment: str = "video_player_test") -> DataFrame:
    """Reproducible 50/50 assignment of registered users to a named experiment."""
    users = read_table(spark, data_dir, "test_users").select("user_id")
    return X.assign_groups(users, "user_id", experiment, {CONTROL: 0.5, TREATMENT: 0.5})


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test's group sizes against an even split, with a chi-square test."""
    return X.split_balance(participants(spark, data_dir), "test_name", "user_id", "grp",
                           {CONTROL: 0.5, TREATMENT: 0.5})


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in both groups of one test, and users in more than one test."""
    p = participants(spark, data_dir)
    in_groups = (p.groupBy("test_name", "user_id")
                 .agg(F.sort_array(F.collect_set("grp")).alias("groups"),
                      F.count(F.lit(1)).alias("n_rows"))
                 .where(F.size("groups") > 1)
                 .select(F.lit("group").alias("scope"), "test_name", "user_id", "groups", "n_rows"))
    in_tests = (p.groupBy("user_id")
                .agg(F.sort_array(F.collect_set("test_name")).alias("groups"),
                     F.count(F.lit(1)).alias("n_rows"))
                .where(F.size("groups") > 1)
                .select(F.lit("test").alias("scope"), F.lit(None).cast("string").alias("test_name"),
                        "user_id", "groups", "n_rows"))
    return in_groups.unionByName(in_tests)


def group_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and device shares per group with chi-square; registration-day balance."""
    u = units(spark, data_dir)
    parts = []
    for attr in ("region", "device"):
        t = X.share_table(u, "grp", attr, CONTROL, TREATMENT)
        stats = t.agg(F.sum("__contrib").alias("chi2"), F.count(F.lit(1)).alias("__levels"))
        stats = stats.withColumn("p_value", chi2_p_upper("chi2", F.col("__levels") - 1))
        parts.append(attach_global(t, stats).select(
            F.lit(attr).alias("attribute"), "level", "share_a", "share_b", "chi2", "p_value",
            F.coalesce(F.col("p_value") < 0.001, F.lit(False)).alias("flagged")))
    day = u.withColumn("reg_day", F.datediff(F.to_date("first_date"), F.lit(PERIOD[0])))
    m = day.agg(*[F.avg(F.when(F.col("grp") == g, F.col("reg_day"))).alias(f"m_{s}")
                  for g, s in ((CONTROL, "a"), (TREATMENT, "b"))],
                *[F.var_samp(F.when(F.col("grp") == g, F.col("reg_day"))).alias(f"v_{s}")
                  for g, s in ((CONTROL, "a"), (TREATMENT, "b"))])
    smd = X.standardised_difference(F.col("m_a"), F.col("v_a"), F.col("m_b"), F.col("v_b"))
    parts.append(m.select(F.lit("reg_day").alias("attribute"),
                          F.lit(None).cast("string").alias("level"),
                          F.col("m_a").alias("share_a"), F.col("m_b").alias("share_b"),
                          smd.alias("chi2"), F.lit(None).cast("double").alias("p_value"),
                          (F.abs(smd) > 0.1).alias("flagged")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ab_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cumulative enrolment, conversion and split share per group."""
    t = _unit_table(spark, data_dir)
    enrol = t.groupBy("grp", F.to_date("first_date").alias("day")).agg(
        F.count(F.lit(1)).alias("__enrol"))
    conv = (t.where(F.col("first_purchase_day").isNotNull())
            .groupBy("grp", F.col("first_purchase_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("__conv")))
    groups = t.select("grp").distinct()
    # Days before the window still count towards the running totals.
    events = (enrol.join(conv, ["grp", "day"], "full")
              .select("grp", "day", F.coalesce("__enrol", F.lit(0)).alias("__enrol"),
                      F.coalesce("__conv", F.lit(0)).alias("__conv")))
    grid = groups.select("grp", F.explode(F.sequence(F.lit(PERIOD[0]), F.lit(PERIOD[1])))
                         .alias("day"), F.lit(0).alias("__enrol"), F.lit(0).alias("__conv"))
    allrows = (grid.unionByName(events).groupBy("grp", "day")
               .agg(F.sum("__enrol").alias("__enrol"), F.sum("__conv").alias("__conv")))
    w = Window.partitionBy("grp").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = (allrows.withColumn("enrolled", F.sum("__enrol").over(w).cast("long"))
                  .withColumn("converted", F.sum("__conv").over(w).cast("long"))
                  .where(F.col("day").between(F.lit(PERIOD[0]), F.lit(PERIOD[1]))))
    share = F.col("enrolled") / F.sum("enrolled").over(Window.partitionBy("day"))
    return cum.select("day", "grp", "enrolled", "converted",
                      F.when(F.col("enrolled") > 0, F.col("converted") / F.col("enrolled"))
                      .alias("conversion"),
                      F.when(F.sum("enrolled").over(Window.partitionBy("day")) > 0, share)
                      .alias("share"))


def _regions_include(regions: F.Column, region: str) -> F.Column:
    entries = F.transform(F.split(regions, ","), lambda e: F.lower(strip_space(e)))
    return F.array_contains(entries, region.lower())


def promo_overlap(spark: SparkSession, data_dir: str, start: date = PERIOD[0],
                  end: date = PERIOD[1], region: str = "EU") -> DataFrame:
    """Campaigns in ``region`` whose inclusive dates share a day with [start, end]."""
    promo = read_table(spark, data_dir, "promo_calendar")
    lo, hi = F.greatest("start_dt", F.lit(start)), F.least("finish_dt", F.lit(end))
    return (promo.where(_regions_include(F.col("regions"), region) & (lo <= hi))
            .select("name", "start_dt", "finish_dt",
                    (F.datediff(hi, lo) + 1).cast("int").alias("overlap_days")))


def sequential_ab_monitor(spark: SparkSession, data_dir: str, planned_units: int | None = None,
                          alpha: float = 0.05) -> DataFrame:
    """Daily cumulative test of conversion against a bound that spends ``alpha`` over the test.

    A unit counts once its fourteen days are over. The bounds let the test stop
    on the first day that crosses one, at the planned overall error rate.
    """
    final = F.date_add(F.to_date("first_date"), HORIZON_DAYS).alias("day")
    new = _unit_table(spark, data_dir).groupBy(final).agg(*[
        agg for g, s in ((CONTROL, "a"), (TREATMENT, "b")) for agg in (
            F.count_if(F.col("grp") == g).alias(f"n_{s}"),
            F.count_if((F.col("grp") == g) & F.col("purchased")).alias(f"buyers_{s}"))])
    counts = ("n_a", "n_b", "buyers_a", "buyers_b")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    days = new.select("day", *[F.sum(c).over(so_far).alias(c) for c in counts])
    z = X.two_proportion_z(F.col("buyers_a"), F.col("n_a"), F.col("buyers_b"), F.col("n_b"))["z"]
    both = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    rows = days.withColumn("z", F.when(both, z)).orderBy("day").collect()
    total = planned_units or (rows[-1].n_a + rows[-1].n_b if rows else 1)
    shares = [(r.n_a + r.n_b) / total for r in rows]
    out, stopped = [], False
    for r, f, (spent, bound) in zip(rows, shares, X.spending_bounds(shares, alpha)):
        stopped = stopped or (bound is not None and r.z is not None and abs(r.z) >= bound)
        out.append((r.day, *[r[c] for c in counts], f, r.z, spent, bound, stopped))
    return spark.createDataFrame(out, "day DATE, n_a LONG, n_b LONG, buyers_a LONG, buyers_b LONG, f DOUBLE, "
                                      "z DOUBLE, alpha_spent DOUBLE, bound DOUBLE, stop BOOLEAN")


def concurrent_test_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of each group by the units' group in the concurrent test, with a test of independence."""
    other = (participants(spark, data_dir).where(F.col("test_name") == OTHER_TEST).groupBy("user_id")
             .agg(F.when(F.count_distinct("grp") > 1, "both").otherwise(F.max("grp")).alias("other_grp")))
    cells = (_unit_table(spark, data_dir).join(other, "user_id", "left")
             .withColumn("other_grp", F.coalesce("other_grp", F.lit("none"))).groupBy("other_grp"))
    # From here on there are two rows for each group of the other test.
    per_grp = [F.struct(F.lit(g).alias("grp"), F.count_if(F.col("grp") == g).alias("units"),
                        F.avg(F.when(F.col("grp") == g, F.col("purchased").cast("int"))).alias("conversion"),
                        F.avg(F.when(F.col("grp") == g, F.col("revenue"))).alias("revenue_per_unit"))
               for g in (CONTROL, TREATMENT)]
    rows = cells.agg(F.array(*per_grp).alias("g")).select("other_grp", F.explode("g").alias("g")).select("other_grp", "g.*")
    total = lambda *by: F.sum("units").over(Window.partitionBy(*by or [F.lit(0)]))
    rows = rows.withColumns({"__grp": total("grp"), "__expected": F.try_divide(total("grp") * total("other_grp"), total())})
    every = Window.partitionBy(F.lit(0))
    rows = rows.withColumns({
        "__chi2": F.sum(F.try_divide((F.col("units") - F.col("__expected")) ** 2, F.col("__expected"))).over(every),
        "__dof": F.count(F.lit(1)).over(every) / 2 - 1, "__least": F.min("__grp").over(every)})
    rows = rows.withColumn("chi2", F.when((F.col("__dof") > 0) & (F.col("__least") > 0), F.col("__chi2")))
    rows = rows.withColumn("p_value", F.when(F.col("chi2").isNotNull(), chi2_p_upper("chi2", "__dof")))
    return rows.select("grp", "other_grp", "units", F.try_divide("units", "__grp").alias("share"), "conversion",
                       "revenue_per_unit", "chi2", "p_value", (F.col("p_value") < 0.001).alias("flagged"))


def participant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test audience against its plan: region, window, overlaps and unknown users."""
    p = participants(spark, data_dir)
    mine = p.where(F.col("test_name") == TEST)
    per_user = mine.groupBy("user_id").agg(F.count_distinct("grp").alias("__groups"))
    other = p.where(F.col("test_name") == OTHER_TEST).select("user_id").distinct() \
        .withColumn("__other", F.lit(True))
    users = read_table(spark, data_dir, "test_users")
    audience = (per_user.join(users.withColumn("__known", F.lit(True)), "user_id", "left")
                .join(other, "user_id", "left"))
    known = F.col("__known").isNotNull()
    checks = audience.agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_if(~known).alias("unknown_users"),
        F.count_if(known & (F.col("region") != "EU")).alias("non_eu"),
        F.count_if(known & (F.to_date("first_date") >= F.lit(REGISTRATION_CUTOFF)))
        .alias("late_registered"),
        F.count_if(F.col("__groups") > 1).alias("both_groups"),
        F.count_if(F.col("__other").isNotNull()).alias("in_other_test"),
        F.count_if(known & (F.col("region") == "EU")).alias("__eu_in"))
    eu_pool = users.where((F.col("region") == "EU")
                          & (F.to_date("first_date") < F.lit(REGISTRATION_CUTOFF))) \
        .agg(F.count(F.lit(1)).alias("__eu_pool"))
    promos = promo_overlap(spark, data_dir).agg(F.count(F.lit(1)).alias("promo_overlaps"))
    row = attach_global(attach_global(checks, eu_pool), promos).withColumn(
        "eu_share", F.try_divide(F.col("__eu_in").cast("double"), F.col("__eu_pool").cast("double")))
    names = ["participants", "unknown_users", "non_eu", "late_registered", "both_groups",
             "in_other_test", "eu_share", "promo_overlaps"]
    items = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("double").alias("value"))
                      for n in names])
    return row.select(F.explode(items).alias("c")).select("c.check", "c.value")


def reading_hours_hypothesis(spark: SparkSession, data_dir: str,
                             city_a: str = "Verhnegorsk", city_b: str = "Novolinsk") -> DataFrame:
    """Welch test of reading time between two cities; users seen in both are excluded."""
    rows = read_table(spark, data_dir, "reading_activity").distinct()
    per_user = rows.groupBy("user_id").agg(
        F.count_distinct("city").alias("__cities"), F.max("city").alias("city"),
        F.sum("hours").alias("hours"), F.count("hours").alias("__with_hours"))
    excluded = per_user.agg(F.count_if(F.col("__cities") > 1).alias("n_excluded"))
    kept = per_user.where((F.col("__cities") == 1) & (F.col("__with_hours") > 0))
    stats = kept.agg(*[agg for s, c in (("a", city_a), ("b", city_b)) for agg in (
        F.count(F.when(F.col("city") == c, F.col("hours"))).alias(f"n_{s}"),
        F.avg(F.when(F.col("city") == c, F.col("hours"))).alias(f"mean_{s}"),
        F.var_samp(F.when(F.col("city") == c, F.col("hours"))).alias(f"var_{s}"))])
    t, dof = X.welch_t(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"),
                       F.col("mean_b"), F.col("var_b"))
    out = attach_global(stats, excluded).select(
        "n_a", "n_b", "n_excluded", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    return out.withColumn("p_value", t_p_two_sided("t", "df"))
