"""Jobs over housing-market adverts (``listings``) and their ``settlements``.

Adverts are exported with some exact copies, so every job starts from one row
per ``listing_id``. Settlements are a small fixed reference table; joins to
it are broadcast by the planner, which checks its size from the file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.operators.association import contingency, phik_matrix, spearman_pairs
from loupe.operators.explore import describe_approx
from loupe.operators.keys import attach_global, null_safe_join
from loupe.operators.prepare import categorize, count_present, drop_missing, filter_within, latest_per_key
from loupe.operators.quantiles import exact_percentiles_multi, exact_percentiles_wide
from loupe.operators.regression import fit_effects
from loupe.operators.reporting import adhoc_sql, calendar, metric_trend, top_k
from loupe.sources.published import publish
from loupe.sources.tables import read_table


def price_m2() -> F.Column:
    """Price per square metre of an advert."""
    return F.try_divide(F.col("last_price"), F.col("total_area"))


def adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per advert (exported copies collapse)."""
    return read_table(spark, data_dir, "listings").dropDuplicates(["listing_id"])


def adverts_in_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct adverts with their settlement's name, type and region."""
    towns = read_table(spark, data_dir, "settlements").select(
        "settlement_id", F.col("name").alias("settlement_name"), "settlement_type", "region")
    return adverts(spark, data_dir).join(towns, "settlement_id")


# --- Ingest and cleaning ------------------------------------------------------

# Validation rules in the order they are checked; the first failure is the reason.
RULES = ("price", "area", "floor", "floors", "areas_sum", "settlement")


def _first_failure(known_settlement: F.Column) -> F.Column:
    checks = [
        ("price", F.col("last_price") <= 0),
        ("area", F.col("total_area") <= 0),
        ("floor", F.col("floor") < 1),
        ("floors", F.col("floors_total").isNotNull() & (F.col("floor") > F.col("floors_total"))),
        ("areas_sum", F.col("living_area").isNotNull() & F.col("kitchen_area").isNotNull()
         & (F.col("living_area") + F.col("kitchen_area") > F.col("total_area"))),
        ("settlement", ~known_settlement),
    ]
    reason = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def ingest_listings(spark: SparkSession, raw: DataFrame, settlements: DataFrame,
                    out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Validate adverts, write good ones by publication month and bad ones with a reason.

    Exact copies count once. Every other row is checked, so a bad row goes to the
    quarantine even if a good one has its id; of good rows with one id, the least in
    column order stays. Every run publishes both tables anew, so a rerun
    replaces them instead of appending.
    """
    cols = raw.columns
    known = settlements.select("settlement_id").distinct().withColumn("__known", F.lit(True))
    # Rows are spread by id first, which serves both the removal of copies and the choice by id.
    checked = (raw.repartition("listing_id").distinct().join(known, "settlement_id", "left")
               .withColumn("reason", _first_failure(F.col("__known").isNotNull()))
               .drop("__known"))
    good = (latest_per_key(checked.where(F.col("reason").isNull()).drop("reason"), ["listing_id"], [], latest=False)
            .withColumn("pub_month", F.trunc("first_day_exposition", "month")))
    publish(checked.where(F.col("reason").isNotNull()).select(*cols, "reason"), quarantine_dir, "listings_quarantine")
    return publish(good.select(*cols, "pub_month"), out_dir, "listings_clean", partition_by=("pub_month",))


def listings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated adverts written by publication month, with a quarantine of bad rows."""
    return ingest_listings(spark, read_table(spark, data_dir, "listings"),
                           read_table(spark, data_dir, "settlements"), out_dir,
                           out_dir and out_dir.rstrip("/") + "_quarantine")


PRICE_INPUTS = ("last_price", "total_area", "rooms", "floor", "floors_total")
OPTIONAL_AREAS = ("living_area", "kitchen_area", "ceiling_height")


def listings_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts with every value a price analysis needs and two of three optional sizes."""
    kept = drop_missing(adverts(spark, data_dir), PRICE_INPUTS, (OPTIONAL_AREAS, 2))
    return kept.select("listing_id", count_present(PRICE_INPUTS + OPTIONAL_AREAS)
                       .cast("int").alias("n_present"))


def listing_anomaly_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts within percentile bounds of area, rooms, balconies and ceiling height."""
    ads = adverts(spark, data_dir).select("listing_id", "total_area", "rooms", "balcony",
                                         "ceiling_height")
    bounds = exact_percentiles_multi(ads, {
        "__area_hi": ("total_area", 0.99), "__rooms_hi": ("rooms", 0.99),
        "__balcony_hi": ("balcony", 0.99), "__ceil_hi": ("ceiling_height", 0.99),
        "__ceil_lo": ("ceiling_height", 0.01)})
    kept = filter_within(ads, [("total_area", None, "__area_hi"), ("rooms", None, "__rooms_hi"),
                               ("balcony", None, "__balcony_hi"),
                               ("ceiling_height", "__ceil_lo", "__ceil_hi")], bounds)
    return kept.select("listing_id", "total_area", "rooms", "balcony", "ceiling_height")


# Price bands on last_price, half-open [lo, hi).
PRICE_BANDS = {
    "budget": (float("-inf"), 3_000_000),
    "standard": (3_000_000, 6_000_000),
    "premium": (6_000_000, 15_000_000),
    "luxury": (15_000_000, 100_000_000),
}


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advert labelled with its price band."""
    return adverts(spark, data_dir).select(
        "listing_id", "last_price", categorize(F.col("last_price"), PRICE_BANDS).alias("band"))


def price_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts within the Tukey fences of price for their settlement type."""
    ads = adverts_in_settlements(spark, data_dir)
    q = exact_percentiles_wide(ads, "last_price", {"__q1": 0.25, "__q3": 0.75},
                               ["settlement_type"])
    iqr = F.col("__q3") - F.col("__q1")
    fences = q.select("settlement_type", (F.col("__q1") - 1.5 * iqr).alias("lower"),
                      (F.col("__q3") + 1.5 * iqr).alias("upper"))
    kept = null_safe_join(ads, fences, ["settlement_type"]).where(
        (F.col("last_price") >= F.col("lower")) & (F.col("last_price") <= F.col("upper")))
    return kept.select("listing_id", "settlement_type", "last_price", "lower", "upper")


# --- Summaries --------------------------------------------------------------

def settlement_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts, settlements and price statistics per settlement type."""
    ads = adverts_in_settlements(spark, data_dir)
    agg = ads.groupBy("settlement_type").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("settlement_id").alias("n_settlements"),
        F.sum("last_price").alias("sum_price"), F.avg("last_price").alias("mean_price"),
        F.min("last_price").alias("min_price"), F.max("last_price").alias("max_price"))
    med = exact_percentiles_wide(ads, "last_price", {"median_price": 0.5}, ["settlement_type"])
    total = ads.agg(F.count(F.lit(1)).alias("__all"))
    out = attach_global(null_safe_join(agg, med, ["settlement_type"], "left"), total)
    return out.select("settlement_type", "n_listings", "n_settlements", "sum_price", "mean_price",
                      "median_price", "min_price", "max_price",
                      (F.col("n_listings") / F.col("__all")).alias("share_of_listings"))


def top_listings_per_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five adverts with the highest price per square metre in each settlement."""
    ads = adverts(spark, data_dir).select("settlement_id", "listing_id",
                                          price_m2().alias("price_m2"))
    top = top_k(ads, [F.col("price_m2").desc_nulls_last(), F.col("listing_id").asc()], 5,
                by=("settlement_id",), ties="row_number", rank_col="row_num")
    return top.select("settlement_id", "listing_id", "price_m2",
                      F.col("row_num").cast("int").alias("row_num"))


def listing_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms (5 and more pooled) against settlement type with chi-square figures."""
    ads = adverts_in_settlements(spark, data_dir).withColumn(
        "rooms", F.least(F.col("rooms"), F.lit(5)))
    out = contingency(ads, "settlement_type", "rooms")
    return out.select("settlement_type", F.col("rooms").cast("int").alias("rooms"), "observed",
                      "expected", "contribution", "chi2", "dof", "p_value")


SPEARMAN_WITH_PRICE = ("total_area", "rooms", "ceiling_height", "floor", "airports_nearest")


def listing_corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of price with size, rooms, height, floor and airport distance."""
    ads = adverts(spark, data_dir)
    pairs = [("last_price", c) for c in SPEARMAN_WITH_PRICE]
    return spearman_pairs(ads, pairs).select("col_y", "n", "value")


def listing_phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """phi-K between binned price and area, rooms, settlement type and open plan."""
    ads = adverts_in_settlements(spark, data_dir)
    return phik_matrix(ads, ["rooms", "settlement_type", "open_plan"],
                       ["last_price", "total_area"], bins=10)


def listing_price_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact moments and sketch percentiles of price per square metre per settlement type."""
    ads = adverts_in_settlements(spark, data_dir).withColumn("price_m2", price_m2())
    return describe_approx(ads, "price_m2", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99},
                           ["settlement_type"]).select(
        "settlement_type", "n", "mean", "std", "q1", "median", "q3", "p99")


def _exposure_band() -> F.Column:
    d = F.col("days_exposition")
    return (F.when(d.isNull(), "active").when(d <= 30, "month").when(d <= 90, "quarter")
             .when(d <= 180, "half_year").otherwise("long"))


def exposure_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital against oblast adverts by time on the market."""
    ads = adverts_in_settlements(spark, data_dir).withColumn("band", _exposure_band())
    keys = ["region", "band"]
    agg = ads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(price_m2()).alias("avg_price_m2"),
        F.avg("total_area").alias("avg_area"),
        F.avg((F.col("rooms") == 0).cast("double")).alias("share_studio"))
    meds = exact_percentiles_multi(ads, {"median_rooms": ("rooms", 0.5),
                                         "median_ceiling": ("ceiling_height", 0.5),
                                         "median_floor": ("floor", 0.5)}, keys)
    out = null_safe_join(agg, meds, keys, "left")
    w = Window.partitionBy("region")
    return out.select("region", "band", "n_listings",
                      (F.col("n_listings") / F.sum("n_listings").over(w)).alias("share"),
                      "avg_price_m2", "avg_area", "median_rooms", "median_ceiling",
                      "median_floor", "share_studio")


def listing_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts published and removed per calendar month, with price and area."""
    ads = adverts(spark, data_dir).withColumn("pub_day", F.to_date("first_day_exposition"))
    removed_day = F.date_add("pub_day", F.col("days_exposition").cast("int"))
    events = ads.select(
        F.explode(F.array(
            F.struct(F.lit("published").alias("kind"), F.month("pub_day").alias("month")),
            F.when(F.col("days_exposition").isNotNull(),
                   F.struct(F.lit("removed").alias("kind"), F.month(removed_day).alias("month")))
        )).alias("e"), price_m2().alias("price_m2"), "total_area").where(F.col("e").isNotNull())
    agg = events.groupBy("e.kind", "e.month").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("price_m2").alias("avg_price_m2"),
        F.avg("total_area").alias("avg_area"))
    w = Window.partitionBy("kind").orderBy(F.col("n_listings").desc())
    return agg.select("kind", F.col("month").cast("int").alias("month"), "n_listings",
                      "avg_price_m2", "avg_area",
                      F.dense_rank().over(w).cast("int").alias("month_rank"))


def settlement_activity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen oblast settlements with the most adverts (ties at the cut kept)."""
    ads = adverts_in_settlements(spark, data_dir).where(F.col("region") == "oblast")
    agg = ads.groupBy("settlement_id", F.col("settlement_name").alias("name"),
                      "settlement_type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg(F.col("days_exposition").isNotNull().cast("double")).alias("share_removed"),
        F.avg(price_m2()).alias("avg_price_m2"), F.avg("total_area").alias("avg_area"),
        F.avg("days_exposition").alias("avg_days"))
    top = top_k(agg, [F.col("n_listings").desc()], 15)
    return top.select("settlement_id", "name", "settlement_type", "n_listings", "share_removed",
                      "avg_price_m2", "avg_area", "avg_days", F.col("rank").cast("int").alias("rank"))


def time_on_market_curve(spark: SparkSession, data_dir: str, snapshot: date = date(2019, 5, 1)) -> DataFrame:
    """Share of adverts still on the market after each number of days, per region (Kaplan-Meier).

    Adverts still listed on the day of the export, ``snapshot``, count as on the market until
    then. Without them, the share would fall too fast.
    """
    listed = F.datediff(F.lit(snapshot), F.to_date("first_day_exposition")).cast("double")
    ads = adverts_in_settlements(spark, data_dir).select(
        "region", F.coalesce("days_exposition", listed).alias("days"), F.col("days_exposition").isNotNull().alias("gone"))
    # One row per region and number of days, so the windows are short whatever a region's share of adverts is.
    per_day = (ads.where(~F.isnan("days") & (F.col("days") >= 0)).groupBy("region", "days")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("removed")))
    onwards = Window.partitionBy("region").orderBy(F.col("days").desc())
    so_far = Window.partitionBy("region").orderBy("days")
    risk = per_day.withColumn("at_risk", F.sum("n").over(onwards)).where("removed > 0")
    stay = F.exp(F.sum(F.log1p(-F.col("removed") / F.col("at_risk"))).over(so_far))
    return risk.select("region", "days", "at_risk", "removed",
                       F.when(F.col("removed") == F.col("at_risk"), 0.0).otherwise(stay).alias("share_on_market"))


def listing_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each valid advert should cost by its size, rooms, floor, settlement and month, and its price against that.

    A least-squares model of the logarithm of the price, over all valid adverts.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    place = F.when(F.col("floor") == 1, "first").when(F.col("floor") == F.col("floors_total"), "last").otherwise("middle")
    ads = listings_ingest(spark, data_dir).where(finite("last_price") & finite("total_area")).select(
        "listing_id", "last_price", "settlement_id", "rooms", "pub_month", place.alias("floor_place"),
        F.log("last_price").alias("log_price"), F.log("total_area").alias("log_area"))
    fitted = fit_effects(ads, "log_price", ["log_area"], ["rooms", "pub_month", "floor_place"], absorb="settlement_id")
    return fitted.select("listing_id", "last_price", F.exp("fitted").alias("expected_price"),
                         F.exp(F.col("log_price") - F.col("fitted")).alias("ratio"))


MART_KEYS = ("region", "settlement_type", "pub_year")


def realty_dashboard_mart(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Advert measures at all eight drill levels of region, type and year, written as a table.

    Each row is copied once per level with the rolled-up keys set to NULL, so
    every cell's measures, the median included, come from that cell's own rows.
    """
    ads = adverts_in_settlements(spark, data_dir).withColumn(
        "pub_year", F.year("first_day_exposition"))
    levels = []
    for level in range(8):
        keys = [F.col(k) if not (level >> (2 - i)) & 1 else F.lit(None).cast(
            "string" if k != "pub_year" else "int") for i, k in enumerate(MART_KEYS)]
        levels.append(F.struct(F.lit(level).alias("level_id"),
                               *[c.alias(k) for c, k in zip(keys, MART_KEYS)]))
    cells = ads.select(F.explode(F.array(*levels)).alias("l"), "settlement_id", "days_exposition",
                       price_m2().alias("price_m2")).select("l.*", "settlement_id",
                                                          "days_exposition", "price_m2")
    group = ["level_id", *MART_KEYS]
    agg = cells.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("settlement_id").alias("n_settlements"),
        F.avg("price_m2").alias("avg_price_m2"),
        F.avg(F.col("days_exposition").isNull().cast("double")).alias("share_active"))
    med = exact_percentiles_wide(cells, "days_exposition", {"median_days": 0.5}, group)
    mart = null_safe_join(agg, med, group, "left").select(
        F.col("level_id").cast("int").alias("level_id"), "region", "settlement_type",
        F.col("pub_year").cast("int").alias("pub_year"), "n_listings", "n_settlements",
        "avg_price_m2", "median_days", "share_active")
    return publish(mart, out_dir, "realty_mart")


def price_m2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gap-filled new adverts and price per square metre with change and moving mean."""
    ads = adverts(spark, data_dir).withColumn("month", F.trunc("first_day_exposition", "month"))
    per_month = ads.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("last_price").alias("sp"),
        F.sum("total_area").alias("sa"))
    bounds = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = calendar(spark, bounds, "lo", "hi", "month", "month")
    series = months.join(per_month, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("long").alias("n_listings"),
        F.coalesce("sp", F.lit(0.0)).alias("sum_price"),
        F.coalesce("sa", F.lit(0.0)).alias("sum_area"),
        F.when(F.col("n") > 0, F.col("sp") / F.col("sa")).alias("price_m2"))
    out = metric_trend(series, "month", "n_listings", 3, "change", "running_total", "moving_mean")
    return out.select("month", "n_listings", "sum_price", "sum_area", "price_m2",
                      F.col("change").cast("long").alias("change"),
                      F.col("running_total").cast("long").alias("running_total"), "moving_mean")


# An analyst's question: price per square metre and time on market by
# settlement type for adverts published in a given year with at least some rooms.
REALTY_ADHOC_SQL = """
SELECT s.settlement_type,
       count(*)                                   AS n_listings,
       avg(try_divide(l.last_price, l.total_area)) AS avg_price_m2,
       percentile_approx(l.days_exposition, 0.5)  AS median_days_approx,
       avg(CASE WHEN l.days_exposition IS NULL THEN 1.0 ELSE 0.0 END) AS share_active
FROM (SELECT DISTINCT listing_id, settlement_id, last_price, total_area, days_exposition
      FROM listings
      WHERE first_day_exposition >= make_date(:year, 1, 1)
        AND first_day_exposition < make_date(:year + 1, 1, 1)
        AND rooms >= :min_rooms) l
JOIN settlements s ON s.settlement_id = l.settlement_id
GROUP BY s.settlement_type
"""


def realty_adhoc_sql(spark: SparkSession, data_dir: str, sql: str = REALTY_ADHOC_SQL,
                     params: dict | None = None) -> DataFrame:
    """Run an analyst's parameterised SQL over the advert tables."""
    tables = {"listings": read_table(spark, data_dir, "listings"),
              "settlements": read_table(spark, data_dir, "settlements")}
    return adhoc_sql(spark, sql, tables, params or {"year": 2018, "min_rooms": 1})
