"""Jobs over startup records, their funding rounds and acquisitions.

Raw company records arrive as text from a crawler, with repeated versions per
company; :func:`conform_startups` types them and keeps the newest version,
and every company-level job starts from its rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.text import (canonical_category, canonical_token, is_missing_text,
                                  parse_amount, parse_day, strip_space)
from loupe.operators.association import ordered_pairs, pearson_pairs, phik_matrix, spearman_pairs
from loupe.operators.combine import union_tables, venn_regions
from loupe.operators.explore import (approx_quantile_table, box_stats, describe_distribution,
                                     histogram, value_counts)
from loupe.operators.hierarchy import top_of_chains
from loupe.operators.keys import attach_global, null_safe_join
from loupe.operators.prepare import (duplicate_report, fill_with_mean, fill_with_median,
                                     fill_with_mode, latest_per_key,
                                     missing_report)
from loupe.operators.quantiles import exact_percentiles_wide
from loupe.sources.io import write_table
from loupe.sources.published import publish
from loupe.sources.tables import read_table

CLEAN_COLUMNS = ["company_id", "name", "category", "status", "founded", "closed",
                 "funding_total", "funding_rounds", "milestones", "updated_at",
                 "country_code", "n_bad"]


def conform_startups(raw: DataFrame) -> DataFrame:
    """Typed records, newest version per company.

    Categories are trimmed and lower-cased (empty gives NULL), dates are read as
    dd.MM.yyyy (impossible dates give NULL), amounts use a decimal comma with
    placeholders as NULL. ``n_bad`` counts raw values that failed to parse.
    """
    typed = raw.select(
        "company_id", "name",
        canonical_category("category_code").alias("category"), "status",
        parse_day("founded_at").alias("founded"), parse_day("closed_at").alias("closed"),
        parse_amount("funding_total").alias("funding_total"),
        "funding_rounds", "milestones", "updated_at", "country_code", "employees", "city",
        (_bad("category_code", canonical_category("category_code"))
         + _bad("founded_at", parse_day("founded_at"))
         + _bad("closed_at", parse_day("closed_at"))
         + _bad("funding_total", parse_amount("funding_total"))).cast("int").alias("n_bad"))
    return latest_per_key(typed, ["company_id"], ["updated_at"])


def _bad(raw: str, parsed) -> F.Column:
    return (F.col(raw).isNotNull() & parsed.isNull()).cast("int")


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_startups(read_table(spark, data_dir, "startups"))


def _rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funding_rounds").withColumn(
        "round_type", canonical_token("round_code"))


def startups_conform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type raw startup records, keep the newest version, write the clean table."""
    return publish(companies(spark, data_dir).select(*CLEAN_COLUMNS), out_dir, "startups_clean")


# Partitions of the merged table; a batch rewrites only those that its companies fall in.
MERGE_BUCKETS = 64


def merge_latest(spark: SparkSession, batch: DataFrame, table_dir: str, buckets: int = MERGE_BUCKETS) -> int:
    """Merge one batch of raw records into the clean company table at ``table_dir``.

    The table is partitioned by a hash of ``company_id`` into ``buckets``, a number
    that it keeps; another one is refused. A batch reads and
    overwrites only the partitions of its companies, so its cost follows the batch and
    not the table. A company's row is replaced only by a version with a greater
    ``updated_at``, so batch order does not matter and merging a batch again changes
    nothing. Returns the number of partitions rewritten.
    """
    incoming = conform_startups(batch).withColumns({
        "buckets": F.lit(buckets), "bucket": F.pmod(F.xxhash64("company_id"), F.lit(buckets)).cast("int")})
    touched = [b for b, in incoming.select("bucket").distinct().collect()]
    if not touched:
        return 0
    try:
        table = spark.read.schema(incoming.schema).parquet(table_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        table = incoming.limit(0)  # the first batch
    kept = table.select("buckets").first()
    if kept and kept[0] != buckets:
        raise ValueError(f"{table_dir} has {kept[0]} buckets, not {buckets}")
    stored = table.where(F.col("bucket").isin(touched)).withColumn("stored", F.lit(True))
    merged = latest_per_key(incoming.withColumn("stored", F.lit(False)).unionByName(stored),
                            ["company_id"], ["updated_at", "stored"]).drop("stored")
    # The rows come in part from the files that are about to be replaced, so they are kept apart from them first.
    write_table(merged.checkpoint(), table_dir, partition_by=("buckets", "bucket"), mode="overwrite")
    return len(touched)


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a table maintained by :func:`merge_latest`."""
    return spark.read.parquet(table_dir).drop("buckets", "bucket")


def startups_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies sent more than once: rows, distinct versions, first and last update."""
    raw = read_table(spark, data_dir, "startups")
    return duplicate_report(raw, ["company_id"], ts="updated_at").select(
        "company_id", "n_rows", "n_versions", "first_update", "last_update")


def startups_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of missing values per raw column (placeholders count as missing)."""
    return missing_report(read_table(spark, data_dir, "startups"))


def startups_fill_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing total funding filled by the category median, else the overall median."""
    clean = companies(spark, data_dir).select("company_id", "category", "funding_total")
    return fill_with_median(clean, "funding_total", ["category"], "filled").select(
        "company_id", "category", "funding_total", "filled")


def startups_fill_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, country and staff size of every company, with the gaps filled.

    A missing category becomes ``unknown``, a missing country the usual one of
    the same city, and a missing staff size the mean of the same category.
    """
    given = companies(spark, data_dir).select(
        "company_id", "category", "employees",
        F.when(~is_missing_text("country_code"), F.col("country_code")).alias("country_code"),
        F.when(~is_missing_text("city"), F.lower(strip_space("city"))).alias("city"))
    gaps = given.withColumn("__gaps", sum(F.col(c).isNull().cast("int") for c in ("category", "country_code", "employees")))
    filled = fill_with_mean(fill_with_mode(gaps, "country_code", ["city"]), "employees", ["category"])
    left = sum(F.col(c).isNull().cast("int") for c in ("country_code", "employees"))
    return filled.select("company_id", F.coalesce("category", F.lit("unknown")).alias("category"),
                         "country_code", "employees", (F.col("__gaps") - left).alias("n_filled"))


def funding_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of total funding per company status."""
    clean = companies(spark, data_dir).where(F.col("funding_total").isNotNull())
    return describe_distribution(clean, "funding_total", ["status"]).select(
        "status", "n", "mean", "std", "min", "q1", "median", "q3", "max", "skewness", "kurtosis")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each category within each status, NULL included."""
    return value_counts(companies(spark, data_dir), "category", ["status"]).select(
        "status", "category", "n", "share")


MEASURES = ("funding_total", "funding_rounds", "milestones", "employees")


def startup_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of the numeric measures, pairwise-complete."""
    clean = companies(spark, data_dir).select("company_id", *MEASURES)
    pairs = ordered_pairs(MEASURES)
    pearson = pearson_pairs(clean, pairs).withColumn("method", F.lit("pearson"))
    spearman = spearman_pairs(clean, pairs).withColumn("method", F.lit("spearman"))
    return pearson.unionByName(spearman).select("method", "col_x", "col_y", "n", "value")


def startup_phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """phi-K between status, category, country and binned funding measures."""
    clean = companies(spark, data_dir)
    return phik_matrix(clean, ["status", "category", "country_code"],
                       ["funding_total", "funding_rounds"], bins=10)


def startup_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: companies, share, countries, rounds, funding, milestones, founding span."""
    clean = companies(spark, data_dir)
    agg = clean.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count_distinct("country_code").alias("n_countries"),
        F.avg("funding_rounds").alias("mean_rounds"),
        F.sum("funding_total").alias("total_funding"),
        F.try_divide(F.count_if(F.col("milestones") > 0).cast("double"),
                     F.count("milestones").cast("double")).alias("share_with_milestones"),
        F.min("founded").alias("min_founded"), F.max("founded").alias("max_founded"))
    med = exact_percentiles_wide(clean, "funding_total", {"median_funding": 0.5}, ["status"])
    total = clean.agg(F.count(F.lit(1)).alias("__all"))
    out = attach_global(null_safe_join(agg, med, ["status"], "left"), total)
    return out.select("status", "n_companies",
                      (F.col("n_companies") / F.col("__all")).alias("share"), "n_countries",
                      "mean_rounds", "median_funding", "total_funding", "share_with_milestones",
                      "min_founded", "max_founded")


def startup_rounds_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company with its round summary, plus one row for rounds of unknown companies."""
    clean = companies(spark, data_dir).select("company_id", "status", "funding_rounds")
    per_company = _rounds(spark, data_dir).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_rounds"), F.sum("raised_amount").alias("total_raised"),
        F.min("funded_at").alias("first_funded"), F.max("funded_at").alias("last_funded"))
    known = clean.join(per_company, "company_id", "left").select(
        "company_id", "status", F.coalesce("n_rounds", F.lit(0)).alias("n_rounds"),
        "total_raised", "first_funded", "last_funded",
        F.col("funding_rounds").alias("stated_rounds"))
    known = known.withColumn("matches", F.col("n_rounds") == F.col("stated_rounds"))
    orphans = (per_company.join(clean.select("company_id"), "company_id", "left_anti")
               .agg(F.sum("n_rounds").alias("n_rounds"), F.sum("total_raised").alias("total_raised"),
                    F.min("first_funded").alias("first_funded"),
                    F.max("last_funded").alias("last_funded"))
               .where(F.col("n_rounds").isNotNull())
               .select(F.lit(None).cast("long").alias("company_id"),
                       F.lit(None).cast("string").alias("status"), "n_rounds", "total_raised",
                       "first_funded", "last_funded",
                       F.lit(None).cast("int").alias("stated_rounds"),
                       F.lit(None).cast("boolean").alias("matches")))
    return known.unionByName(orphans)


def company_venn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of all overlaps between listed, funded and acquired companies."""
    out = venn_regions({
        "listed": read_table(spark, data_dir, "startups").select("company_id"),
        "funded": read_table(spark, data_dir, "funding_rounds").select("company_id"),
        "acquired": read_table(spark, data_dir, "acquisitions")
        .select(F.col("acquired_company_id").alias("company_id")),
    }, "company_id")
    return out.select("in_listed", "in_funded", "in_acquired", F.col("n").alias("n_companies"))


def token_price_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisitions at a price of 0 or 1 whose target had raised money."""
    acq = read_table(spark, data_dir, "acquisitions").where(F.col("price_amount").isin(0.0, 1.0))
    targets = companies(spark, data_dir).where(F.col("funding_total") > 0).select(
        F.col("company_id").alias("acquired_company_id"), "funding_total", "category")
    return acq.join(targets, "acquired_company_id").select(
        "acquisition_id", "acquired_company_id", "price_amount", "funding_total", "category",
        "acquired_at")


def category_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and spread of acquisition prices above 1 per target category."""
    acq = read_table(spark, data_dir, "acquisitions").where(F.col("price_amount") > 1)
    deals = acq.join(companies(spark, data_dir).select(
        F.col("company_id").alias("acquired_company_id"), "category"), "acquired_company_id")
    stats = deals.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_deals"), F.avg("price_amount").alias("mean_price"),
        F.stddev_samp("price_amount").alias("std_price"))
    med = exact_percentiles_wide(deals, "price_amount", {"median_price": 0.5}, ["category"])
    out = null_safe_join(stats, med, ["category"])
    w = Window.orderBy(F.col("median_price").desc())
    return out.select("category", "n_deals", "median_price", "mean_price", "std_price",
                      F.dense_rank().over(w).cast("int").alias("rank"))


def funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and total round size, rounds and companies per year with over 50 rounds."""
    rounds = _rounds(spark, data_dir).where(F.col("funded_at").isNotNull()).withColumn(
        "year", F.year("funded_at"))
    agg = rounds.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rounds"), F.sum("raised_amount").alias("total_raised"),
        F.count_distinct("company_id").alias("n_companies")).where(F.col("n_rounds") > 50)
    med = exact_percentiles_wide(rounds, "raised_amount", {"median_raised": 0.5}, ["year"])
    return agg.join(med, "year", "left").select(
        F.col("year").cast("int").alias("year"), "n_rounds", "median_raised", "total_raised",
        "n_companies")


PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def funding_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of round size per round type."""
    return approx_quantile_table(_rounds(spark, data_dir), "raised_amount", PROBS,
                                 ["round_type"]).select("round_type", "p", "n", "value")


def raised_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round sizes per round type on twenty shared equal-width bins."""
    return histogram(_rounds(spark, data_dir), "raised_amount", 20, ["round_type"]).select(
        "round_type", "bin", "lo", "hi", "count", "density")


def raised_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of round size per round type."""
    return box_stats(_rounds(spark, data_dir), "raised_amount", ["round_type"]).select(
        "round_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def company_timeline_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rounds and both sides of each acquisition as one dated event list."""
    rounds = read_table(spark, data_dir, "funding_rounds").select(
        F.lit("round").alias("kind"), F.col("round_id").alias("source_id"), "company_id",
        F.col("funded_at").alias("event_at"), F.col("raised_amount").alias("amount"))
    acq = read_table(spark, data_dir, "acquisitions")
    sides = [acq.select(F.lit(kind).alias("kind"), F.col("acquisition_id").alias("source_id"),
                        F.col(col).alias("company_id"), F.col("acquired_at").alias("event_at"),
                        F.col("price_amount").alias("amount"))
             for kind, col in (("acquired", "acquired_company_id"),
                               ("acquirer", "acquiring_company_id"))]
    return union_tables([rounds, *sides])


def company_top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every acquired company with its owner and the company that owns it in the end.

    The latest acquisition of a company names its owner. ``n_steps`` counts the owners up to
    the top. Companies that own each other in a ring have its smallest id as top owner and no count.
    """
    bought = read_table(spark, data_dir, "acquisitions").where("acquired_company_id <> acquiring_company_id")
    owners = latest_per_key(bought.select("acquired_company_id", "acquired_at", "acquisition_id", "acquiring_company_id"),
                            ["acquired_company_id"], ["acquired_at", "acquisition_id"])
    return top_of_chains(owners, "acquired_company_id", "acquiring_company_id").toDF(
        "company_id", "owner_id", "top_owner_id", "n_steps")
