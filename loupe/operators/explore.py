"""Distribution analysis: summaries, value counts, histograms and box-plot figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loupe.functions.stats import corrected_kurtosis, corrected_skewness
from loupe.operators.keys import attach_global, null_safe_join
from loupe.operators.quantiles import approx_percentiles, exact_percentiles_wide

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _join(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    return null_safe_join(left, right, list(by), how) if by else attach_global(left, right)


def describe_distribution(df: DataFrame, col: str, by: Sequence[str] = (),
                          shape: bool = True) -> DataFrame:
    """n, mean, std (n-1), min, quartiles, max and bias-corrected skewness/kurtosis.

    Moments come from one aggregate; quartiles are exact.
    """
    x = F.col(col).cast("double")
    aggs = [F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")]
    if shape:
        aggs += [F.skewness(x).alias("__g1"), F.kurtosis(x).alias("__g2")]
    moments = df.where(x.isNotNull()).groupBy(*by).agg(*aggs)
    quart = exact_percentiles_wide(df, col, QUARTILES, by)
    out = _join(moments, quart, by)
    if shape:
        varies = F.col("std") > 0
        out = (out.withColumn("skewness", F.when(varies, corrected_skewness(F.col("__g1"), F.col("n"))))
                  .withColumn("kurtosis", F.when(varies, corrected_kurtosis(F.col("__g2"), F.col("n"))))
                  .drop("__g1", "__g2"))
    return out


def describe_approx(df: DataFrame, col: str, probs: dict[str, float],
                    by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Exact n, mean and std with sketch-based percentiles (bounded memory per group)."""
    x = F.col(col).cast("double")
    moments = df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"))
    q = df.where(x.isNotNull()).groupBy(*by).agg(
        F.percentile_approx(x, list(probs.values()), accuracy).alias("__q"))
    q = q.select(*by, *[F.col("__q")[i].alias(name) for i, name in enumerate(probs)])
    return _join(moments, q, by)


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), n: str = "n",
                 share: str = "share") -> DataFrame:
    """Frequency of each value (NULL included) and its share within the segment."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(n))
    w = Window.partitionBy(*by)
    return counts.withColumn(share, F.col(n) / F.sum(n).over(w))


def histogram(df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins shared by all segments over the global range; empty bins included.

    Bin i covers [lo, hi); the last bin also holds the maximum. A constant
    column gets one bin. Returns ``by..., bin, lo, hi, count, density``.
    """
    x = F.col(col).cast("double")
    vals = df.where(x.isNotNull()).select(*by, x.alias("__x"))
    rng = vals.agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
    nbins = F.when(F.col("__hi") > F.col("__lo"), F.lit(bins)).otherwise(F.lit(1))
    width = F.when(F.col("__hi") > F.col("__lo"),
                   (F.col("__hi") - F.col("__lo")) / bins).otherwise(F.lit(1.0))
    idx = F.least(F.floor((F.col("__x") - F.col("__lo")) / width).cast("int") + 1, nbins)
    counted = (attach_global(vals, rng).withColumn("bin", idx)
               .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count")))
    segs = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    grid = (attach_global(segs, rng)
            .withColumn("__nb", nbins).withColumn("__w", width)
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("__nb")))))
    out = _join(grid, counted, list(by) + ["bin"], "left") if by else \
        grid.join(counted, "bin", "left")
    lo = F.col("__lo") + (F.col("bin") - 1) * F.col("__w")
    hi = F.when(F.col("bin") == F.col("__nb"), F.col("__hi")).otherwise(lo + F.col("__w"))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
                      cnt.alias("count"),
                      (cnt / (F.col("__n") * F.col("__w"))).alias("density"))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme values inside the inclusive fences) and outlier count."""
    x = F.col(col).cast("double")
    vals = df.where(x.isNotNull()).select(*by, x.alias("__x"))
    quart = exact_percentiles_wide(vals, "__x", QUARTILES, by)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - k * iqr, F.col("q3") + k * iqr
    inside = (F.col("__x") >= lo_f) & (F.col("__x") <= hi_f)
    agg = (_join(vals, quart, by).groupBy(*by)
           .agg(F.count(F.lit(1)).alias("n"), F.max("q1").alias("q1"),
                F.max("median").alias("median"), F.max("q3").alias("q3"),
                F.min(F.when(inside, F.col("__x"))).alias("lower_whisker"),
                F.max(F.when(inside, F.col("__x"))).alias("upper_whisker"),
                F.count_if(~inside).alias("n_outliers")))
    return agg


def approx_quantile_table(df: DataFrame, col: str, probs: Sequence[float],
                          by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles in long form: ``by..., p, n, value``."""
    return approx_percentiles(df, col, probs, by, accuracy)
