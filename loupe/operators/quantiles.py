"""Exact ranks and percentiles that never hold a whole group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one hash map, and a window ordered within a group runs in one task. Both break
when one group holds a third of a very large table.

A percentile needs few values: a sketch brackets it, one aggregate counts the
rows below the bracket, and only the values inside are ranked. Ranks of all
values come from value ranges: running counts are taken inside each range in
parallel, and each range is shifted by the rows of all lower ranges. Both
results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.operators.keys import null_safe_join
from loupe.session import scratch_path
from loupe.sources.io import write_table


def value_counts_ranked(df: DataFrame, value: str, by: Sequence[str] = (),
                        ranges: int | None = None, weight: str | None = None) -> DataFrame:
    """Per group and distinct non-NULL ``value``: ``cnt``, ``below`` and ``total``.

    ``below`` is the number of the group's rows with a smaller value and
    ``total`` the group's non-NULL row count. ``ranges`` is how many value ranges
    each group is split into for the running counts, by default as many as the
    session has shuffle partitions. A row stands for ``weight`` rows if given.
    """
    by = list(by)
    ranges = ranges or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*by, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("cnt")))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(*by).agg(
        F.percentile_approx(value, probs, 20 * ranges).alias("__cuts"))
    bucketed = null_safe_join(counts, cuts, by) if by else counts.crossJoin(F.broadcast(cuts))
    bucketed = bucketed.withColumn(
        "__bucket", F.size(F.filter("__cuts", lambda c: c < F.col(value)))).drop("__cuts")
    inside = Window.partitionBy(*by, "__bucket").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("__below_in", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
    totals = bucketed.groupBy(*by, "__bucket").agg(F.sum("cnt").alias("__in_bucket"))
    before = Window.partitionBy(*by).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("__offset", F.coalesce(F.sum("__in_bucket").over(before), F.lit(0)))
               .withColumn("total", F.sum("__in_bucket").over(Window.partitionBy(*by)))
               .drop("__in_bucket"))
    ranked = null_safe_join(local, offsets, by + ["__bucket"])
    return ranked.select(*by, value, "cnt",
                         (F.col("__offset") + F.col("__below_in")).alias("below"), "total")


def average_rank(ranked: DataFrame) -> Column:
    """1-based rank shared by tied values (the mean of their positions)."""
    return F.col("below") + (F.col("cnt") + 1) / 2.0


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group, long format.

    Returns ``by..., p, n, value`` with one row per group and probability; the
    position of p is (n - 1) * p between the two neighbouring order statistics,
    as in NumPy's default and SQL's ``percentile_cont``.

    The sketch is off by at most n / ``accuracy`` ranks, so about four times as
    many values are ranked for each percentile. Groups of up to twice
    ``accuracy`` rows are ranked as a whole.
    """
    by = list(by)
    probs = sorted({float(p) for p in probs})
    edges = [min(1.0, max(0.0, p + side * 2 / accuracy)) for p in probs for side in (-1, 1)]
    known = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("__v"))
    sketch = known.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
                                    F.percentile_approx("__v", edges, accuracy).alias("__edges"))
    whole = F.col("n") <= 2 * accuracy
    marks = []
    for i, p in enumerate(probs):
        low = F.when(whole, F.col("__min")).otherwise(F.col("__edges")[2 * i])
        high = F.when(whole, F.col("__max")).otherwise(F.col("__edges")[2 * i + 1])
        # Rows below the bracket meet in one NULL, rows above it are not needed.
        marks.append(F.when(F.col("__v") <= high, F.struct(
            F.lit(p).alias("p"), F.when(F.col("__v") >= low, F.col("__v")).alias("v"))))
    # Stored, the sketches have a known size: while they are few, Spark broadcasts them and leaves the rows in place.
    spark = df.sparkSession
    sketch = spark.read.schema(sketch.schema).parquet(write_table(sketch, scratch_path(spark, "sketches")))
    bracketed = null_safe_join(known, sketch, by) if by else known.crossJoin(F.broadcast(sketch))
    counts = (bracketed.select(*by, "n", F.explode(F.array_compact(F.array(*marks))).alias("__m"))
              .groupBy(*by, "__m.p", "__m.v").agg(F.count(F.lit(1)).alias("cnt"), F.max("n").alias("n")))
    before = Window.partitionBy(*by, "p").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("cnt").over(before), F.lit(0))).where("v is not null")
    pos = (F.col("n") - 1) * F.col("p")
    lo, hi = F.floor(pos), F.ceil(pos)
    covers = lambda idx: (F.col("below") <= idx) & (idx < F.col("below") + F.col("cnt"))
    hits = (ranked.where(covers(lo) | covers(hi)).groupBy(*by, "p")
            .agg(F.max("n").alias("n"), F.max(F.when(covers(lo), F.col("v"))).alias("__lo"),
                 F.max(F.when(covers(hi), F.col("v"))).alias("__hi"), F.max(pos - lo).alias("__frac")))
    return hits.select(*by, "p", "n", (F.col("__lo") + (F.col("__hi") - F.col("__lo"))
                                       * F.col("__frac")).cast("double").alias("value"))


def exact_percentiles_wide(df: DataFrame, value: str, probs: dict[str, float],
                           by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`exact_percentiles`, one column per named probability."""
    by = list(by)
    long = exact_percentiles(df, value, list(probs.values()), by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in probs.items()]
    return long.groupBy(*by).agg(*aggs)


def approx_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                       by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles (bounded memory per group), long format.

    Each result is an observed value whose rank is within n / ``accuracy`` of the
    exact rank; the sketch is merged map-side, so no group is ever gathered.
    """
    by = list(by)
    agg = (df.where(F.col(value).isNotNull()).groupBy(*by)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("__q")))
    return (agg.select(*by, "n", F.posexplode("__q").alias("__i", "value"))
               .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                             F.col("__i") + 1))
               .select(*by, "p", "n", F.col("value").cast("double").alias("value")))


def exact_percentiles_multi(df: DataFrame, targets: dict[str, tuple[str, float]],
                            by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles of several columns in one ranked pass, one column per target.

    ``targets`` maps an output name to (column, probability). The columns are
    stacked into one value column keyed by name, so a single shuffle serves all.
    """
    by = list(by)
    cols = sorted({c for c, _ in targets.values()})
    stacked = F.array(*[F.struct(F.lit(c).alias("__var"), F.col(c).cast("double").alias("__v"))
                        for c in cols])
    long = df.select(*by, F.explode(stacked).alias("__s")).select(*by, "__s.__var", "__s.__v")
    probs = sorted({p for _, p in targets.values()})
    res = exact_percentiles(long, "__v", probs, by + ["__var"])
    aggs = [F.max(F.when((F.col("__var") == c) & (F.col("p") == F.lit(float(p))),
                         F.col("value"))).alias(name) for name, (c, p) in targets.items()]
    return res.groupBy(*by).agg(*aggs)
