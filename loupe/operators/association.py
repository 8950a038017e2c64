"""Correlation and association: Pearson, Spearman, contingency tables, chi-square, phi-K.

Column pairs are laid out as rows (one row per input row and pair), so every
pair is aggregated in the same shuffle; per-pair results are tiny and only the
phi-K root search runs in Python, on one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.functions.stats import chi2_p_upper
from loupe.operators.keys import attach_global
from loupe.operators.quantiles import average_rank, value_counts_ranked
from loupe.session import scratch_path
from loupe.sources.io import write_table


def ordered_pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    """Every pair (x, y) with x < y by name."""
    names = sorted(cols)
    return [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]


def _pearson(x: Column, y: Column) -> Column:
    # regr_* skip rows where either side is NULL, so this is pairwise-complete;
    # a constant side gives a zero variance and try_divide turns it into NULL.
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _clip(c: Column) -> Column:
    # least/greatest skip NULLs, so an undefined coefficient must bypass them.
    return F.when(c.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson coefficient and complete-row count per pair, all pairs in one scan."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [F.regr_count(cy, cx).alias(f"n{i}"), _pearson(cx, cy).alias(f"v{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                              F.col(f"n{i}").alias("n"), F.col(f"v{i}").alias("value"))
                     for i, (x, y) in enumerate(pairs)])
    out = wide.select(F.explode(rows).alias("r")).select("r.*")
    return out.withColumn("value", F.when(F.col("n") >= 2, _clip(F.col("value"))))


def spearman_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Spearman coefficient per pair: Pearson of average ranks on complete rows.

    Rows are first reduced to the distinct value pairs with their counts, so a
    common value is one row when it meets its rank. Ranks are exact, and no
    column is ever sorted in one task.
    """
    complete = F.array_compact(F.array(*[
        F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
               F.struct(F.lit(i).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")))
        for i, (x, y) in enumerate(pairs)]))
    points = df.select(F.explode(complete).alias("p")).groupBy("p.pair", "p.x", "p.y").agg(F.count(F.lit(1)).alias("w"))
    # Several passes follow over these few rows, none over the table itself.
    stored = df.sparkSession.read.parquet(write_table(points, scratch_path(df.sparkSession, "value_pairs")))
    points = stored
    for side in ("x", "y"):
        ranked = value_counts_ranked(stored, side, ["pair"], weight="w")
        # Average ranks are taken from their mean, which keeps the sums small.
        points = points.join(ranked.select("pair", side, (average_rank(ranked) - (F.col("total") + 1) / 2).alias(f"r{side}")),
                             ["pair", side])
    total = lambda c: F.sum(F.col("w") * c)
    rx, ry = F.col("rx"), F.col("ry")
    stats = points.groupBy("pair").agg(
        F.sum("w").alias("n"), F.try_divide(total(rx * ry), F.sqrt(total(rx * rx)) * F.sqrt(total(ry * ry))).alias("value"))
    names = F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(x).alias("col_x"),
                               F.lit(y).alias("col_y")) for i, (x, y) in enumerate(pairs)])
    spark = df.sparkSession
    grid = spark.range(1).select(F.explode(names).alias("p")).select("p.*")
    out = grid.join(stats, "pair", "left")
    return out.select("col_x", "col_y", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.when(F.col("n") >= 2, _clip(F.col("value"))).alias("value"))


def contingency(df: DataFrame, row: str, col: str, block_levels: int = 1000) -> DataFrame:
    """Observed and expected counts and chi-square contributions of a two-way table.

    Cells with no rows are included for every pair of present levels. Also
    returns chi2, dof = (r-1)(c-1) and the upper-tail p_value on every row.
    The cells are laid out in blocks of about ``block_levels`` levels of ``col``.
    """
    pair = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    obs = pair.groupBy(row, col).agg(F.count(F.lit(1)).alias("observed"))
    rows = obs.groupBy(row).agg(F.sum("observed").alias("__rt"))
    cols = obs.groupBy(col).agg(F.sum("observed").alias("__ct"))
    # Every row level meets every column level block by block, so no row or task holds them all.
    size = cols.agg(F.count(F.lit(1)).alias("__c"), F.sum("__ct").alias("__n"),
                    F.ceil(F.count(F.lit(1)) / block_levels).cast("int").alias("__blocks"))
    cols = attach_global(cols, size.select("__blocks")).select(
        col, "__ct", F.pmod(F.xxhash64(col), "__blocks").cast("int").alias("__block"))
    grid = (attach_global(rows, size)
            .withColumn("__block", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
            .join(cols, "__block").drop("__block", "__blocks"))
    cells = grid.join(obs, [row, col], "left").withColumn(
        "observed", F.coalesce("observed", F.lit(0)).cast("long"))
    expected = F.col("__rt") * F.col("__ct") / F.col("__n").cast("double")
    cells = cells.withColumn("expected", expected).withColumn(
        "contribution", (F.col("observed") - F.col("expected")) ** 2 / F.col("expected"))
    # One row of totals over the cells, attached to every cell.
    totals = cells.agg(F.sum("contribution").alias("chi2"),
                       F.count(F.lit(1)).alias("__cells"), F.max("__c").alias("__nc"))
    out = attach_global(cells, totals).withColumn(
        "dof", ((F.col("__cells") / F.col("__nc") - 1) * (F.col("__nc") - 1)).cast("int"))
    return (out.withColumn("p_value", chi2_p_upper("chi2", "dof"))
               .select(row, col, "observed", "expected", "contribution", "chi2", "dof", "p_value"))


def equal_width_bins(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Replace each numeric column by its bin 1..``bins`` over the column's own range.

    The maximum falls in the last bin; a constant column has one bin.
    """
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"__lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"__hi_{c}") for c in cols])
    out = attach_global(df, rng)
    for c in cols:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        x = F.col(c).cast("double")
        b = F.when(hi > lo, F.least(F.floor((x - lo) / ((hi - lo) / bins)).cast("int") + 1,
                                    F.lit(bins))).otherwise(F.lit(1))
        out = out.withColumn(c, F.when(x.isNotNull(), b))
    return out.drop(*[f"__lo_{c}" for c in cols], *[f"__hi_{c}" for c in cols])


def pair_chi2(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson chi-square of the table of non-empty levels for every ordered pair.

    Returns ``col_x, col_y, n, chi2, r, c``. Each input row contributes one
    (pair, x level, y level) row per pair, so all tables share one shuffle.
    """
    pairs = ordered_pairs(cols)
    cells = []
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        cells.append(F.when(both, F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                                           F.col(x).cast("string").alias("vx"),
                                           F.col(y).cast("string").alias("vy"))))
    obs = (df.select(F.explode(F.array(*cells)).alias("s")).where(F.col("s").isNotNull())
             .select("s.*").groupBy("col_x", "col_y", "vx", "vy")
             .agg(F.count(F.lit(1)).alias("o")))
    px = Window.partitionBy("col_x", "col_y", "vx")
    py = Window.partitionBy("col_x", "col_y", "vy")
    pp = Window.partitionBy("col_x", "col_y")
    # Per pair, observed cells are few (levels x levels), so these windows and
    # the cell sums below run on a small table.
    marg = (obs.withColumn("rx", F.sum("o").over(px)).withColumn("cy", F.sum("o").over(py))
               .withColumn("n", F.sum("o").over(pp)))
    per_pair = marg.groupBy("col_x", "col_y").agg(
        F.max("n").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("rx") * F.col("cy"))).alias("__s"),
        F.count_distinct("vx").alias("r"), F.count_distinct("vy").alias("c"))
    # Pearson chi2 = N * (sum o^2 / (row * col) - 1); empty cells contribute their
    # expected count, which this identity already accounts for.
    chi2 = F.col("n") * (F.col("__s") - 1)
    return per_pair.select("col_x", "col_y", F.col("n").cast("long").alias("n"),
                           F.greatest(chi2, F.lit(0.0)).alias("chi2"), "r", "c")


# --- phi-K -------------------------------------------------------------------

_GL_X, _GL_W = np.polynomial.legendre.leggauss(96)
_erf = np.vectorize(math.erf)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(np.asarray(x, dtype=float) / math.sqrt(2.0)))


def _cell_masses(rho: float, r: int, c: int) -> np.ndarray:
    """Masses of a standard bivariate normal (correlation rho) on a uniform
    r x c grid over [-5, 5] squared, by Gauss-Legendre quadrature over x."""
    ex, ey = np.linspace(-5, 5, r + 1), np.linspace(-5, 5, c + 1)
    if rho >= 1.0:
        lo = np.maximum(ex[:-1, None], ey[None, :-1])
        hi = np.minimum(ex[1:, None], ey[None, 1:])
        return np.where(hi > lo, _norm_cdf(hi) - _norm_cdf(lo), 0.0)
    s = math.sqrt(1.0 - rho * rho)
    out = np.empty((r, c))
    for i in range(r):
        a, b = ex[i], ex[i + 1]
        xs = (b - a) / 2 * _GL_X + (a + b) / 2
        wx = (b - a) / 2 * _GL_W * np.exp(-xs * xs / 2) / math.sqrt(2 * math.pi)
        cy = _norm_cdf((ey[None, :] - rho * xs[:, None]) / s)
        out[i] = (wx[:, None] * (cy[:, 1:] - cy[:, :-1])).sum(axis=0)
    return out


def _g(rho: float, r: int, c: int, f0: np.ndarray) -> float:
    return float((((_cell_masses(rho, r, c) - f0) ** 2) / f0).sum())


def phik_from_chi2(chi2: float, n: float, r: int, c: int) -> float | None:
    """phi-K (Baak et al., 2020) from a table's Pearson chi2, rows N and level counts.

    0 up to the noise pedestal (r-1)(c-1); otherwise the rho in [0, 1] whose
    bivariate-normal chi2, scaled between the pedestal and N*min(r-1, c-1),
    equals ``chi2``; found by bisection.
    """
    if chi2 is None or n is None or r is None or c is None or r < 2 or c < 2:
        return None
    if any(isinstance(v, float) and math.isnan(v) for v in (chi2, n)):
        return None
    r, c = int(r), int(c)
    ped = float((r - 1) * (c - 1))
    top = float(n) * min(r - 1, c - 1)
    if chi2 <= ped:
        return 0.0
    if chi2 >= top or top <= ped:
        return 1.0
    f0 = _cell_masses(0.0, r, c)
    g1 = _g(1.0, r, c, f0)
    target = (chi2 - ped) / (top - ped) * g1
    lo, hi = 0.0, 1.0
    for _ in range(40):
        mid = (lo + hi) / 2
        if _g(mid, r, c, f0) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@F.pandas_udf(T.DoubleType())
def _phik_udf(chi2: pd.Series, n: pd.Series, r: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([phik_from_chi2(a, b, x, y) for a, b, x, y in zip(chi2, n, r, c)],
                     dtype="float64")


def phik_matrix(df: DataFrame, categorical: Sequence[str], interval: Sequence[str],
                bins: int = 10) -> DataFrame:
    """phi-K for every ordered pair of the given columns.

    Interval columns are cut into equal-width bins first. Returns
    ``col_x, col_y, n, chi2, phik``; phi-K is NULL when a side has fewer than
    two levels.
    """
    cols = list(categorical) + list(interval)
    binned = equal_width_bins(df.select(*cols), list(interval), bins) if interval else df
    tables = pair_chi2(binned, cols)
    ok = (F.col("r") >= 2) & (F.col("c") >= 2)
    return tables.select("col_x", "col_y", "n", "chi2",
                         F.when(ok, _phik_udf("chi2", F.col("n").cast("double"), "r", "c"))
                         .alias("phik"))
