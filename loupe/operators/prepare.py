"""Cleaning: duplicates, latest versions, missing values, bands and outlier filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.functions.text import is_missing_text
from loupe.operators.keys import attach_global, null_safe_join
from loupe.operators.quantiles import exact_percentiles_wide


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   latest: bool = True) -> DataFrame:
    """Keep one row per key: the greatest (or least) by ``order_by``.

    Taking ``max`` of a struct led by the order columns is an ordinary
    aggregate with map-side combining, so a key with very many versions is
    reduced before the shuffle instead of being gathered by a window.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    pick = (F.max if latest else F.min)(packed).alias("__row")
    return (df.groupBy(*keys).agg(pick)
              .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in order_by + rest])
              .select(*df.columns))


def duplicate_report(df: DataFrame, keys: Sequence[str], ts: str | None = None) -> DataFrame:
    """Keys stored in more than one row: rows, distinct versions, first and last ``ts``.

    Versions are compared as whole rows with NULL equal to NULL.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    per_version = df.groupBy(*keys, whole.alias("__v")).agg(
        F.count(F.lit(1)).alias("__n"),
        *([F.min(ts).alias("__lo"), F.max(ts).alias("__hi")] if ts else []))
    out = per_version.groupBy(*keys).agg(
        F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        *([F.min("__lo").alias("first_update"), F.max("__hi").alias("last_update")] if ts else []))
    return out.where(F.col("n_rows") > 1)


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count and share of missing values per column, from a single scan.

    Text is also missing when blank after trimming or a placeholder (n/a, NaN).
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    miss = {c: (is_missing_text(c) if types[c] == "string" else
                (F.col(c).isNull() | F.isnan(c)) if types[c] in ("double", "float")
                else F.col(c).isNull()) for c in columns}
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(m).alias(f"m_{i}") for i, m in enumerate(miss.values())])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("n_missing"))
                     for i, c in enumerate(columns)])
    return (wide.select("n_rows", F.explode(rows).alias("r"))
                .select("r.column", "n_rows", "r.n_missing",
                        F.try_divide(F.col("r.n_missing").cast("double"),
                                     F.col("n_rows").cast("double")).alias("share_missing")))


def count_present(cols: Sequence[str]) -> Column:
    """Number of non-NULL values among ``cols`` in each row."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def drop_missing(df: DataFrame, required: Sequence[str],
                 at_least: tuple[Sequence[str], int] | None = None) -> DataFrame:
    """Drop rows missing any ``required`` value, or with too few of an optional set."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    if at_least:
        cols, k = at_least
        cond = cond & (count_present(cols) >= k)
    return df.where(cond)


def fill_with_median(df: DataFrame, col: str, by: Sequence[str] = (),
                     flag: str | None = "filled") -> DataFrame:
    """Fill NULLs in ``col`` with the group's median, else the overall median.

    Medians are exact (linear interpolation) and computed without gathering a
    group; a NULL group key is a group of its own.
    """
    overall = exact_percentiles_wide(df, col, {"__all": 0.5})
    out = attach_global(df, overall)
    if by:
        groups = exact_percentiles_wide(df, col, {"__grp": 0.5}, by)
        out = null_safe_join(out, groups, list(by), "left")
        fill = F.coalesce(F.col("__grp"), F.col("__all"))
    else:
        fill = F.col("__all")
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & fill.isNotNull())
    return out.withColumn(col, F.coalesce(F.col(col), fill)).drop("__all", "__grp")


def fill_with_mean(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``col`` with the mean of the group, else of all rows; the column becomes double."""
    groups = df.groupBy(*by).agg(F.avg(col).alias("__grp"))
    out = attach_global(null_safe_join(df, groups, by, "left"), df.agg(F.avg(col).alias("__all")))
    return out.withColumn(col, F.coalesce(F.col(col).cast("double"), "__grp", "__all")).drop("__grp", "__all")


def fill_with_mode(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``col`` with the group's most frequent value, else that of all rows.

    Of equally frequent values the smallest is taken.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    overall = counts.groupBy(col).agg(F.sum("__n").alias("__n"))
    usual = lambda name: F.min(F.struct(-F.col("__n"), F.col(col).alias("v")))["v"].alias(name)
    out = attach_global(null_safe_join(df, counts.groupBy(*by).agg(usual("__grp")), by, "left"), overall.agg(usual("__all")))
    return out.withColumn(col, F.coalesce(col, "__grp", "__all")).drop("__grp", "__all")


def categorize(value: Column, bands: Mapping[str, tuple[float, float]]) -> Column:
    """Label of the half-open band [lo, hi) containing ``value``; NULL outside all bands."""
    expr = None
    for label, (lo, hi) in bands.items():
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def filter_within(df: DataFrame, limits: Sequence[tuple[str, str | None, str | None]],
                  stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose values lie within inclusive bounds from ``stats``; NULLs kept.

    ``limits`` lists (column, lower bound column, upper bound column) with
    either bound optional.
    """
    joined = null_safe_join(df, stats, list(by)) if by else attach_global(df, stats)
    cond = F.lit(True)
    for col, lo, hi in limits:
        ok = F.lit(True)
        if lo:
            ok = ok & (F.col(col) >= F.col(lo))
        if hi:
            ok = ok & (F.col(col) <= F.col(hi))
        cond = cond & (F.col(col).isNull() | ok)
    return joined.where(cond)
