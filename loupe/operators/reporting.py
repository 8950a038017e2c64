"""Report shaping: top-k, pivots, gap-filled trends, drill-level marts, ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = (),
          ties: str = "rank", rank_col: str = "rank") -> DataFrame:
    """Rows ranked by ``order_by`` and kept while their rank is at most ``k``.

    ``ties`` is ``rank`` (ties share the smallest rank, all kept),
    ``dense_rank`` or ``row_number``. A filter on a ranking window lets Spark
    insert a per-partition limit before the shuffle (``WindowGroupLimit``), so
    a huge segment sends at most k rows per input partition onward.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[ties]
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)


def pivot_table(df: DataFrame, index: Sequence[str], column: Column | str,
                values: Mapping[str, object], measure: Column, total: str | None = None) -> DataFrame:
    """Two-way table: one row per ``index``, one column per listed value of ``column``.

    A column called ``total``, if named, sums the measure over all values, listed or not.
    ``values`` maps output column names to the pivot values, so Spark needs no
    extra pass to find the distinct values.
    """
    col = F.col(column) if isinstance(column, str) else column
    aggs = [F.sum(F.when(col == F.lit(v), measure)).alias(name) for name, v in values.items()]
    aggs += [F.sum(measure).alias(total)] if total else []
    return df.groupBy(*index).agg(*aggs)


def calendar(spark: SparkSession, bounds: DataFrame, start: str, end: str, step: str = "day",
             name: str = "period") -> DataFrame:
    """Every period between the ``start`` and ``end`` columns of the one-row ``bounds``."""
    interval = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS",
                "month": "INTERVAL 1 MONTH"}[step]
    return bounds.select(F.explode(F.sequence(F.col(start), F.col(end), F.expr(interval)))
                         .alias(name))


def metric_trend(series: DataFrame, period: str, measure: str, window: int = 7,
                 change: str = "change", running: str = "running_total",
                 moving: str = "moving_mean") -> DataFrame:
    """Change against the previous period, running total and trailing moving mean.

    ``series`` is already gap-filled and small (one row per period), so a
    window over the whole series is cheap.
    """
    w = Window.orderBy(period)
    return (series.withColumn(change, F.col(measure) - F.lag(measure).over(w))
                  .withColumn(running, F.sum(measure).over(
                      w.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn(moving, F.avg(F.col(measure).cast("double")).over(
                      w.rowsBetween(-(window - 1), 0))))


def adhoc_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
              params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a parameterised Spark SQL query over named tables.

    Parameters are bound as named markers (``:name``), never pasted into the
    text, so values cannot change the query's structure.
    """
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))
