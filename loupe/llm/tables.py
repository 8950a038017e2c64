"""Reading the corpus tables, and numbering rows without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.session import scratch_path


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch folder and read it back.

    What follows neither recomputes it nor depends on shuffle files of lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called that; upper and lower case are the same to Spark."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, group: str, order: Sequence[str], output: str,
                rows_per_bucket: int = 50_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    A group may hold most of the table, so it is dealt into hash buckets of
    about ``rows_per_bucket`` rows. Each bucket is numbered on its own and
    shifted by the rows in the buckets before it. ``df`` is read three times.
    """
    buckets = max(64, df.count() // rows_per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .drop("_n"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_inside", inside).join(before, [group, "_bucket"])
            .withColumn(output, F.col("_inside") + F.col("_before"))
            .drop("_bucket", "_inside", "_before"))
