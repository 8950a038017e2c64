"""Generic loading, export and database extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMATS = {"parquet", "csv", "json", "orc"}


def load_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Load a dataset in Parquet, CSV, JSON lines or ORC.

    A declared ``schema`` is strongly preferred: it avoids an inference pass
    over the data and keeps types stable between files.
    """
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.format(fmt).options(**_format_options(fmt, read=True), **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "error", gather: bool = True,
                **options: str) -> str:
    """Write ``df`` to ``path``; ``mode="error"`` refuses to touch an existing target.

    With ``mode="overwrite"`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so rerunning a job for some days leaves the
    other days alone. Without ``partition_by`` it is refused, since it would empty
    the whole folder; :func:`loupe.sources.published.publish` replaces tables. Rows are gathered by partition first, in pieces of a size that AQE picks, so
    the number of files follows the data, not the number of tasks. With ``gather=False`` each task
    writes its own rows, which saves a shuffle when few rows lie in one task already.
    """
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    if mode == "overwrite" and not partition_by:
        raise ValueError("only partitions can be overwritten")
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode).options(**_format_options(fmt, read=False), **options)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def write_clustered(df: DataFrame, path: str, by: Sequence[str], files: int) -> str:
    """Write Parquet files that each hold a narrow range of the ``by`` columns, in their order.

    A reader that filters by the first column, or by several, skips all files whose stored
    minimum and maximum exclude the values. A value that fills many files is split by
    the next column. ``files`` is the most that are written.
    """
    df.repartitionByRange(files, *by).sortWithinPartitions(*by).write.parquet(path)
    return path


def file_ranges(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and the least and greatest value of each ``by`` column in every file that ``df`` reads."""
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[f(c).alias(f"{name}_{c}") for c in by for name, f in (("min", F.min), ("max", F.max))])


def _format_options(fmt: str, read: bool) -> dict[str, str]:
    # Text formats need explicit conventions so that a written table reads back
    # unchanged: microsecond timestamps, and NULL kept apart from empty text.
    if fmt == "csv":
        opts = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "nullValue": "\\N", "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        if read:
            opts |= {"mode": "FAILFAST", "emptyValue": ""}
        return opts
    if fmt == "json":
        opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}
        if read:
            opts["mode"] = "FAILFAST"
        return opts
    return {}


def extract_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int = 8, **properties: str) -> DataFrame:
    """Extract a query result from a relational database over JDBC.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel, each reading one slice of the numeric key, so
    no single connection carries the whole extract.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned extraction needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
