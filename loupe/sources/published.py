"""Tables that each run replaces as a whole, without deleting what was there.

A run writes a new folder below the table's path and then names it in a small
log beside it. Readers take the folder named last, so they never see half a
table, and a run that stops early changes nothing. Older folders stay until
someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.session import scratch_path
from loupe.sources.io import write_table

_LOG_SCHEMA = "version LONG, folder STRING"


def _newest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{path}/_published")
        return log.agg(F.max(F.struct("version", "folder"))).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def publish(df: DataFrame, path: str | None, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the content of the table at ``path`` and read it back.

    Without ``path`` the table goes to a new scratch folder called after ``name``.
    """
    spark = df.sparkSession
    if path is None:
        folder = write_table(df, scratch_path(spark, name), partition_by=partition_by)
    else:
        root = path.rstrip("/")
        before = _newest(spark, root)
        entry = (1 + before[0] if before else 0, f"run-{uuid.uuid4().hex}")
        folder = write_table(df, f"{root}/{entry[1]}", partition_by=partition_by)
        write_table(spark.createDataFrame([entry], _LOG_SCHEMA), f"{root}/_published", mode="append")
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last finished :func:`publish` left at ``path``."""
    newest = _newest(spark, path.rstrip("/"))
    if newest is None:
        raise FileNotFoundError(f"nothing published at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{newest[1]}")
