"""Continuous and incremental processing of the app log as it arrives.

Files of the log land in a folder over time (one folder per arrival date,
``arrival=YYYY-MM-DD``). Three jobs keep tables current from them:

* :func:`stream_clean_log` - Structured Streaming ingest into the clean,
  day-partitioned log. A copy has the day of its original, so each batch is
  checked against the stored ids of the days it holds. Rows may be late by any
  time, and no state of ids has to be kept.
* :func:`stream_daily_kpis` - the daily dashboard table maintained from the
  same stream: each micro-batch stores partial figures per order and
  recomputes only the days it touched.
* :func:`incremental_daily_kpis` - the same table driven by discrete arrival
  batches (one arrival date per run) with a record of batches done.
  :func:`catch_up_daily_kpis` applies many of them in a row.

All three survive a stop: streaming progress lives in the
checkpoint folder, and every write replaces whole partitions keyed by the
batch that produced them, so replaying a batch rewrites the same files.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import date
from itertools import compress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.operators import metrics as M
from loupe.operators.prepare import latest_per_key
from loupe.plans.delivery import EVENT_NAMES, normalised_log, prepare_log
from loupe.sources.io import write_table
from loupe.sources.tables import SCHEMAS

STREAM_COLUMNS = ["event_id", "user_id", "event_ts", "received_ts", "event_name", "city",
                  "order_id", "revenue", "commission", "day", "late"]
KPI_COLUMNS = ["day", "dau", "buyers", "orders", "revenue", "commission", "conversion_rate", "aov"]


def _arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["app_events"])
            .option("maxFilesPerTrigger", str(files_per_batch))
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def _stored_ids(spark: SparkSession, table_dir: str, days: list[date], batch_id: int) -> DataFrame:
    """Ids that earlier batches stored for these days; a batch that is repeated doesn't meet itself."""
    schema = "event_id LONG, day DATE, batch LONG"
    try:
        table = spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], schema)  # nothing stored yet
    same_day = F.col("day").isNull() | F.col("day").isin(days)
    return table.where(same_day & (F.col("batch") < batch_id)).select("event_id")


def stream_clean_log(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Ingest landed log files in arrival order into a day-partitioned clean table.

    Rows with an unknown event name go to a table beside it, whose path ends
    in ``_quarantine``. Of an event's copies, the first to arrive stays.
    Runs until the files present now are processed
    (``availableNow``), then returns the clean table. Restarting with the same
    ``checkpoint_dir`` resumes after the last committed batch; each batch
    writes partitions of its own, so one that is repeated replaces itself.
    """
    known = F.coalesce(F.col("event_name").isin(*EVENT_NAMES), F.lit(False))
    quarantine_dir = out_dir.rstrip("/") + "_quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = latest_per_key(batch, ["event_id"], ["received_ts"], latest=False).persist()
        days = _touched_days(first)
        stored = _stored_ids(spark, out_dir, days, batch_id).union(_stored_ids(spark, quarantine_dir, days, batch_id))
        rows = first.join(stored, "event_id", "left_anti").withColumn("batch", F.lit(batch_id)).persist()
        write_table(rows.where(known), out_dir, partition_by=("day", "batch"), mode="overwrite")
        write_table(rows.where(~known), quarantine_dir, partition_by=("day", "batch"), mode="overwrite")
        rows.unpersist()
        first.unpersist()

    clean = normalised_log(_arrivals(spark, landing_dir, files_per_batch))
    query = (clean.select(*STREAM_COLUMNS).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_dir).select(*STREAM_COLUMNS)


def _touched_days(df: DataFrame) -> list[date]:
    # A batch holds the events of a few days, so this is a handful of dates, never the data itself.
    return [r[0] for r in df.select("day").distinct().collect() if r[0] is not None]


def stream_daily_kpis(spark: SparkSession, landing_dir: str, state_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Keep the daily KPI table current from the log stream; returns the table.

    Each micro-batch stores its partials and recomputes the days it touched. Copies
    change no figure, as users and orders count once however often they arrive.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        days = _store_partials(batch, state_dir, str(batch_id))
        if days:
            _replace_days(_day_kpis(spark, state_dir, days), state_dir)

    query = (_arrivals(spark, landing_dir, files_per_batch).writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_kpi_table(spark, state_dir)


def _order_partials(events: DataFrame) -> DataFrame:
    """Per day, known user and order (NULL for a user-day's other events): its money.

    Each order stays apart, so events of one order that arrive in different
    batches still count once when the partials of all batches are combined.
    """
    return (events.where(F.col("user_id").isNotNull())
            .select("day", "user_id", F.when(F.col("is_order"), F.col("order_id")).alias("order_id"),
                    *[F.when(F.col("is_order"), F.col(m)).alias(m) for m in ("revenue", "commission")])
            .groupBy("day", "user_id", "order_id")
            .agg(F.max("revenue").alias("revenue"), F.max("commission").alias("commission")))


def _store_partials(events: DataFrame, state_dir: str, batch: str) -> list[date]:
    """Store a batch's order partials under (day, batch); returns the days it touched."""
    log = prepare_log(events)
    write_table(_order_partials(log).withColumn("batch", F.lit(batch)), f"{state_dir}/partials",
                partition_by=("day", "batch"), mode="overwrite")
    return _touched_days(log.where(F.col("user_id").isNotNull()))


def _day_kpis(spark: SparkSession, state_dir: str, days: Sequence[date], without: Sequence[str] = ()) -> DataFrame:
    """The KPIs of these days from the partials of all batches but ``without``.

    Only the days' own folders are listed and read, so a batch costs the same however
    long the history grows.
    """
    partials_dir = f"{state_dir}/partials"
    parts = (spark.read.schema(PARTIAL_SCHEMA).option("basePath", partials_dir)
             .parquet(*[f"{partials_dir}/day={d.isoformat()}" for d in days]))
    return _kpis_from_order_partials(parts.where(~F.col("batch").isin(*without)).drop("batch"))


def _replace_days(kpis: DataFrame, state_dir: str) -> None:
    # One row a day: a single task writes them.
    write_table(kpis.coalesce(1), f"{state_dir}/daily_kpis", partition_by=("day",), mode="overwrite", gather=False)


PARTIAL_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)), T.StructField("commission", T.DecimalType(18, 2)),
    T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])


def _kpis_from_order_partials(parts: DataFrame) -> DataFrame:
    # Dealt by user and day once, the partials need no further shuffle to be combined by order and by user.
    as_events = parts.repartition("day", "user_id").withColumn("is_order", F.col("order_id").isNotNull())
    return M.kpis_from_facts(M.user_day_facts(as_events), ("day",)).select(*KPI_COLUMNS)


def incremental_daily_kpis(spark: SparkSession, landing_dir: str, state_dir: str,
                           arrival: date) -> bool:
    """Apply the log files that arrived on ``arrival`` to the daily KPI table.

    Only the batch's own files are read. They are reduced to per-order
    partials, stored under (day, batch). The days the batch touched (late rows
    reach back a few days) are then recomputed from the partials of every
    batch so far, which are read for those days only, and replace their
    partitions of the KPI table. A record of applied arrival dates makes a
    rerun a no-op, and a batch stopped before its record is rewritten
    identically when rerun. Returns whether the batch was applied now.
    """
    return catch_up_daily_kpis(spark, landing_dir, state_dir, [arrival]) == [arrival]


def catch_up_daily_kpis(spark: SparkSession, landing_dir: str, state_dir: str, arrivals: Sequence[date],
                        at_once: int = 6) -> list[date]:
    """Apply the batches of several arrival dates in turn, each as :func:`incremental_daily_kpis` does.

    First all batches are reduced to their partials. Then the table is updated batch by batch,
    while the figures of the next ones are being computed; each uses the partials up to its own
    batch only. ``at_once`` jobs share the cluster, since one batch alone is too small to fill it.
    Returns the dates applied now.
    """
    log_dir, dates = f"{state_dir}/_applied", list(dict.fromkeys(arrivals))

    def is_new(arrival: date) -> bool:
        return not _already_applied(spark, log_dir, arrival)

    def reduce_batch(arrival: date) -> list[date]:
        landed = spark.read.schema(SCHEMAS["app_events"]).parquet(
            f"{landing_dir.rstrip('/')}/arrival={arrival.isoformat()}")
        return _store_partials(landed, state_dir, arrival.isoformat())

    def compute(place: int) -> DataFrame | None:
        if not touched[place]:
            return None
        kpis = _day_kpis(spark, state_dir, touched[place], [d.isoformat() for d in new[place + 1:]]).persist()
        kpis.count()
        return kpis

    in_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        new = list(compress(dates, pool.map(in_session(is_new), dates)))
        touched = list(pool.map(in_session(reduce_batch), new))
        with closing(pool.map(in_session(compute), range(len(new)))) as computed:
            for arrival, kpis in zip(new, computed):
                if kpis is not None:
                    _replace_days(kpis, state_dir)
                    kpis.unpersist()
                done = spark.range(0, 1, 1, 1).select(F.lit(True).alias("applied"), F.lit(arrival).alias("arrival"))
                write_table(done, log_dir, partition_by=("arrival",), mode="overwrite", gather=False)
    return new


def _already_applied(spark: SparkSession, log_dir: str, arrival: date) -> bool:
    # The record of a batch is its own folder, written only when the batch is done.
    try:
        spark.read.schema("applied BOOLEAN").parquet(f"{log_dir}/arrival={arrival.isoformat()}")
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_kpi_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The KPI table maintained by the incremental or streaming job."""
    return spark.read.parquet(f"{state_dir}/daily_kpis").select(*KPI_COLUMNS)
