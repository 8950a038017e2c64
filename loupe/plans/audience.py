"""Jobs over the app log that count users of any period or segment from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.text import canonical_category, canonical_text
from loupe.operators import audience as A
from loupe.operators.metrics import distinct_orders
from loupe.plans.delivery import app_log
from loupe.sources.published import publish

DIMENSIONS = ("month", "city", "device_type", "source")


def app_period_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users, buyers and order values per day, week and month.

    One summary per day is written as a table (to ``out_dir`` if given), and all
    periods are merged from it. New periods can be reported without reading the log again.
    """
    log = app_log(spark, data_dir)
    orders = distinct_orders(log.where("is_order"), "order_id", ("user_id", "day", "revenue"), ("event_ts", "event_id"))
    days = A.summarise_days(log.where("user_id is not null"), orders.where("user_id is not null"))
    return A.merge_periods(publish(days, out_dir, "app_days"))


def channel_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many users every two acquisition channels share, from one stored sketch per channel.

    A high ``share_of_smaller`` means that the two channels pay for the same people.
    """
    log = app_log(spark, data_dir).select("user_id", canonical_category("source").alias("source"))
    pairs = A.shared_users(publish(A.group_sketches(log, "source"), out_dir, "channel_sketches"), "source")
    smaller = F.least("users_a_est", "users_b_est")
    return pairs.withColumn("share_of_smaller", F.try_divide(F.col("both_est").cast("double"), smaller.cast("double")))


def audience_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact users and buyers for every mix of month, city, device and channel, as a table.

    The finest cells are stored as bitmaps of users, from which every coarser cell is merged.
    """
    log = app_log(spark, data_dir).select(
        "user_id", "is_order", F.trunc("event_ts", "month").alias("month"), *[canonical_text(c).alias(c) for c in DIMENSIONS[1:]])
    cells = A.user_bitmaps(log, DIMENSIONS, {"users": F.lit(True), "buyers": F.col("is_order")})
    stored = publish(cells, out_dir and out_dir.rstrip("/") + "_cells", "audience_cells")
    return publish(A.count_at_every_level(stored, DIMENSIONS, ("users", "buyers")), out_dir, "audience_cube")
