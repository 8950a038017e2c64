"""Declared schemas of the source tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DT, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Housing market: sale adverts and the settlements they are in.
    "listings": _schema(
        ("listing_id", _L), ("settlement_id", _L), ("first_day_exposition", _TS),
        ("days_exposition", _D), ("last_price", _D), ("total_area", _D), ("rooms", _I),
        ("ceiling_height", _D), ("floor", _I), ("floors_total", _I), ("living_area", _D),
        ("kitchen_area", _D), ("balcony", _I), ("is_apartment", _B), ("open_plan", _B),
        ("airports_nearest", _D), ("parks_around3000", _I), ("ponds_around3000", _I),
        ("description", _S)),
    "settlements": _schema(
        ("settlement_id", _L), ("name", _S), ("settlement_type", _S), ("region", _S),
        ("population", _L)),
    # Startups: raw crawler records, funding rounds and acquisitions.
    "startups": _schema(
        ("company_id", _L), ("name", _S), ("category_code", _S), ("status", _S),
        ("founded_at", _S), ("closed_at", _S), ("country_code", _S), ("city", _S),
        ("funding_total", _S), ("funding_rounds", _I), ("milestones", _I), ("employees", _I),
        ("description", _S), ("updated_at", _TS)),
    "funding_rounds": _schema(
        ("round_id", _L), ("company_id", _L), ("funded_at", _TS), ("round_code", _S),
        ("raised_amount", _D), ("currency", _S), ("participants", _I),
        ("is_first_round", _B), ("is_last_round", _B)),
    "acquisitions": _schema(
        ("acquisition_id", _L), ("acquiring_company_id", _L), ("acquired_company_id", _L),
        ("term_code", _S), ("price_amount", _D), ("acquired_at", _TS)),
    # Food-delivery app: the event log and the restaurants it refers to.
    "app_events": _schema(
        ("event_id", _L), ("user_id", _L), ("event_ts", _TS), ("received_ts", _TS),
        ("event_name", _S), ("page_url", _S), ("city", _S), ("device_type", _S),
        ("source", _S), ("rest_id", _L), ("order_id", _L), ("revenue", _MONEY),
        ("commission", _MONEY)),
    "restaurants": _schema(
        ("rest_id", _L), ("chain", _S), ("cuisine", _S), ("city", _S),
        ("commission_rate", _D), ("joined_at", _TS)),
    "ad_spend": _schema(
        ("spend_id", _L), ("day", _DT), ("source", _S), ("campaign", _S), ("clicks", _L),
        ("cost", _MONEY)),
    # Online-shop experiments and the reading service.
    "test_users": _schema(
        ("user_id", _L), ("first_date", _TS), ("region", _S), ("device", _S)),
    "test_participants": _schema(
        ("test_name", _S), ("user_id", _L), ("grp", _S), ("assigned_at", _TS)),
    "test_events": _schema(
        ("user_id", _L), ("event_ts", _TS), ("event_name", _S), ("details", _D)),
    "promo_calendar": _schema(
        ("name", _S), ("regions", _S), ("start_dt", _DT), ("finish_dt", _DT)),
    "reading_activity": _schema(
        ("user_id", _L), ("city", _S), ("hours", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
