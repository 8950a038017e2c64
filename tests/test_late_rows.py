"""Rows that arrive long after the others are stored, and their copies are not."""

from datetime import datetime, timedelta

from loupe.session import scratch_path
from loupe.sources.tables import SCHEMAS
from loupe.streaming.app_log import stream_clean_log, stream_daily_kpis


def _land(spark, folder, rows):
    names = SCHEMAS["app_events"].fieldNames()
    data = [tuple({"event_id": i, "user_id": user, "event_ts": at, "received_ts": at + timedelta(days=late), "event_name": name,
                   "page_url": "/"}.get(c) for c in names) for i, user, at, late, name in rows]
    spark.createDataFrame(data, SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(folder)


def test_very_late_rows_are_kept_once(spark):
    # Made-up events: number 2 comes forty days late, and copies of 1, 2 and the unknown 4 later still.
    old, new = datetime(2024, 3, 1, 9), datetime(2024, 4, 9, 9)
    landing, out, state = (scratch_path(spark, n) for n in ("late_landing", "late_out", "late_kpis"))
    batches = ([(1, 7, old, 0, "menu"), (1, 7, old, 1, "menu"), (4, 7, old, 0, "dance")], [(3, 8, new, 0, "menu")],
               [(2, 9, old, 40, "cart"), (4, 7, old, 41, "dance")], [(2, 9, old, 50, "cart"), (1, 7, old, 50, "menu")])
    for rows in batches:
        _land(spark, landing, rows)
        clean = stream_clean_log(spark, landing, out, out + "_checkpoint")
        kpis = stream_daily_kpis(spark, landing, state)
    assert sorted((r.event_id, (r.received_ts - r.event_ts).days) for r in clean.collect()) == [(1, 0), (2, 40), (3, 0)]
    assert [r.event_id for r in spark.read.parquet(out + "_quarantine").collect()] == [4]
    assert {r.day.isoformat(): r.dau for r in kpis.collect()} == {"2024-03-01": 2, "2024-04-09": 1}
