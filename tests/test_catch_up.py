"""Applying a backlog of log batches gives the table that one batch at a time gives."""

from datetime import date, datetime

from loupe.session import scratch_path
from loupe.sources.tables import SCHEMAS
from loupe.streaming.app_log import catch_up_daily_kpis, incremental_daily_kpis, read_kpi_table


def test_backlog_equals_single_batches(spark):
    def row(event, user, day, received, order=None):
        at = datetime(2024, 1, day, 9)
        return (event, user, at, datetime(2024, 1, received, 10), "order" if order else "menu", "p", "c", "d", "s", 1, order, None, None)

    # Made-up log: batch 2 brings a late row and a copy, batch 3 only a row without a user.
    rows = [row(1, 1, 1, 1), row(2, 2, 1, 1, 7), row(3, 3, 1, 2), row(2, 2, 1, 2, 7), row(4, 1, 2, 2), row(5, None, 3, 3), row(6, 4, 2, 4, 8)]
    landing = scratch_path(spark, "backlog")
    dates = [date(2024, 1, d) for d in (1, 2, 3, 4)]
    for d in dates:
        spark.createDataFrame([r for r in rows if r[3].date() == d], SCHEMAS["app_events"]).write.parquet(f"{landing}/arrival={d}")

    def table(state):
        return sorted((r.day.day, r.dau, r.buyers, r.orders) for r in read_kpi_table(spark, state).collect())

    single, backlog = scratch_path(spark, "single"), scratch_path(spark, "backlog_state")
    assert all([incremental_daily_kpis(spark, landing, single, d) for d in dates])
    assert catch_up_daily_kpis(spark, landing, backlog, dates[:2]) == dates[:2]
    assert table(backlog) == [(1, 3, 1, 1), (2, 1, 0, 0)]
    assert catch_up_daily_kpis(spark, landing, backlog, dates + dates) == dates[2:]
    assert table(backlog) == table(single) == [(1, 3, 1, 1), (2, 2, 1, 1)]
    assert catch_up_daily_kpis(spark, landing, backlog, dates) == []
