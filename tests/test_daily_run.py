"""Two consecutive daily runs on one store: the first rebuilds, the second loads incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arflow.plans import daily
from arflow.sources.store import TableStore
from arflow.sources.tables import Sources


def test_two_daily_runs(spark, small_dir):
    src = Sources(spark, small_dir)
    store = TableStore.fresh(spark, "daily-test")
    first_now = dt.datetime(2026, 9, 30, 6, 0)
    first = daily.daily_refresh(src, store, dt.date(2026, 9, 30), first_now, f"{store.root}/exports")
    assert {r.high_water for r in first["watermarks"].collect()} == {first_now}
    second_now = dt.datetime(2026, 10, 1, 6, 0)
    second = daily.daily_refresh(src, TableStore(spark, store.root),
                                 dt.date(2026, 10, 1), second_now, f"{store.root}/exports")
    assert {r.high_water for r in second["watermarks"].collect()} == {second_now}
    items = second["items"]
    assert items.count() > 0
    assert items.filter(F.col("lastmod") == F.lit(second_now)).count() > 0
    keys = ["cmpcode", "doctype", "docnum", "custid"]
    assert items.select(*keys).distinct().count() == items.count()
    cutoff = second_now - dt.timedelta(days=7)
    assert items.filter(F.col("cleardate") < F.lit(cutoff)).count() == 0
    exported = spark.read.text(f"{store.root}/exports/2026-10-01_060000_OPEN_ITEM_REPORT.TXT")
    assert exported.count() == items.filter("cleardate is null").count() + 1  # and the header
    exported = spark.read.text(f"{store.root}/exports/2026-10-01_060000_CUSTOMER_REPORT.TXT")
    assert exported.count() >= second["customers"].count() + 1
    history = daily.SnapshotHistory(TableStore(spark, store.root))
    assert history.live_days("item_master") == [dt.date(2026, 9, 30), dt.date(2026, 10, 1)]
