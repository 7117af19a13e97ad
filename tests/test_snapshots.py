"""Snapshots: the day's copy, retention, and the text snapshot round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arflow.plans import daily, runs
from arflow.schemas import ITEM_MASTER_COLUMNS, SETTLEMENT_MASTER_COLUMNS
from arflow.sources.store import TableStore


def test_text_snapshot_round_trip(spark, small_dir):
    store = TableStore.fresh(spark, "snap-test")
    masters = runs.rebuilt_masters(spark, small_dir, store)
    paths = daily.write_text_snapshot(masters["items"], masters["settlements"], f"{store.root}/text")
    back = daily.read_text_snapshot(spark, paths)
    for name, cols in (("items", ITEM_MASTER_COLUMNS), ("settlements", SETTLEMENT_MASTER_COLUMNS)):
        want = sorted(map(tuple, masters[name].select(*cols).collect()), key=str)
        got = sorted(map(tuple, back[name].select(*cols).collect()), key=str)
        assert got == want, name


def test_snapshot_replaces_only_its_day_and_retention_drops_old_days(spark, small_dir):
    store = TableStore.fresh(spark, "snap-test")
    masters = runs.rebuilt_masters(spark, small_dir, store)
    history = daily.SnapshotHistory(store)
    history.take({"item_master": masters["items"]}, dt.date(2026, 8, 20))
    history.take({"item_master": masters["items"].limit(3)}, dt.date(2026, 9, 1))
    history.take({"item_master": masters["items"]}, dt.date(2026, 9, 1))
    total = masters["items"].count()
    counts = {r[0]: r[1] for r in history.read("item_master").groupBy("snapshot_date").count().collect()}
    assert counts == {dt.date(2026, 8, 20): total, dt.date(2026, 9, 1): total}
    history.retain(dt.date(2026, 10, 1), 31)
    days = history.read("item_master").select("snapshot_date").distinct().collect()
    assert [r[0] for r in days] == [dt.date(2026, 9, 1)]
    restored = daily.restore_masters(history, dt.date(2026, 9, 1), store)["item_master"]
    assert restored.count() == total and F.col("lastmod") is not None
