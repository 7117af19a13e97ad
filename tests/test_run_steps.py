"""Steps around the masters: time zones, feeds that fail, snapshots from DOS files, staged columns."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from arflow.functions.dates import in_window
from arflow.operators.relational import likely_in_keys
from arflow.plans import receivables, runs, staging
from arflow.sources.store import TableStore
from arflow.sources.tables import Sources

ZONE_SCRIPT = """
import datetime as dt
from arflow.functions.dates import in_window
from arflow.operators.merge import stamp
from arflow.session import build_session
spark = build_session("local[1]", 1)
rows = spark.sql("select timestamp_ntz'2026-09-30 00:00:00' t union all select timestamp_ntz'2026-10-01 00:00:00'")
kept = rows.where(in_window("t", dt.date(2026, 9, 30), 0, dt.date(2026, 10, 1)))
print("RESULT", stamp(kept, dt.datetime(2026, 10, 1, 6), "at").selectExpr("string(t)", "string(at)").collect())
"""


def test_windows_and_stamps_ignore_the_process_time_zone():
    found = set()
    for zone in ("UTC", "America/Toronto"):
        root = os.path.dirname(os.path.dirname(os.path.abspath(sys.modules["arflow"].__file__)))
        env = os.environ | {"TZ": zone, "PYTHONPATH": root}
        done = subprocess.run([sys.executable, "-c", ZONE_SCRIPT], env=env, capture_output=True, text=True, timeout=120)
        found.add(next(x for x in done.stdout.splitlines() if x.startswith("RESULT")))
    assert found == {"RESULT [Row(t='2026-09-30 00:00:00', at='2026-10-01 06:00:00')]"}


def test_window_reaches_the_scan(spark, small_dir):
    lines = Sources(spark, small_dir).ledger_line
    plan = lines.where(in_window("moddate", dt.date(2026, 9, 1), 3, dt.date(2026, 10, 1)))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(moddate,2026-09-01T00:00" in plan


def test_staging_keeps_every_line_column(spark, small_dir):
    s = Sources(spark, small_dir)
    staged = staging.ingest_ledger_lines(s.ledger_line, s.ledger_head)
    assert set(s.ledger_line.columns) <= set(staged["good"].columns)
    assert staged["good"].count() + staged["quarantine"].count() == s.ledger_line.count()


def test_delta_export_moves_only_its_own_mark(spark, small_dir):
    store = TableStore.fresh(spark, "feeds")
    items = runs.loaded_items(spark, small_dir, store)
    runs.deliver_feed(store, "items", items, runs.FEED_SINCE)
    assert [(r.feed, r.high_water) for r in store.read("feed_watermark").collect()] == [("items", runs.LOAD_NOW)]


def test_rebuild_reads_the_ledger_once(spark, small_dir):
    """Open and recently closed items come from one aggregation and equal the two separate extracts."""
    s, today, start = Sources(spark, small_dir), dt.date(2026, 9, 1), dt.date(2026, 6, 1)
    tables = s.ledger_line, s.ledger_head, s.ledger_group
    both = receivables.open_and_recently_closed(*tables, today, start)
    assert both._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == len(tables)
    opened, closed = receivables.open_items(*tables, today), receivables.closed_items(*tables, start, -1, today)
    apart = opened.unionByName(closed)
    assert not opened.isEmpty() and not closed.isEmpty()
    assert both.exceptAll(apart).isEmpty() and apart.exceptAll(both).isEmpty()


def test_staging_moves_lines_once_and_sorts_none(spark, small_dir):
    """Neither result needs a table of all tagged lines, nor a sort of the lines by document."""
    s = Sources(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        odd = s.ledger_head.limit(5)
        staged = staging.ingest_ledger_lines(s.ledger_line, s.ledger_head.unionByName(odd))
        plans = {name: df._jdf.queryExecution().executedPlan().toString() for name, df in staged.items()}
        twice = staged["quarantine"].where("reason = 'many_headers'").select("cmpcode", "doccode", "docnum").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert all("ShuffledHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans.values())
    assert twice >= 5


def test_settled_items_leave_before_they_are_aggregated(spark, small_dir):
    """Items with an open line keep all their elements, and no other item goes on."""
    lines = Sources(spark, small_dir).ledger_line
    every = receivables.element_totals(lines).collect()
    item = lambda r: tuple(r[c] for c in receivables.ITEM_GRAIN)
    is_open = {item(r) for r in every if r.open_lines}
    live = receivables.element_totals(lines, live_only=True).collect()
    assert sorted(map(str, live)) == sorted(str(r) for r in every if item(r) in is_open) and 0 < len(live) < len(every)


def test_sieve_keeps_every_wanted_key(spark):
    rows = spark.range(20_000).selectExpr("string(id) a", "if(id % 5 = 0, null, id) b", "id")
    wanted = rows.where("id % 100 < 2")
    left = likely_in_keys(rows, wanted.unionByName(wanted), ["a", "b"])
    assert left.columns == rows.columns and wanted.exceptAll(left).isEmpty() and left.count() < 500
    assert likely_in_keys(rows, wanted.limit(0), ["a", "b"]).isEmpty()


@pytest.mark.parametrize("extract", ["changed_items", "settlements"])
def test_a_change_window_sieves_the_ledger_before_it_moves(spark, small_dir, extract):
    """Nothing is shuffled between the ledger scan and the sieve, the only broadcast join here."""
    s = Sources(spark, small_dir)
    tables = {"changed_items": (s.ledger_line, s.ledger_head, s.ledger_group),
              "settlements": (s.ledger_payline, s.ledger_line, s.ledger_head)}[extract]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = getattr(receivables, extract)(*tables, dt.date(2026, 9, 24), -1, dt.date(2026, 10, 1))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = plan[plan.index("BroadcastHashJoin"):]
    assert "Exchange" not in below[:below.index("FileScan")]


@pytest.mark.parametrize("extract", ["changed_items", "settlements"])
def test_a_change_window_sieves_headers_as_well(spark, small_dir, extract):
    """Lines and headers each pass the sieve, and no table is shuffled only to tell which items changed."""
    s = Sources(spark, small_dir)
    tables = {"changed_items": (s.ledger_line, s.ledger_head, s.ledger_group),
              "settlements": (s.ledger_payline, s.ledger_line, s.ledger_head)}[extract]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = getattr(receivables, extract)(*tables, dt.date(2026, 9, 24), -1, dt.date(2026, 10, 1))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 2
    assert "Sort [docnum" in plan and "Sort [cmpcode" not in plan


def test_only_changed_items_of_a_document_are_kept(spark, small_dir):
    """An item is whole or absent, whatever happened to other customers' items in its document."""
    lines, window = Sources(spark, small_dir).ledger_line, in_window("moddate", dt.date(2026, 9, 1), -1, dt.date(2026, 10, 1))
    every = receivables.element_totals(lines, window).collect()
    item = lambda r: tuple(r[c] for c in receivables.ITEM_GRAIN)
    changed = {item(r) for r in every if r.changed}
    kept = receivables.element_totals(lines, window, live_only=True, changed_only=True).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in every if item(r) in changed) and 0 < len(kept) < len(every)
