"""Due-date rules, merges and replay properties on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from arflow.operators import merge
from arflow.plans import customers as cust
from arflow.plans import rules
from arflow.schemas import CUSTOMER_MASTER_SCHEMA, SOURCE_SCHEMAS, STATEMENT_MASTER_SCHEMA

NOW = dt.datetime(2026, 10, 1, 7, 0)
OLD = dt.datetime(2026, 9, 1, 6, 0)

CALENDAR = [
    (2026, 7, dt.date(2026, 6, 25), dt.date(2026, 7, 25), dt.date(2026, 7, 31), OLD),
    (2026, 9, dt.date(2026, 8, 25), dt.date(2026, 9, 25), dt.date(2026, 9, 30), OLD),
    (2026, 10, dt.date(2026, 9, 25), dt.date(2026, 10, 25), dt.date(2026, 10, 31), OLD),
]

ITEM_COLS = "cmpcode string, custid string, doctype string, docnum bigint, docdate date, " \
            "k84acctdate date, duedate date, lastmod timestamp_ntz"


def _customer(spark, rows):
    full = []
    for custid, terms in rows:
        values = {f.name: None for f in CUSTOMER_MASTER_SCHEMA.fields}
        values.update(custid=custid, terms=terms)
        full.append(tuple(values[f.name] for f in CUSTOMER_MASTER_SCHEMA.fields))
    return spark.createDataFrame(full, CUSTOMER_MASTER_SCHEMA)


def test_due_date_rules(spark):
    customers = _customer(spark, [("A", -1), ("B", 95), ("C", 22), ("D", 30), ("E", None), ("G", 99)])
    items = spark.createDataFrame([
        ("C165", "A", "X", 1, dt.date(2026, 9, 10), None, None, OLD),
        ("C165", "B", "X", 2, dt.date(2026, 9, 25), None, None, OLD),
        ("C165", "B", "X", 3, dt.date(2026, 8, 1), None, None, OLD),
        ("C165", "C", "X", 4, dt.date(2026, 9, 10), dt.date(2026, 9, 24), None, OLD),
        ("C165", "C", "X", 5, dt.date(2026, 1, 10), None, None, OLD),
        ("C165", "C", "X", 6, dt.date(2026, 9, 10), None, None, OLD),
        ("C165", "D", "X", 7, dt.date(2026, 9, 10), None, None, OLD),
        ("C165", "D", "X", 8, dt.date(2026, 9, 10), None, dt.date(2026, 1, 1), OLD),
        ("C165", "E", "X", 9, dt.date(2026, 9, 10), None, None, OLD),
        ("C165", "Z", "X", 10, dt.date(2026, 9, 10), None, None, OLD),
        ("C165", "G", "X", 11, dt.date(2026, 1, 31), None, None, OLD),
    ], ITEM_COLS)
    calendar = spark.createDataFrame(CALENDAR, SOURCE_SCHEMAS["month_end_calendar"])
    k84 = spark.createDataFrame([("1", OLD, dt.datetime(2026, 3, 1), 1, OLD)], STATEMENT_MASTER_SCHEMA)
    got = {r.docnum: (r.duedate, r.lastmod) for r in rules.due_dates(items, customers, calendar, k84, NOW).collect()}
    assert got == {
        1: (None, OLD),
        2: (dt.date(2026, 10, 31), NOW),
        3: (None, OLD),
        4: (dt.date(2026, 9, 30), NOW),
        5: (dt.date(2026, 1, 28), NOW),
        6: (None, OLD),
        7: (dt.date(2026, 10, 10), NOW),
        8: (dt.date(2026, 1, 1), OLD),
        9: (None, OLD),
        10: (None, OLD),
        11: (dt.date(2026, 1, 28), NOW),
    }
    again = rules.due_dates(items, customers, calendar, k84, NOW, recompute=True)
    assert {r.docnum: r.duedate for r in again.collect()}[8] == dt.date(2026, 10, 10)


def test_upsert_and_insert_only(spark):
    schema = "k string, v int, lastmod timestamp_ntz"
    target = spark.createDataFrame([("a", 1, OLD), ("b", 2, OLD)], schema)
    source = spark.createDataFrame([("b", 20, None), ("c", 30, None)], schema)
    up = {r.k: (r.v, r.lastmod) for r in merge.upsert(target, source, ["k"], NOW).collect()}
    assert up == {"a": (1, OLD), "b": (20, NOW), "c": (30, NOW)}
    ins = {r.k: (r.v, r.lastmod) for r in merge.insert_new(target, source, ["k"], NOW).collect()}
    assert ins == {"a": (1, OLD), "b": (2, OLD), "c": (30, NOW)}
    partial = {r.k: (r.v, r.lastmod) for r in merge.upsert(target, source, ["k"], NOW, update_cols=["v"]).collect()}
    assert partial == up


def test_validate_reasons(spark):
    rows = [("C165", "X", 1, "A"), ("C165", "X", 1, "A"), ("C1650", "X", 2, "B"), ("C165", None, 3, "C"),
            ("C165", "X", 4, "D")]
    df = spark.createDataFrame(rows, "cmpcode string, doctype string, docnum bigint, custid string")
    good, bad = merge.validate(df, ["cmpcode", "doctype", "docnum", "custid"], ["doctype"], {"cmpcode": 4})
    assert sorted(r.docnum for r in good.collect()) == [4]
    assert sorted((r.docnum, r.reason) for r in bad.collect()) == [
        (1, "duplicate_key"), (1, "duplicate_key"), (2, "too_long"), (3, "not_null")]


def test_customer_load_replay_changes_nothing(spark):
    base = _customer(spark, [("100001", 30), ("100002", -1)]).drop("lastaract", "lastmod")
    empty = cust.empty_master(spark)
    first = cust.load_customer_master(empty, base, OLD)
    assert {r.lastmod for r in first.collect()} == {OLD}
    changed = base.withColumn("terms", F.when(F.col("custid") == "100002", F.lit(15).cast("tinyint"))
                              .otherwise(F.col("terms")))
    second = {r.custid: r.lastmod for r in cust.load_customer_master(first, changed, NOW).collect()}
    assert second == {"100001": OLD, "100002": NOW}
    replay = cust.load_customer_master(cust.load_customer_master(first, changed, NOW), changed,
                                       dt.datetime(2026, 10, 2))
    assert {r.custid: r.lastmod for r in replay.collect()} == second


def test_snapshot_sync_twice_is_identical(spark):
    current = _customer(spark, [("100001", 30), ("100003", 15)]).drop("lastaract", "lastmod")
    snapshot = _customer(spark, [("100001", 45), ("100002", -1)]).drop("lastaract", "lastmod") \
        .withColumn("laststate", F.lit("new"))
    once = cust.sync_snapshot(snapshot, current)
    assert {r.custid: r.laststate for r in once.collect()} == {
        "100001": "changed", "100002": "deleted", "100003": "new"}
    twice = cust.sync_snapshot(once, current)
    states = {r.custid: r.laststate for r in twice.collect()}
    assert states == {"100001": "identical", "100002": "deleted", "100003": "identical"}


def test_reactivation_reads_old_values(spark):
    marker = dt.datetime(2013, 12, 31)
    rows = [("1", dt.datetime(2026, 9, 30), marker), ("2", None, marker), ("3", dt.datetime(2026, 9, 30), OLD)]
    df = spark.createDataFrame(rows, "custid string, lastaract timestamp_ntz, lastmod timestamp_ntz")
    got = {r.custid: (r.lastaract, r.lastmod) for r in cust.reactivate(df, NOW).collect()}
    assert got == {"1": (marker, NOW), "2": (None, marker), "3": (dt.datetime(2026, 9, 30), OLD)}


def test_money_stays_decimal(spark):
    df = spark.createDataFrame([(Decimal("1.10"),)], "v decimal(20,2)")
    assert df.select((F.col("v") * 1).cast("decimal(20,2)")).schema[0].dataType.simpleString() == "decimal(20,2)"


def test_single_pass_rebuild_equals_union(spark, sf_dir):
    from arflow.plans import receivables as rcv
    from arflow.sources.tables import Sources

    s = Sources(spark, sf_dir)
    today, start = dt.date(2026, 9, 1), dt.date(2026, 8, 25)
    one = rcv.open_and_recently_closed(s.ledger_line, s.ledger_head, s.ledger_group, today, start)
    two = rcv.open_items(s.ledger_line, s.ledger_head, s.ledger_group, today).unionByName(
        rcv.closed_items(s.ledger_line, s.ledger_head, s.ledger_group, start, -1, today))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, two.collect()), key=str)


def test_overlay_replaces_whole_rows(spark):
    base = _customer(spark, [("100001", 30), ("100002", 15), ("100003", None)]).drop("lastaract", "lastmod") \
        .withColumn("name", F.lit("ledger name"))
    other = _customer(spark, [("100001", None), ("999999", 45)]).drop("lastaract", "lastmod") \
        .withColumn("name", F.lit("source name"))
    got = {r.custid: (r.name, r.terms) for r in cust.overlay(base, other).collect()}
    assert got == {"100001": ("source name", -1), "100002": ("ledger name", 15), "100003": ("ledger name", -1)}
