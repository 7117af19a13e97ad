"""Statement parsing, file selection and loading on hand-made files, including odd lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from arflow.plans import statements as stm
from arflow.schemas import SOURCE_SCHEMAS, STATEMENT_MASTER_SCHEMA

# Made-up statement records in the fixed layout: header code, port, names, dates, security id.
HEADER = "AK10" + "0001" + "PORT".ljust(30) + "SECURITY".ljust(30) + "{rpt}" + "{acct}" + "{sec}"
DETAIL = "AK20" + "CLIENT".ljust(24) + "IMP".ljust(15) + "{xact}" + "0" * 20


def header(rpt="20260902", acct="20260901", sec="00042"):
    return HEADER.format(rpt=rpt, acct=acct, sec=sec)


def detail(xact):
    return DETAIL.format(xact=xact)


def _lines(spark, files):
    rows = []
    for path, modified, lines in files:
        rows += [(path, modified, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["k84_line"])


MOD = dt.datetime(2026, 9, 2, 3, 0)


def test_parse_rules(spark):
    files = [
        ("/in/lik840902.txt", MOD, [header(), "   " + detail("000000001") + "  ", "", "ZZ99 trailer",
                                    detail("000000001"), "AK20 short"]),
        ("/in/lik840903.txt", MOD, [detail("000000002"), header(sec="00007"), header(sec="12345")]),
        ("/in/lik840904.txt", MOD, [detail("000000003")]),
        ("/in/lik840905.txt", MOD, [header(acct="2026XX01", sec="0A042"), detail("000000004")]),
    ]
    got = sorted(tuple(r) for r in stm.parse_statements(_lines(spark, files)).collect())
    rpt, acct = dt.datetime(2026, 9, 2), dt.datetime(2026, 9, 1)
    assert got == [
        ("/in/lik840902.txt", 2, "000000001", rpt, acct, 42),
        ("/in/lik840902.txt", 5, "000000001", rpt, acct, 42),
        ("/in/lik840902.txt", 6, "", rpt, acct, 42),
        ("/in/lik840903.txt", 1, "000000002", rpt, acct, 12345),
        ("/in/lik840905.txt", 2, "000000004", rpt, None, None),
    ]


def test_faults_of_delivered_files(spark):
    bad = header(acct="2026XX01")
    files = [
        ("/a", MOD, [header(), detail("000000001"), detail("000000002"), "AK20 short", detail("000000001")]),
        ("/b", MOD, [detail("000000001"), header(), "", "ZZ99", header(acct="20260831")]),
        ("/c", MOD, [detail("000000001"), "AK20"]),
        ("/d", MOD, [bad, bad, detail("000000001")]),
        ("/e", MOD, ["ZZ99"]),
        ("/f", MOD, [header(sec="00043"), "  " + detail("000000001")]),
    ]
    got = {tuple(r) for r in stm.validate_statements(_lines(spark, files)).collect()}
    first, later = dt.datetime(2026, 8, 31), dt.datetime(2026, 9, 1)
    none = (None,) * 4
    assert got == {
        ("/a", 2, "date_changed", 42, "000000001", later, first), ("/a", 5, "date_changed", 42, "000000001", later, first),
        ("/a", 4, "short_detail", *none), ("/b", 0, "many_headers", *none), ("/c", 0, "no_header", *none),
        ("/c", 2, "short_detail", *none), ("/d", 0, "many_headers", *none), ("/d", 0, "bad_header", *none)}
    again = stm.validate_statements(_lines(spark, [("/a", MOD, [header(), detail("1" * 9), detail("1" * 9)])])).collect()
    assert [tuple(r) for r in again] == [("/a", 3, "repeated", 42, "1" * 9, later, later)]


def test_pending_files_skip_stale_copies(spark):
    fresh = dt.datetime(2026, 9, 28)
    stale = dt.datetime(2025, 9, 28)
    files = [
        ("/a/lik840928.txt", fresh, [header()]),
        ("/b/lik840928.txt", stale, [header()]),
        ("/a/lik840929.txt", fresh, [header()]),
        ("/a/lik841002.txt", fresh, [header()]),
    ]
    master = spark.createDataFrame([("1", dt.datetime(2026, 9, 26), dt.datetime(2026, 9, 26), 1, MOD)],
                                   STATEMENT_MASTER_SCHEMA)
    got = sorted(tuple(r) for r in stm.pending_statements(master, _lines(spark, files), dt.date(2026, 10, 1)).collect())
    assert got == [("/a/lik840928.txt", dt.date(2026, 9, 27)), ("/a/lik840929.txt", dt.date(2026, 9, 28)),
                   ("/a/lik841002.txt", dt.date(2026, 10, 1))]


def test_load_keeps_first_version_and_replay_changes_nothing(spark):
    files = [
        ("/a/lik840928.txt", MOD, [header(acct="20260927"), detail("000000001"), detail("000000002")]),
        ("/a/lik840929.txt", MOD, [header(acct="20260928"), detail("000000001")]),
    ]
    lines = _lines(spark, files)
    empty = spark.createDataFrame([], STATEMENT_MASTER_SCHEMA)
    now = dt.datetime(2026, 10, 1, 5)
    first = stm.backfill_statements(empty, lines, dt.date(2026, 9, 27), dt.date(2026, 9, 28), now)
    got = sorted((r.secid, r.xactid, r.acctdate) for r in first.collect())
    assert got == [(42, "000000001", dt.datetime(2026, 9, 27)), (42, "000000002", dt.datetime(2026, 9, 27))]
    again = stm.backfill_statements(first, lines, dt.date(2026, 9, 27), dt.date(2026, 9, 28),
                                    dt.datetime(2026, 10, 2))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_link_key_drops_leading_zeros(spark):
    items = spark.createDataFrame(
        [("C165", "1", "X", 1, "42000000001", None, None), ("C165", "2", "X", 2, "0042000000001", None, None)],
        "cmpcode string, custid string, doctype string, docnum bigint, xactref string, "
        "k84acctdate date, lastmod timestamp_ntz",
    )
    master = spark.createDataFrame([("000000001", MOD, dt.datetime(2026, 9, 1, 0, 0), 42, MOD)],
                                   STATEMENT_MASTER_SCHEMA)
    linked = {r.custid: r.k84acctdate for r in stm.link_statements(items, master, MOD).collect()}
    assert linked == {"1": dt.date(2026, 9, 1), "2": None}
