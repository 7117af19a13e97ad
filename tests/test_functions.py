"""Column expressions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from arflow.functions import codes
from arflow.functions.dates import add_months_ts, window_bounds, yyyymmdd_to_date
from arflow.functions.text import amount_text


def _eval(spark, rows, schema, *exprs):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_customer_and_parent_ids(spark):
    rows = [("CLO100123000",), ("CLO100123045",), ("CJN100123045",), ("CAL12",), ("CAS100",), (None,),
            ("CXX1001230001",)]
    got = _eval(spark, rows, "code string", codes.customer_id("code"), codes.parent_id("code"))
    assert got == [
        ("100123", None), ("100123045", "100123"), ("CJN100123045", None), ("12", "12"),
        ("100", "100"), (None, None), ("100123", None),
    ]


def test_terms_codes(spark):
    rows = [("D030", None), ("D12X", None), ("D", None), ("00LL", "Direct Bond without DSL"),
            ("00LL", "Month End Settlement"), ("00LL", "Direct GST"), ("00LL", "Direct Bond"),
            ("00LL", "Other"), (None, "Direct GST"), ("N30", None), ("D-12", None), ("D 12", None)]
    got = [r[0] for r in _eval(spark, rows, "terms string, crref string", codes.terms_code("terms", "crref"))]
    assert got == [30, None, None, 96, 98, 22, 22, -1, -1, -1, None, None]


def test_account_status_and_bond_type(spark):
    rows = [("ACTIVE", "Direct GST"), ("CANCEL", "Self Clear"), ("CREDIT HOLD", "Open Terms"),
            ("active", "Direct Bond"), (None, "Month End Settlement"), ("X", "nope")]
    got = _eval(spark, rows, "s string, c string", codes.account_status("s"), codes.bond_type("c"))
    assert got == [(None, "G"), ("C", "C"), ("H", "B"), ("active", "D"), (None, "M"), ("X", None)]


def test_source_system_and_mask(spark):
    rows = [("SALE-INV-CDN", "CLO1"), ("SALE-INV-USD", "CSB1"), ("SALE-INV-USD", "CQQ1"),
            ("AR CASH", "CLO1"), ("ARX", "CLO1"), ("K84 GST CDN", "CAL1"), ("JOURNAL", "CJN1")]
    got = _eval(spark, rows, "d string, e string", codes.source_system("d", "e"), codes.original_mask("d"))
    assert got == [("LOCUS", 1), ("SmartBorder", 1), ("Unknown", 1), ("CODA", 1), ("CODA", 0),
                   ("CODA", 1), ("CODA", 0)]


def test_alternate_view_flag(spark):
    rows = [("U125", "CAD"), ("U125", "USE"), ("C165", "USE"), ("C310", "CAD"), ("C165", None)]
    got = [r[0] for r in _eval(spark, rows, "c string, g string", codes.has_alternate_view("c", "g"))]
    assert got == [True, False, True, False, False]


def test_amount_text(spark):
    rows = [(Decimal("100.00"),), (Decimal("-0.50"),), (Decimal("0.00"),), (Decimal("12.34"),),
            (Decimal("10.10"),), (None,)]
    got = _eval(spark, rows, "v decimal(20,2)", amount_text("v"), amount_text("v", leading_zero=False))
    assert got == [("100", "100"), ("-0.5", "-.5"), ("0", "0"), ("12.34", "12.34"), ("10.1", "10.1"),
                   (None, None)]


def test_windows():
    start, today = dt.date(2026, 9, 1), dt.date(2026, 10, 1)
    assert window_bounds(start, -1, today) == (dt.datetime(2026, 9, 1), dt.datetime(2026, 10, 1))
    assert window_bounds(start, 0, today) == (dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2))
    assert window_bounds(start, 7, today) == (dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 8))
    assert window_bounds(today, -1, today)[0] == window_bounds(today, -1, today)[1]


def test_month_arithmetic():
    assert add_months_ts(dt.datetime(2026, 10, 1, 6), -6) == dt.datetime(2026, 4, 1, 6)
    assert add_months_ts(dt.datetime(2026, 8, 31), -6) == dt.datetime(2026, 2, 28)
    assert add_months_ts(dt.datetime(2026, 1, 15), 13) == dt.datetime(2027, 2, 15)


def test_yyyymmdd_dates(spark):
    rows = [(20250131,), (20250230,), (2025013,), (None,), (0,)]
    got = [r[0] for r in _eval(spark, rows, "d int", yyyymmdd_to_date(F.col("d")))]
    assert got == [dt.date(2025, 1, 31), None, None, None, None]
