"""Feed layouts, single-file writing and round trips through text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from arflow.schemas import SETTLEMENT_MASTER_SCHEMA

ROWS = [
    ("C165", " 100001 ", "AR CASH", 1000000001, 5, dt.datetime(2026, 9, 30, 12, 0), Decimal("100.00"), "CAD",
     dt.datetime(2026, 10, 1, 6, 0)),
    ("U125", "a|b", "SALE-INV-USD", 1000000002, 0, dt.datetime(2026, 9, 29, 0, 0), Decimal("-0.50"), None,
     dt.datetime(2026, 10, 1, 6, 0)),
    ("C310", "100003", "JOURNAL", 1000000003, 7, dt.datetime(2026, 9, 1, 0, 0), None, "USD",
     dt.datetime(2026, 9, 30, 0, 0)),
]


def _settlements(spark):
    return spark.createDataFrame(ROWS, SETTLEMENT_MASTER_SCHEMA)


def test_split_and_route(spark):
    from arflow.operators.relational import route, split
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, c string")
    yes, no = split(df, F.col("c") == "a")
    assert [r.n for r in yes.collect()] == [1] and sorted(r.n for r in no.collect()) == [2, 3]
    parts = route(df, "c", ["a", "b"])
    assert {k: sorted(r.n for r in v.collect()) for k, v in parts.items()} == {"a": [1], "b": [2], None: [3]}
