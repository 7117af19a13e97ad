"""Text files that come back as they were written, broken records, and masters that change together."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arflow.plans import overlay
from arflow.sources.store import Release, TableStore


def customer(schema, **values):
    return tuple(values.get(name) for name in schema.fieldNames())


def test_masters_change_together_or_not_at_all(spark, tmp_path):
    release = Release(TableStore(spark, str(tmp_path)))
    one = spark.range(1)
    assert release.last_run() is None and release.read("a", one.schema).isEmpty()
    first, second = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 15)
    release.publish({"a": one, "b": one}, first)
    fails = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        release.publish({"a": spark.range(5), "b": fails}, second)
    assert release.last_run() == first and release.read("a", one.schema).count() == 1
    release.publish({"a": spark.range(5)}, second)
    assert release.last_run() == second and [release.read(n, one.schema).count() for n in "ab"] == [5, 1]
