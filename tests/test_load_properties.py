"""Replay properties of the incremental master loads."""

from __future__ import annotations

import datetime as dt

from arflow.plans import loads, runs
from arflow.schemas import ITEM_MASTER_COLUMNS, SETTLEMENT_MASTER_COLUMNS
from arflow.sources.store import TableStore
from arflow.sources.tables import Sources


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_replaying_the_item_load_changes_only_lastmod(spark, sf_dir):
    s = Sources(spark, sf_dir)
    store = TableStore.fresh(spark, "replay")
    once = runs.loaded_items(spark, sf_dir, store)
    again = loads.load_items(once, s.ledger_line, s.ledger_head, s.ledger_group, runs.RUN_DAY,
                             dt.datetime(2026, 10, 1, 9, 0))["items"]
    cols = [c for c in ITEM_MASTER_COLUMNS if c != "lastmod"]
    assert _rows(again, cols) == _rows(once, cols)
    assert again.count() == once.count()


def test_replaying_the_settlement_load_adds_nothing(spark, sf_dir):
    s = Sources(spark, sf_dir)
    store = TableStore.fresh(spark, "replay")
    once = runs.loaded_settlements(spark, sf_dir, store)
    again = loads.load_settlements(once, s.ledger_payline, s.ledger_line, s.ledger_head, runs.RUN_DAY,
                                   dt.datetime(2026, 10, 1, 9, 0))
    assert _rows(again, SETTLEMENT_MASTER_COLUMNS) == _rows(once, SETTLEMENT_MASTER_COLUMNS)


def test_empty_master_gives_no_item_load(spark, sf_dir):
    from arflow.schemas import ITEM_MASTER_SCHEMA

    s = Sources(spark, sf_dir)
    empty = spark.createDataFrame([], ITEM_MASTER_SCHEMA)
    out = loads.load_items(empty, s.ledger_line, s.ledger_head, s.ledger_group, runs.RUN_DAY,
                           dt.datetime(2026, 10, 1, 6, 0))
    assert out["items"].count() == 0 and out["quarantine"] is None
