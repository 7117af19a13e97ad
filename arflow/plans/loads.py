"""Maintenance of the item and settlement masters: rebuild, daily loads, resync, repair, trim.

Watermarks (the latest posting or payment day already loaded) are single aggregate values;
they are read first so that the change window reaches the ledger scan as a literal range and
is pushed down to the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow import config
from arflow.functions.dates import timestamp
from arflow.operators import merge
from arflow.plans import receivables as rcv
from arflow.plans import rules
from arflow.session import cut_lineage
from arflow.schemas import (
    ITEM_KEY,
    ITEM_MASTER_COLUMNS,
    SETTLEMENT_KEY,
    SETTLEMENT_MASTER_COLUMNS,
)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (a watermark)."""
    row = df.first()
    return None if row is None else row[0]


def valid_items(items: DataFrame, materialise: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split extracted items into rows fit for the master and the quarantine.

    The tagged extract is written once, so the master and the quarantine are both read from it
    instead of each recomputing the extract.
    """
    tagged = merge.validation_reasons(items, ITEM_KEY, config.ITEM_NOT_NULL, config.ITEM_WIDTHS)
    if materialise:
        tagged = cut_lineage(tagged)
    return merge.split_valid(tagged)


def quarantine_report(bad: DataFrame) -> DataFrame:
    return bad.select("cmpcode", "doctype", "docnum", "custid", "reason")


def earliest_settlements(rows: DataFrame) -> DataFrame:
    """One settlement per master key: the earliest payment day."""
    return merge.first_per_key(rows, SETTLEMENT_KEY, [F.asc("paydate"), F.asc_nulls_last("doccurr")])


def rebuild_receivables(lines: DataFrame, heads: DataFrame, groups: DataFrame, paylines: DataFrame,
                        today: dt.date, now: dt.datetime,
                        days: int = config.CLOSED_HISTORY_DAYS) -> dict[str, DataFrame]:
    """New item and settlement masters: open items, recently closed items, recent settlements."""
    start = today - dt.timedelta(days=days)
    extracted = rcv.open_and_recently_closed(lines, heads, groups, today, start)
    good, bad = valid_items(extracted)
    items = merge.stamp(good, now).select(*ITEM_MASTER_COLUMNS)
    paid = rcv.settlements(paylines, lines, heads, start, -1, today)
    settled = merge.stamp(earliest_settlements(paid), now).select(*SETTLEMENT_MASTER_COLUMNS)
    return {"items": items, "settlements": settled, "quarantine": quarantine_report(bad)}


def load_items(master: DataFrame, lines: DataFrame, heads: DataFrame, groups: DataFrame,
               today: dt.date, now: dt.datetime) -> dict[str, DataFrame]:
    """Upsert items changed since the day after the master's latest posting date."""
    last_post = scalar(master.agg(F.max("postdate")))
    if last_post is None:
        return {"items": master, "quarantine": None}
    start = last_post + dt.timedelta(days=1)
    good, bad = valid_items(rcv.changed_items(lines, heads, groups, start, -1, today))
    items = merge.upsert(master, good, ITEM_KEY, now).select(*ITEM_MASTER_COLUMNS)
    return {"items": items, "quarantine": quarantine_report(bad)}


def load_settlements(master: DataFrame, paylines: DataFrame, lines: DataFrame, heads: DataFrame,
                     today: dt.date, now: dt.datetime,
                     days: int = config.CLOSED_HISTORY_DAYS) -> DataFrame:
    """Insert settlements paid since the day after the latest payment day already loaded."""
    last_pay = scalar(master.agg(F.max("paydate")))
    start = (last_pay.date() + dt.timedelta(days=1)) if last_pay else today - dt.timedelta(days=days)
    fresh = rcv.settlements(paylines, lines, heads, start, -1, today)
    return merge.insert_new(
        master, fresh, SETTLEMENT_KEY, now, [F.asc("paydate"), F.asc_nulls_last("doccurr")]
    ).select(*SETTLEMENT_MASTER_COLUMNS)


def resync_items(master: DataFrame, lines: DataFrame, heads: DataFrame, groups: DataFrame,
                 customers: DataFrame, calendar: DataFrame, statements: DataFrame,
                 today: dt.date, now: dt.datetime, days: int = 1) -> DataFrame:
    """Reload the items touched in the last ``days`` full days and fill their due dates."""
    start = today - dt.timedelta(days=days)
    good, _ = valid_items(rcv.changed_items(lines, heads, groups, start, days, today))
    merged = merge.upsert(master, good, ITEM_KEY, now).select(*ITEM_MASTER_COLUMNS)
    return rules.due_dates(merged, customers, calendar, statements, now)


def repair_alt_amounts(master: DataFrame, lines: DataFrame, heads: DataFrame, groups: DataFrame,
                       today: dt.date, now: dt.datetime) -> DataFrame:
    """Refresh the alternate currency and amounts of open items already in the master."""
    fresh = rcv.open_items(lines, heads, groups, today).filter(F.col("altcurr").isNotNull())
    unique = merge.validate(fresh, ITEM_KEY, [], {})[0]
    return merge.update_matched(
        master, unique.select(*ITEM_KEY, "altcurr", "orgval_alt", "openval_alt", "payval_alt"), ITEM_KEY,
        {
            "altcurr": F.col("s.altcurr"),
            "orgval_alt": F.col("s.orgval_alt"),
            "openval_alt": F.col("s.openval_alt"),
            "payval_alt": F.col("s.payval_alt"),
            "lastmod": timestamp(now),
        },
    )


def retain_receivables(items: DataFrame, settlements: DataFrame, now: dt.datetime,
                       days: int = config.CLOSED_HISTORY_DAYS) -> dict[str, DataFrame]:
    """Drop items cleared and settlements paid before ``now - days``; open items stay."""
    cutoff = now - dt.timedelta(days=days)
    return {
        "items": merge.retain(items, "cleardate", cutoff),
        "settlements": merge.retain(settlements, "paydate", cutoff),
    }
