"""Cross-domain rules: period close dates and terms-driven due dates.

The month-end calendar does not grow with the ledger (one row per accounting period), so its
day-by-day expansion is small; it is broadcast to the item join behind a row-count check, and
the range lookup ``startdate <= d < cutoffdate`` becomes an equi-join on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow import config
from arflow.functions.dates import date_spine, day_of_month, timestamp


def period_days(calendar: DataFrame) -> DataFrame:
    """Each calendar day covered by a period, mapped to the earliest (year, period) covering it."""
    days = calendar.select(
        F.explode(date_spine(F.col("startdate"), F.date_sub("cutoffdate", 1))).alias("day"),
        "year", "period", "closedate",
    )
    return days.groupBy("day").agg(
        F.min(F.struct("year", "period", "closedate")).alias("p")
    ).select("day", "p.year", "p.period", "p.closedate")


def period_close_dates(calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day of [start, end] with the close date of its period (NULL in calendar gaps)."""
    spine = calendar.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    return spine.join(period_days(calendar), "day", "left").select(
        "day", F.col("year").cast("smallint"), F.col("period").cast("tinyint"), "closedate"
    )


def due_date_rule(terms: Column, docdate: Column, k84date: Column,
                  min_k84: Column) -> tuple[Column, Column]:
    """(date to close, direct due date) for a terms code; the final due date is
    ``close(date to close)`` when that is set, else the direct one."""
    t = terms.cast("int")
    close_doc = t.isin(*config.TERMS_CLOSE_OF_DOCDATE)
    close_k84 = t.isin(*config.TERMS_CLOSE_OF_STATEMENT)
    none = t.isNull() | (t == config.TERMS_NONE)
    to_close = F.when(none, None).when(close_doc, docdate).when(close_k84 & k84date.isNotNull(), k84date)
    direct = (
        F.when(none | close_doc, None)
        .when(close_k84 & k84date.isNull() & (docdate.cast("timestamp_ntz") < min_k84),
              day_of_month(docdate, config.STATEMENT_FALLBACK_DAY))
        .when(close_k84, None)
        .otherwise(F.date_add(docdate, t))
    )
    return to_close, direct


def due_dates(items: DataFrame, customers: DataFrame, calendar: DataFrame, statements: DataFrame,
              now: dt.datetime, recompute: bool = False) -> DataFrame:
    """Fill missing due dates from the customer's terms, the statement date and the calendar.

    Only items of known customers change. With ``recompute`` every due date is cleared first.
    Items that receive a due date get ``lastmod = now``.
    """
    base = items.withColumn("duedate", F.lit(None).cast("date")) if recompute else items
    min_k84 = statements.select(F.min("acctdate")).scalar()
    known = customers.select("custid", F.col("terms").alias("_terms"), F.lit(True).alias("_is_customer"))
    work = base.join(known, "custid", "left")
    to_close, direct = due_date_rule(F.col("_terms"), F.col("docdate"), F.col("k84acctdate"), min_k84)
    work = work.withColumn("_close_day", to_close).withColumn("_direct", direct)
    days = period_days(calendar).select(F.col("day").alias("_close_day"), F.col("closedate").alias("_closed"))
    work = work.join(days, "_close_day", "left")
    candidate = F.when(F.col("_close_day").isNotNull(), F.col("_closed")).otherwise(F.col("_direct"))
    eligible = F.col("duedate").isNull() & F.col("_is_customer").isNotNull()
    new_due = F.when(eligible, candidate)
    gets = eligible & candidate.isNotNull()
    out = work.withColumns({
        "duedate": F.when(gets, new_due).otherwise(F.col("duedate")),
        "lastmod": F.when(gets, timestamp(now)).otherwise(F.col("lastmod")),
    })
    return out.select(*items.columns)
