"""Balances over time: what each customer owed at any moment, from the days its ledger lines came and went.

Amounts are summed per customer and day before anything is put in order, so a customer with a large share of
all lines is no larger than its number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arflow import config
from arflow.functions import codes
from arflow.functions.dates import timestamp
from arflow.operators.running import running
from arflow.plans.receivables import item_headers, receivable_lines

SUM_MONEY = "decimal(30,2)"


def posted_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Receivable lines of posted documents with their header's columns."""
    return receivable_lines(lines).join(item_headers(heads), ["cmpcode", "doccode", "docnum_t"])


def daily_movements(lines: DataFrame, heads: DataFrame, *owner: Column) -> DataFrame:
    """Per owner and day: USD amounts and numbers of lines that came (were posted) and went (were paid).

    A line paid before it was posted comes and goes at once.
    """
    amount = F.coalesce(codes.normalize("valuehome", "valuedual", codes.home_currency("cmpcode")), F.lit(0))
    left = F.when(F.col("statpay") == config.STATPAY_PAID, F.to_date(F.greatest("moddate", "inpdate")))
    moves = F.array(F.struct(F.to_date("inpdate").alias("day"), F.lit(True).alias("came")),
                    F.struct(left.alias("day"), F.lit(False).alias("came")))
    rows = posted_lines(lines, heads).select(*owner, amount.alias("amount"), F.explode(moves).alias("move"))
    names = [c for c in rows.columns if c not in ("amount", "move")]
    came = F.col("move.came")
    return rows.where("move.day IS NOT NULL").groupBy(*names, F.col("move.day").alias("day")).agg(
        F.coalesce(F.sum(F.when(came, F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("posted"),
        F.coalesce(F.sum(F.when(~came, F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("paid"),
        F.count_if(came).alias("lines_in"), F.count_if(~came).alias("lines_out"))


def receivables_rollforward(lines: DataFrame, heads: DataFrame, calendar: DataFrame, today: dt.date) -> DataFrame:
    """Opening balance, posted, paid and closing balance per company, customer and accounting period closed by ``today``.

    The days are first summed up between all borders of periods. A period then adds up the spans before and within it,
    so gaps and overlaps in the calendar do no harm. Customers appear in periods in which they held or got a line.
    """
    periods = calendar.where((F.col("startdate") < F.col("cutoffdate")) & (F.col("cutoffdate") <= F.lit(today))).select(
        "year", "period", "startdate", "cutoffdate").collect()  # a few rows a year
    borders = sorted({day for p in periods for day in (p.startdate, p.cutoffdate)})
    span = F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<date>"), lambda day: day <= F.col("day")))
    moves = daily_movements(lines, heads, F.col("cmpcode"), codes.customer_id(F.col("el5")).alias("custid"))
    sums = moves.groupBy("cmpcode", "custid", span.alias("span")).agg(
        *(F.sum(c).alias(c) for c in ("posted", "paid", "lines_in", "lines_out")))

    given = F.array(*(F.struct(
        F.lit(p.year).cast("smallint").alias("year"), F.lit(p.period).cast("tinyint").alias("period"),
        F.lit(borders.index(p.startdate) + 1).alias("first"), F.lit(borders.index(p.cutoffdate) + 1).alias("after"))
        for p in periods)).cast("array<struct<year: smallint, period: tinyint, first: int, after: int>>")
    rows = sums.select("*", F.inline(F.filter(given, lambda p: p["after"] > F.col("span"))))
    before = F.col("span") < F.col("first")

    def total(amount: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast(SUM_MONEY)

    return (
        rows.groupBy("cmpcode", "custid", "year", "period").agg(
            total(F.col("posted") - F.col("paid"), before).alias("opening"),
            total(F.col("posted"), ~before).alias("posted"), total(F.col("paid"), ~before).alias("paid"),
            F.sum(F.when(before, F.col("lines_in") - F.col("lines_out")).otherwise(F.col("lines_in"))).alias("lines"))
        .where("lines > 0")
        .select("cmpcode", "custid", "year", "period", "opening", "posted", "paid",
                (F.col("opening") + F.col("posted") - F.col("paid")).cast(SUM_MONEY).alias("closing"))
    )


def credit_review(lines: DataFrame, heads: DataFrame, customers: DataFrame, today: dt.date) -> DataFrame:
    """Per client, captions included: its highest exposure and when, today's, and the days above its credit limit.

    An exposure holds from the day of a change to the day before the next one, so days without changes are
    counted but never become rows.
    """
    client = F.coalesce(codes.parent_id("el5"), codes.customer_id(F.col("el5"))).alias("client")
    moves = daily_movements(lines.where("el5 IS NOT NULL"), heads, client).where(F.col("day") < F.lit(today))
    days = Window.partitionBy("client").orderBy("day")
    held = moves.select(
        "client", "day", F.sum(F.col("posted") - F.col("paid")).over(days).cast(SUM_MONEY).alias("exposure"),
        F.datediff(F.lead("day", 1, today).over(days), "day").alias("days"))
    limits = customers.select(F.col("custid").alias("client"), "creditlim")
    return held.join(limits, "client", "left").groupBy("client", "creditlim").agg(
        F.max_by("exposure", "day").alias("current_exposure"), F.max("exposure").alias("peak"),
        F.min_by("day", F.struct(-F.col("exposure"), "day")).alias("peak_day"),
        F.when(F.col("creditlim").isNotNull(), F.coalesce(F.sum(F.when(F.col("exposure") > F.col("creditlim"), F.col("days"))), F.lit(0)))
        .cast("int").alias("days_over"))


ACCOUNT = ["cmpcode", "custid", "doccurr"]


def account_statements(lines: DataFrame, heads: DataFrame, today: dt.date) -> DataFrame:
    """Monthly statements of every company, customer and currency up to the month before ``today``.

    Line 0 brings the balance forward; the postings follow with the balance after each. Months without postings
    have a statement if the account then has a balance.
    """
    postings = (
        posted_lines(lines, heads).where(F.col("inpdate") < timestamp(today))
        .groupBy("cmpcode", codes.customer_id(F.col("el5")).alias("custid"), F.col("curdoc").alias("doccurr"),
                 F.col("inpdate").alias("posted"), F.col("doccode").alias("doctype"),
                 F.col("docnum_t").try_cast("bigint").alias("docnum"))
        .agg(F.sum("valuedoc").cast(SUM_MONEY).alias("amount"))
    )
    order = [F.asc("posted"), F.asc("doctype"), F.asc("docnum")]
    booked = running(postings, ACCOUNT, order, sums={"balance": F.col("amount"), "place": F.lit(1).cast("long")})
    booked = booked.withColumn("month", F.trunc("posted", "month"))

    months = booked.groupBy(*ACCOUNT, "month").agg(
        F.max_by("balance", "place").alias("closing"), F.min("place").alias("first_place"))
    by_month = Window.partitionBy(*ACCOUNT).orderBy("month")
    last = (today.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    months = months.select(
        "*", F.coalesce(F.lag("closing").over(by_month), F.lit(0)).alias("opening"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last)).alias("until"))
    quiet = months.where((F.col("closing") != 0) & (F.col("until") > F.col("month"))).select(
        *ACCOUNT, F.explode(F.sequence(F.add_months("month", 1), "until", F.expr("interval 1 month"))).alias("month"),
        F.col("closing").alias("balance"))
    forward = months.select(*ACCOUNT, "month", F.col("opening").alias("balance")).unionByName(quiet)

    key = [*ACCOUNT, "month"]
    firsts = months.select(*(F.col(c).alias(f"_{c}") for c in key), "first_place")
    numbered = booked.join(firsts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]).select(
        *key, (F.col("place") - F.col("first_place") + 1).cast("int").alias("line"),
        "posted", "doctype", "docnum", "amount", F.col("balance").cast("decimal(38,2)").alias("balance"))
    return numbered.unionByName(
        forward.withColumns({"line": F.lit(0), "balance": F.col("balance").cast("decimal(38,2)")}), allowMissingColumns=True)
