"""Receivable items and settlements from the general ledger.

One aggregation serves every item extract: scoped ledger lines are joined to their posted
headers, tagged with the customer's currency group, and aggregated once per item with
conditional sums (open and paid totals) and a conditional minimum (the original line). The
open, changed and closed extracts differ only in a pre-filter on lines and a post-filter on
items; a change window sieves lines and headers by the changed documents *before* they are shuffled,
and items without a change leave before they are aggregated.

Keys begin with the document number: sorts mostly compare the first key, and companies and document
codes have few values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arflow import config
from arflow.functions import codes
from arflow.functions.dates import as_datetime, in_window, timestamp
from arflow.operators.relational import likely_in_keys
from arflow.schemas import ITEM_COLUMNS, MONEY, SETTLEMENT_SCHEMA

DOCUMENT = ["docnum_t", "cmpcode", "doccode"]
ITEM_GRAIN = [*DOCUMENT, "grain_el5"]
PAID_LINE = ["docnum", "cmpcode", "doccode", "doclinenum"]


def money(c: Column) -> Column:
    return c.cast(MONEY)


def receivable_lines(lines: DataFrame, companies=config.COMPANIES,
                     accounts=config.AR_ACCOUNTS, with_status: bool = True) -> DataFrame:
    """Ledger lines on receivable accounts at the AR match level, in the given companies."""
    cond = (
        F.col("el1").isin(list(accounts))
        & (F.col("matchlevel") == config.AR_MATCHLEVEL)
        & F.col("cmpcode").isin(list(companies))
    )
    if with_status:
        cond = cond & F.col("statpay").isin(config.STATPAY_OPEN, config.STATPAY_PAID)
    return lines.filter(cond).withColumn("docnum_t", F.trim("docnum"))


def item_headers(heads: DataFrame, companies=config.COMPANIES, posted_only: bool = True) -> DataFrame:
    """Headers of documents that can carry receivable items, with the document number trimmed."""
    cond = (
        F.col("cmpcode").isin(list(companies))
        & (F.col("doccode") != config.EXCLUDED_DOCCODE)
        & ~F.col("doccode").startswith(config.EXCLUDED_DOCCODE_PREFIX)
    )
    if posted_only:
        cond = cond & (F.col("status") == config.STATUS_POSTED)
    return heads.filter(cond).select(
        "cmpcode", "doccode", F.trim("docnum").alias("docnum_t"), "docdate", "inpdate", "curdoc"
    )


def currency_group(groups: DataFrame, allowed=config.CURRENCY_GROUPS) -> DataFrame:
    """One currency group per (company, element code): the alphabetically first allowed one."""
    return (
        groups.filter(F.col("grpcode").isin(list(allowed)))
        .groupBy("code", "cmpcode")
        .agg(F.min("grpcode").alias("grpcode"))
    )


def _with_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    g = currency_group(groups).withColumnRenamed("code", "el5")
    return lines.join(g, ["el5", "cmpcode"], "left")


def _dual_is_alternate(curdoc: Column, home_cur: Column, alt_rule: str | Column) -> Column:
    """Whether the dual amount is the alternate one: always, or for documents in the home currency."""
    always = alt_rule == "dual" if isinstance(alt_rule, Column) else F.lit(alt_rule == "dual")
    return always | (curdoc == home_cur)


def _views(cmpcode: Column, curdoc: Column, alt_flag: Column, home_value: Column,
           dual_value: Column, alt_rule: str | Column) -> tuple[Column, Column]:
    """(alternate amount, normalised amount) of a home/dual pair under an alternate-currency rule."""
    home_cur = codes.home_currency(cmpcode)
    alt_value = F.when(alt_flag, F.when(_dual_is_alternate(curdoc, home_cur, alt_rule), dual_value).otherwise(home_value))
    norm_value = codes.normalize(home_value, dual_value, home_cur)
    return alt_value, norm_value


def _alt_currency(cmpcode: Column, curdoc: Column, alt_flag: Column, alt_rule: str | Column) -> Column:
    home_cur = codes.home_currency(cmpcode)
    dual_cur = codes.dual_currency(cmpcode)
    return F.when(alt_flag, F.when(_dual_is_alternate(curdoc, home_cur, alt_rule), dual_cur).otherwise(home_cur))


def currency_views(lines: DataFrame, heads: DataFrame, groups: DataFrame) -> DataFrame:
    """Document, home, alternate and USD-normalised amounts of every in-scope receivable line."""
    scoped = receivable_lines(lines)
    h = heads.select("cmpcode", "doccode", F.trim("docnum").alias("docnum_t"), "curdoc")
    joined = _with_group(scoped.join(h, DOCUMENT), groups)
    alt_flag = codes.has_alternate_view(F.col("cmpcode"), F.col("grpcode"))
    alt_value, norm_value = _views(F.col("cmpcode"), F.col("curdoc"), alt_flag,
                                   F.col("valuehome"), F.col("valuedual"), "document")
    return joined.select(
        "cmpcode", "doccode", "docnum", "doclinenum", "grpcode",
        F.col("curdoc").alias("doccurr"),
        codes.home_currency("cmpcode").alias("homecurr"),
        _alt_currency(F.col("cmpcode"), F.col("curdoc"), alt_flag, "document").alias("altcurr"),
        money(F.col("valuedoc")).alias("val_doc"),
        money(F.col("valuehome")).alias("val_home"),
        money(alt_value).alias("val_alt"),
        money(norm_value).alias("val_norm"),
    )


def _grain(lines: DataFrame, invoice_codes=config.INVOICE_DOCCODES) -> DataFrame:
    """Item grain: invoices per document, every other document per document and customer."""
    return lines.withColumn(
        "grain_el5",
        F.when(F.col("doccode").isin(list(invoice_codes)), F.lit(None).cast("string")).otherwise(F.col("el5")),
    )


def _likely_of(documents: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Ledger tables without most of the rows of other documents than those of the rows ``documents``.

    All tables pass the same small sieve, so later joins have few lines and headers to move.
    """
    keys = documents.select(F.trim("docnum").alias("docnum_t"), "cmpcode", "doccode")
    return [likely_in_keys(table.withColumn("docnum_t", F.trim("docnum")), keys, DOCUMENT) for table in tables]


ORIGINAL_FIELDS = [
    "doclinenum", "el5", "el1", "valuedoc", "valuehome", "valuedual",
    "ref1", "ref2", "ref3", "ref4", "ref5", "descr",
]


def item_aggregates(lines: DataFrame, heads: DataFrame, groups: DataFrame,
                    window: Column | None = None, changed_only: bool = False) -> DataFrame:
    """One row per receivable item with its totals, original line and header fields.

    Lines are first aggregated per (item, customer element), which is where the currency group
    is decided; only those partial rows are joined to the groups, re-aggregated per item and
    joined to the posted headers. The items are those with an open line and, given ``window`` (a predicate on
    line columns), those with a line that satisfies it, as the column ``changed`` tells; with ``changed_only``
    they are the latter alone.
    """
    return combine_elements(element_totals(lines, window, live_only=True, changed_only=changed_only), heads, groups)


def live_items(scoped: DataFrame, window: Column | None = None, changed_only: bool = False) -> DataFrame:
    """All lines of the items that have an open line or one in the window; most items of an old ledger have neither.

    With ``changed_only`` an open line isn't enough. The lines then lie together by item, so that aggregating them
    moves no rows again.
    """
    live = F.lit(False) if changed_only else F.col("statpay") == config.STATPAY_OPEN
    if window is not None:
        live = live | F.coalesce(window, F.lit(False))
    return scoped.withColumn("_live", F.max(live).over(Window.partitionBy(*ITEM_GRAIN))).filter("_live").drop("_live")


def element_totals(lines: DataFrame, window: Column | None = None, live_only: bool = False,
                   changed_only: bool = False) -> DataFrame:
    """Totals and first line of each item's customer elements, from ledger lines alone."""
    scoped = _grain(receivable_lines(lines)).filter(
        (F.col("doccode") != config.EXCLUDED_DOCCODE)
        & ~F.col("doccode").startswith(config.EXCLUDED_DOCCODE_PREFIX)
    )
    if live_only:
        scoped = live_items(scoped, window, changed_only)
    is_open = F.col("statpay") == config.STATPAY_OPEN
    is_paid = F.col("statpay") == config.STATPAY_PAID
    return scoped.groupBy(*ITEM_GRAIN, "el5").agg(
        F.min(F.struct(*ORIGINAL_FIELDS)).alias("first"),
        F.count(F.when(is_open, 1)).alias("open_lines"),
        F.sum(F.when(is_open, F.col("valuedoc"))).alias("open_doc"),
        F.sum(F.when(is_open, F.col("valuehome"))).alias("open_home"),
        F.sum(F.when(is_open, F.col("valuedual"))).alias("open_dual"),
        F.sum(F.when(is_paid, F.col("valuedoc"))).alias("pay_doc"),
        F.sum(F.when(is_paid, F.col("valuehome"))).alias("pay_home"),
        F.sum(F.when(is_paid, F.col("valuedual"))).alias("pay_dual"),
        F.max(F.when(is_paid, F.col("moddate"))).alias("last_paid"),
        *([F.max(F.coalesce(window, F.lit(False))).alias("changed")] if window is not None else []),
    )


def add_element_totals(rows: DataFrame) -> DataFrame:
    """Element totals of parts of the lines, as those of all these lines together."""
    sums = ("open_lines", "open_doc", "open_home", "open_dual", "pay_doc", "pay_home", "pay_dual")
    return rows.groupBy(*ITEM_GRAIN, "el5").agg(
        F.min("first").alias("first"), *(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums),
        F.max("last_paid").alias("last_paid"))


def combine_elements(per_element: DataFrame, heads: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per item of the posted headers, from its elements' totals."""
    # Elements of an item lie together by document, so that neither grouping them nor the join with the headers moves items again.
    tagged = _with_group(per_element, groups).repartition(*DOCUMENT)
    original = F.struct(*[F.col(f"first.{n}").alias(n) for n in ORIGINAL_FIELDS], F.col("grpcode"))
    items = tagged.groupBy(*ITEM_GRAIN).agg(
        F.min(F.when(F.col("grpcode").isNotNull(), original)).alias("org"),
        F.sum("open_lines").alias("open_lines"),
        *[F.sum(c).alias(c) for c in ("open_doc", "open_home", "open_dual", "pay_doc", "pay_home", "pay_dual")],
        F.max("last_paid").alias("last_paid"),
        *([F.max("changed").alias("changed")] if "changed" in per_element.columns else []),
    )
    return items.join(item_headers(heads), DOCUMENT)


def item_rows(aggregates: DataFrame, cleardate: Column, alt_rule: str | Column = "document",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Project item aggregates to the ``keep`` columns and the item layout; drop items without a usable original line.

    Original amounts and the alternate currency come from the original line, whose customer also
    decides for all lines which of their amounts is the alternate one, if any.
    """
    agg = aggregates.filter(F.col("org").isNotNull() & (F.col("org.valuedoc") != 0))
    cmp = F.col("cmpcode")
    cur = F.col("curdoc")
    alt_flag = codes.has_alternate_view(cmp, F.col("org.grpcode"))
    mask = codes.original_mask(F.col("doccode"))
    org_alt, org_norm = _views(cmp, cur, alt_flag, F.col("org.valuehome"), F.col("org.valuedual"), alt_rule)
    open_alt, open_norm = _views(cmp, cur, alt_flag, F.col("open_home"), F.col("open_dual"), alt_rule)
    pay_alt, pay_norm = _views(cmp, cur, alt_flag, F.col("pay_home"), F.col("pay_dual"), alt_rule)
    out = agg.select(
        *keep,
        cmp.alias("cmpcode"),
        codes.customer_id(F.col("org.el5")).alias("custid"),
        F.col("doccode").alias("doctype"),
        F.col("org.ref4").alias("docsubtype"),
        F.col("docnum_t").try_cast("bigint").alias("docnum"),
        codes.source_system(F.col("doccode"), F.col("org.el5")).alias("sourcesys"),
        F.col("org.ref3").alias("invoiceref"),
        F.col("org.el1").try_cast("bigint").alias("glacct"),
        F.col("docdate"),
        F.to_date("inpdate").alias("postdate"),
        cleardate.cast(T.TimestampNTZType()).alias("cleardate"),
        F.col("org.descr").alias("docdesc"),
        F.col("org.ref1").alias("xactref"),
        F.col("org.ref2").alias("custref"),
        F.col("org.ref5").alias("extref5"),
        cur.alias("doccurr"),
        codes.home_currency(cmp).alias("homecurr"),
        _alt_currency(cmp, cur, alt_flag, alt_rule).alias("altcurr"),
        money(F.col("org.valuedoc") * mask).alias("orgval_doc"),
        money(F.col("org.valuehome") * mask).alias("orgval_home"),
        money(org_alt * mask).alias("orgval_alt"),
        money(org_norm * mask).alias("orgval_norm"),
        money(F.col("open_doc")).alias("openval_doc"),
        money(F.col("open_home")).alias("openval_home"),
        money(open_alt).alias("openval_alt"),
        money(open_norm).alias("openval_norm"),
        money(F.col("pay_doc")).alias("payval_doc"),
        money(F.col("pay_home")).alias("payval_home"),
        money(pay_alt).alias("payval_alt"),
        money(pay_norm).alias("payval_norm"),
        F.lit(None).cast("date").alias("k84acctdate"),
        F.lit(None).cast("date").alias("duedate"),
    )
    return out.select(*keep, *ITEM_COLUMNS)


def open_items(lines: DataFrame, heads: DataFrame, groups: DataFrame, today: dt.date) -> DataFrame:
    """Items with an open line (a zero total counts) that were posted before ``today``."""
    agg = item_aggregates(lines, heads, groups)
    agg = agg.filter((F.col("open_lines") > 0) & (F.col("inpdate") < timestamp(today)))
    return item_rows(agg, F.lit(None))


def changed_items(lines: DataFrame, heads: DataFrame, groups: DataFrame, start, days: int,
                  today, alt_rule: str = "document") -> DataFrame:
    """Current state of items with a receivable line modified in the window, open or closed."""
    window = in_window("moddate", start, days, today)
    lines, heads = _likely_of(receivable_lines(lines.filter(window)), lines, heads)
    agg = item_aggregates(lines, heads, groups, window, changed_only=True)
    cleardate = F.when(F.col("open_doc").isNull(), F.col("last_paid"))
    return item_rows(agg, cleardate, alt_rule)


def closed_items(lines: DataFrame, heads: DataFrame, groups: DataFrame, start, days: int,
                 today, alt_rule: str = "dual") -> DataFrame:
    """Changed items without any open line; the alternate view always uses the dual amounts."""
    return changed_items(lines, heads, groups, start, days, today, alt_rule).filter(
        F.col("openval_doc").isNull()
    )


def open_and_recently_closed(lines: DataFrame, heads: DataFrame, groups: DataFrame, today: dt.date,
                             start: dt.date) -> DataFrame:
    """Open items at ``today`` plus items closed by a change since ``start``, from one aggregation.

    Equal to ``open_items`` united with ``closed_items(start, -1, today)``, but the ledger is
    scanned and shuffled once: the change window becomes a per-item flag instead of a semi-join, and
    one projection serves both kinds of items (a union would compute the aggregates for each).
    """
    agg = item_aggregates(lines, heads, groups, window=in_window("moddate", start, -1, today))
    is_open = F.col("open_lines") > 0
    kept = agg.filter(F.when(is_open, F.col("inpdate") < timestamp(today)).otherwise(F.col("changed")))
    return item_rows(kept, F.when(~is_open, F.col("last_paid")), F.when(is_open, "document").otherwise("dual"))


def settlement_rows(paylines: DataFrame, lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Pay records joined to their receivable line and header, before aggregation."""
    pay = paylines.filter((F.col("matchref") != 0) & F.col("cmpcode").isin(list(config.COMPANIES)))
    ar = receivable_lines(lines, with_status=False).select(
        "cmpcode", "doccode", "docnum", "doclinenum", "el5", F.col("valuedoc")
    )
    joined = pay.select("cmpcode", "doccode", "docnum", "doclinenum", "matchref", "moddate").join(
        ar, PAID_LINE
    )
    joined = joined.withColumn("docnum_t", F.trim("docnum"))
    h = item_headers(heads, posted_only=False).select("cmpcode", "doccode", "docnum_t", "curdoc")
    return joined.join(h, DOCUMENT)


def settlement_amounts(paylines: DataFrame, lines: DataFrame, heads: DataFrame,
                       doccode_name: str = "doctype") -> DataFrame:
    """Settled amounts per company, customer, document, match, payment day and currency."""
    return settlement_sums(settlement_rows(paylines, lines, heads), doccode_name)


def settlement_sums(rows: DataFrame, doccode_name: str = "doctype") -> DataFrame:
    """Sums of pay records that have their line and header."""
    out = rows.groupBy(
        "cmpcode",
        codes.customer_id(F.col("el5")).alias("custid"),
        F.col("doccode").alias(doccode_name),
        F.col("docnum_t").try_cast("bigint").alias("docnum"),
        "matchref",
        F.date_trunc("day", F.col("moddate")).cast(T.TimestampNTZType()).alias("paydate"),
        F.col("curdoc").alias("doccurr"),
    ).agg(money(F.sum("valuedoc")).alias("payval_doc"))
    names = [doccode_name if c == "doctype" else c for c in SETTLEMENT_SCHEMA.fieldNames()]
    return out.select(*names)


def settlements(paylines: DataFrame, lines: DataFrame, heads: DataFrame, start, days: int,
                today) -> DataFrame:
    """Settled amounts of pay records whose modification time lies in the change window."""
    window = paylines.filter(in_window("moddate", start, days, today))
    return settlement_amounts(window, *_likely_of(window, lines, heads))


def settlements_between(paylines: DataFrame, lines: DataFrame, heads: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """Settled amounts over an inclusive range of payment days; the code column is doccode."""
    lo = as_datetime(start)
    hi = as_datetime(end) + dt.timedelta(days=1)
    window = paylines.filter((F.col("moddate") >= timestamp(lo)) & (F.col("moddate") < timestamp(hi)))
    return settlement_amounts(window, *_likely_of(window, lines, heads), doccode_name="doccode")


def net_balances(balances: DataFrame, year: int, period: int) -> DataFrame:
    """Year-to-period actual USD receivable balance per customer."""
    kept = balances.filter(
        (F.col("yr") == year)
        & (F.col("period") <= period)
        & (F.col("balcode") == "ACTUAL")
        & (F.col("repbasis") == 0)
        & (F.col("curcode") == "USD")
        & F.col("el5").startswith("C")
        & F.col("el1").isin(list(config.AR_ACCOUNTS))
        & F.col("cmpcode").isin(list(config.COMPANIES))
    )
    return kept.groupBy(codes.customer_id(F.col("el5")).alias("custid")).agg(
        money(F.sum("full_value")).alias("balance")
    )


def customer_id_decode(elements: DataFrame) -> DataFrame:
    """Customer id and parent id of every distinct element code."""
    distinct_codes = elements.select("code").distinct()
    return distinct_codes.select(
        "code", codes.customer_id("code").alias("custid"), codes.parent_id("code").alias("parent")
    )


def source_system_decode(lines: DataFrame) -> DataFrame:
    """Source system and original-amount mask of each (document code, customer element)."""
    pairs = lines.filter(F.col("el5").isNotNull()).select("doccode", "el5").distinct()
    return pairs.select(
        "doccode", "el5",
        codes.source_system("doccode", "el5").alias("sourcesys"),
        codes.original_mask("doccode").alias("mask"),
    )
