"""Runnable jobs: each takes a session and the folder holding the source tables.

The run parameters default to the business day after the data ends (``RUN_DAY``); every job
function accepts them as keyword arguments so that any day can be run or replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.plans import analytics, balances, cash, daily, exports, loads, overlay, rules, staging
from arflow.plans import customers as cust
from arflow.plans import receivables as rcv
from arflow.plans import statements as stm
from arflow.schemas import SETTLEMENT_MASTER_SCHEMA, STATEMENT_MASTER_SCHEMA
from arflow.session import cut_lineage
from arflow.sources.store import TableStore
from arflow.sources.tables import Sources
from arflow.streaming import source_stream

RUN_DAY = dt.date(2026, 10, 1)
MONTH_START = dt.date(2026, 9, 1)
PAYMENT_HISTORY_START = dt.date(2025, 1, 1)


def currency_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document, home, alternate and USD amounts of every in-scope receivable line."""
    s = Sources(spark, source_dir)
    return rcv.currency_views(s.ledger_line, s.ledger_head, s.ledger_group)


def open_items(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY) -> DataFrame:
    """Receivable items that still have an open line and were posted before ``today``."""
    s = Sources(spark, source_dir)
    return rcv.open_items(s.ledger_line, s.ledger_head, s.ledger_group, today)


def changed_items(spark: SparkSession, source_dir: str, start: dt.date = MONTH_START,
                  days: int = -1, today: dt.date = RUN_DAY) -> DataFrame:
    """Current state of items with a receivable line modified in the change window."""
    s = Sources(spark, source_dir)
    return rcv.changed_items(s.ledger_line, s.ledger_head, s.ledger_group, start, days, today)


def closed_items(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2026, 9, 24),
                 days: int = 7, today: dt.date = RUN_DAY) -> DataFrame:
    """Changed items without an open line, alternate amounts from the dual value."""
    s = Sources(spark, source_dir)
    return rcv.closed_items(s.ledger_line, s.ledger_head, s.ledger_group, start, days, today)


def settlements(spark: SparkSession, source_dir: str, start: dt.date = MONTH_START,
                days: int = -1, today: dt.date = RUN_DAY) -> DataFrame:
    """Settled amounts per document, customer, match, payment day and currency in the window."""
    s = Sources(spark, source_dir)
    return rcv.settlements(s.ledger_payline, s.ledger_line, s.ledger_head, start, days, today)


def settlements_between(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2026, 7, 1),
                        end: dt.date = dt.date(2026, 9, 30)) -> DataFrame:
    """Settled amounts over an inclusive range of payment days."""
    s = Sources(spark, source_dir)
    return rcv.settlements_between(s.ledger_payline, s.ledger_line, s.ledger_head, start, end)


def net_balances(spark: SparkSession, source_dir: str, year: int = 2026, period: int = 9) -> DataFrame:
    """Year-to-period actual USD receivable balance per customer."""
    return rcv.net_balances(Sources(spark, source_dir).ledger_balance, year, period)


def customer_id_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer id and parent id of every distinct element code."""
    return rcv.customer_id_decode(Sources(spark, source_dir).ledger_element)


def source_system_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source system and original-amount mask per (document code, customer element)."""
    return rcv.source_system_decode(Sources(spark, source_dir).ledger_line)


# ----------------------------------------------------------------------------------------------
# Receivable staging and decoding

def validate_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of the default changed-item extract: rows that break key, NULL or width rules."""
    _, bad = loads.valid_items(changed_items(spark, source_dir))
    return loads.quarantine_report(bad)


def ingest_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, trimmed staging of ledger lines with their header; the quarantine is written aside."""
    s = Sources(spark, source_dir)
    staged = staging.ingest_ledger_lines(s.ledger_line, s.ledger_head)
    store = TableStore.fresh(spark, "staging")
    store.write("ledger_line_quarantine", staged["quarantine"])
    return store.write("ledger_line_staging", staged["good"])


def terms_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terms code, account status and bond type of every element version."""
    return cust.terms_decode(Sources(spark, source_dir).ledger_element)


# ----------------------------------------------------------------------------------------------
# Customers

def ledger_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest live version of each ledger customer with addresses and decoded attributes."""
    s = Sources(spark, source_dir)
    return cust.ledger_customers(s.ledger_element, s.ledger_group, s.ledger_address)


def overlay_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows of second-source clients that have revenue."""
    s = Sources(spark, source_dir)
    return cust.overlay_clients(s.gql_client, s.gql_revenue)


def overlay_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows of second-source accounts (client number plus account)."""
    s = Sources(spark, source_dir)
    return cust.overlay_accounts(s.gql_account, s.gql_client)


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of ledger customers whose names are nearly the same."""
    return cust.duplicate_customers(ledger_customers(spark, source_dir))


def customer_extract(s: Sources, elements: DataFrame | None = None) -> DataFrame:
    """Today's overlaid customer extract; ``elements`` may restrict the ledger's element rows."""
    return cust.overlay_customers(
        s.ledger_element if elements is None else elements, s.ledger_group, s.ledger_address,
        s.gql_client, s.gql_account, s.gql_revenue,
    )


def overlay_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's customer extract: ledger customers with the second source overlaid."""
    return customer_extract(Sources(spark, source_dir))


def clear_self_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hierarchy links without self-references."""
    return cust.clear_self_parents(overlay_customers(spark, source_dir)).select("custid", "parent")


def _cleared_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    links = cut_lineage(clear_self_parents(spark, source_dir))  # read twice below
    return cut_lineage(cust.clear_missing_parents(links))


def clear_missing_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hierarchy links that point only at existing customers."""
    return _cleared_customers(spark, source_dir)


def find_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hierarchy error report, also written as the error table."""
    errors = cust.find_cycles(_cleared_customers(spark, source_dir))
    return TableStore.fresh(spark, "hierarchy").write("customer_hierarchy_errors", errors)


def _broken_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    cleared = _cleared_customers(spark, source_dir)
    return cut_lineage(cust.break_cycles(cleared, cust.find_cycles(cleared)))


def break_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hierarchy with short client loops broken (captions keep their parent)."""
    return _broken_customers(spark, source_dir)


def hierarchy_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root, depth and loop flag of every customer, with no depth limit."""
    return cust.hierarchy_roots(_broken_customers(spark, source_dir))


def cycle_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers on a parent loop of any length, with loop size and smallest id."""
    return cust.cycle_members(_cleared_customers(spark, source_dir))


# ----------------------------------------------------------------------------------------------
# Statements

def pending_statements(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY) -> DataFrame:
    """Statement files to load into an empty statement master on ``today``."""
    s = Sources(spark, source_dir)
    empty = spark.createDataFrame([], STATEMENT_MASTER_SCHEMA)
    return stm.pending_statements(empty, s.k84_line, today)


def parse_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail records of every statement file that has a header."""
    return stm.parse_statements(Sources(spark, source_dir).k84_line)


def validate_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Faults of the delivered statement files."""
    return stm.validate_statements(Sources(spark, source_dir).k84_line)


FIRST_STATEMENT_RUN = (dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 5, 0, 0))
SECOND_STATEMENT_RUN = (RUN_DAY, dt.datetime(2026, 10, 1, 5, 0, 0))


def statement_master_runs(spark: SparkSession, source_dir: str,
                          runs: tuple[tuple[dt.date, dt.datetime], ...] = (FIRST_STATEMENT_RUN, SECOND_STATEMENT_RUN),
                          store: TableStore | None = None) -> DataFrame:
    """The statement master after daily loads on the given (today, now) days, from empty."""
    s = Sources(spark, source_dir)
    store = store or TableStore.fresh(spark, "statements")
    master = store.read("statement_master", STATEMENT_MASTER_SCHEMA)
    for today, now in runs:
        master = store.write("statement_master", stm.load_statements(master, s.k84_line, today, now))
    return master


def load_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement master after two daily loads (2026-06-01 and the run day) from empty."""
    return statement_master_runs(spark, source_dir)


def backfill_statements(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2026, 2, 2),
                        end: dt.date = dt.date(2026, 3, 31),
                        now: dt.datetime = dt.datetime(2026, 10, 1, 9, 0, 0)) -> DataFrame:
    """Statement master after a backfill of an accounting-date range."""
    store = TableStore.fresh(spark, "statements")
    master = statement_master_runs(spark, source_dir, store=store)
    lines = Sources(spark, source_dir).k84_line
    return store.write("statement_master", stm.backfill_statements(master, lines, start, end, now))


def retain_statements(spark: SparkSession, source_dir: str,
                      now: dt.datetime = dt.datetime(2026, 10, 1, 6, 0, 0), months: int = 6) -> DataFrame:
    """Statement master of the first daily load trimmed to six months before ``now``."""
    store = TableStore.fresh(spark, "statements")
    master = statement_master_runs(spark, source_dir, (FIRST_STATEMENT_RUN,), store)
    return store.write("statement_master", stm.retain_statements(master, now, months))


# ----------------------------------------------------------------------------------------------
# Item and settlement masters

REBUILD_DAY = MONTH_START
REBUILD_NOW = dt.datetime(2026, 9, 1, 6, 0, 0)
LOAD_NOW = dt.datetime(2026, 10, 1, 6, 0, 0)


def rebuilt_masters(spark: SparkSession, source_dir: str, store: TableStore,
                    today: dt.date = REBUILD_DAY, now: dt.datetime = REBUILD_NOW) -> dict[str, DataFrame]:
    """Item and settlement masters rebuilt from the ledger, written to ``store``."""
    s = Sources(spark, source_dir)
    built = loads.rebuild_receivables(s.ledger_line, s.ledger_head, s.ledger_group, s.ledger_payline, today, now)
    store.write("item_quarantine", built["quarantine"])
    return {
        "items": store.write("item_master", built["items"]),
        "settlements": store.write("settlement_master", built["settlements"]),
    }


def rebuild_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """New item master: open items plus recently closed ones (settlements written aside)."""
    return rebuilt_masters(spark, source_dir, TableStore.fresh(spark, "receivables"))["items"]


def loaded_items(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Item master after the rebuild and one daily load."""
    s = Sources(spark, source_dir)
    master = rebuilt_masters(spark, source_dir, store)["items"]
    out = loads.load_items(master, s.ledger_line, s.ledger_head, s.ledger_group, RUN_DAY, LOAD_NOW)
    if out["quarantine"] is not None:
        store.write("item_quarantine", out["quarantine"])
    return store.write("item_master", out["items"])


def loaded_settlements(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Settlement master after the rebuild and one daily load."""
    s = Sources(spark, source_dir)
    master = store.read("settlement_master", SETTLEMENT_MASTER_SCHEMA) if store.exists("settlement_master") \
        else rebuilt_masters(spark, source_dir, store)["settlements"]
    fresh = loads.load_settlements(master, s.ledger_payline, s.ledger_line, s.ledger_head, RUN_DAY, LOAD_NOW)
    return store.write("settlement_master", fresh)


def load_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item master after the rebuild and one daily incremental load."""
    return loaded_items(spark, source_dir, TableStore.fresh(spark, "receivables"))


def load_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement master after the rebuild and one daily insert-only load."""
    return loaded_settlements(spark, source_dir, TableStore.fresh(spark, "receivables"))


def repair_alt_amounts(spark: SparkSession, source_dir: str,
                       now: dt.datetime = dt.datetime(2026, 10, 1, 8, 0, 0)) -> DataFrame:
    """Item master with the alternate amounts of open items refreshed."""
    s = Sources(spark, source_dir)
    store = TableStore.fresh(spark, "receivables")
    master = loaded_items(spark, source_dir, store)
    repaired = loads.repair_alt_amounts(master, s.ledger_line, s.ledger_head, s.ledger_group, RUN_DAY, now)
    return store.write("item_master", repaired)


def retain_receivables(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Item master without items cleared before the retention cutoff."""
    store = TableStore.fresh(spark, "receivables")
    items = loaded_items(spark, source_dir, store)
    settled = loaded_settlements(spark, source_dir, store)
    kept = loads.retain_receivables(items, settled, LOAD_NOW, days)
    store.write("settlement_master", kept["settlements"])
    items = store.write("item_master", kept["items"])
    return items.select("cmpcode", "custid", "doctype", "docnum", "cleardate", "lastmod")


def link_statements(spark: SparkSession, source_dir: str,
                    now: dt.datetime = dt.datetime(2026, 10, 1, 6, 30, 0)) -> DataFrame:
    """Item master with statement accounting dates set from matching statement records."""
    store = TableStore.fresh(spark, "receivables")
    items = loaded_items(spark, source_dir, store)
    k84 = statement_master_runs(spark, source_dir, store=store)
    linked = store.write("item_master", stm.link_statements(items, k84, now))
    return linked.select("cmpcode", "custid", "doctype", "docnum", "xactref", "k84acctdate", "lastmod")


def unlinked_statements(spark: SparkSession, source_dir: str,
                        now: dt.datetime = dt.datetime(2026, 10, 1, 6, 30, 0)) -> DataFrame:
    """Statement records no item references, and linkable items still unlinked."""
    store = TableStore.fresh(spark, "receivables")
    items = loaded_items(spark, source_dir, store)
    k84 = statement_master_runs(spark, source_dir, store=store)
    linked = store.write("item_master", stm.link_statements(items, k84, now))
    return analytics.unlinked_statements(k84, linked)


def period_close_dates(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 1, 1),
                       end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Close date of the accounting period containing each day of a range."""
    return rules.period_close_dates(Sources(spark, source_dir).month_end_calendar, start, end)


# ----------------------------------------------------------------------------------------------
# Feeds of the item and settlement masters

FEED_SINCE = dt.datetime(2026, 9, 30, 0, 0, 0)


def deliver_feed(store: TableStore, feed: str, master: DataFrame, since: dt.datetime) -> DataFrame:
    """Write one feed's rows changed since ``since``, then advance its watermark; returns the records."""
    marks = daily.initial_watermarks(store.spark, since).filter(F.col("feed") == feed)
    daily.run_feeds(marks, {feed: master}, LOAD_NOW, f"{store.root}/exports", store)
    return daily.FEEDS[feed][0](master, since)


def item_delta_export(spark: SparkSession, source_dir: str, since: dt.datetime = FEED_SINCE) -> DataFrame:
    """Item feed records changed since ``since``; the feed file is written aside."""
    store = TableStore.fresh(spark, "feeds")
    return deliver_feed(store, "items", loaded_items(spark, source_dir, store), since)


def settlement_delta_export(spark: SparkSession, source_dir: str, since: dt.datetime = FEED_SINCE) -> DataFrame:
    """Settlement feed records added since ``since``; the feed file is written aside."""
    store = TableStore.fresh(spark, "feeds")
    return deliver_feed(store, "settlements", loaded_settlements(spark, source_dir, store), since)


def write_overlay_file(spark: SparkSession, source_dir: str, store: TableStore) -> tuple[DataFrame, str]:
    """The overlay file's records and its path."""
    s = Sources(spark, source_dir)
    rows = cust.overlay_rows(s.gql_client, s.gql_account, s.gql_revenue)
    records = exports.overlay_export(rows)
    name = exports.feed_file_name("CUST_OVERLAY", RUN_DAY)
    return records, exports.write_feed(records, exports.OVERLAY_FILE, store.root, name)


def overlay_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlay file records of the second source's clients and accounts."""
    return write_overlay_file(spark, source_dir, TableStore.fresh(spark, "feeds"))[0]


def ingest_overlay_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer rows read back from a delivered overlay file."""
    store = TableStore.fresh(spark, "feeds")
    return overlay.ingest_overlay_file(store, write_overlay_file(spark, source_dir, store)[1])


# ----------------------------------------------------------------------------------------------
# Snapshots

def snapshot_masters(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """The day's snapshot of the item master; every other master in the store is copied too."""
    store = TableStore.fresh(spark, "receivables")
    loaded_items(spark, source_dir, store)
    loaded_settlements(spark, source_dir, store)
    history = daily.SnapshotHistory(store)
    history.take({name: store.read(name) for name in store.tables() if name.endswith("_master")}, day)
    return history.read("item_master").filter(F.col("snapshot_date") == F.lit(day))


def restore_from_snapshot(spark: SparkSession, source_dir: str, day: dt.date = MONTH_START) -> DataFrame:
    """Restore the masters of ``day`` from the stored history, checked against the text snapshot."""
    store = TableStore.fresh(spark, "receivables")
    history = daily.SnapshotHistory(store)
    first = rebuilt_masters(spark, source_dir, store)
    text_paths = daily.write_text_snapshot(first["items"], first["settlements"], f"{store.root}/text-{day}")
    history.take({"item_master": first["items"], "settlement_master": first["settlements"]}, MONTH_START)
    items = loaded_items(spark, source_dir, TableStore(spark, store.root))
    settled = loaded_settlements(spark, source_dir, store)
    history.take({"item_master": items, "settlement_master": settled}, RUN_DAY)
    restored = daily.restore_masters(history, day, store)
    from_text = daily.read_text_snapshot(spark, text_paths)
    for name, master in (("items", "item_master"), ("settlements", "settlement_master")):
        if not restored[master].exceptAll(from_text[name]).isEmpty():
            raise ValueError(f"the text snapshot of the {name} differs from the stored one")
    return restored["item_master"]


def retain_snapshots(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY, days: int = 31) -> DataFrame:
    """Item snapshot history after dropping days older than the retention period."""
    store = TableStore.fresh(spark, "receivables")
    history = daily.SnapshotHistory(store)
    early = rebuilt_masters(spark, source_dir, TableStore.fresh(spark, "receivables"),
                            dt.date(2026, 8, 20), dt.datetime(2026, 8, 20, 6, 0, 0))
    history.take({"item_master": early["items"]}, dt.date(2026, 8, 20))
    first = rebuilt_masters(spark, source_dir, TableStore.fresh(spark, "receivables"))
    history.take({"item_master": first["items"]}, MONTH_START)
    history.take({"item_master": loaded_items(spark, source_dir, TableStore.fresh(spark, "receivables"))}, RUN_DAY)
    history.retain(today, days)
    return history.read("item_master").select(
        "snapshot_date", "cmpcode", "custid", "doctype", "docnum", "lastmod"
    )


# ----------------------------------------------------------------------------------------------
# Payment behaviour

def payment_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th-percentile days to clear, per company and clearing month."""
    return analytics.payment_delay_quantiles(closed_items(spark, source_dir, PAYMENT_HISTORY_START, -1))


def distinct_payers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct paying customers per company and payment month."""
    s = Sources(spark, source_dir)
    paid = rcv.settlements(s.ledger_payline, s.ledger_line, s.ledger_head, dt.date(2025, 1, 1), -1, RUN_DAY)
    return analytics.distinct_payers_by_month(paid)


# ----------------------------------------------------------------------------------------------
# Balances and cash

def credit_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each customer's open credits settle its oldest open debits."""
    return cash.credit_allocation(open_items(spark, source_dir))


def cash_forecast(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY) -> DataFrame:
    """Expected receipts per company and currency for the next 13 weeks, from how long customers took to pay so far."""
    closed = closed_items(spark, source_dir, PAYMENT_HISTORY_START, -1, today)
    return cash.cash_forecast(open_items(spark, source_dir, today), closed, today)


def balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open items of every customer against its general-ledger balance."""
    return analytics.balance_reconciliation(open_items(spark, source_dir), net_balances(spark, source_dir))


def receivables_rollforward(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY) -> DataFrame:
    """Opening balance, posted, paid and closing balance of every customer in each closed period."""
    s = Sources(spark, source_dir)
    return balances.receivables_rollforward(s.ledger_line, s.ledger_head, s.month_end_calendar, today)


def credit_review(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY) -> DataFrame:
    """Highest and current exposure of every client, and the days above its credit limit."""
    s = Sources(spark, source_dir)
    return balances.credit_review(s.ledger_line, s.ledger_head, ledger_customers(spark, source_dir), today)


def account_statements(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY) -> DataFrame:
    """Monthly statements of every customer account, with the balance after each posting."""
    s = Sources(spark, source_dir)
    return balances.account_statements(s.ledger_line, s.ledger_head, today)


# ----------------------------------------------------------------------------------------------
# The daily run

def daily_refresh(spark: SparkSession, source_dir: str, today: dt.date = RUN_DAY,
                  now: dt.datetime = dt.datetime(2026, 10, 1, 6, 0, 0)) -> DataFrame:
    """The whole daily run from an empty store (a first run rebuilds the receivable masters)."""
    store = TableStore.fresh(spark, "daily")
    out = daily.daily_refresh(Sources(spark, source_dir), store, today, now, f"{store.root}/exports")
    return out["items"]


# ----------------------------------------------------------------------------------------------
# Streams and reconciliation

def statements_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement records loaded by the statement stream over all present lines."""
    from arflow.streaming.statements import statements_stream as run_stream

    store = TableStore.fresh(spark, "statement-stream")
    return run_stream(spark, source_dir, store, f"{store.root}/_checkpoint", glob="k84_line.parquet")


def arriving(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table as a stream."""
    return source_stream(spark, source_dir, table, glob=f"{table}.parquet")


def settlements_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement master maintained from streams of pay records, ledger lines and headers."""
    from arflow.streaming.settlements import settlements_stream as run_stream

    store = TableStore.fresh(spark, "settlement-stream")
    lines, heads = (arriving(spark, source_dir, table) for table in ("ledger_line", "ledger_head"))
    return run_stream(spark, source_dir, lines, heads, store, f"{store.root}/_checkpoint", glob="ledger_payline.parquet")


def open_balance_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running open and paid totals per company and customer from streams of lines and headers."""
    from arflow.streaming.balances import open_balance_stream as run_stream

    store = TableStore.fresh(spark, "balance-stream")
    return run_stream(spark, source_dir, arriving(spark, source_dir, "ledger_head"), store, f"{store.root}/_checkpoint",
                      glob="ledger_line.parquet")


def items_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item master maintained from streams of ledger lines and headers."""
    from arflow.streaming.items import items_stream as run_stream

    store = TableStore.fresh(spark, "item-stream")
    groups = Sources(spark, source_dir).ledger_group
    return run_stream(spark, source_dir, source_dir, groups, store, f"{store.root}/_checkpoint",
                      "ledger_line.parquet", "ledger_head.parquet")


def settlement_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement master keys whose amount the ledger now states differently."""
    store = TableStore.fresh(spark, "receivables")
    master = loaded_settlements(spark, source_dir, store)
    ledger = settlements_stream(spark, source_dir)
    return analytics.settlement_drift(master, ledger)


def statement_reconciliation(spark: SparkSession, source_dir: str,
                             now: dt.datetime = dt.datetime(2026, 10, 1, 6, 30, 0)) -> DataFrame:
    """Per accounting day, statement records loaded against the items linked to them."""
    store = TableStore.fresh(spark, "receivables")
    items = loaded_items(spark, source_dir, store)
    k84 = statement_master_runs(spark, source_dir, store=store)
    linked = store.write("item_master", stm.link_statements(items, k84, now))
    return analytics.statement_reconciliation(k84, linked)
