"""Snapshots, restore, warehouse publish, analytics extract, feed watermarks and the daily run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arflow import config
from arflow.plans import customers as cust
from arflow.plans import exports, loads, rules, statements
from arflow.schemas import (
    CUSTOMER_MASTER_SCHEMA,
    HIERARCHY_SCHEMA,
    ITEM_MASTER_SCHEMA,
    SETTLEMENT_MASTER_SCHEMA,
    STATEMENT_MASTER_SCHEMA,
    WATERMARK_SCHEMA,
)
from arflow.session import cut_lineage
from arflow.sources.store import Release, TableStore
from arflow.sources.text import DelimitedLayout, read_delimited, write_delimited

MASTER_SCHEMAS: dict[str, T.StructType] = {
    "item_master": ITEM_MASTER_SCHEMA,
    "settlement_master": SETTLEMENT_MASTER_SCHEMA,
    "customer_master": CUSTOMER_MASTER_SCHEMA,
    "statement_master": STATEMENT_MASTER_SCHEMA,
}


class SnapshotHistory:
    """Dated copies of the masters.

    Each (master, day) is its own versioned table, so taking a snapshot again for a day only
    replaces that day. A small index table lists the live days; retention writes a new index
    without the expired days, so readers stop seeing them at once.
    """

    INDEX_SCHEMA = T.StructType([
        T.StructField("master", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    ])

    def __init__(self, store: TableStore):
        self.store = store

    def _table(self, master: str, day: dt.date) -> str:
        return f"history/{master}/{day.isoformat()}"

    def index(self) -> DataFrame:
        return self.store.read("history_index", self.INDEX_SCHEMA)

    def take(self, masters: dict[str, DataFrame], day: dt.date) -> None:
        for name, df in masters.items():
            self.store.write(self._table(name, day), df)
        spark = self.store.spark
        added = spark.createDataFrame([(name, day) for name in masters], self.INDEX_SCHEMA)
        self.store.write("history_index", self.index().unionByName(added).distinct())

    def live_days(self, master: str) -> list[dt.date]:
        """The live snapshot days of one master (a short list: one entry per retained day)."""
        rows = self.index().filter(F.col("master") == master).select("snapshot_date").collect()
        return sorted(r[0] for r in rows)

    def read_day(self, master: str, day: dt.date) -> DataFrame:
        return self.store.read(self._table(master, day), MASTER_SCHEMAS.get(master))

    def read(self, master: str) -> DataFrame:
        """Every live day of one master, with ``snapshot_date`` first."""
        parts = [
            self.read_day(master, day).select(F.lit(day).alias("snapshot_date"), "*")
            for day in self.live_days(master)
        ]
        if not parts:
            schema = T.StructType([T.StructField("snapshot_date", T.DateType())] + MASTER_SCHEMAS[master].fields)
            return self.store.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def retain(self, today: dt.date, days: int = config.SNAPSHOT_HISTORY_DAYS) -> None:
        cutoff = today - dt.timedelta(days=days)
        self.store.write("history_index", self.index().filter(F.col("snapshot_date") >= F.lit(cutoff)))


def write_text_snapshot(items: DataFrame, settlements: DataFrame, folder: str) -> dict[str, str]:
    """Pipe-delimited text snapshots of the item and settlement masters, each a folder of files."""
    return {
        "items": write_delimited(items, exports.ITEM_SNAPSHOT, f"{folder}/items", single_file=False),
        "settlements": write_delimited(settlements, exports.SETTLEMENT_SNAPSHOT, f"{folder}/settlements", single_file=False),
    }


def read_text_snapshot(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Typed masters from text snapshots, with the layouts' explicit masks."""
    items = read_delimited(spark, paths["items"], exports.ITEM_SNAPSHOT)
    settled = read_delimited(spark, paths["settlements"], exports.SETTLEMENT_SNAPSHOT)
    return {
        "items": items.select(*[F.col(f.name).cast(f.dataType) for f in ITEM_MASTER_SCHEMA.fields]),
        "settlements": settled.select(*[F.col(f.name).cast(f.dataType) for f in SETTLEMENT_MASTER_SCHEMA.fields]),
    }


def restore_masters(history: SnapshotHistory, day: dt.date, store: TableStore) -> dict[str, DataFrame]:
    """Replace every master that has a snapshot of the day by it."""
    return {name: store.write(name, history.read_day(name, day))
            for name in MASTER_SCHEMAS if day in history.live_days(name)}


def restore_customer_master(path: str, store: TableStore) -> DataFrame:
    """Replace the customer master by a text snapshot in the layout ``exports.CUSTOMER_SNAPSHOT``."""
    types = {f.name: f.dataType for f in CUSTOMER_MASTER_SCHEMA.fields}
    return store.write("customer_master", read_delimited(store.spark, path, exports.CUSTOMER_SNAPSHOT, types))


def publish_to_warehouse(masters: TableStore, warehouse: TableStore) -> DataFrame:
    """Copy every master table of ``masters`` whole into ``warehouse``, then build the hierarchy."""
    for name in masters.tables():
        if name.endswith("_master"):
            warehouse.write(name, masters.read(name))
    copy = warehouse.read("customer_master", CUSTOMER_MASTER_SCHEMA)
    levels = cust.hierarchy_levels(cust.ancestor_columns(copy))
    return warehouse.write("customer_hierarchy", levels.select(*HIERARCHY_SCHEMA.fieldNames()))


def as_analytics(df: DataFrame) -> DataFrame:
    """Money as double and dates as midnight timestamps; other columns unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            out.append(F.col(f.name).cast("double").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.col(f.name).cast(T.TimestampNTZType()).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def bi_extract(items: DataFrame, customers: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    return {
        "items": store.write("bi_items", as_analytics(items)),
        "customers": store.write("bi_customers", as_analytics(customers)),
    }


def initial_watermarks(spark: SparkSession, start: dt.datetime) -> DataFrame:
    return spark.createDataFrame([(feed, start) for feed in config.FEEDS], WATERMARK_SCHEMA)


FEEDS: dict[str, tuple[Callable[[DataFrame, dt.datetime], DataFrame], DelimitedLayout]] = {
    "items": (exports.item_delta, exports.ITEM_FEED),
    "settlements": (exports.settlement_delta, exports.SETTLEMENT_FEED),
    "customers": (exports.customer_delta, exports.CUSTOMER_FEED),
}


def run_feeds(state: DataFrame, sources: dict[str, DataFrame], now: dt.datetime, folder: str,
              store: TableStore) -> DataFrame:
    """Export each feed's rows changed since its watermark; advance a watermark after its write.

    Every delivery also carries an empty customer-overlay file (header only).

    ``state`` is a few rows (one per feed), so its values are read on the driver to drive the
    writes. A feed whose write fails keeps its previous high-water mark; the other feeds are still
    delivered and the marks saved before the failure is raised.
    """
    marks = {r["feed"]: r["high_water"] for r in state.collect()}
    advanced, failures = dict(marks), []
    for feed, (fmt, layout) in FEEDS.items():
        if feed not in marks or feed not in sources:
            continue
        records = fmt(sources[feed], marks[feed])
        name = f"{now.strftime('%Y-%m-%d_%H%M%S')}_{feed.upper()}.TXT"
        try:
            exports.write_feed(records, layout, folder, name)
        except Exception as error:
            failures.append(error)
            continue
        advanced[feed] = now
    exports.empty_feed(state.sparkSession, exports.CUSTOMER_FEED, folder,
                       f"{now.strftime('%Y-%m-%d_%H%M%S')}_CUST_OVERLAY.TXT")
    new_state = state.sparkSession.createDataFrame(sorted(advanced.items()), WATERMARK_SCHEMA)
    saved = store.write("feed_watermark", new_state)
    if failures:
        raise ExceptionGroup("feeds that could not be written", failures)
    return saved


def daily_refresh(src, previous: TableStore, today: dt.date, now: dt.datetime,
                  export_folder: str) -> dict[str, DataFrame]:
    """The whole daily run over the source tables ``src`` and the masters in ``previous``.

    Order: items and settlements (loaded, then trimmed), statements, customers, customer
    activity and reactivation, statement links, due dates, feeds, reports, snapshot and snapshot pruning. Each
    master is written as a new version before the next step reads it.
    """
    store = previous
    items = store.read("item_master", ITEM_MASTER_SCHEMA)
    settled = store.read("settlement_master", SETTLEMENT_MASTER_SCHEMA)
    if store.exists("item_master"):
        fresh = loads.load_items(items, src.ledger_line, src.ledger_head, src.ledger_group, today, now)
        items = fresh["items"]
    else:
        fresh = loads.rebuild_receivables(src.ledger_line, src.ledger_head, src.ledger_group,
                                          src.ledger_payline, today, now)
        items = fresh["items"]
        settled = fresh["settlements"]
    if fresh["quarantine"] is not None:
        store.write("item_quarantine", fresh["quarantine"])
    settled = loads.load_settlements(settled, src.ledger_payline, src.ledger_line, src.ledger_head, today, now)
    trimmed = loads.retain_receivables(store.write("item_master", items),
                                       store.write("settlement_master", settled), now)
    items = store.write("item_master", trimmed["items"])
    settled = store.write("settlement_master", trimmed["settlements"])
    k84 = store.read("statement_master", STATEMENT_MASTER_SCHEMA)
    k84 = store.write("statement_master", statements.load_statements(k84, src.k84_line, today, now))
    extract = cust.overlay_customers(src.ledger_element, src.ledger_group, src.ledger_address,
                                     src.gql_client, src.gql_account, src.gql_revenue)
    snapshot = store.read("customer_snapshot", cust.CUSTOMER_SNAPSHOT_SCHEMA)
    master = store.read("customer_master", CUSTOMER_MASTER_SCHEMA)
    refreshed = cust.refresh_customers(extract, snapshot, master, now, store)
    marks = store.read("feed_watermark", WATERMARK_SCHEMA)
    if marks.isEmpty():
        marks = initial_watermarks(store.spark, now - dt.timedelta(days=1))
    last_run = marks.agg(F.min("high_water")).first()[0]  # a day without a run loses no activity
    customers = cust.reactivate(cust.customer_activity(refreshed["master"], items, last_run), now)
    customers = store.write("customer_master", customers)
    items = statements.link_statements(items, k84, now)
    items = store.write("item_master", rules.due_dates(items, customers, src.month_end_calendar, k84, now))
    feeds = run_feeds(marks, {"items": items, "settlements": settled, "customers": customers},
                      now, export_folder, store)
    exports.write_reports(items, customers, export_folder, now.strftime("%Y-%m-%d_%H%M%S"))
    history = SnapshotHistory(store)
    history.take({"item_master": items, "settlement_master": settled, "customer_master": customers,
                  "statement_master": k84}, today)
    history.retain(today)
    return {"items": items, "settlements": settled, "customers": customers, "statements": k84,
            "watermarks": feeds}


def catch_up(release: Release, src, statements_master: DataFrame, today: dt.date) -> dict[str, DataFrame]:
    """One run over items and customer activity that goes on from the last successful one, whenever that was.

    Items loaded at 6:00 are followed by the activity since the last run, statement links and due dates. The links and
    due dates stamp items after the activity step, so the next run records them. Both masters and the time of
    this run become visible together; after a failure the next run starts from the same state again.
    """
    now = dt.datetime.combine(today, dt.time(6))
    items = release.read("item_master", ITEM_MASTER_SCHEMA)
    customers = release.read("customer_master", CUSTOMER_MASTER_SCHEMA)
    loaded = loads.load_items(items, src.ledger_line, src.ledger_head, src.ledger_group, today, now)
    items = cut_lineage(loaded["items"])
    customers = cust.customer_activity(customers, items, release.last_run())
    linked = statements.link_statements(items, statements_master, now + dt.timedelta(minutes=30))
    items = rules.due_dates(linked, customers, src.month_end_calendar, statements_master, now + dt.timedelta(hours=1))
    return release.publish({"item_master": items, "customer_master": customers}, now)
