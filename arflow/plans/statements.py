"""Daily statement files: choose pending files, parse fixed-width records, load the master.

Statement lines arrive as ``(file_path, file_modified, line_no, line)``, the shape produced by
``arflow.sources.text.read_statement_files``. Every step runs over all files in one job: the
last header of each file is found with one aggregation and attached to the file's details by
an equi-join on the file path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow import config
from arflow.functions.codes import digits_to_int
from arflow.functions.dates import add_months_ts, as_datetime, timestamp, yyyymmdd_to_timestamp
from arflow.functions.text import capture
from arflow.operators import merge
from arflow.schemas import STATEMENT_KEY, STATEMENT_MASTER_COLUMNS

HEADER_FIELDS = {"rptdate": (69, 8), "acctdate": (77, 8), "secid": (85, 5)}
DETAIL_FIELDS = {"xactid": (44, 9)}


def file_name(path: Column) -> Column:
    """The text after the last '/'."""
    return capture(path, r"([^/]*)$")


def expected_name(acctdate: Column) -> Column:
    """File name for an accounting date: the date plus one day as MMdd."""
    return F.concat(
        F.lit(config.STATEMENT_FILE_PREFIX),
        F.date_format(F.date_add(acctdate, 1), "MMdd"),
        F.lit(config.STATEMENT_FILE_SUFFIX),
    )


def statement_files(lines: DataFrame) -> DataFrame:
    """One row per file with its name and modification time."""
    return lines.groupBy("file_path").agg(F.max("file_modified").alias("file_modified")).withColumn(
        "file_name", file_name(F.col("file_path"))
    )


def _files_for_dates(lines: DataFrame, dates: DataFrame, floor: dt.datetime | None) -> DataFrame:
    """Files whose name is expected for one of ``dates``."""
    expected = dates.select("acctdate", expected_name(F.col("acctdate")).alias("file_name"))
    if floor is not None:
        # The modification time is a property of the file, so the staleness test can run on the
        # lines, where it is pushed down to the scan, before files are listed.
        lines = lines.filter(F.col("file_modified") >= timestamp(floor))
    files = statement_files(lines)
    return files.join(expected, "file_name").select("file_path", "acctdate")


def pending_statements(master: DataFrame, lines: DataFrame, today: dt.date,
                       months: int = config.STATEMENT_HISTORY_MONTHS) -> DataFrame:
    """Files to load: those named for accounting dates after the last one loaded.

    ``last`` is the latest loaded accounting date (or the epoch); ``floor`` is today minus
    ``months``. Dates run from last + 1 to today, or from floor + 1 to yesterday when last is
    before floor. Files modified before floor are stale copies from an earlier year.
    """
    floor = add_months_ts(as_datetime(today), -months)
    floor_day = F.lit(floor.date())
    today_day = F.lit(today)
    bounds = master.agg(F.max(F.to_date("acctdate")).alias("last")).select(
        F.coalesce("last", F.lit(config.STATEMENT_EPOCH)).alias("last")
    )
    lo = F.when(F.col("last") < floor_day, F.date_add(floor_day, 1)).otherwise(F.date_add("last", 1))
    hi = F.when(F.col("last") < floor_day, F.date_sub(today_day, 1)).otherwise(today_day)
    spine = bounds.select(
        F.explode(F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>")))
        .alias("acctdate")
    )
    return _files_for_dates(lines, spine, floor)


def statements_between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Files named for any accounting date in [start, end], whatever their modification time."""
    spine = lines.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("acctdate")
    )
    return _files_for_dates(lines, spine, None)


def file_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file its ``headers`` (how many) and the last one's fields; and all detail lines with their text.

    Lines are trimmed and blank ones skipped; the record code is the first 4 characters. A header's dates are
    yyyyMMdd and its security id an integer.
    """
    trimmed = lines.select("file_path", "line_no", F.trim("line").alias("text")).filter(F.col("text") != "")
    code = F.substring("text", 1, 4)
    header = F.col("header")
    headers = (
        trimmed.filter(code == config.STATEMENT_HEADER_CODE)
        .groupBy("file_path")
        .agg(F.count("*").alias("headers"), F.max_by("text", "line_no").alias("header"))
        .select(
            "file_path", "headers",
            yyyymmdd_to_timestamp(F.substring(header, *HEADER_FIELDS["rptdate"])).alias("rptdate"),
            yyyymmdd_to_timestamp(F.substring(header, *HEADER_FIELDS["acctdate"])).alias("acctdate"),
            digits_to_int(F.substring(header, *HEADER_FIELDS["secid"])).alias("secid"),
        )
    )
    details = trimmed.filter(code == config.STATEMENT_DETAIL_CODE).select(
        "file_path", "line_no", F.substring("text", *DETAIL_FIELDS["xactid"]).alias("xactid"), "text"
    )
    return headers, details


def parse_statements(lines: DataFrame) -> DataFrame:
    """One record per detail line of every file that has a header; a file's last header counts."""
    headers, details = file_records(lines)
    return details.join(headers, "file_path").select(
        "file_path", "line_no", "xactid", "rptdate", "acctdate", "secid"
    )


def validate_statements(lines: DataFrame) -> DataFrame:
    """Faults of delivered files before they are loaded, one row per finding.

    Files: ``no_header`` (details without one), ``many_headers``, ``bad_header`` (an unreadable date or security id);
    their line number is 0. Details: ``short_detail`` (the transaction id is cut off), ``repeated`` (the transaction came
    before) and ``date_changed`` (it came before under another accounting date, given as ``first_acctdate``).
    """
    headers, details = file_records(lines)
    of_files = headers.join(details.select("file_path").distinct().withColumn("details", F.lit(True)), "file_path", "full_outer")
    unreadable = F.col("rptdate").isNull() | F.col("acctdate").isNull() | F.col("secid").isNull()
    faults = {"no_header": F.col("headers").isNull(), "many_headers": F.col("headers") > 1,
              "bad_header": F.col("headers").isNotNull() & unreadable}
    found = F.filter(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())), lambda x: x.isNotNull())
    files = of_files.select("file_path", F.lit(0).alias("line_no"), F.explode(found).alias("finding"))

    full = F.length("text") >= sum(DETAIL_FIELDS["xactid"]) - 1
    short = details.where(~full).select("file_path", "line_no", F.lit("short_detail").alias("finding"))
    records = details.where(full).join(headers, "file_path").where("secid IS NOT NULL AND acctdate IS NOT NULL")
    place = F.struct("acctdate", "file_path", "line_no")
    firsts = records.groupBy("secid", "xactid").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = records.join(firsts, ["secid", "xactid"]).where(place > F.col("first")).select(
        "file_path", "line_no",
        F.when(F.col("acctdate") == F.col("first.acctdate"), "repeated").otherwise("date_changed").alias("finding"),
        "secid", "xactid", "acctdate", F.col("first.acctdate").alias("first_acctdate"))
    return again.unionByName(files.unionByName(short), allowMissingColumns=True)


def statement_records(parsed: DataFrame) -> DataFrame:
    """Loadable records: non-empty transaction id with a security id and accounting date."""
    return parsed.filter(
        (F.col("xactid") != "") & F.col("secid").isNotNull() & F.col("acctdate").isNotNull()
    )


def first_version_order() -> list[Column]:
    """Tie rule for a repeated key: smallest (acctdate, file_path, line_no)."""
    return [F.asc("acctdate"), F.asc("file_path"), F.asc("line_no")]


def insert_statements(master: DataFrame, records: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert keys not yet in the master; a key repeated in ``records`` keeps its first version."""
    return merge.insert_new(master, records, STATEMENT_KEY, now, first_version_order()).select(
        *STATEMENT_MASTER_COLUMNS
    )


def retain_statements(master: DataFrame, now: dt.datetime,
                      months: int = config.STATEMENT_HISTORY_MONTHS) -> DataFrame:
    """Drop records whose accounting date is before ``now`` minus ``months``; NULL dates stay."""
    return merge.retain(master, "acctdate", add_months_ts(now, -months))


def load_statements(master: DataFrame, lines: DataFrame, today: dt.date, now: dt.datetime,
                    months: int = config.STATEMENT_HISTORY_MONTHS) -> DataFrame:
    """One daily load: pending files, parsed, new keys inserted, history trimmed."""
    pending = pending_statements(master, lines, today, months).select("file_path")
    chosen = lines.join(pending, "file_path", "left_semi")
    records = statement_records(parse_statements(chosen))
    return retain_statements(insert_statements(master, records, now), now, months)


def backfill_statements(master: DataFrame, lines: DataFrame, start: dt.date, end: dt.date,
                        now: dt.datetime) -> DataFrame:
    """Load the files of an inclusive accounting-date range, without staleness check or trim."""
    chosen = lines.join(statements_between(lines, start, end).select("file_path"), "file_path", "left_semi")
    records = statement_records(parse_statements(chosen))
    return insert_statements(master, records, now)


def link_key(secid: Column, xactid: Column) -> Column:
    """Statement reference on items: the security id without leading zeros, then the transaction id."""
    return F.concat(secid.cast("string"), xactid)


def link_statements(items: DataFrame, master: DataFrame, now: dt.datetime) -> DataFrame:
    """Set the statement accounting date (and lastmod) on unlinked items whose reference matches.

    Only unlinked items with a reference take part in the join; the others (often most rows,
    many with a NULL reference that would all hash to one partition) pass through unshuffled.
    """
    keys = master.groupBy(link_key(F.col("secid"), F.col("xactid")).alias("key")).agg(
        F.min(F.to_date("acctdate")).alias("k84date")
    )
    waiting = F.col("k84acctdate").isNull() & F.col("xactref").isNotNull()
    linked = merge.update_matched(
        items.filter(waiting), keys, [F.col("t.xactref") == F.col("s.key")],
        {"k84acctdate": F.col("s.k84date"), "lastmod": timestamp(now)},
        guard=F.col("s.k84date").isNotNull(),
    )
    return linked.unionByName(items.filter(~waiting))
