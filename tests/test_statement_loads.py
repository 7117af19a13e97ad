"""Two daily statement loads from an empty master, against a brute-force replay in Python."""

from __future__ import annotations

import calendar
import datetime as dt

from arflow.plans import runs, statement_sql


def _minus_months(ts, months):
    y, m0 = divmod(ts.year * 12 + ts.month - 1 - months, 12)
    return ts.replace(year=y, month=m0 + 1, day=min(ts.day, calendar.monthrange(y, m0 + 1)[1]))


def _brute_force(duck):
    parsed = duck.sql(statement_sql("parse_statements")).fetchall()
    cols = ["file_path", "line_no", "xactid", "rptdate", "acctdate", "secid"]
    records = [dict(zip(cols, r)) for r in parsed]
    modified = dict(duck.sql("SELECT file_path, max(file_modified) FROM k84_line GROUP BY 1").fetchall())
    master = {}
    for today, now in runs.FIRST_STATEMENT_RUN, runs.SECOND_STATEMENT_RUN:
        floor = _minus_months(dt.datetime(today.year, today.month, today.day), 6)
        last = max((r["acctdate"].date() for r in master.values()), default=dt.date(2014, 1, 1))
        if last < floor.date():
            days = [floor.date() + dt.timedelta(days=i) for i in range(1, (today - floor.date()).days)]
        else:
            days = [last + dt.timedelta(days=i) for i in range(1, (today - last).days + 1)]
        wanted = {f"lik84{(d + dt.timedelta(days=1)).strftime('%m%d')}.txt": d for d in days}
        chosen = {p for p, m in modified.items() if p.rsplit("/", 1)[-1] in wanted and m >= floor}
        fresh = {}
        for r in records:
            if r["file_path"] not in chosen or not r["xactid"] or r["secid"] is None or r["acctdate"] is None:
                continue
            key = (r["secid"], r["xactid"])
            order = (r["acctdate"], r["file_path"], r["line_no"])
            if key not in fresh or order < fresh[key][0]:
                fresh[key] = (order, r)
        for key, (_, r) in fresh.items():
            if key not in master:
                master[key] = {**r, "lastmod": now}
        cutoff = _minus_months(now, 6)
        master = {k: v for k, v in master.items() if v["acctdate"] >= cutoff}
    return sorted((k[0], k[1], v["rptdate"], v["acctdate"], v["lastmod"]) for k, v in master.items())


def test_two_daily_loads_match_replay(spark, sf_dir, duck):
    got = sorted((r.secid, r.xactid, r.rptdate, r.acctdate, r.lastmod)
                 for r in runs.load_statements(spark, sf_dir).collect())
    want = _brute_force(duck)
    assert got == want and want
