"""Cash, balances over time, customer history and similar names against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arflow.operators import similar
from arflow.operators.running import running
from arflow.operators.similar import plain_words, similar_texts
from arflow.plans import balances, cash, customers, history, receivables

D = Decimal
LINE = ("cmpcode string, doccode string, docnum string, doclinenum int, el1 string, el5 string, matchlevel int, statpay int, "
        "valuedoc decimal(20,2), valuehome decimal(20,2), valuedual decimal(20,2), moddate timestamp_ntz")
HEAD = "cmpcode string, doccode string, docnum string, docdate date, inpdate timestamp_ntz, curdoc string, status int"


@pytest.fixture
def many_parts(spark):
    """Small tables in many parts, so that groups cross borders between tasks."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_running_values_cross_parts(spark, many_parts):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None, 1, 5, -2]), rng.choice([None, None, f"v{i}"]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, i int, x long, v string").repartition(5)
    got = {r.i: (r.total, r.seen) for r in running(df, ["g"], [F.desc("i")], {"total": F.col("x")}, {"seen": F.col("v")}).collect()}
    total, seen = defaultdict(int), {}
    for g, i, x, v in reversed(rows):
        total[g] += x or 0
        seen[g] = v or seen.get(g)
        assert got[i] == (total[g], seen[g])


def test_credits_settle_the_oldest_debits(spark, many_parts):
    rng = random.Random(2)
    items = [(rng.choice(["C165", "C310"]), rng.choice(["hot"] * 5 + ["a", None]), rng.choice(["AR CASH", "JOURNAL", None]),
              rng.choice([None, *range(60)]), rng.choice(["CAD", None]),
              rng.choice([None, dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(9))]), rng.choice([None, D(0), D(rng.randrange(-900, 900)) / 100]))
             for _ in range(500)]
    schema = "cmpcode string, custid string, doctype string, docnum long, doccurr string, docdate date, openval_doc decimal(20,2)"
    got = sorted(map(str, cash.credit_allocation(spark.createDataFrame(items, schema)).collect()))

    documents = defaultdict(lambda: [None, D(0)])
    for cmpcode, custid, doctype, docnum, doccurr, docdate, amount in items:
        entry = documents[cmpcode, custid, doccurr, doctype, docnum]
        entry[0] = min(filter(None, (entry[0], docdate)), default=None)
        entry[1] += amount or 0
    groups = defaultdict(lambda: ([], []))
    for (*account, doctype, docnum), (docdate, amount) in documents.items():
        if amount:
            order = tuple((x is not None, x) for x in (docdate, doctype, docnum))
            groups[tuple(account)][amount < 0].append([order, doctype, docnum, abs(amount)])
    want = []
    for account, (debits, credits) in groups.items():
        debits.sort(key=lambda x: x[0])
        credits.sort(key=lambda x: x[0])
        while debits and credits:
            (_, *debit, owed), (_, *credit, paid) = debits[0], credits[0]
            applied = min(owed, paid)
            want.append((*account, *credit, *debit, applied))
            debits[0][3] -= applied
            credits[0][3] -= applied
            debits, credits = [x for x in debits if x[3]], [x for x in credits if x[3]]
    names = "cmpcode custid doccurr credit_doctype credit_docnum debit_doctype debit_docnum applied".split()
    frame = spark.createDataFrame(want, "cmpcode string, custid string, doccurr string, credit_doctype string, credit_docnum long, "
                                        "debit_doctype string, debit_docnum long, applied decimal(30,2)").select(*names)
    assert len(want) > 100 and got == sorted(map(str, frame.collect()))


def test_cash_forecast_counts_open_items_as_unpaid_so_far(spark, many_parts):
    rng = random.Random(5)
    today = dt.date(2026, 10, 1)
    owners = [("C165", "hot")] * 6 + [("C165", "few"), ("C165", None), ("C310", "hot"), ("C310", "few")]
    closed, still_open = [], [("C900", "no history", None, today, D(5))]
    for _ in range(260):
        issued = today - dt.timedelta(rng.randrange(-3, 120))
        closed.append((*rng.choice(owners), issued, dt.datetime.combine(issued, dt.time(9)) + dt.timedelta(rng.randrange(-2, 90))))
        still_open.append((*rng.choice(owners), rng.choice(["CAD", None]), issued, rng.choice([None, D(rng.randrange(-900, 9000))])))
    got = cash.cash_forecast(
        spark.createDataFrame(still_open, "cmpcode string, custid string, doccurr string, docdate date, openval_doc decimal(20,2)"),
        spark.createDataFrame(closed, "cmpcode string, custid string, docdate date, cleardate timestamp_ntz"), today).collect()

    want = defaultdict(float)
    for cmpcode, custid, doccurr, issued, amount in still_open:
        own = sum(c[:2] == (cmpcode, custid) for c in closed) >= 20
        delays = [(c[3].date() - c[2]).days for c in closed if c[0] == cmpcode and (not own or c[1] == custid)]
        ages = [(today - i[3]).days for i in still_open if i[0] == cmpcode and (not own or i[1] == custid)]

        def unpaid(n, delays=delays, ages=ages):
            left = 1.0
            for u in {d for d in delays if d < n}:
                left *= 1 - delays.count(u) / (sum(d >= u for d in delays) + sum(a > u for a in ages))
            return left

        age = (today - issued).days
        for week in range(13):
            chance = (unpaid(age + 7 * week) - unpaid(age + 7 * week + 7)) / unpaid(age)
            want[cmpcode, doccurr, today + dt.timedelta(7 * week)] += float(amount or 0) * chance
    assert len(got) == len(want) == 5 * 13
    assert {(r.cmpcode, r.doccurr, r.week_start): r.expected for r in got} == pytest.approx(want, abs=1e-6)


@pytest.fixture(scope="module")
def ledger(spark):
    """Made-up lines and headers over ninety days; one customer has most of them."""
    rng = random.Random(3)
    start, lines, heads = dt.datetime(2026, 1, 1), [], []
    for n in range(160):
        posted = start + dt.timedelta(hours=rng.randrange(24 * 90))
        heads.append(("C165", "JOURNAL", f" {n}", posted.date(), posted, rng.choice(["CAD", None]), 78))
        for k in range(rng.randint(1, 3)):
            code = rng.choice(["CLO100000000"] * 4 + ["CLO100000001", "CLO200000000", None])
            lines.append(("C165", "JOURNAL", f"{n} ", k, "112111", code, 5, rng.choice([84, 89]), D(rng.randrange(-500, 900)),
                          D(1), rng.choice([None, D(rng.randrange(-500, 900))]), start + dt.timedelta(hours=rng.randrange(24 * 110))))
    return lines, heads, spark.createDataFrame(lines, LINE), spark.createDataFrame(heads, HEAD)


def stays(lines, heads):
    """Per line: customer code, USD amount, and the times at which it came and went."""
    posted = {h[2].strip(): h[4] for h in heads}
    for line in lines:
        came = posted[line[2].strip()]
        yield line[5], line[10] or D(0), came, max(line[11], came) if line[7] == 89 else dt.datetime.max


def test_rollforward_with_gaps_and_overlaps(spark, ledger):
    lines, heads, line_table, head_table = ledger
    days = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 2, 10), dt.date(2026, 3, 5), dt.date(2026, 4, 1)]
    periods = [(2026, 1, days[0], days[1]), (2026, 2, days[2], days[4]), (2026, 3, days[3], days[4]), (2026, 4, days[4], dt.date(2026, 5, 1)),
               (2026, 5, days[2], days[2])]
    calendar = spark.createDataFrame(periods, "year short, period byte, startdate date, cutoffdate date")
    rows = balances.receivables_rollforward(line_table, head_table, calendar, dt.date(2026, 4, 1)).collect()
    got = {(r.custid, r.period): (r.opening, r.posted, r.paid, r.closing) for r in rows}
    want = {}
    ids = {"CLO100000000": "100000", "CLO100000001": "100000001", "CLO200000000": "200000", None: None}
    for _, period, first, after in periods[:3]:
        first, after = (dt.datetime.combine(d, dt.time()) for d in (first, after))
        for code, custid in ids.items():
            own = [x for x in stays(lines, heads) if x[0] == code]
            at = [sum(a for _, a, i, o in own if i < t <= o) for t in (first, after)]
            moved = [sum(a for _, a, *when in own if first <= when[k] < after) for k in (0, 1)]
            if any(i < first <= o or first <= i < after for _, _, i, o in own):
                want[custid, period] = (at[0], *moved, at[1])
    assert got == want and len(rows) == len(want)


def test_credit_review_counts_quiet_days(spark, ledger):
    lines, heads, line_table, head_table = ledger
    limits = spark.createDataFrame([("100000", D(900)), ("300000", D(1))], "custid string, creditlim decimal(20,2)")
    today = dt.date(2026, 4, 10)
    got = {r.client: tuple(r)[1:] for r in balances.credit_review(line_table, head_table, limits, today).collect()}
    for client, limit in (("100000", D(900)), ("200000", None)):
        own = [x for x in stays(lines, heads) if x[0] and x[0][3:9] == client]
        first = min(i for _, _, i, _ in own).date()
        days = [first + dt.timedelta(n) for n in range((today - first).days)]
        held = [sum((a for _, a, i, o in own if i.date() <= d < o.date()), D(0)) for d in days]
        over = None if limit is None else sum(h > limit for h in held)
        assert got.pop(client) == (limit, held[-1], max(held), days[held.index(max(held))], over)
    assert not got


def test_account_statements(spark, ledger, many_parts):
    lines, heads, line_table, head_table = ledger
    got = balances.account_statements(line_table, head_table, dt.date(2026, 6, 3)).collect()
    info = {h[2].strip(): h for h in heads}
    postings = defaultdict(lambda: defaultdict(D))
    for line in lines:
        head = info[line[2].strip()]
        custid = line[5] and (line[5][3:9] if line[5].endswith("000") else line[5][3:])
        postings[custid, head[5]][head[4], "JOURNAL", int(line[2])] += line[8]
    want = set()
    for (custid, currency), own in postings.items():
        balance, left = D(0), sorted(own)
        for month in (dt.date(2026, m, 1) for m in range(1, 6)):
            here = [p for p in left if p[0].date().replace(day=1) == month]
            if here or balance:
                want.add(("C165", custid, currency, month, 0, None, None, None, None, balance))
            for n, p in enumerate(here, 1):
                balance += own[p]
                want.add(("C165", custid, currency, month, n, *p, own[p], balance))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_the_original_line_decides_the_alternate_amounts(spark):
    """A made-up invoice for customers of different currency groups: only the first line's customer has an alternate view."""
    when = dt.datetime(2026, 9, 1)
    refs = ", ref1 string, ref2 string, ref3 string, ref4 string, ref5 string, descr string"
    lines = [("C165", "SALE-INV-CDN", "7", n, "112111", code, 5, status, D(home), D(home), D(dual), when, *[None] * 6)
             for n, code, status, home, dual in [(1, "CLO1", 84, 100, 70), (2, "CLO2", 84, 10, 7), (3, "CLO2", 89, 5, 3)]]
    line_table = spark.createDataFrame(lines, LINE + refs)
    groups = spark.createDataFrame([("C165", "CLO1", "USE"), ("C165", "CLO2", "CAD")], "cmpcode string, code string, grpcode string")
    for currency, home_rule in (("CAD", (D(77), D(3))), ("USD", (D(110), D(5)))):
        heads = spark.createDataFrame([("C165", "SALE-INV-CDN", "7", when.date(), when, currency, 78)], HEAD)
        for rule, want in (("document", home_rule), ("dual", (D(77), D(3)))):
            [item] = receivables.changed_items(line_table, heads, groups, when.date(), 0, None, rule).collect()
            assert (item.openval_alt, item.payval_alt) == want


def test_history_of_customers_that_leave_and_return(spark):
    days = [dt.date(2026, m, 1) for m in (1, 2, 5, 7)]
    rows = [(days[0], "same", "x", None), (days[1], "same", "x", None), (days[2], "same", "x", None), (days[3], "same", "x", None),
            (days[0], "back", "x", 1), (days[2], "back", "x", 1), (days[3], "back", "x", 2),
            (days[1], "turns", "x", 1), (days[2], "turns", None, 1), (days[3], "turns", "x", 1)]
    snapshots = spark.createDataFrame(rows, "snapshot_date date, custid string, name string, terms int")
    got = {tuple(r) for r in history.validity_intervals(snapshots).collect()}
    assert got == {("same", days[0], None, "x", None), ("back", days[0], days[1], "x", 1), ("back", days[2], days[3], "x", 1),
                   ("back", days[3], None, "x", 2), ("turns", days[1], days[2], "x", 1), ("turns", days[2], days[3], None, 1),
                   ("turns", days[3], None, "x", 1)}


def test_names_are_compared_without_accents(spark):
    names = [("Renoss Ltée",), (" RENOSS  LTÉE. ",), ("İß-9",), (None,)]
    got = [r[0] for r in spark.createDataFrame(names, "n string").select(plain_words("n")).collect()]
    assert got == ["renoss ltee", "renoss ltee", "i 9", None]


def grams(text):
    return {text[i: i + 3] for i in range(len(text) - 2)}


def test_similar_names_lose_no_pair(spark):
    """Every name ends in the same words, so that only rare trigrams can tell candidates apart."""
    rng = random.Random(4)
    names = {"".join(rng.choices("abcd", k=rng.randint(1, 9))) + rng.choice([" trading co", " trading"]) for _ in range(150)} | {"ab", "", "abc"}
    for least in (0.5, 0.8):
        got = {(r.a, r.b): r.similarity for r in similar_texts(spark.createDataFrame([(n,) for n in names], "n string"), "n", least).collect()}
        want = {(a, b): len(grams(a) & grams(b)) / len(grams(a) | grams(b)) for a in names for b in names if a < b and grams(a) | grams(b)}
        assert got == {k: v for k, v in want.items() if v >= least} and got


def test_similar_names_with_frequent_trigrams(spark, monkeypatch):
    """Trigrams dealt out in many parts lose no pair, and joined pairs are not compared in full inside the join."""
    monkeypatch.setattr(similar, "TEXTS_PER_PART", 7)
    rng = random.Random(5)
    names = {f"{rng.choice(['nor', 'sud'])}{''.join(rng.choices('ab', k=rng.randint(1, 7)))} co" for _ in range(200)}
    found = similar_texts(spark.createDataFrame([(n,) for n in names], "n string"), "n")
    want = {(a, b) for a in names for b in names if a < b and 2 * len(grams(a) & grams(b)) >= len(grams(a) | grams(b))}
    assert sorted((r.a, r.b) for r in found.collect()) == sorted(want) and want
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_customers(spark):
    rows = [("2", "Renoss Ltée", None), ("1", " RENOSS LTEE.", None), ("3", "Renoss Ltee", "9"), ("4", "Renoss Ltd", None),
            ("5", "xy", None), ("6", "xy", None), ("7", None, None)]
    got = {tuple(r) for r in customers.duplicate_customers(spark.createDataFrame(rows, "custid string, name string, parent string")).collect()}
    similar = len(grams("renoss ltee") & grams("renoss ltd")) / len(grams("renoss ltee") | grams("renoss ltd"))
    assert got == {("1", "2", " RENOSS LTEE.", "Renoss Ltée", 1.0), ("1", "4", " RENOSS LTEE.", "Renoss Ltd", similar),
                   ("2", "4", "Renoss Ltée", "Renoss Ltd", similar)}
