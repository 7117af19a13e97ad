"""Customer master: two sources, overlay, snapshot change tracking, hierarchy repair and load.

Order of the daily job: ledger customers and second-source rows are extracted, the second
source is overlaid on the ledger rows, the result is diffed against the persisted snapshot,
the hierarchy is repaired (self-parents, missing parents, short loops) and the repaired
snapshot is merged into the master, moving ``lastmod`` only on a real change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow import config
from arflow.functions import codes
from arflow.functions.dates import timestamp, yyyymmdd_to_date
from arflow.operators import graph, merge
from arflow.operators.similar import plain_words, similar_texts
from arflow.session import cut_lineage
from arflow.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    CUSTOMER_MASTER_COLUMNS,
    CUSTOMER_MASTER_SCHEMA,
    CUSTOMER_SCHEMA,
    CUSTOMER_SNAPSHOT_SCHEMA,
    MONEY,
)



def _null_str() -> Column:
    return F.lit(None).cast("string")


def _typed(df: DataFrame) -> DataFrame:
    """Cast to the customer layout's column types, in layout order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA.fields])


def terms_decode(elements: DataFrame) -> DataFrame:
    """Terms code, account status and bond type of every element version."""
    return elements.select(
        "cmpcode", "code", "elmlevel",
        codes.terms_code("terms", "crref").alias("terms"),
        codes.account_status("elmstat").alias("acctstat"),
        codes.bond_type("crref").alias("bondtype"),
    )


ADDRESS_FIELDS = ("add1", "add2", "add3", "add5", "add6", "country", "postcode", "lang")


def _smallest(role: str) -> Column:
    """The role's address row with the smallest fields, in order, NULL sorting last."""
    key = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in ADDRESS_FIELDS])
    return F.min(F.when(F.col("catagory") == role, key))


def element_addresses(addresses: DataFrame) -> DataFrame:
    """Billing and sales-rep address of every element version, one aggregation for both roles."""
    roles = addresses.filter(F.col("catagory").isin("BILL TO", "SALES REP"))
    return roles.groupBy(F.col("elmcode").alias("code"), "cmpcode", "elmlevel").agg(
        _smallest("BILL TO").alias("bill"), _smallest("SALES REP").alias("rep")
    )


def ledger_customers(elements: DataFrame, groups: DataFrame, addresses: DataFrame) -> DataFrame:
    """Latest live version of each ledger customer with addresses and decoded attributes."""
    live = elements.filter(
        (F.col("elmlevel") == 5)
        & F.col("code").startswith("C")
        & ~F.col("code").startswith("CER")
        & F.col("deldate").isNull()
        & F.col("cmpcode").isin(list(config.COMPANIES))
    )
    grp = groups.filter(F.col("grpcode").isin(list(config.CURRENCY_GROUPS))).select(
        "cmpcode", "code", "grpcode"
    )
    candidates = live.join(grp, ["code", "cmpcode"]).withColumn("custid", codes.customer_id("code"))
    chosen = merge.first_per_key(
        candidates, ["custid"],
        [F.desc_nulls_first("moddate"), F.asc("cmpcode"), F.asc("code"), F.asc("grpcode")],
    )
    keyed = chosen.join(element_addresses(addresses), ["code", "cmpcode", "elmlevel"], "left")
    bill = {c: F.col(f"bill.{c}.v") for c in ADDRESS_FIELDS}
    rep = {c: F.col(f"rep.{c}.v") for c in ADDRESS_FIELDS}
    parent = codes.parent_id("code")
    out = keyed.select(
        "custid", "name",
        bill["add1"].alias("add1"), bill["add2"].alias("add2"), bill["add3"].alias("add3"),
        bill["add5"].alias("city"), bill["add6"].alias("stateprov"),
        bill["country"].alias("country"), bill["postcode"].alias("postcode"),
        F.col("dateaccopened").alias("createdate"),
        codes.terms_code("terms", "crref").try_cast("tinyint").alias("terms"),
        F.when(parent.isNull(), F.col("crlim")).alias("creditlim"),
        F.lit(None).cast(MONEY).alias("ttmrev"),
        _null_str().alias("sfid"),
        F.col("repcode1").alias("corpcode"),
        "crlimdate",
        codes.account_status("elmstat").alias("acctstat"),
        F.col("statuser").alias("accttype"),
        codes.bond_type("crref").alias("bondtype"),
        F.col("statmemo").alias("prevco"),
        "sic",
        bill["lang"].alias("cst"),
        rep["add1"].alias("csm"),
        rep["add3"].alias("msd"),
        rep["add2"].alias("sc"),
        F.col("cragency").alias("waivertype"),
        F.col("grpcode").alias("invcurr"),
        F.col("paymentindex").alias("creditcode"),
        _null_str().alias("language"),
        parent.alias("parent"),
        F.lit(None).cast("tinyint").alias("remitto"),
        _null_str().alias("remarks1"),
        _null_str().alias("remarks2"),
    )
    return _typed(out)


def _t(c: str) -> Column:
    return F.trim(F.col(c))


def _numeric(c: Column) -> Column:
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("int"))


def overlay_clients(clients: DataFrame, revenue: DataFrame) -> DataFrame:
    """Customer rows of second-source clients that have a trailing-12-month revenue row."""
    joined = clients.join(revenue, "client_number")
    out = joined.select(
        _t("client_number").alias("custid"),
        _t("client_name").alias("name"),
        _t("client_address_line_1").alias("add1"),
        _t("client_address_line_2").alias("add2"),
        _t("client_address_line_3").alias("add3"),
        _t("client_city").alias("city"),
        _t("client_province").alias("stateprov"),
        _t("client_country").alias("country"),
        _t("client_postal_code").alias("postcode"),
        yyyymmdd_to_date("client_start_date").alias("createdate"),
        _numeric(_t("payment_terms")).try_cast("tinyint").alias("terms"),
        F.col("credit_lim_per_client").try_cast(MONEY).alias("creditlim"),
        F.col("roll_12_mth_rev").cast(MONEY).alias("ttmrev"),
        _t("salesforce_service_id").alias("sfid"),
        _t("corporate_code").alias("corpcode"),
        yyyymmdd_to_date("credit_limit_date").alias("crlimdate"),
        _null_str().alias("acctstat"),
        _null_str().alias("accttype"),
        _null_str().alias("bondtype"),
        _t("prev_co_no").alias("prevco"),
        _t("sic_code").alias("sic"),
        _t("primary_ccst").alias("cst"),
        _t("cdn_name").alias("csm"),
        _t("cdn_title").alias("msd"),
        _t("us_name").alias("sc"),
        _t("bond_sign_status").alias("waivertype"),
        _t("inv_currency").alias("invcurr"),
        _t("credit_code").alias("creditcode"),
        _t("lang_cd").alias("language"),
        _t("parent_code").alias("parent"),
        F.lit(None).cast("tinyint").alias("remitto"),
        _t("remarks_1").alias("remarks1"),
        _t("remarks_2").alias("remarks2"),
    )
    return _typed(out)


def overlay_accounts(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Customer rows of second-source accounts: id client + account, parent the client."""
    c = clients.select(
        "client_number",
        *[F.col(x).alias(f"c_{x}") for x in (
            "payment_terms", "salesforce_service_id", "corporate_code", "prev_co_no", "sic_code",
            "primary_ccst", "cdn_name", "cdn_title", "us_name", "bond_sign_status",
            "inv_currency", "credit_code", "lang_cd",
        )],
    )
    joined = accounts.join(c, "client_number")
    out = joined.select(
        F.concat(F.col("client_number"), F.col("client_account")).alias("custid"),
        _t("client_name").alias("name"),
        _t("address_1").alias("add1"),
        _t("address_2").alias("add2"),
        _t("address_3").alias("add3"),
        _t("city").alias("city"),
        _t("province").alias("stateprov"),
        _t("country").alias("country"),
        _t("post_code").alias("postcode"),
        yyyymmdd_to_date("date_acct_open").alias("createdate"),
        _numeric(_t("c_payment_terms")).try_cast("tinyint").alias("terms"),
        F.lit(None).cast(MONEY).alias("creditlim"),
        F.lit(None).cast(MONEY).alias("ttmrev"),
        _t("c_salesforce_service_id").alias("sfid"),
        _t("c_corporate_code").alias("corpcode"),
        F.lit(None).cast("date").alias("crlimdate"),
        _t("account_status").alias("acctstat"),
        _t("account_type").alias("accttype"),
        _t("bond_type").alias("bondtype"),
        _t("c_prev_co_no").alias("prevco"),
        _t("c_sic_code").alias("sic"),
        _t("c_primary_ccst").alias("cst"),
        _t("c_cdn_name").alias("csm"),
        _t("c_cdn_title").alias("msd"),
        _t("c_us_name").alias("sc"),
        _t("c_bond_sign_status").alias("waivertype"),
        _t("c_inv_currency").alias("invcurr"),
        _t("c_credit_code").alias("creditcode"),
        _t("c_lang_cd").alias("language"),
        _t("client_number").alias("parent"),
        _numeric(_t("remitto_add")).try_cast("tinyint").alias("remitto"),
        _null_str().alias("remarks1"),
        _null_str().alias("remarks2"),
    )
    return _typed(out)


def overlay_rows(clients: DataFrame, accounts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Second-source rows as delivered through the overlay file (without the two dates)."""
    rows = overlay_clients(clients, revenue).unionByName(overlay_accounts(accounts, clients))
    return rows.withColumn("createdate", F.lit(None).cast("date")).withColumn(
        "crlimdate", F.lit(None).cast("date")
    )


def overlay(base: DataFrame, other: DataFrame) -> DataFrame:
    """Replace matching base rows whole by the other source's; keep base-only rows; drop the rest.

    One left join from the base decides per customer which source supplies the whole row. A
    missing terms code finally becomes -1.
    """
    o = other.select(*CUSTOMER_COLUMNS).withColumn("_from_other", F.lit(True)).alias("o")
    b = base.select(*CUSTOMER_COLUMNS).alias("b")
    joined = b.join(o, "custid", "left")
    matched = F.col("_from_other").isNotNull()
    merged = joined.select(
        "custid",
        *[F.when(matched, F.col(f"o.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in CUSTOMER_ATTRIBUTES],
    )
    return merged.withColumn(
        "terms", F.coalesce(F.col("terms"), F.lit(config.TERMS_NONE).cast("tinyint"))
    )


def overlay_customers(elements: DataFrame, groups: DataFrame, addresses: DataFrame,
                      clients: DataFrame, accounts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Today's customer extract: ledger customers with the second source overlaid."""
    base = ledger_customers(elements, groups, addresses)
    return overlay(base, overlay_rows(clients, accounts, revenue))


def customer_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Flag every customer of either extract as new, changed, identical or deleted."""
    return merge.diff_rows(old, new, ["custid"], CUSTOMER_ATTRIBUTES)


def sync_snapshot(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Apply today's extract to the snapshot: never delete, and record each row's last state."""
    diff = customer_changes(snapshot.select(*CUSTOMER_COLUMNS), current)
    return diff.select(*CUSTOMER_COLUMNS, F.col("flag").alias("laststate"))


def clear_self_parents(df: DataFrame) -> DataFrame:
    """PARENT becomes NULL where it equals the customer's own id."""
    return df.withColumn("parent", F.when(~F.col("parent").eqNullSafe(F.col("custid")), F.col("parent")))


def clear_missing_parents(df: DataFrame) -> DataFrame:
    """PARENT becomes NULL where no customer has that id."""
    ids = df.select(F.col("custid").alias("_pid"), F.lit(True).alias("_exists")).distinct()
    keyed = df.withColumn("_key", graph.spread_key("parent", "custid"))
    joined = keyed.join(ids, F.col("_key") == F.col("_pid"), "left")
    return joined.withColumn("parent", F.when(F.col("_exists"), F.col("parent"))).select(*df.columns)


def find_cycles(df: DataFrame, depth: int = 5) -> DataFrame:
    """Customers whose chain of parents repeats an id within ``depth`` hops (the error report)."""
    hops = graph.ancestors(df.select("custid", "parent"), depth)
    chain = F.filter(F.array("custid", *[f"h{i}" for i in range(1, depth + 1)]), lambda x: x.isNotNull())
    return hops.filter(F.size(F.array_distinct(chain)) < F.size(chain))


def break_cycles(df: DataFrame, errors: DataFrame, max_client_len: int = 6) -> DataFrame:
    """Clear the parent of reported customers whose id is a client (at most 6 characters)."""
    reported = errors.select(F.col("custid").alias("_rid")).distinct()
    joined = df.join(reported, df["custid"] == reported["_rid"], "left")
    clear = F.col("_rid").isNotNull() & (F.length("custid") <= max_client_len)
    return joined.withColumn("parent", F.when(~clear, F.col("parent"))).select(*df.columns)


def repair_hierarchy(df: DataFrame, depth: int = 5) -> tuple[DataFrame, DataFrame]:
    """Self-parents, then missing parents, then short loops; returns (repaired, error report)."""
    cleared = clear_missing_parents(clear_self_parents(df))
    errors = find_cycles(cleared, depth)
    return break_cycles(cleared, errors), errors


def load_customer_master(master: DataFrame, snapshot: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert or update from the repaired snapshot; lastmod moves only on a real change."""
    m = master.withColumn("_in_m", F.lit(True)).alias("m")
    s = snapshot.select(*CUSTOMER_COLUMNS).withColumn("_in_s", F.lit(True)).alias("s")
    joined = m.join(s, "custid", "full_outer")
    in_m = F.col("_in_m").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = merge.rows_differ(CUSTOMER_ATTRIBUTES, "m", "s")
    out = [F.col("custid")]
    for c in CUSTOMER_ATTRIBUTES:
        out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"m.{c}")).alias(c))
    out.append(F.col("m.lastaract").alias("lastaract"))
    lastmod = (
        F.when(~in_m, timestamp(now))
        .when(in_s & changed, timestamp(now))
        .otherwise(F.col("m.lastmod"))
    )
    out.append(lastmod.cast("timestamp_ntz").alias("lastmod"))
    return joined.select(*out).select(*CUSTOMER_MASTER_COLUMNS)


def ancestor_columns(customers: DataFrame) -> DataFrame:
    """Parent, grandparent and the next two ancestors of every customer."""
    hops = graph.ancestors(customers.select("custid", "parent"), 4)
    return hops.select(
        "custid", F.col("h1").alias("parent"), F.col("h2").alias("gparent"),
        F.col("h3").alias("ggparent"), F.col("h4").alias("gggparent"),
    )


def hierarchy_levels(ancestry: DataFrame) -> DataFrame:
    """Root-first path of up to five levels ending at the customer, NULL-padded."""
    path = F.filter(
        F.array("gggparent", "ggparent", "gparent", "parent", "custid"), lambda x: x.isNotNull()
    )
    with_path = ancestry.withColumn("_path", path)
    return with_path.select(
        "custid", *[F.try_element_at("_path", F.lit(i)).alias(f"l{i}") for i in range(1, 6)]
    )


def hierarchy_roots(customers: DataFrame) -> DataFrame:
    """Root, depth and loop flag of every customer, with no depth limit."""
    return graph.resolve_roots(customers.select("custid", "parent"))


def cycle_members(customers: DataFrame) -> DataFrame:
    """Customers on a parent loop of any length, with the loop's size and smallest id."""
    return graph.loop_members(customers.select("custid", "parent"))


def customer_activity(customers: DataFrame, items: DataFrame, since: dt.datetime) -> DataFrame:
    """Last receivable activity: the latest item lastmod after ``since``; lastmod untouched."""
    latest = (
        items.filter(F.col("lastmod") > timestamp(since))
        .groupBy("custid")
        .agg(F.max("lastmod").alias("_latest"))
    )
    joined = customers.join(latest, "custid", "left")
    return joined.withColumn("lastaract", F.coalesce("_latest", "lastaract")).select(*customers.columns)


def reactivate(customers: DataFrame, now: dt.datetime,
               marker: dt.datetime = config.DORMANT_MARKER) -> DataFrame:
    """Wake dormant customers with later activity, in one projection over the old values."""
    wake = (F.col("lastmod") == timestamp(marker)) & (F.col("lastaract") > timestamp(marker))
    wake = F.coalesce(wake, F.lit(False))
    return customers.withColumns({
        "lastaract": F.when(wake, F.col("lastmod")).otherwise(F.col("lastaract")),
        "lastmod": F.when(wake, timestamp(now)).otherwise(F.col("lastmod")),
    })


def empty_master(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CUSTOMER_MASTER_SCHEMA)


def empty_snapshot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CUSTOMER_SNAPSHOT_SCHEMA)


def refresh_customers(extract: DataFrame, snapshot: DataFrame, master: DataFrame, now: dt.datetime,
                      store=None) -> dict[str, DataFrame]:
    """The daily customer job over today's overlaid extract and the previous snapshot and master.

    Returns the new snapshot (with laststate), the hierarchy error report and the new master.
    With a ``store`` each is written as a new table version before the next step reads it, so
    the master is replaced only after its write is complete.
    """
    synced = sync_snapshot(snapshot, extract)
    synced = store.write("customer_snapshot", synced) if store is not None else cut_lineage(synced)
    cleared = clear_missing_parents(clear_self_parents(synced))
    errors = find_cycles(cleared)
    errors = store.write("customer_hierarchy_errors", errors) if store is not None else cut_lineage(errors)
    repaired = break_cycles(cleared, errors)
    new_master = load_customer_master(master, repaired, now)
    if store is not None:
        new_master = store.write("customer_master", new_master)
    return {"snapshot": synced, "errors": errors, "master": new_master}


def duplicate_customers(customers: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of customers without a parent whose names share at least ``least`` of their trigrams.

    Case, accents, punctuation and spacing don't count. Equal names are compared once, however many customers bear them.
    """
    named = cut_lineage(customers.where("parent IS NULL AND length(name) > 2").select(
        "custid", "name", plain_words("name").alias("text")))
    shared = named.where(F.length("text") > 2).groupBy("text").agg(F.count("*").alias("n")).where("n > 1")
    pairs = similar_texts(named, "text", least).unionByName(
        shared.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity")))
    left = named.select(F.col("text").alias("a"), F.struct("custid", "name").alias("x"))
    right = named.select(F.col("text").alias("b"), F.struct("custid", "name").alias("y"))
    first, second = F.least("x", "y"), F.greatest("x", "y")
    return pairs.join(left, "a").join(right, "b").where((F.col("a") < F.col("b")) | (F.col("x.custid") < F.col("y.custid"))).select(
        first["custid"].alias("custid_a"), second["custid"].alias("custid_b"), first["name"].alias("name_a"),
        second["name"].alias("name_b"), "similarity")
