"""Cash: which open credits of a customer settle which of its open debits, and what comes in over the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arflow.operators.running import running
from arflow.session import cut_lineage

ACCOUNT = ["cmpcode", "custid", "doccurr"]


def credit_allocation(items: DataFrame) -> DataFrame:
    """The amounts by which each customer's oldest open credits settle its oldest open debits.

    Within a company, customer and currency, credits and debits each lie end to end in the order of their dates,
    as intervals of a running total; a credit and a debit meet where their intervals overlap. Seen from the
    highest end point down, every end point closes one such overlap, between the last credit and the last debit
    passed. There are thus fewer overlaps than documents, and no credit is ever compared with all debits.
    """
    documents = (
        items.groupBy(*ACCOUNT, "doctype", "docnum")
        .agg(F.sum("openval_doc").alias("amount"), F.min("docdate").alias("docdate"))
        .where("amount <> 0")
        .select(*ACCOUNT, "doctype", "docnum", "docdate", (F.col("amount") < 0).alias("is_credit"),
                F.abs("amount").cast("decimal(30,2)").alias("size"))
    )
    order = [F.col(c).asc_nulls_first() for c in ("docdate", "doctype", "docnum")]
    ends = running(documents, [*ACCOUNT, "is_credit"], order, sums={"end": F.col("size")})
    document = F.struct("doctype", "docnum", (F.col("end") - F.col("size")).alias("start"), "end")
    met = running(
        ends.select(*ACCOUNT, "is_credit", "end", document.alias("document")), ACCOUNT, [F.desc("end"), F.asc("is_credit")],
        latest={"credit": F.when(F.col("is_credit"), F.col("document")), "debit": F.when(~F.col("is_credit"), F.col("document"))})
    applied = F.least("credit.end", "debit.end") - F.greatest("credit.start", "debit.start")
    return met.where(F.col("credit").isNotNull() & F.col("debit").isNotNull() & (applied > 0)).select(
        *ACCOUNT, F.col("credit.doctype").alias("credit_doctype"), F.col("credit.docnum").alias("credit_docnum"),
        F.col("debit.doctype").alias("debit_doctype"), F.col("debit.docnum").alias("debit_docnum"),
        applied.cast("decimal(30,2)").alias("applied"))


def cash_forecast(open_items: DataFrame, closed_items: DataFrame, today: dt.date, weeks: int = 13,
                  least_closed: int = 20) -> DataFrame:
    """Expected receipts per company and currency for each of the next ``weeks`` weeks.

    How long items stay unpaid is estimated by the product-limit method, which also learns from items that are still
    open: on each day after the document date, a share of the items not yet paid by then is paid. Customers with
    ``least_closed`` closed items are judged by their own items, all others by those of the whole company.

    Items are first summed up by age, so a customer or company is no larger than its number of days.
    """
    ages = open_items.select("cmpcode", "custid", "doccurr", F.datediff(F.lit(today), "docdate").alias("day"),
                             F.lit(0).alias("closed"), F.lit(1).alias("open"), F.col("openval_doc").alias("amount"))
    delays = closed_items.select("cmpcode", "custid", F.datediff(F.to_date("cleardate"), "docdate").alias("day"),
                                 F.lit(1).alias("closed"), F.lit(0).alias("open"))
    days = cut_lineage(ages.unionByName(delays, allowMissingColumns=True).groupBy("cmpcode", "custid", "doccurr", "day").agg(
        F.sum("closed").alias("closed"), F.sum("open").alias("open"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(30,2)").alias("amount")))
    known = F.sum("closed").over(Window.partitionBy("cmpcode", "custid")) >= least_closed
    days = days.withColumn("pool", F.when(known, F.struct("custid")))  # null: the whole company

    pools = F.explode(F.when(F.col("pool").isNull(), F.array("pool")).otherwise(F.array("pool", F.lit(None))))
    by_day = days.select("cmpcode", pools.alias("pool"), "day", "closed", "open").groupBy("cmpcode", "pool", "day").agg(
        F.sum("closed").alias("closed"), F.sum("open").alias("open"))
    pool = Window.partitionBy("cmpcode", "pool")
    unpaid = F.sum(F.col("closed") + F.col("open")).over(pool.orderBy(F.desc("day"))) - F.col("open")
    stays = by_day.withColumn("stays", F.when(F.col("closed") > 0, 1 - F.col("closed") / unpaid).otherwise(1.0))
    left = [F.coalesce(F.product("stays").over(pool.orderBy("day").rangeBetween(Window.unboundedPreceding, 7 * week - 1)), F.lit(1.0))
            for week in range(weeks + 1)]
    chances = stays.select("cmpcode", "pool", "day", "open", F.array(*left).alias("left")).where("open > 0").select(
        F.col("cmpcode").alias("_cmpcode"), F.col("pool").alias("_pool"), F.col("day").alias("_day"),
        F.posexplode(F.transform(F.slice("left", 2, weeks), lambda x, i: (F.get("left", i) - x) / F.get("left", F.lit(0)))).alias("week", "chance"))

    same = (F.col("cmpcode") == F.col("_cmpcode")) & F.col("pool").eqNullSafe(F.col("_pool")) & (F.col("day") == F.col("_day"))
    return days.where("open > 0").join(chances, same).groupBy(
        "cmpcode", "doccurr", F.date_add(F.lit(today), F.col("week") * 7).alias("week_start")).agg(
        F.sum(F.col("amount").cast("double") * F.col("chance")).alias("expected"))
