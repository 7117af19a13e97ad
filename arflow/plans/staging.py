"""Typed staging of raw ledger lines with quarantine of lines that cannot be staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.schemas import SOURCE_SCHEMAS
from arflow.sources.tables import conform

STAGED_COLUMNS = [
    "cmpcode", "doccode", "docnum", "doclinenum", "el1", "el5", "matchlevel", "statpay",
    "valuedoc", "valuehome", "valuedual", "ref1", "ref2", "ref3", "ref4", "ref5", "ref6", "descr", "moddate",
    "docdate", "inpdate", "curdoc", "status",
]


def ingest_ledger_lines(lines: DataFrame, heads: DataFrame) -> dict[str, DataFrame]:
    """Stage lines that have exactly one header and a numeric document number.

    Header matching trims cmpcode, doccode and docnum on both sides. Each other line goes to the
    quarantine with reason 'no_header', 'many_headers' or 'bad_docnum' (first failing).

    Each result is a join of its own: the quarantine's needs only the keys of the lines, which costs less than writing all
    lines once more for both. The headers, one row per key, are the hashed side, so that the wide lines aren't sorted.
    """
    header_stats = heads.groupBy(
        F.trim("cmpcode").alias("_k_cmp"), F.trim("doccode").alias("_k_code"), F.trim("docnum").alias("_k_num")
    ).agg(
        F.count("*").alias("_headers"),
        F.any_value("docdate").alias("docdate"),
        F.any_value("inpdate").alias("inpdate"),
        F.any_value(F.trim("curdoc")).alias("curdoc"),
        F.any_value("status").alias("status"),
    )
    joined = conform(lines, SOURCE_SCHEMAS["ledger_line"]).join(
        header_stats.hint("shuffle_hash"),
        (F.col("cmpcode") == F.col("_k_cmp")) & (F.col("doccode") == F.col("_k_code")) & (F.col("docnum") == F.col("_k_num")), "left")
    number = F.when(F.col("docnum").rlike("^[0-9]+$"), F.col("docnum").try_cast("bigint"))
    reason = (
        F.when(F.col("_headers").isNull(), F.lit("no_header"))
        .when(F.col("_headers") > 1, F.lit("many_headers"))
        .when(number.isNull(), F.lit("bad_docnum"))
    )
    good = joined.filter(reason.isNull()).withColumn("docnum", number).select(*STAGED_COLUMNS)
    bad = joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "cmpcode", "doccode", "docnum", "doclinenum", "reason"
    )
    return {"good": good, "quarantine": bad}
