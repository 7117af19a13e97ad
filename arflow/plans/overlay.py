"""The delivered overlay file: typed customer rows, and a quarantine for the records that can't be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arflow.operators.relational import split
from arflow.plans.exports import OVERLAY_FILE
from arflow.schemas import CUSTOMER_SCHEMA
from arflow.session import cut_lineage
from arflow.sources.store import TableStore
from arflow.sources.text import read_delimited_text


def fits(text: Column, kind: T.DataType) -> Column:
    """Whether a number keeps its exact value in the type; an empty field does."""
    exact = text.try_cast("decimal(38,10)")
    return (text == "") | F.coalesce(text.try_cast(kind).cast("decimal(38,10)") == exact, F.lit(False))


def read_overlay_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Customer rows of an overlay file, and its other records with the ``reason`` why they were left out.

    A record needs the right number of fields, an id that no other record has, and numbers that fit their columns.
    Dates that the file doesn't carry are NULL, as are empty fields.
    """
    records = cut_lineage(read_delimited_text(spark, path, OVERLAY_FILE, broken="record"))  # only whole rows tell broken ones
    repeated = records.where("custid <> ''").groupBy("custid").agg(F.count("*").alias("copies")).where("copies > 1")
    types = {f.name: f.dataType for f in CUSTOMER_SCHEMA.fields}
    numbers = [F.when(~fits(F.col(name), types[name]), name) for name, kind in OVERLAY_FILE.columns if kind != "string"]
    tagged = records.join(repeated, "custid", "left").withColumn(
        "reason",
        F.when(F.col("record").isNotNull(), "wrong number of fields")
        .when(F.coalesce("custid", F.lit("")) == "", "no custid")
        .when(F.col("copies").isNotNull(), "repeated custid")
        .otherwise(F.concat(F.lit("number out of range: "), F.coalesce(*numbers))))
    good, bad = split(tagged, F.col("reason").isNull())
    fields = {name for name, _ in OVERLAY_FILE.columns}
    typed = [(F.when(F.col(f.name) != "", F.col(f.name)).try_cast(f.dataType) if f.name in fields
              else F.lit(None).cast(f.dataType)).alias(f.name) for f in CUSTOMER_SCHEMA.fields]
    return good.select(*typed), bad.select(*OVERLAY_FILE.names, "record", "reason")


def ingest_overlay_file(store: TableStore, path: str) -> DataFrame:
    """Replace the overlay staging table, and its quarantine, by the records of a delivered file."""
    good, bad = read_overlay_file(store.spark, path)
    store.write("overlay_quarantine", bad)
    return store.write("overlay_staging", good)
