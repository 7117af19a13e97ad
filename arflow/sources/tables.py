"""Typed access to the source tables and ingestion of foreign result sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arflow.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy, typed handles on the source tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.base_dir, name)
        raise AttributeError(name)


def conform(df: DataFrame, schema: T.StructType, trim_strings: bool = True) -> DataFrame:
    """Fit a foreign result set to ``schema``.

    Columns are matched by name (case-insensitively), unknown ones dropped, missing ones filled
    with NULL; strings are trimmed and every value is converted with ``try_cast`` so that a bad
    value becomes NULL instead of failing the job.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(source)
        if trim_strings and isinstance(df.schema[source].dataType, T.StringType):
            c = F.trim(c)
        out.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_id_list(spark: SparkSession, path: str, column: str = "custid") -> DataFrame:
    """A one-column list of ids from a text file, trimmed, blank lines skipped."""
    ids = spark.read.text(path).select(F.trim("value").alias(column))
    return ids.filter(F.col(column) != "")


def read_table(spark: SparkSession, source: str, table: str | None = None, query: str | None = None,
               options: dict[str, str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Scan a table or query from a JDBC database or a Parquet path.

    For ``jdbc:`` URLs, ``options`` may carry ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so that the scan is split across tasks, and ``fetchsize``. A query's parameters
    are bound by the database, never pasted into the text. Parquet paths are read with ``schema``
    when given, so nothing is inferred.
    """
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source)
        if query is not None:
            reader = reader.option("query", query)
        else:
            reader = reader.option("dbtable", table)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load()
        return conform(df, schema) if schema is not None else df
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(source)
