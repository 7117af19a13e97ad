"""A folder of versioned tables whose replacement is atomic.

Parquet has no transactions, so a table is a folder of versions: every write goes to a new
version folder and is visible only once Spark has committed it (its ``_SUCCESS`` marker exists).
Readers take the newest committed version, so a failed or half-written replacement is never
read and a job never overwrites the path it is reading from.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arflow.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


class TableStore:
    """Versioned tables under ``root``; ``write`` replaces a table atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> "TableStore":
        """A new, empty store in the session's shared working folder."""
        return cls(spark, work_dir(spark, name))

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        base = self._table_dir(name)
        for version in reversed(list_children(self.spark, base)):
            if version.startswith("v=") and path_exists(self.spark, f"{base}/{version}/_SUCCESS"):
                return f"{base}/{version}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version; an empty table of ``schema`` when there is none."""
        path = self.current_version(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of ``name`` and return a DataFrame reading it back."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path) if not partition_by else self.read(name)

    def tables(self) -> list[str]:
        """Names of the tables that have a committed version."""
        return [n for n in list_children(self.spark, self.root) if self.exists(n)]


class Release:
    """Several masters of a store that change together.

    A small record names the version of each master and the time of the run that made them. It is written
    last, so a run that fails between two masters changes nothing that readers of the release see.
    """

    RECORD = T.StructType([
        T.StructField("master", T.StringType()), T.StructField("path", T.StringType()),
        T.StructField("run", T.TimestampNTZType()),
    ])

    def __init__(self, store: TableStore, name: str = "release"):
        self.store = store
        self.name = name

    def _record(self) -> list:
        return self.store.read(self.name, self.RECORD).collect()  # one row per master

    def last_run(self) -> dt.datetime | None:
        """The time of the last run whose masters were all written."""
        return max((r["run"] for r in self._record()), default=None)

    def read(self, master: str, schema: T.StructType) -> DataFrame:
        for r in self._record():
            if r["master"] == master:
                return self.store.spark.read.schema(schema).parquet(r["path"])
        return self.store.spark.createDataFrame([], schema)

    def publish(self, masters: dict[str, DataFrame], run: dt.datetime) -> dict[str, DataFrame]:
        """Write a new version of every master, then the record; masters not given keep their version."""
        written = {name: self.store.write(name, rows) for name, rows in masters.items()}
        paths = {r["master"]: r["path"] for r in self._record()} | {name: self.store.current_version(name) for name in masters}
        rows = [(name, path, run) for name, path in paths.items()]
        self.store.write(self.name, self.store.spark.createDataFrame(rows, self.RECORD).coalesce(1))
        return written
