"""Structured Streaming versions of the incremental loads.

Each stream reads new source files as they arrive (``readStream`` over a folder), keeps its
progress in a checkpoint folder so that a restart resumes from the last committed batch, and
applies every micro-batch to versioned tables with ``foreachBatch``. Batch application is
idempotent, so a batch replayed after a failure leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arflow.schemas import SOURCE_SCHEMAS


def source_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None,
                  glob: str | None = None) -> DataFrame:
    """New parquet files of one source table in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk) unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key, ""):
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
