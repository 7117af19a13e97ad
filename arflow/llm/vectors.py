"""Tables of vectors in one form, and searches that meet every block of queries with every block of candidates."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",),
                   length: int | None = None) -> DataFrame:
    """The ``keep`` columns and ``vector`` as doubles, without rows that have null or non-finite entries or no vector.

    All vectors get one length, by default the longest one's: zeros fill up shorter ones.
    """
    whole = rows.select(*(rows[c] for c in keep), rows[vector].cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))  # NaN is above infinity
    if length is None:
        length = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), length)), 1, length)
    return whole.withColumn("vector", F.when(F.size("vector") == length, F.col("vector")).otherwise(filled))


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def search_blocks(queries: DataFrame, candidates: DataFrame, schema: str,
                  search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  query_key: str = "query_id", key: str = "vec_id", size: int = 8192) -> DataFrame:
    """``search(queries, candidates)`` on every pair of a block of queries and a block of candidates.

    Blocks are dealt by a hash of the key, which must be unique, and hold about ``size`` rows; a task has one
    block of either side in memory. Rows are copied once for each block that they meet; pairs never are rows.
    """
    across = -(-queries.count() // size) or 1
    down = -(-candidates.count() // size) or 1
    asked = queries.withColumn("column", block_of(query_key, across)).withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    held = candidates.withColumn("row", block_of(key, down)).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=[part.split()[0] for part in schema.split(", ")])
        return search(left, right)

    return asked.groupBy("row", "column").cogroup(held.groupBy("row", "column")).applyInPandas(meet, schema)
