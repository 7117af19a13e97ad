"""Row routing helpers: two-way splits, multi-way switches on a value and a first sieve before a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``cond`` is true, all other rows); a NULL condition counts as false."""
    hit = F.coalesce(cond, F.lit(False))
    return df.filter(hit), df.filter(~hit)


def route(df: DataFrame, column: str | Column, cases: Sequence[object]) -> dict[object, DataFrame]:
    """One DataFrame per case value, plus ``None`` for the rows matching no case (NULL included)."""
    c = F.col(column) if isinstance(column, str) else column
    out: dict[object, DataFrame] = {case: df.filter(c == F.lit(case)) for case in cases}
    out[None] = df.filter(~F.coalesce(c.isin(list(cases)), F.lit(False)))
    return out


SIEVE_BITS = 1 << 25


def likely_in_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` without most of the rows whose key is not in ``keys_df``; every row whose key is there stays.

    One bit per hashed key, NULL parts included, tells which rows can go. However many keys there are, all bits together
    take only some MB, so they are broadcast. An exact join that follows then has few rows to move.
    """
    bit = F.xxhash64(*keys).bitwiseAND(SIEVE_BITS - 1)
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")
    masks = keys_df.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), place).alias("_mask"))
    masks = masks.groupBy("_word").agg(F.bit_or("_mask").alias("_mask"))
    found = df.withColumn("_at", word).join(F.broadcast(masks), F.col("_at") == F.col("_word"))
    return found.filter(F.getbit("_mask", place) == 1).select(*df.columns)
