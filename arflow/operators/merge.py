"""Table maintenance as pure functions ``(target, source) -> new target``.

Parquet tables have no MERGE, so each maintenance step returns the new table and the caller
writes it to a new location (see ``arflow.sources.store``). All merges are keyed joins that
shuffle once on the business key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arflow.functions.dates import timestamp


def _now(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else timestamp(now)


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Join condition on business keys where NULL equals NULL (a key part may be missing)."""
    return [left[k].eqNullSafe(right[k]) for k in keys]


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str], keep: bool) -> DataFrame:
    """Rows of ``df`` whose key is (``keep``) or is not in ``keys_df``, NULL key parts included."""
    k = keys_df.select(*keys)
    return df.join(k, key_match(df, k, keys), "left_semi" if keep else "left_anti")


def stamp(df: DataFrame, now: dt.datetime | Column, column: str = "lastmod") -> DataFrame:
    """Set the audit timestamp column."""
    return df.withColumn(column, _now(now))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (a total order makes the choice deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], now: dt.datetime | Column,
           update_cols: Sequence[str] | None = None, stamp_col: str | None = "lastmod") -> DataFrame:
    """Insert missing keys and update matched ones.

    With ``update_cols`` None every column of a matched row comes from ``source``; otherwise only
    the listed columns do and the others keep the target's values. Touched rows get ``now``.
    """
    columns = target.columns
    incoming = source if stamp_col is None else stamp(source, now, stamp_col)
    if update_cols is None:
        kept = filter_by_keys(target, source, keys, keep=False)
        return kept.unionByName(incoming.select(*columns))
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = incoming.withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, list(keys), "full_outer")
    matched = F.col("_in_source").isNotNull()
    changing = set(update_cols) | ({stamp_col} if stamp_col else set())
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in changing:
            out.append(F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            in_target = F.col("_in_target").isNotNull()
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str], now: dt.datetime | Column,
               order: Sequence[Column | str] = (), stamp_col: str | None = "lastmod") -> DataFrame:
    """Insert-only merge: keys already in ``target`` never change; the first source row per key wins."""
    columns = target.columns
    candidates = first_per_key(source, keys, list(order) or list(keys)) if order else source
    fresh = filter_by_keys(candidates, target, keys, keep=False)
    if stamp_col is not None:
        fresh = stamp(fresh, now, stamp_col)
    return target.unionByName(fresh.select(*columns))


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[Column] | Sequence[str],
                   assignments: Mapping[str, Column], guard: Column | None = None) -> DataFrame:
    """Update target columns from a source that has at most one row per key; never insert.

    ``source`` columns are referenced as ``s.<name>`` and target ones as ``t.<name>`` inside
    ``assignments`` and ``guard``.
    """
    t = target.alias("t")
    s = source.withColumn("_matched", F.lit(True)).alias("s")
    if keys and isinstance(keys[0], str):
        cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    else:
        cond = list(keys)
    joined = t.join(s, cond, "left")
    hit = F.col("_matched").isNotNull()
    if guard is not None:
        hit = hit & F.coalesce(guard, F.lit(False))
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(hit, assignments[c]).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def rows_differ(columns: Sequence[str], left: str, right: str) -> Column:
    """True when any column differs between two aliases, NULL equal to NULL."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    result = diffs[0]
    for d in diffs[1:]:
        result = result | d
    return result


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Flag each key as 'new', 'changed', 'identical' or 'deleted'.

    The output carries the new row's values, or the old row's for deleted keys, plus ``flag``.
    """
    o = old.select(*keys, *values).withColumn("_in_old", F.lit(True)).alias("o")
    n = new.select(*keys, *values).withColumn("_in_new", F.lit(True)).alias("n")
    joined = o.join(n, list(keys), "full_outer")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    flag = (
        F.when(~in_old, F.lit("new"))
        .when(~in_new, F.lit("deleted"))
        .when(rows_differ(values, "o", "n"), F.lit("changed"))
        .otherwise(F.lit("identical"))
    )
    picked = [F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in values]
    return joined.select(*keys, flag.alias("flag"), *picked)


def validation_reasons(df: DataFrame, keys: Sequence[str], not_null: Sequence[str],
                       widths: Mapping[str, int]) -> DataFrame:
    """``df`` with ``reason``: NULL for a good row, else the first failing rule by name.

    Every copy of a repeated key fails 'duplicate_key'; the rules are tried in alphabetical
    order ('duplicate_key', 'not_null', 'too_long').
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    null_hit = F.lit(False)
    for c in not_null:
        null_hit = null_hit | F.col(c).isNull()
    long_hit = F.lit(False)
    for c, width in widths.items():
        long_hit = long_hit | F.coalesce(F.length(F.col(c)) > width, F.lit(False))
    reason = (
        F.when(F.col("_copies") > 1, F.lit("duplicate_key"))
        .when(null_hit, F.lit("not_null"))
        .when(long_hit, F.lit("too_long"))
    )
    return df.withColumn("_copies", copies).withColumn("reason", reason).drop("_copies")


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) rows of a DataFrame tagged by ``validation_reasons``."""
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def validate(df: DataFrame, keys: Sequence[str], not_null: Sequence[str],
             widths: Mapping[str, int]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad) by key, NOT NULL and width rules (see ``validation_reasons``)."""
    return split_valid(validation_reasons(df, keys, not_null, widths))


def retain(df: DataFrame, column: str, cutoff: dt.datetime | dt.date | Column) -> DataFrame:
    """Keep rows whose ``column`` is NULL or not before ``cutoff``."""
    bound = cutoff if isinstance(cutoff, Column) else timestamp(cutoff)
    return df.filter(F.coalesce(F.col(column) >= bound, F.lit(True)))
