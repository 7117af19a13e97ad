"""Running values over sorted groups that may be larger than one task can hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arflow.session import cut_lineage


def running(rows: DataFrame, group: list[str], order: list[Column], sums: dict[str, Column] | None = None,
            latest: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with values over each row and those before it in its group (NULL keys form groups too).

    ``sums`` are running totals, NULL counting as 0; ``latest`` holds the last value that isn't NULL. ``order``
    must tell all rows of a group apart, or the values among equal rows are arbitrary.

    Rows are sorted over the whole cluster, so a hot group spreads over many tasks. Each part computes its own
    values; what the parts before it leave is then added. Only groups that cross a border between parts need
    that, so the table of these carries has fewer rows than there are parts and is safe to broadcast.
    """
    sums, latest = sums or {}, latest or {}
    spread = rows.repartitionByRange(*(F.col(c) for c in group), *order).withColumn("_part", F.spark_partition_id())
    window = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = cut_lineage(spread.withColumns(
        {name: F.sum(F.coalesce(c, F.lit(0))).over(window) for name, c in sums.items()}
        | {name: F.last(c, ignorenulls=True).over(window) for name, c in latest.items()}
        | {"_rows": F.count(F.lit(1)).over(window)}))

    names = [*sums, *latest]
    ends = parts.groupBy(*group, "_part").agg(F.max_by(F.struct(*names), "_rows").alias("end"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carries = ends.select(
        *(F.col(c).alias(f"_{c}") for c in [*group, "_part"]), F.count(F.lit(1)).over(before).alias("_earlier"),
        *(F.sum(f"end.{name}").over(before).alias(f"_{name}") for name in sums),
        *(F.last(f"end.{name}", ignorenulls=True).over(before).alias(f"_{name}") for name in latest),
    ).where("_earlier > 0")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "_part"]))
    return parts.join(F.broadcast(carries), same, "left").select(
        *rows.columns,
        *((F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0))).alias(name) for name in sums),
        *(F.coalesce(name, f"_{name}").alias(name) for name in latest))
