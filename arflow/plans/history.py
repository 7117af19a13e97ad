"""Validity intervals of customer attributes, built from dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(snapshots: DataFrame, key: str = "custid", day: str = "snapshot_date") -> DataFrame:
    """One row per ``key`` and unbroken run of snapshot days with equal values, NULL equal to NULL.

    ``valid_from`` is the run's first day, ``valid_to`` the next snapshot day after it, NULL if the run reaches the
    last snapshot. A customer that leaves and returns, or takes back earlier values, starts a new run. A window
    holds one customer's snapshots, of which there is one per snapshot day.
    """
    days = snapshots.select(day).distinct()
    following = F.lead(day).over(Window.orderBy(day))  # as few rows as there are snapshots
    calendar = days.select(F.col(day).alias("_day"), following.alias("_next"))
    values = F.struct(*(c for c in snapshots.columns if c not in (key, day)))
    dated = snapshots.join(F.broadcast(calendar), F.col(day) == F.col("_day")).withColumn("_values", values)
    by_key = Window.partitionBy(key).orderBy(day)
    goes_on = (F.lag("_next").over(by_key) == F.col(day)) & F.lag("_values").over(by_key).eqNullSafe(F.col("_values"))
    runs = dated.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(by_key))
    return runs.groupBy(key, "_run").agg(
        F.min(day).alias("valid_from"), F.max_by(F.struct("_next"), day).alias("_last"), F.min_by("_values", day).alias("_values"),
    ).select(key, "valid_from", F.col("_last._next").alias("valid_to"), "_values.*")
