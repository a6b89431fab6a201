"""Merge closed intervals into contiguous ranges (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: Column,
    sums: Sequence[str] = (),
    slot: Column | None = None,
) -> DataFrame:
    """Per key, merge intervals that start at most `gap` after an earlier one ends.

    The result contains the keys, `start`, `end` and the total of each column in `sums`.

    Intervals with the same start, or starting in the same `slot` (a time bucket no wider than
    `gap`), always merge, so they are pre-aggregated. Each key's window therefore sorts at most one
    row per bucket, regardless of how many intervals the key has.
    """
    aggregates = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sums),
    ]
    bucketed = intervals.withColumn("_slot", col(start) if slot is None else slot)
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.groupBy(*keys, "_slot")
        .agg(*aggregates)
        .withColumn(
            "_opens", when(col(start) - gap <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("_stretch", F.sum("_opens").over(running_window))
        .groupBy(*keys, "_stretch")
        .agg(*aggregates)
        .drop("_stretch")
    )
