"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from starmart.functions.numbers import magnitude_slot
from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_running_totals
from starmart.operators.skew import join_group_aggregates, apply_with_skew_handling


def with_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: Mapping[str, Fraction],
    hot: DataFrame | None,
) -> DataFrame:
    """Add `group_size` and the group's quantiles of the non-null `value` column to each row.

    Quantile q is the value at ascending position ceil(q * group_size). Groups whose key is in `hot`
    are pre-aggregated to counts per value and sorted in range buckets, not by one task per group.
    """
    position = col("_position").cast("long")
    group_size = col("group_size")
    quantile_exprs = {
        name: F.min(
            when(position * q.denominator >= group_size * q.numerator, col(value))
        )
        for name, q in quantiles.items()
    }

    def compute_with_window(groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(value)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            groups.withColumn("_position", row_number().over(window))
            .withColumn("group_size", count("*").over(full_window))
            .withColumns(
                {name: expr.over(full_window) for name, expr in quantile_exprs.items()}
            )
            .drop("_position")
        )

    def compute_with_buckets(groups: DataFrame) -> DataFrame:
        counts = groups.groupBy(key, value).count()
        sizes = counts.groupBy(key).agg(F.sum("count").alias("group_size"))
        positions = with_running_totals(
            counts,
            {"_position": col("count")},
            [value],
            magnitude_slot(col(value)),
            [key],
        )
        group_quantiles = (
            join_group_aggregates(positions, sizes, key)
            .groupBy(key, group_size)
            .agg(*alias_columns(**quantile_exprs))
        )
        return join_group_aggregates(groups, group_quantiles, key)

    return apply_with_skew_handling(df, hot, compute_with_window, compute_with_buckets)
