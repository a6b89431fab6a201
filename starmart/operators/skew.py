"""Data skew handling that prevents hot keys from overloading a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count

from starmart.storage.scratch import materialize_and_measure
from starmart.storage.sizing import bounded_tasks, estimate_scan_tasks

HOT_KEY_ROWS_SETTING = "spark.starmart.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000


def find_hot_keys(
    df: DataFrame, key: str, copies: str | None = None
) -> DataFrame | None:
    """Return the `key` values with at least `spark.starmart.hotKeyRows` rows, or None if none exist.

    This should only affect a caller's choice of plan, never its result. For pre-aggregated input,
    `copies` names the column holding the number of source rows that each row represents.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    row_count = F.sum(copies) if copies else count("*")
    key_counts = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(row_count.alias("_size"))
    )
    hot_keys = key_counts.filter(col("_size") >= threshold).select(key)
    with bounded_tasks(df):
        hot_keys, hot_key_count = materialize_and_measure(
            hot_keys, "hot-keys", count("*")
        )
    return hot_keys if hot_key_count else None


def apply_with_skew_handling(
    df: DataFrame,
    hot_keys: DataFrame | None,
    default_transform: Callable[[DataFrame], DataFrame],
    skew_transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `skew_transform` to hot keys and the cheaper, equivalent `default_transform` to the rest."""
    if hot_keys is None:
        return default_transform(df)
    regular_df, skewed_df = split_by_hot_keys(df, hot_keys)
    return default_transform(regular_df).unionByName(skew_transform(skewed_df))


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows without a hot key and rows with one, in that order."""
    regular_df, skewed_df = (
        df.join(hot_keys, hot_keys.columns, how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    return regular_df, skewed_df


def repartition_for_fanout(
    df: DataFrame, *keys: str, growth: int | None = None
) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions before a step that multiplies the rows.

    Adaptive query execution sizes partitions by their input and would otherwise coalesce them to
    only a few. If the fan-out factor `growth` is given, there are at least that many partitions per
    input scan task.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        (
            max(shuffle_partitions, estimate_scan_tasks(df) * growth)
            if growth
            else shuffle_partitions
        ),
        *keys,
    )


def regrouping_key(key: str) -> Column:
    """Return a one-to-one substitute for an integer join key, for grouping right after the join.

    Grouping by the key itself would reuse the join's partitioning, which prevents Spark from
    splitting skewed partitions in that join.
    """
    return bitwise_not(key).alias(key)


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group's aggregates, as an alternative to a window over each group.

    Adaptive query execution splits a skewed join only if both sides are shuffled for that join. An
    aggregate is already partitioned by the key, so the rebalance hint is needed to force a shuffle.
    """
    return df.join(aggregates.hint("rebalance"), on, how)
