"""Ordered computations over groups too large for a single task.

A window sorts each group in a single task. Here the caller splits the sort order into range buckets
using `slice_of`, an expression that must be non-decreasing in that order. Buckets are sorted
independently, and only one summary row per bucket passes through a window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from starmart.functions.numbers import long_array_literal, magnitude_slot
from starmart.operators.frames import alias_columns, union_all, unique_column_name
from starmart.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers by `order`, and return the result and its row count.

    Rows are range-partitioned and sorted within partitions, and ties may span several partitions.
    The sorted rows are materialized, so row numbers are stable across reads.
    """
    id_column = unique_column_name(df, f"{name}_in_task")
    partitioned = df.withColumn(id_column, spark_partition_id()).repartitionByRange(
        *order, id_column
    )
    indexed = partitioned.sortWithinPartitions(*order).withColumn(
        id_column, monotonically_increasing_id()
    )
    materialized = materialize(indexed, "numbered-rows")
    partition_id = shiftright(id_column, _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    row_number = long_array_literal(offsets)[partition_id] + col(id_column) % (
        1 << _ROW_BITS
    )
    return materialized.withColumn(name, row_number).drop(id_column), offsets[-1]


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[Column | str],
    slice_of: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total for each entry in `totals`, including the current row and its ties.

    The total of all preceding buckets is prepended to each bucket as an extra row, so the input
    rows are shuffled once and never joined.
    """
    bucketed = df.withColumns({**totals, "_slice": slice_of, "_own": lit(True)})
    bucket_window = Window.partitionBy(*within).orderBy("_slice")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*within, "_slice")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(preceding_window) for name in totals})
        .withColumn("_own", lit(False))
    )
    running_window = Window.partitionBy(*within, "_slice").orderBy("_own", *order)
    return (
        union_all([bucketed, offsets])
        .withColumns({name: F.sum(name).over(running_window) for name in totals})
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_global_rank(
    df: DataFrame, value: str, rank: str, cumulative: str
) -> DataFrame:
    """Rank all rows by a non-null `value`, descending, and add its cumulative sum including ties."""
    ties = df.groupBy(value).agg(
        *alias_columns(_tied=count("*"), _tied_sum=F.sum(value))
    )
    totals = {"_at_least": col("_tied"), cumulative: col("_tied_sum")}
    ranked = with_running_totals(
        ties, totals, [desc(value)], magnitude_slot(-col(value))
    )
    ranks = ranked.select(
        value, (col("_at_least") - col("_tied") + 1).alias(rank), cumulative
    )
    return df.join(ranks, value).select(*df.columns, rank, cumulative)


def with_run_numbers(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    run_column: str,
    slice_of: Column | None = None,
) -> DataFrame:
    """Number each key's runs of consecutive rows, starting at 1. `order` must have no ties.

    `is_same_run(previous, current)` receives two adjacent rows as structs and returns whether
    they belong to the same run. Without `slice_of`, each key is sorted by a single task.
    """
    current_row = struct(
        *order, *(name for name in df.columns if name not in (key, *order))
    )

    def flag_same_run(previous: Column, current: Column) -> Column:
        return when(is_same_run(previous, current), 1).otherwise(0)

    def number_runs(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            input_df.withColumn("_previous", lag(current_row).over(window))
            .withColumn(
                run_column,
                F.sum(1 - flag_same_run(col("_previous"), current_row)).over(
                    running_window
                ),
            )
            .drop("_previous")
        )

    if slice_of is None:
        return number_runs(df, key)

    local_runs = number_runs(df.withColumn("_slice", slice_of), key, "_slice")
    bucket_window = Window.partitionBy(key).orderBy("_slice")
    new_runs = col("_runs") - flag_same_run(col("_previous"), col("_first"))
    offsets = (
        local_runs.groupBy(key, "_slice")
        .agg(
            *alias_columns(
                _first=F.min(current_row),
                _last=F.max(current_row),
                _runs=F.max(run_column),
            )
        )
        .withColumn("_previous", lag("_last").over(bucket_window))
        .select(
            key,
            "_slice",
            (F.sum(new_runs).over(bucket_window) - col("_runs")).alias("_offset"),
        )
    )
    return local_runs.join(offsets, [key, "_slice"]).select(
        *df.columns, (col(run_column) + col("_offset")).alias(run_column)
    )
