"""Ranking and window functions over aggregated rows. For arbitrarily large groups, see `sequences`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dense_rank, desc_nulls_first, rank


def _descending_window(measure: Column | str, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(desc_nulls_first(measure))


def dense_rank_within(measure: Column | str, within: Sequence[str]) -> Column:
    """Return the dense rank within each group by `measure`, descending with nulls first."""
    return dense_rank().over(_descending_window(measure, within))


def top_k_with_ties(
    df: DataFrame,
    measure: Column | str,
    k: int,
    rank_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top `k` rows and their ties by `measure`, descending with nulls first.

    Spark applies the limit in each input partition before the shuffle, so groups can be very large.
    """
    ranked = df.withColumn(
        rank_column, rank().over(_descending_window(measure, within))
    )
    return ranked.filter(col(rank_column) <= k)


def running_total(
    measure: Column | str, order: str, within: Sequence[Column | str] = ()
) -> Column:
    """Return the sum of `measure` over the current row and all preceding rows."""
    running_window = (
        Window.partitionBy(*within)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(measure).over(running_window)


def moving_average(
    measure: Column | str,
    order: str,
    window_size: int,
    within: Sequence[Column | str] = (),
) -> Column:
    """Return the mean of `measure` over the last `window_size` rows, including the current row."""
    return avg(measure).over(
        Window.partitionBy(*within).orderBy(order).rowsBetween(1 - window_size, 0)
    )
