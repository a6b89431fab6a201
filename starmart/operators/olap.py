"""Cubes and rollups of additive measures.

Spark replicates every input row once per grouping set. These operators pre-aggregate at the finest
grain, so only that much smaller result is replicated. Averages are derived from sums afterwards.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
)

from starmart.operators.frames import alias_columns

SUBTOTAL_MASK = "subtotal_mask"


def cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute sums and counts for every combination of `dimensions`, per `within` group.

    `subtotal_mask` has a bit set for each subtotalled dimension, with the first dimension as the
    most significant bit. It distinguishes subtotals from groups whose value is actually null.
    """
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [*within, *subset]
        for size in sizes
        for subset in combinations(dimensions, size)
    ]
    return _aggregate_grouping_sets(df, [*within, *dimensions], grouping_sets, measures)


def rollup(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate like `cube`, but over a hierarchy, rolling up dimensions from last to first."""
    grouping_sets = [
        [*within, *dimensions[:size]] for size in range(len(dimensions) + 1)
    ]
    return _aggregate_grouping_sets(df, [*within, *dimensions], grouping_sets, measures)


def explode_cube_cells(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row once per cube cell it contributes to, for non-additive measures.

    Unlike Spark's grouping sets, this preserves the partitioning of `df`.
    """
    masks = explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
    masked_columns = {
        name: when(~_is_subtotal(name, dimensions), col(name)) for name in dimensions
    }
    return df.withColumn(SUBTOTAL_MASK, masks).withColumns(masked_columns)


def label_subtotals(cells: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Cast each dimension to string, using its label in subtotal rows. Actual nulls are preserved.

    `labels` must list every dimension of the cube or rollup, in the original order.
    """
    labelled_columns = {
        name: when(_is_subtotal(name, [*labels]), label).otherwise(
            col(name).cast("string")
        )
        for name, label in labels.items()
    }
    return cells.withColumns(labelled_columns)


def _is_subtotal(dimension: str, dimensions: Sequence[str]) -> Column:
    bit = len(dimensions) - 1 - dimensions.index(dimension)
    return bit_get(SUBTOTAL_MASK, lit(bit)) == 1


def _aggregate_grouping_sets(
    df: DataFrame,
    keys: list[str],
    grouping_sets: list[list[str]],
    measures: Mapping[str, Column],
) -> DataFrame:
    pre_aggregated = df.groupBy(*keys).agg(*alias_columns(**measures))
    return pre_aggregated.groupingSets(grouping_sets, *keys).agg(
        grouping_id().cast("int").alias(SUBTOTAL_MASK),
        *(F.sum(measure).alias(measure) for measure in measures),
    )
