"""Dimensional modelling: role-playing dimensions, weighted bridge tables and version keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    expr,
    row_number,
)

from starmart.operators.skew import join_group_aggregates


def select_referenced_members(
    dimension: DataFrame, key: str, df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the dimension members referenced by `df`, with `key` renamed to `foreign_key`."""
    return dimension.withColumnRenamed(key, foreign_key).join(
        df.select(foreign_key).distinct(), foreign_key, "left_semi"
    )


def join_role_playing_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a dimension once per role. `roles` maps each foreign key to a column prefix."""
    attributes = [column for column in dimension.columns if column != key]
    for foreign_key, prefix in roles.items():
        renamed = (col(attribute).alias(prefix + attribute) for attribute in attributes)
        role_dimension = dimension.select(col(key).alias(foreign_key), *renamed)
        df = df.join(role_dimension, foreign_key, how)
    return df


def join_any_key(
    df: DataFrame, foreign_keys: Sequence[str], dimension: DataFrame, key: str
) -> DataFrame:
    """Join each row to every dimension member matching any of its foreign keys, once per member.

    Equivalent to joining on `key = a OR key = b`, which Spark could only run as a nested loop join.
    """
    referenced_keys = explode(array_distinct(array(*foreign_keys)))
    return df.withColumn(key, referenced_keys).join(dimension, key)


def union_missing(base: DataFrame, extra: DataFrame, key: str) -> DataFrame:
    """Append the rows of `extra` whose key is not already in `base`."""
    missing = extra.join(base.select(key), key, "left_anti")
    return base.unionByName(missing, allowMissingColumns=True)


def bridge_summary(bridge: DataFrame, group_key: str, member_column: str) -> DataFrame:
    """Compute `weight_factor` and `member_list` for each group of a many-to-many bridge table.

    The weight is 1 / the group's row count, so measures joined through the bridge are not double
    counted. The list contains the non-null members, sorted by value and separated by underscores.
    """
    member_list = expr(
        f"listagg(`{member_column}`, '_') WITHIN GROUP (ORDER BY `{member_column}`)"
    )
    return bridge.groupBy(group_key).agg(
        (1 / count("*")).alias("weight_factor"), member_list.alias("member_list")
    )


def with_version_key(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Replace `key` with `<key>_<n>`, where n ranks the key's distinct dates, nulls last.

    Only the distinct dates are sorted, so the window is unaffected by how many rows share a key.
    """
    date_window = Window.partitionBy("_key").orderBy(col("_date").asc_nulls_last())
    dates = df.select(
        col(key).alias("_key"), col(date_column).alias("_date")
    ).distinct()
    versions = dates.withColumn("_version", row_number().over(date_window))
    join_condition = col(key).eqNullSafe(col("_key")) & col(date_column).eqNullSafe(
        col("_date")
    )
    return (
        join_group_aggregates(df, versions, join_condition)
        .withColumn(key, concat_ws("_", key, "_version"))
        .select(df.columns)
    )
