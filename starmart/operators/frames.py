"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select` and `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}").lower() in existing_names:
        pass
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a lookup table from literals in the JVM, so that Spark can estimate its size."""
    records = (
        struct(
            *(lit(value).alias(name) for name, value in zip(columns, row, strict=True))
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def row_counts(
    tables: Mapping[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    row_markers = [
        table.select(lit(name).alias(name_column), lit(True).alias("_row"))
        for name, table in tables.items()
    ]
    names = literal_table(row_markers[0].sparkSession, [name_column], zip(tables))
    return (
        union_all([names, *row_markers])
        .groupBy(name_column)
        .agg(count("_row").alias(count_column))
    )
