"""Column profiling: null counts, distinct counts, negative values and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import NumericType

from starmart.functions.numbers import coalesce_zero
from starmart.operators.frames import literal_table, alias_columns, union_all
from starmart.sources.tables import read_source
from starmart.storage.sizing import materialize_if_large

LARGE_SOURCES = (
    "ticket_transactions",
    "membershipjoinrecords",
    "passengers",
    "flights",
    "routes",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, scanning each column once.

    `top_count` is the row count of the most frequent value. `negative_count` is null for
    non-numeric columns.
    """
    columns = df.columns
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

    # Each task counts the values of a single column. The union fills the other columns with nulls.
    value_counts = union_all(
        df.groupBy(name).agg(*alias_columns(_position=lit(position), _rows=count("*")))
        for position, name in enumerate(columns)
    )
    row_count = col("_rows")
    non_null_count = coalesce(
        *(when(col(name).isNotNull(), row_count) for name in columns)
    )
    negative_count = coalesce(
        *(when(col(name) < 0, row_count) for name in numeric_columns), lit(0)
    )
    statistics = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(non_null_count.isNull(), row_count)),
        "distinct_count": count(non_null_count),
        "top_count": F.max(non_null_count),
        "negative_count": F.sum(negative_count),
    }
    column_metadata = literal_table(
        df.sparkSession,
        ["_position", "column_name", "_numeric"],
        (
            (position, name, name in numeric_columns)
            for position, name in enumerate(columns)
        ),
    )
    return (
        column_metadata.join(
            value_counts.groupBy("_position").agg(*alias_columns(**statistics)),
            "_position",
            "left",
        )
        .withColumns({name: coalesce_zero(name, "long") for name in statistics})
        .withColumn("negative_count", when(col("_numeric"), col("negative_count")))
        .select("column_name", *statistics)
    )


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five large source tables."""
    profiles = union_all(
        profile_columns(read_source(spark, source_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in LARGE_SOURCES
    )
    return materialize_if_large(profiles, "column-profiles")
