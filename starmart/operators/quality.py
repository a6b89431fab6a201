"""Data quality checks and cleaning operations that follow SQL null semantics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from starmart.operators.sieve import split_by_keys
from starmart.operators.skew import join_group_aggregates


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop matching rows. As with SQL DELETE, rows where `condition` is false or null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def fill_default(df: DataFrame, column: str, default: object) -> DataFrame:
    """Replace nulls in `column` with `default`."""
    return df.withColumn(column, coalesce(column, lit(default)))


def append_default_member(df: DataFrame, member: Mapping[str, object]) -> DataFrame:
    """Append a row for defaulted foreign keys to reference. Columns not in `member` are null."""
    values = (lit(member.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema)
    return df.union(df.sparkSession.range(1, numPartitions=1).select(*values))


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], counted: str
) -> DataFrame:
    """Return `keys` and `<counted>_count` for groups with multiple non-null `counted` values."""
    count_column = f"{counted}_count"
    return (
        df.groupBy(*keys)
        .agg(count(counted).alias(count_column))
        .filter(col(count_column) > 1)
    )


def find_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the child rows for which `foreign_key NOT IN (SELECT key FROM parent)` is true.

    If the parent is empty, every row is an orphan. Otherwise, null foreign keys are never orphans,
    and a single null parent key means no rows are. Spark's native NOT IN broadcasts the parent
    regardless of size, so this uses a regular anti join plus two EXISTS subqueries on the parent.
    """
    parent_keys = parent.select(col(key).alias(foreign_key))

    def select_orphans(df: DataFrame) -> DataFrame:
        unmatched = df.join(parent_keys, foreign_key, "left_anti").select(child.columns)
        return unmatched.filter(_counts_as_missing(foreign_key, parent_keys))

    return split_by_keys(
        child,
        _find_unmatched_keys(child, parent_keys),
        lambda df: df.limit(0),
        select_orphans,
    )


def drop_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, key: str
) -> DataFrame:
    """Drop the child rows that `find_orphans` would return."""
    parent_keys = parent.select(col(key).alias(foreign_key))
    key_lookup = parent_keys.distinct().withColumn("_known", lit(True))
    is_orphan = col("_known").isNull() & _counts_as_missing(foreign_key, parent_keys)

    def exclude_orphans(df: DataFrame) -> DataFrame:
        joined = join_group_aggregates(df, key_lookup, foreign_key, "left")
        return joined.filter(~is_orphan).select(child.columns)

    return split_by_keys(
        child, _find_unmatched_keys(child, parent_keys), lambda df: df, exclude_orphans
    )


def _find_unmatched_keys(child: DataFrame, parent_keys: DataFrame) -> DataFrame:
    return (
        child.select(parent_keys.columns)
        .distinct()
        .join(parent_keys, parent_keys.columns, "left_anti")
    )


def _counts_as_missing(foreign_key: str, parent_keys: DataFrame) -> Column:
    """Check whether NOT IN is true, rather than null, for a key with no match in `parent_keys`."""
    has_null = parent_keys.filter(col(foreign_key).isNull()).exists()
    return ~parent_keys.exists() | (col(foreign_key).isNotNull() & ~has_null)
