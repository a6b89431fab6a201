"""Referential integrity checks for null and orphaned foreign keys in the raw tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)

from starmart.operators.frames import literal_table, alias_columns, union_all
from starmart.plans.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A foreign key from a child table column to a parent table column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("routes", "sourceairportid", "airports", "airportid"),
    ForeignKey("routes", "destairportid", "airports", "airportid"),
    ForeignKey("routes", "airlineid", "airlines", "airlineid"),
    ForeignKey("provides", "airlineid", "airlines", "airlineid"),
    ForeignKey("provides", "serviceid", "airline_services", "serviceid"),
    ForeignKey("flights", "routeid", "routes", "routeid"),
    ForeignKey("flights", "aircraftid", "aircrafts", "iatacode"),
    ForeignKey("ticket_transactions", "flightid", "flights", "flightid"),
    ForeignKey("ticket_transactions", "passid", "passengers", "passid"),
    ForeignKey("membershipjoinrecords", "passid", "passengers", "passid"),
    ForeignKey(
        "membershipjoinrecords",
        "membershiptypeid",
        "membershiptype",
        "membershiptypeid",
    ),
    ForeignKey("membershipjoinrecords", "promotion", "promotion", "promotionid"),
)


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count child rows, null rows, orphan rows and distinct orphan values per foreign key.

    Child and parent values of all keys are unioned and matched in a single aggregation. This
    avoids join skew, and partial aggregation means each task shuffles a value only once.
    """

    def select_key_values(
        key_index: int, table: str, column: str, is_child: bool
    ) -> DataFrame:
        # Use one column per data type to avoid implicit casts in the union.
        typed_value = col(column).alias(
            tables[table].schema[column].dataType.typeName()
        )
        return tables[table].select(
            typed_value, *alias_columns(key=lit(key_index), is_child=lit(is_child))
        )

    key_values = union_all(
        df
        for key_index, fk in enumerate(foreign_keys)
        for df in (
            select_key_values(
                key_index, fk.child_table, fk.child_column, is_child=True
            ),
            select_key_values(
                key_index, fk.parent_table, fk.parent_column, is_child=False
            ),
        )
    )
    typed_columns = [
        name for name in key_values.columns if name not in ("key", "is_child")
    ]
    value_counts = key_values.groupBy("key", *typed_columns).agg(
        *alias_columns(rows=count_if("is_child"), unmatched=bool_and("is_child"))
    )
    is_null = coalesce(*(col(name).cast("string") for name in typed_columns)).isNull()
    is_orphan = col("unmatched") & ~is_null
    key_lookup = literal_table(
        key_values.sparkSession,
        ["key", "child_table", "child_column"],
        (
            (key_index, fk.child_table, fk.child_column)
            for key_index, fk in enumerate(foreign_keys)
        ),
    )
    metrics = {
        "child_rows": F.sum("rows"),
        "null_rows": F.sum(when(is_null, col("rows"))),
        "orphan_rows": F.sum(when(is_orphan, col("rows"))),
        "orphan_keys": count_if(is_orphan),
    }
    return key_lookup.join(
        value_counts.groupBy("key").agg(*alias_columns(**metrics)), "key", "left"
    ).select(
        "child_table",
        "child_column",
        *(zeroifnull(name).alias(name) for name in metrics)
    )


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned values for all twelve foreign keys in the raw tables."""
    return check_foreign_keys(Warehouse.over(spark, source_dir).raw, FOREIGN_KEYS)
