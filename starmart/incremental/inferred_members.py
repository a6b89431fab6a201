"""Inferred dimension members for passengers that appear only in tickets or memberships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.frames import alias_columns, union_all
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.tables import is_complete, write_table


def build_inferred_passengers(
    dimension: DataFrame, *referencing_dfs: DataFrame
) -> DataFrame:
    """Build an inferred member for each `passid` in `referencing_dfs` missing from `dimension`."""
    referenced_ids = (
        union_all(df.select("passid") for df in referencing_dfs).dropna().distinct()
    )
    return referenced_ids.join(dimension, "passid", "left_anti").select(
        "passid",
        *alias_columns(
            age=lit(None).cast("int"), nationality=lit("Unknown"), inferred=lit(True)
        ),
    )


def infer_missing_passengers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append inferred members to a stored passenger dimension so that no sale is orphaned.

    The first run writes the cleaned passengers. Existing rows are never updated.
    """
    warehouse = Warehouse.over(spark, source_dir)
    path = (
        f"{resolve_output_folder(spark, target_dir)}/dimensions/passenger_with_inferred"
    )
    known_passengers = warehouse.cleaned["passengers"].select(
        "passid", "age", "nationality", lit(False).alias("inferred")
    )
    if not is_complete(spark, path):
        write_table(known_passengers, path)

    def read_dimension() -> DataFrame:
        return spark.read.schema(known_passengers.schema).parquet(path)

    sales = (
        warehouse.raw[name] for name in ("ticket_transactions", "membershipjoinrecords")
    )
    build_inferred_passengers(read_dimension(), *sales).write.mode("append").parquet(
        path
    )
    return read_dimension()
