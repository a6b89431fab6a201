"""Data retention for the stored passenger dimension and detailed fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.operators.frames import alias_columns, union_all
from starmart.operators.sieve import split_by_keys
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import Scratch, resolve_output_folder, scratch_space
from starmart.storage.sizing import bounded_tasks
from starmart.storage.tables import (
    finish_rewrite,
    for_each_table,
    is_complete,
    rewrite_table,
)

RETAINED_FROM = date(2012, 1, 1)

# Fact tables that reference passengers, mapped to their date column and year partition column.
_FACT_DATE_COLUMNS = {
    "transaction_l0": ("dateid", "flight_year"),
    "membership_l0": ("joindate", "join_year"),
}
_TABLE_FOLDERS = {
    "passenger": "dimensions",
    **dict.fromkeys(_FACT_DATE_COLUMNS, "facts"),
}


def erase_passengers(spark: SparkSession, target_dir: str, retained_from: date) -> None:
    """Erase stored passengers who have no fact row dated on or after `retained_from`.

    Their dimension rows are deleted. Their fact rows are kept with `passid` set to null, so reports
    are unchanged. Only affected year partitions are rewritten, and rerunning completes an
    interrupted run. Other tables written by a full rebuild, such as the cleaned sources, are not
    covered.
    """
    paths = {
        name: f"{target_dir}/{folder}/{name}" for name, folder in _TABLE_FOLDERS.items()
    }
    for path in paths.values():
        finish_rewrite(spark, path)
    warehouse = Warehouse.stored_in(spark, target_dir)
    recent_activity = union_all(
        warehouse.facts[name]
        .filter(
            (col(year_col) >= retained_from.year) & (col(date_col) >= retained_from)
        )
        .select("passid")
        for name, (date_col, year_col) in _FACT_DATE_COLUMNS.items()
    )
    with scratch_space(spark) as scratch, bounded_tasks(recent_activity):
        active_ids = scratch.store(
            recent_activity.dropna().distinct(), "active-passengers"
        )
        for name, (_, year_col) in _FACT_DATE_COLUMNS.items():
            _nullify_inactive_passenger_keys(
                warehouse.facts[name], active_ids, paths[name], year_col, scratch
            )
        passengers = warehouse.dimensions["passenger"]
        if not passengers.join(active_ids, "passid", "left_anti").isEmpty():
            rewrite_table(
                passengers.join(active_ids, "passid", "left_semi"), paths["passenger"]
            )


def _nullify_inactive_passenger_keys(
    fact: DataFrame, active_ids: DataFrame, path: str, year_col: str, scratch: Scratch
) -> None:
    def nullify_keys(df: DataFrame) -> DataFrame:
        flagged = df.join(
            active_ids.withColumn("is_active", lit(True)), "passid", "left"
        )
        nullified = flagged.withColumn("passid", when(col("is_active"), col("passid")))
        return nullified.select(fact.columns)

    passenger_refs = fact.select("passid", year_col).dropna(subset="passid")
    expired_refs = scratch.store(
        passenger_refs.join(active_ids, "passid", "left_anti"), "overdue-links"
    )
    years = [value for (value,) in expired_refs.select(year_col).distinct().collect()]
    if years:
        affected = fact.filter(
            col(year_col).isin(years) | (col(year_col).isNull() & (None in years))
        )
        inactive_ids = expired_refs.select("passid")
        updated = split_by_keys(
            affected, inactive_ids, lambda df: df, nullify_keys, scratch.store
        )
        rewrite_table(updated, path, year_col)


def erase_inactive_passengers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    retained_from: date = RETAINED_FROM,
) -> DataFrame:
    """Erase inactive passengers from the stored tables and count the remaining rows.

    Tables missing from `target_dir` are first built from the sources.
    """
    output_dir = resolve_output_folder(spark, target_dir)
    layers = Warehouse.over(spark, source_dir, checked=True).layers()

    def store_if_missing(name: str) -> None:
        folder = f"{output_dir}/{_TABLE_FOLDERS[name]}"
        finish_rewrite(spark, f"{folder}/{name}")
        if not is_complete(spark, f"{folder}/{name}"):
            layers[_TABLE_FOLDERS[name]].store(folder, name)

    for_each_table(spark, store_if_missing, _TABLE_FOLDERS)
    erase_passengers(spark, output_dir, retained_from)
    warehouse = Warehouse.stored_in(spark, output_dir)
    tables = {
        "passenger": (warehouse.dimensions["passenger"], lit(0)),
        "ticket_fact": (warehouse.facts["transaction_l0"], col("total_passengers")),
        "membership_fact": (warehouse.facts["membership_l0"], col("total_members")),
    }
    combined = union_all(
        table.select("passid", *alias_columns(table_name=lit(name), units=units))
        for name, (table, units) in tables.items()
    )
    totals = alias_columns(stored_rows=count("*"), units=F.sum("units"))
    return combined.groupBy("table_name", "passid").agg(*totals)
