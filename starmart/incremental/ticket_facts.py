"""Incremental updates to the ticket fact tables: batch merges and year partition reloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.numbers import sum_or_zero
from starmart.incremental.loads import FIRST_CUTOFF, iter_pending_loads
from starmart.operators.frames import alias_columns
from starmart.plans.warehouse import Warehouse, fact_name
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.tables import is_complete, replace_partition, write_table
from starmart.storage.versioned import VersionedTable
from starmart.warehouse import facts
from starmart.warehouse.rules import Level

_SCHEMA = """
    flightid bigint, age int, nationality string, classid int, total_paid_ticket decimal(38,2),
    total_agent_profit decimal(38,2), total_flight_ages bigint, total_passengers bigint,
    flightdate date, fare decimal(18,2)
"""
# The fare is stored so that a group's fare class can be recomputed from this table alone.
_GROUP_KEYS = ["flightid", "flightdate", "fare", "age", "nationality"]
_MEASURES = [
    "total_paid_ticket",
    "total_agent_profit",
    "total_flight_ages",
    "total_passengers",
]


def merged_fact_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the ticket fact table at the grain of flight, age and nationality."""
    path = f"{target_dir}/current/transaction_fact"
    return VersionedTable(spark, path, _SCHEMA, "unix_date(flightdate)")


def merge_tickets(
    table: VersionedTable,
    version: int,
    transactions: DataFrame,
    passengers: DataFrame,
    flights: DataFrame,
) -> None:
    """Merge a batch into the aggregates and recompute fare classes without reading past tickets."""
    groups = facts.aggregate_ticket_groups(transactions, passengers, flights)
    table.merge(version, groups.select(*_GROUP_KEYS, *_MEASURES), _merge_aggregates)


def _merge_aggregates(stored: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        stored.drop("classid")
        .unionByName(groups)
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
        .withColumn("classid", facts.group_fare_class())
    )


def merge_transaction_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_cut: datetime = FIRST_CUTOFF,
    period: str = "year",
) -> DataFrame:
    """Merge all pending batches into the aggregated ticket fact table and return it."""
    _, passengers, flights = Warehouse.over(spark, source_dir).ticket_inputs()
    table = merged_fact_table(spark, resolve_output_folder(spark, target_dir))
    for batch in iter_pending_loads(
        spark, source_dir, "ticket_transactions", table, first_cut, period
    ):
        merge_tickets(table, batch.version, batch.rows, passengers, flights)
    return table.read().drop("flightdate", "fare")


def reload_fact_year(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = 2009,
    first_cut: datetime = datetime(2009, 10, 1),
) -> DataFrame:
    """Rebuild one flight year partition of the detailed ticket fact and return yearly totals.

    If the table is missing from `target_dir`, it is first built from rows loaded before `first_cut`.
    """
    table_name = fact_name("transaction", Level.DETAILED)
    path = f"{resolve_output_folder(spark, target_dir)}/facts/{table_name}"
    transactions, passengers, flights = Warehouse.over(
        spark, source_dir
    ).ticket_inputs()
    if not is_complete(spark, path):
        initial_load = transactions.filter(
            col("loadedat") < timestamp_ntz_literal(first_cut)
        )
        write_table(
            facts.detailed_ticket_fact(initial_load, passengers, flights),
            path,
            "flight_year",
        )

    in_year = col("flight_year") == year
    year_flights = flights.filter(in_year)
    # Filter tickets to the year's flight id range before the shuffle.
    min_flight_id, max_flight_id = year_flights.agg(
        F.min("flightid"), F.max("flightid")
    ).first()
    candidate_tickets = transactions.filter(
        col("flightid").between(min_flight_id, max_flight_id)
    )
    rebuilt = facts.detailed_ticket_fact(candidate_tickets, passengers, year_flights)

    ticket_count = sum_or_zero("total_passengers", "long")
    previous_count = (
        spark.read.schema(rebuilt.schema)
        .parquet(path)
        .filter(in_year)
        .agg(ticket_count)
        .first()[0]
    )
    totals = alias_columns(
        fact_rows=count("*"),
        tickets=ticket_count,
        total_paid=sum_or_zero("total_paid_ticket"),
    )
    return (
        replace_partition(rebuilt, path, "flight_year", year)
        .groupBy("flight_year")
        .agg(*totals)
        .withColumn(
            "tickets_added", when(in_year, col("tickets") - previous_count).otherwise(0)
        )
    )
