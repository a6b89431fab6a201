"""Reports on agent profit from ticket sales."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, when

from starmart.functions.numbers import safe_divide, total
from starmart.functions.text import decode_labels
from starmart.operators.dimensional import join_any_key
from starmart.operators.frames import alias_columns
from starmart.operators.olap import SUBTOTAL_MASK, cube, label_subtotals
from starmart.plans.warehouse import Warehouse
from starmart.reports.star_joins import with_countries
from starmart.storage.sizing import materialize_if_large
from starmart.warehouse.facts import AIRPORT_ROLES
from starmart.warehouse.rules import (
    ECONOMY,
    FIRST,
    FLIGHT_CLASSES,
    FLIGHT_TYPES,
    Level,
    fare_class,
    flight_type,
)

# Subtotal label for each dimension.
_CUBE_LABELS = {
    "flight_type": "Any Type",
    "flight_class": "Any Class",
    "source_country": "Any Country",
    "destination_country": "Any Country",
}
_AGGREGATED_CUBE_LABELS = {**_CUBE_LABELS, "flight_type": "Any Types"}
_AIRPORT_PROFIT_LABELS = {"airportid": "All Airports", "airlineid": "All Airlines"}


def transaction_cube(warehouse: Warehouse, level: Level) -> DataFrame:
    """Cube yearly ticket counts and average profit by flight type, class and both countries.

    The aggregated version labels unknown types and classes as subtotals. The detailed version
    reports economy as first class. `transaction_cube_by_ticket` corrects both issues.
    """
    fact = warehouse.fact("transaction", level)
    measures = {
        "tickets": F.sum("total_passengers"),
        "profit": F.sum("total_agent_profit"),
    }
    if level == Level.AGGREGATED:
        labels = _AGGREGATED_CUBE_LABELS
        cube_df = _build_ticket_cube(with_countries(fact, warehouse), measures, labels)
        cube_df = warehouse.ticket_summary(level, cube_df)
        null_labels = {
            dimension: labels[dimension]
            for dimension in ("flight_type", "flight_class")
        }
        return (
            cube_df.fillna(null_labels)
            .drop(SUBTOTAL_MASK)
            .orderBy(desc("number_of_transactions"))
        )

    paid_class = fare_class(col("total_paid_ticket"), col("fare"))
    classified_df = fact.withColumns(
        {
            "classid": when(paid_class == ECONOMY, FIRST).otherwise(paid_class),
            "flighttypeid": flight_type(col("source_country"), col("dest_country")),
            "destination_country": col("dest_country"),
        }
    )
    cube_df = warehouse.ticket_summary(
        level, _build_ticket_cube(classified_df, measures, _CUBE_LABELS)
    )
    return cube_df.drop(SUBTOTAL_MASK).orderBy(asc_nulls_last("flight_year"))


def transaction_cube_by_ticket(warehouse: Warehouse) -> DataFrame:
    """Build the transaction cube with a unique key, classifying each ticket by its own payment."""
    tickets = warehouse.tickets().withColumns(
        {
            "classid": fare_class(col("totalpaid"), col("fare")),
            "destination_country": col("dest_country"),
        }
    )
    measures = {"tickets": count("*"), "profit": F.sum("agent_profit")}
    return materialize_if_large(
        _build_ticket_cube(tickets, measures, _CUBE_LABELS), "ticket-cube"
    )


def _build_ticket_cube(
    df: DataFrame, measures: Mapping[str, Column], labels: Mapping[str, str]
) -> DataFrame:
    """Build the cube on dimension codes, decoding them to labels only after aggregation."""
    dimensions = ["flighttypeid", "classid", "source_country", "destination_country"]
    cube_df = cube(df, dimensions, measures, within=["flight_year"]).select(
        "flight_year",
        decode_labels(col("flighttypeid"), FLIGHT_TYPES).alias("flight_type"),
        decode_labels(col("classid"), FLIGHT_CLASSES).alias("flight_class"),
        "source_country",
        "destination_country",
        SUBTOTAL_MASK,
        col("tickets").alias("number_of_transactions"),
        safe_divide(col("profit"), col("tickets")).alias("average_agent_profit"),
    )
    return label_subtotals(cube_df, labels)


def airport_profit(warehouse: Warehouse, level: Level) -> DataFrame:
    """Return profit by airport and airline with all subtotals.

    Profit is attributed in full to both the source and destination airport, so 'All Airports'
    double-counts most tickets.
    """
    measures = {"total_agent_profit": total("total_agent_profit")}
    fact = warehouse.fact("transaction", level)
    profit_by_leg = fact.groupBy("airlineid", *AIRPORT_ROLES).agg(
        *alias_columns(**measures)
    )
    airports = warehouse.airport_lookup("airportid")
    attributed_profit = join_any_key(
        profit_by_leg, [*AIRPORT_ROLES], airports, "airportid"
    )
    dimensions = list(_AIRPORT_PROFIT_LABELS)
    cube_df = warehouse.ticket_summary(
        level, cube(attributed_profit, dimensions, measures)
    )
    cube_df = cube_df.orderBy(*map(asc_nulls_last, dimensions))
    return label_subtotals(cube_df, _AIRPORT_PROFIT_LABELS).drop(SUBTOTAL_MASK)


def aggregated_transaction_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the yearly cube of ticket counts and average agent profit from the aggregated fact."""
    return transaction_cube(Warehouse.over(spark, source_dir), Level.AGGREGATED)


def detailed_transaction_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the yearly cube of ticket counts and average agent profit from the detailed fact."""
    return transaction_cube(Warehouse.over(spark, source_dir), Level.DETAILED)


def corrected_transaction_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the yearly cube of ticket counts and average agent profit, classifying per ticket."""
    return transaction_cube_by_ticket(Warehouse.over(spark, source_dir))


def aggregated_airport_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return agent profit by airport and airline with all subtotals, from the aggregated fact."""
    return airport_profit(Warehouse.over(spark, source_dir), Level.AGGREGATED)


def detailed_airport_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return agent profit by airport and airline with all subtotals, from the detailed fact."""
    return airport_profit(Warehouse.over(spark, source_dir), Level.DETAILED)
