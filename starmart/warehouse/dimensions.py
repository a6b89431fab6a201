"""Dimension builders that need more than a column projection. All inputs are cleaned tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.dates import date_key, date_parts
from starmart.functions.numbers import UNROUNDED_MONEY_TYPE
from starmart.operators.dimensional import (
    bridge_summary,
    select_referenced_members,
    union_missing,
    with_version_key,
)
from starmart.operators.frames import alias_columns
from starmart.warehouse.rules import current_flag

CURRENT_YEAR = 2014


def select_airport_attributes(airports: DataFrame, key: str = "airportid") -> DataFrame:
    """Select the airport dimension columns, aliasing the airport ID as `key`."""
    return airports.select(col("airportid").alias(key), "name", "city", "country")


def build_airport_dimension(
    airports: DataFrame, routes: DataFrame, role: str
) -> DataFrame:
    """Return the airports that routes reference in `role` (`sourceairportid` or `destairportid`)."""
    return select_referenced_members(
        select_airport_attributes(airports), "airportid", routes, role
    )


def airports_in_any_role(
    source_airports: DataFrame, dest_airports: DataFrame
) -> DataFrame:
    """Merge both airport dimensions, adding `is_source` and `is_destination` flags."""
    sources = source_airports.withColumnRenamed(
        "sourceairportid", "airportid"
    ).withColumn("is_source", lit(True))
    destinations = dest_airports.withColumnRenamed(
        "destairportid", "airportid"
    ).withColumn("is_destination", lit(True))
    sources = sources.join(
        destinations.select("airportid", "is_destination"), "airportid", "left"
    )
    return union_missing(sources, destinations, "airportid").fillna(False)


def build_airline_dimension(airlines: DataFrame, provides: DataFrame) -> DataFrame:
    """Return airlines that offer at least one service, with their bridge weight and service list."""
    services = bridge_summary(provides, "airlineid", "serviceid")
    return airlines.join(services, "airlineid").select(
        "airlineid", "name", "weight_factor", col("member_list").alias("serviceslist")
    )


def membership_history(
    priced_records: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return every priced membership record, with its membership type key versioned by join date."""
    return with_version_key(priced_records, "membershiptypeid", "joindate").select(
        "membershiptypeid",
        "membershipname",
        "passid",
        "joindate",
        "enddate",
        "promotion",
        col("net_fee").cast(UNROUNDED_MONEY_TYPE).alias("fee"),
        current_flag(col("enddate"), current_year).alias("current_flag"),
    )


def build_flight_date_dimension(flights: DataFrame) -> DataFrame:
    """Return one row per flight date, with its string date key and zero-padded date parts."""
    date_columns = alias_columns(
        dateid=date_key("flightdate"), **date_parts("flightdate")
    )
    return flights.select("flightdate").distinct().select("flightdate", *date_columns)
