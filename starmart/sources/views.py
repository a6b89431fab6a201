"""Joined views of raw tables for jobs that need all sales, including rows dropped by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import read_source, read_sources


def read_routed_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw flights inner-joined to their routes."""
    flights, routes = read_sources(spark, source_dir, "flights", "routes")
    return flights.join(routes, "routeid")


def read_routed_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw transactions inner-joined to their flights and routes."""
    transactions = read_source(spark, source_dir, "ticket_transactions")
    return transactions.join(read_routed_flights(spark, source_dir), "flightid")
