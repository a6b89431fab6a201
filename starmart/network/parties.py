"""Identify groups of passengers who book together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.components import label_components
from starmart.operators.frames import alias_columns
from starmart.operators.skew import join_group_aggregates
from starmart.sources.tables import read_source


def travel_parties(transactions: DataFrame) -> DataFrame:
    """Group passengers into connected components linked by the same flight and booking time.

    Each passenger gets an edge to the booking's lowest passenger id only, avoiding pairwise edges.
    """
    booking_keys = ["flightid", "bookedat"]
    tickets = transactions.select(*booking_keys, "passid").dropna()
    shared_bookings = (
        tickets.groupBy(*booking_keys)
        .agg(*alias_columns(dst=F.min("passid"), highest=F.max("passid")))
        .filter("dst != highest")
    )
    edges = join_group_aggregates(tickets, shared_bookings, booking_keys).select(
        col("passid").alias("src"), "dst"
    )
    passengers = transactions.select("passid").dropna().distinct()
    components = label_components(passengers, "passid", edges.distinct())
    return components.select(
        "passid",
        *alias_columns(group_id=col("component_id"), group_size=col("component_size"))
    )


def travel_party_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of passengers linked by shared bookings, directly or transitively."""
    return travel_parties(read_source(spark, source_dir, "ticket_transactions"))
