"""Sessionization of passenger flights into trips."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct

from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_run_numbers
from starmart.operators.skew import find_hot_keys, apply_with_skew_handling
from starmart.sources.tables import read_source
from starmart.sources.views import read_routed_flights

MAX_STAY_DAYS = 21

_LEG_COLUMNS = ["flightdate", "flightid", "sourceairportid", "destairportid"]


def sessionize_trips(
    transactions: DataFrame, flights: DataFrame, longest_stay_days: int = MAX_STAY_DAYS
) -> DataFrame:
    """Group each passenger's consecutive flights into trips and return one row per trip.

    A leg continues a trip if it departs from the previous leg's destination within
    `longest_stay_days`. `flights` must include the route's airports. A passenger's tickets on the
    same flight count as one leg.
    """

    def is_same_trip(previous_leg: Column, leg: Column) -> Column:
        stay_days = datediff(leg["flightdate"], previous_leg["flightdate"])
        return (leg["sourceairportid"] == previous_leg["destairportid"]) & (
            stay_days <= longest_stay_days
        )

    def build_trips(tickets: DataFrame, bucket: Column | None = None) -> DataFrame:
        bookings = tickets.select("passid", "flightid").dropna().distinct()
        legs = bookings.join(flights.select(*_LEG_COLUMNS).dropna(), "flightid")
        sort_keys = ["flightdate", "flightid"]
        numbered_legs = with_run_numbers(
            legs, "passid", sort_keys, is_same_trip, "trip_number", bucket
        )
        return numbered_legs.groupBy("passid", "trip_number").agg(
            *alias_columns(
                first=F.min(struct(*_LEG_COLUMNS)),
                last=F.max(struct(*_LEG_COLUMNS)),
                legs=count("*"),
            )
        )

    build_trips_bucketed = partial(build_trips, bucket=col("flightdate"))
    origin = col("first.sourceairportid")
    destination = col("last.destairportid")
    return apply_with_skew_handling(
        transactions,
        find_hot_keys(transactions, "passid"),
        build_trips,
        build_trips_bucketed,
    ).select(
        "passid",
        "trip_number",
        *alias_columns(
            start_date=col("first.flightdate"),
            end_date=col("last.flightdate"),
            origin_airportid=origin,
            final_airportid=destination,
            legs=col("legs"),
            round_trip=(col("legs") > 1) & (origin == destination),
        ),
    )


def passenger_trips(
    spark: SparkSession, source_dir: str, longest_stay_days: int = MAX_STAY_DAYS
) -> DataFrame:
    """Sessionize each passenger's flights into trips and flag round trips."""
    transactions = read_source(spark, source_dir, "ticket_transactions")
    return sessionize_trips(
        transactions, read_routed_flights(spark, source_dir), longest_stay_days
    )
