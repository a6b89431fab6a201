"""Fact tables for the route, membership and ticket star schemas. All inputs are cleaned tables.

All joins are inner joins, so rows with unmatched keys are excluded. The last column of each dated
fact table is a year, which is used as the partition column on write.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from starmart.functions.dates import date_key
from starmart.functions.numbers import MONEY_TYPE, UNROUNDED_MONEY_TYPE, total
from starmart.operators.dimensional import join_role_playing_dimension
from starmart.operators.frames import alias_columns
from starmart.operators.skew import (
    split_by_hot_keys,
    find_hot_keys,
    join_group_aggregates,
    apply_with_skew_handling,
)
from starmart.storage.sizing import bucket_by_task_size, is_large
from starmart.warehouse.rules import Level, age_band, fare_class, flight_type, net_fee

AIRPORT_ROLES = {"sourceairportid": "source_", "destairportid": "dest_"}

_PAYMENT_COLUMNS = ["flightid", "passid", "totalpaid"]
# Grouping keys for the aggregated and detailed ticket facts, respectively.
_GROUP_KEYS = ["flightid", "age", "nationality"]
_BOOKING_KEYS = ["flightid", "passid", "age", "nationality", "listing"]


def operated_routes(routes: DataFrame, airlines: DataFrame) -> DataFrame:
    """Filter routes to those with a matching airline."""
    return routes.join(airlines.select("airlineid"), "airlineid", "left_semi")


def join_route_countries(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `source_country` and `dest_country`, dropping routes with an unmatched airport."""
    return join_role_playing_dimension(
        routes, airports.select("airportid", "country"), "airportid", AIRPORT_ROLES
    )


def detailed_route_fact(routes: DataFrame) -> DataFrame:
    """Return one row per route, with its cost, distance and additive route counts."""
    measures = alias_columns(
        total_incoming_routes=col("destairportid").isNotNull().cast("long"),
        total_outgoing_routes=col("sourceairportid").isNotNull().cast("long"),
        total_number_of_routes=lit(1).cast("long"),
        total_servicecost=col("servicecost").cast(MONEY_TYPE),
        total_distance=col("distance").cast(MONEY_TYPE),
    )
    return routes.select("airlineid", "routeid", *AIRPORT_ROLES, *measures)


def aggregated_route_fact(routes: DataFrame) -> DataFrame:
    """Sum the detailed route measures by airline and airport pair."""
    detailed = detailed_route_fact(routes)
    sums = (
        F.sum(name).alias(name)
        for name in detailed.columns
        if name.startswith("total_")
    )
    return detailed.groupBy("airlineid", *AIRPORT_ROLES).agg(*sums)


def priced_memberships(
    records: DataFrame, membership_types: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Enrich membership records with their type, promotion terms, `net_fee` and `join_year`."""
    promotion_terms = promotions.select(
        col("promotionid").alias("promotion"),
        "discount",
        col("startdate").alias("offered_from"),
        col("enddate").alias("offered_until"),
    )
    prices = membership_types.select(
        "membershiptypeid", "membershipname", "membershipfee"
    )
    return (
        records.select("passid", "membershiptypeid", "joindate", "enddate", "promotion")
        .join(prices, "membershiptypeid")
        .join(promotion_terms, "promotion")
        .withColumn("net_fee", net_fee(col("membershipfee"), col("discount")))
        .withColumn("join_year", year("joindate"))
    )


def membership_sales(priced_records: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add passenger `age` to priced membership records, dropping unmatched records."""
    return priced_records.join(passengers.select("passid", "age"), "passid")


def aggregated_membership_fact(
    priced_records: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Aggregate members and net sales by type, age and join date, then replace age with its band."""
    totals = _aggregate_memberships(membership_sales(priced_records, passengers), "age")
    return totals.withColumn("age", age_band(col("age"))).withColumnRenamed(
        "age", "categoryid"
    )


def detailed_membership_fact(
    priced_records: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Aggregate members and net sales by type, passenger and join date."""
    totals = _aggregate_memberships(priced_records, "passid")
    type_key, passenger_key, *other_columns = totals.columns
    return membership_sales(totals, passengers).select(
        type_key, passenger_key, "age", *other_columns
    )


def _aggregate_memberships(records: DataFrame, member_column: str) -> DataFrame:
    grain = ["membershiptypeid", member_column, "joindate"]
    measures = {
        "total_members": count("*"),
        "total_membershipsales": total("net_fee", UNROUNDED_MONEY_TYPE),
    }
    totals = records.groupBy(*grain, "join_year").agg(*alias_columns(**measures))
    return totals.select(*grain, *measures, "join_year")


def scheduled_flights(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each flight's airline, airports and countries, using routes from `join_route_countries`."""
    route_columns = [
        "routeid",
        "airlineid",
        *AIRPORT_ROLES,
        "source_country",
        "dest_country",
    ]
    flight_type_id = flight_type(col("source_country"), col("dest_country"))
    return (
        flights.select("flightid", "routeid", "flightdate", "fare")
        .withColumn("flight_year", year("flightdate"))
        .join(
            routes.select(*route_columns, flight_type_id.alias("flighttypeid")),
            "routeid",
        )
    )


def tickets(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Inner-join each ticket to its passenger and flight, and add `agent_profit`.

    Joining flights last avoids reshuffling their columns and lets aggregations by flight reuse the
    join's partitioning. Spark then won't split skewed partitions, so hot flights are joined first.
    """
    joined = _apply_by_flight_size(
        transactions,
        lambda rows: _with_passenger(rows, passengers).join(
            _with_hash_join_hint(flights), "flightid"
        ),
        lambda rows: _with_passenger(rows.join(flights, "flightid"), passengers),
    )
    return joined.withColumn("agent_profit", col("totalpaid") - col("fare"))


def payment_totals() -> list[Column]:
    """Return the aggregates over a flight's transactions that `agent_profit` is derived from."""
    return alias_columns(
        total_paid_ticket=total("totalpaid"),
        paid_tickets=count("totalpaid"),
        total_passengers=count("*"),
    )


def agent_profit() -> Column:
    """Return total paid minus one fare per payment, which allows aggregating before the flight join."""
    return (col("total_paid_ticket") - col("paid_tickets") * col("fare")).cast(
        MONEY_TYPE
    )


def flight_sales(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Aggregate tickets, payments and profit by flight, for queries without passenger attributes."""
    matched_transactions = transactions.join(
        passengers.select("passid"), "passid", "left_semi"
    )
    sales = (
        matched_transactions.groupBy("flightid")
        .agg(*payment_totals())
        .join(flights, "flightid")
    )
    return sales.withColumn("total_agent_profit", agent_profit())


def aggregate_ticket_groups(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute additive measures by flight, age and nationality, before dimension codes are assigned."""

    def aggregate_partitioned(rows: DataFrame) -> DataFrame:
        partitioned_tickets = _with_passenger(rows, passengers).repartition("flightid")
        return _aggregate_and_join_flights(partitioned_tickets, _GROUP_KEYS, flights)

    aggregate_skew_safe = partial(
        _aggregate_groups_skew_safe, passengers=passengers, flights=flights
    )
    return _with_group_measures(
        _apply_by_flight_size(transactions, aggregate_partitioned, aggregate_skew_safe)
    )


def _aggregate_groups_skew_safe(
    rows: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    groups = (
        _with_passenger(rows, passengers).groupBy(*_GROUP_KEYS).agg(*payment_totals())
    )
    return groups.join(flights, "flightid")


def _with_group_measures(groups: DataFrame) -> DataFrame:
    total_ages = col("age") * col("total_passengers")
    return groups.withColumns(
        {"total_agent_profit": agent_profit(), "total_flight_ages": total_ages}
    )


def group_fare_class() -> Column:
    """Return an aggregated row's fare class by comparing its summed payments with a single fare."""
    return fare_class(col("total_paid_ticket"), col("fare"), Level.AGGREGATED)


def aggregated_ticket_fact(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return one row per flight, age and nationality, with dimension codes and age as a band only."""
    return _to_aggregated_fact(
        aggregate_ticket_groups(transactions, passengers, _with_date_key(flights))
    )


def _with_date_key(flights: DataFrame) -> DataFrame:
    return flights.withColumn("dateid", date_key("flightdate"))


def _to_aggregated_fact(groups: DataFrame) -> DataFrame:
    return groups.select(
        "flightid",
        "airlineid",
        "dateid",
        age_band(col("age")).alias("categoryid"),
        group_fare_class().alias("classid"),
        "flighttypeid",
        *AIRPORT_ROLES,
        "nationality",
        "total_paid_ticket",
        "total_agent_profit",
        "total_flight_ages",
        "total_passengers",
        "flight_year",
    )


def detailed_ticket_fact(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Build the ticket fact with one row per flight and passenger."""

    def aggregate_partitioned(rows: DataFrame) -> DataFrame:
        partitioned_tickets = _with_numbered_passenger(rows, passengers).repartition(
            "flightid"
        )
        return _aggregate_and_join_flights(
            partitioned_tickets, _BOOKING_KEYS, flights
        ).drop("listing")

    aggregate_skew_safe = partial(
        _aggregate_bookings_skew_safe, passengers=passengers, flights=flights
    )
    return _to_detailed_fact(
        _apply_by_flight_size(transactions, aggregate_partitioned, aggregate_skew_safe)
    )


def _aggregate_bookings_skew_safe(
    rows: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    bookings = rows.groupBy("flightid", "passid").agg(*payment_totals())
    return _with_passenger(bookings, passengers).join(flights, "flightid")


def _to_detailed_fact(bookings: DataFrame) -> DataFrame:
    return bookings.select(
        "flightid",
        "airlineid",
        "passid",
        "age",
        "fare",
        col("flightdate").alias("dateid"),
        "nationality",
        *AIRPORT_ROLES,
        "total_paid_ticket",
        agent_profit().alias("total_agent_profit"),
        "total_passengers",
        "source_country",
        "dest_country",
        "flight_year",
    )


def build_ticket_facts(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> dict[Level, DataFrame]:
    """Build the aggregated and detailed ticket facts, for jobs that need both.

    For large inputs, tickets are joined to passengers and bucketed by flight only once. Both facts
    are then aggregated from the bucketed copy without shuffling the tickets again.
    """
    payments = transactions.select(_PAYMENT_COLUMNS)
    if not is_large(payments):
        return {
            level: build_fact(payments, passengers, flights)
            for level, build_fact in TICKET_FACTS.items()
        }
    hot_keys = find_hot_keys(payments, "flightid")
    flights_with_date_key = _with_date_key(flights)
    regular_payments, hot_payments = (
        (payments, None) if hot_keys is None else split_by_hot_keys(payments, hot_keys)
    )
    bucketed_tickets = bucket_by_task_size(
        _with_numbered_passenger(regular_payments, passengers), "booked", "flightid"
    )
    groups = _aggregate_and_join_flights(
        bucketed_tickets, _GROUP_KEYS, flights_with_date_key
    )
    bookings = _aggregate_and_join_flights(
        bucketed_tickets, _BOOKING_KEYS, flights
    ).drop("listing")
    if hot_payments is not None:
        groups = groups.unionByName(
            _aggregate_groups_skew_safe(hot_payments, passengers, flights_with_date_key)
        )
        bookings = bookings.unionByName(
            _aggregate_bookings_skew_safe(hot_payments, passengers, flights)
        )
    return {
        Level.AGGREGATED: _to_aggregated_fact(_with_group_measures(groups)),
        Level.DETAILED: _to_detailed_fact(bookings),
    }


TICKET_FACTS = {
    Level.AGGREGATED: aggregated_ticket_fact,
    Level.DETAILED: detailed_ticket_fact,
}


def corrected_ticket_fact(ticket_rows: DataFrame) -> DataFrame:
    """Classify each ticket by its payment, then aggregate by flight, age band, class and nationality."""
    dimension_codes = alias_columns(
        categoryid=age_band(col("age")),
        classid=fare_class(col("totalpaid"), col("fare")),
    )
    measures = alias_columns(
        total_paid_ticket=total("totalpaid"),
        total_agent_profit=total("agent_profit"),
        total_flight_ages=F.sum("age"),
        total_passengers=count("*"),
    )
    grain = [
        "flightid",
        "airlineid",
        "flightdate",
        *dimension_codes,
        "flighttypeid",
        "nationality",
    ]
    fact = ticket_rows.groupBy(*grain).agg(*measures)
    return fact.withColumn("flight_year", year("flightdate"))


def _apply_by_flight_size(
    transactions: DataFrame,
    partitioned_transform: Callable[[DataFrame], DataFrame],
    skew_safe_transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one of two equivalent transforms, depending on input size and flight skew.

    `partitioned_transform` processes each flight in a single task. That saves shuffles, but hot
    keys must be detected first, which is only worthwhile for large inputs.
    """
    payments = transactions.select(_PAYMENT_COLUMNS)
    if not is_large(payments):
        return skew_safe_transform(payments)
    return apply_with_skew_handling(
        payments,
        find_hot_keys(payments, "flightid"),
        partitioned_transform,
        skew_safe_transform,
    )


def _aggregate_and_join_flights(
    rows: DataFrame, grain: list[str], flights: DataFrame
) -> DataFrame:
    """Aggregate rows already partitioned by flight and join them to flights without a reshuffle.

    The output is sorted within partitions to improve compression.
    """
    totals = rows.groupBy(*grain).agg(*payment_totals())
    return totals.join(_with_hash_join_hint(flights), "flightid").sortWithinPartitions(
        "flight_year", "flightid"
    )


def _with_hash_join_hint(flights: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with flights as the build side, to avoid sorting the tickets."""
    return flights.hint("shuffle_hash")


def _with_numbered_passenger(rows: DataFrame, passengers: DataFrame) -> DataFrame:
    """Join passenger attributes, with a `listing` row number to distinguish duplicate passenger IDs."""
    row_number = F.row_number().over(
        Window.partitionBy("passid").orderBy("age", "nationality")
    )
    numbered_passengers = passengers.select(
        "passid", "age", "nationality", row_number.alias("listing")
    )
    return join_group_aggregates(rows, numbered_passengers, "passid")


def _with_passenger(rows: DataFrame, passengers: DataFrame) -> DataFrame:
    return rows.join(passengers.select("passid", "age", "nationality"), "passid")
