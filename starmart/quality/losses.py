"""Drop reasons for raw tickets and membership records excluded from the fact tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, zeroifnull

from starmart.functions.numbers import total
from starmart.operators.dimensional import join_role_playing_dimension
from starmart.operators.frames import literal_table, alias_columns, union_all
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.tables import write_table
from starmart.warehouse.cleaning import NEGATIVE_AGE, NEGATIVE_FARE
from starmart.warehouse.facts import AIRPORT_ROLES

KEPT = "kept"

# Drop reasons and their SQL predicates, in priority order.
_TICKET_DROP_REASONS = {
    "null_flight": "flightid IS NULL",
    "unknown_flight": "flight_known IS NULL",
    "negative_fare": "fare_negative",
    "unknown_passenger": "passenger_known IS NULL",
    "negative_age": "age_negative",
    "bad_route": "route_known IS NULL",
    "bad_airline": "airline_known IS NULL",
    "bad_airport": "source_known IS NULL OR dest_known IS NULL",
}
_MEMBERSHIP_DROP_REASONS = {
    "unknown_type": "type_known IS NULL",
    "unknown_passenger": "passenger_known IS NULL",
    "negative_age": "age_negative",
    "unknown_promotion": "promotion_known IS NULL",
}


def classify_ticket_outcomes(warehouse: Warehouse) -> DataFrame:
    """Label each raw transaction with an `outcome`: 'kept' or the first matching drop reason."""
    raw, cleaned = warehouse.raw, warehouse.cleaned
    airlines = cleaned["airlines"].select("airlineid", _flag("airline_known"))
    airports = cleaned["airports"].select("airportid", _flag("known"))
    routes = cleaned["routes"].select(
        "routeid", "airlineid", *AIRPORT_ROLES, _flag("route_known")
    )
    routes = join_role_playing_dimension(
        routes, airports, "airportid", AIRPORT_ROLES, "left"
    )
    flights = raw["flights"].select(
        "flightid",
        "routeid",
        _flag("flight_known"),
        expr(NEGATIVE_FARE).alias("fare_negative"),
    )
    flights = flights.join(
        routes.join(airlines, "airlineid", "left"), "routeid", "left"
    )
    transactions = raw["ticket_transactions"]
    return (
        transactions.join(_passenger_flags(warehouse), "passid", "left")
        .join(flights, "flightid", "left")
        .select(*transactions.columns, _outcome(_TICKET_DROP_REASONS))
    )


def classify_membership_outcomes(warehouse: Warehouse) -> DataFrame:
    """Label each membership record with an `outcome`: 'kept' or the first matching drop reason."""
    cleaned = warehouse.cleaned
    membership_types = cleaned["membershiptype"].select(
        "membershiptypeid", _flag("type_known")
    )
    promotions = cleaned["promotion"].select(
        col("promotionid").alias("promotion"), _flag("promotion_known")
    )
    memberships = cleaned["membershipjoinrecords"]
    return (
        memberships.join(membership_types, "membershiptypeid", "left")
        .join(promotions.distinct(), "promotion", "left")
        .join(_passenger_flags(warehouse), "passid", "left")
        .select(*memberships.columns, _outcome(_MEMBERSHIP_DROP_REASONS))
    )


def _flag(name: str) -> Column:
    return lit(True).alias(name)


def _passenger_flags(warehouse: Warehouse) -> DataFrame:
    return warehouse.raw["passengers"].select(
        "passid", _flag("passenger_known"), expr(NEGATIVE_AGE).alias("age_negative")
    )


def _outcome(drop_reasons: Mapping[str, str]) -> Column:
    cases = (
        when(expr(predicate), reason) for reason, predicate in drop_reasons.items()
    )
    return coalesce(*cases, lit(KEPT)).alias("outcome")


def _build_waterfall(
    source_df: DataFrame,
    dropped_df: DataFrame,
    reasons: Iterable[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate additive measures by outcome, computing 'kept' as source minus dropped totals."""
    dropped_totals = dropped_df.groupBy("outcome").agg(*alias_columns(**measures))
    kept_label = lit(KEPT).alias("outcome")
    deductions = dropped_totals.select(
        kept_label, *((-col(name)).alias(name) for name in measures)
    )
    outcomes = literal_table(source_df.sparkSession, ["outcome"], zip([*reasons, KEPT]))
    combined_df = union_all(
        [
            outcomes,
            source_df.agg(kept_label, *alias_columns(**measures)),
            deductions,
            dropped_totals,
        ]
    )
    return combined_df.groupBy("outcome").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in measures)
    )


def ticket_loss_waterfall(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine tickets excluded from the fact tables and aggregate all tickets by outcome."""
    warehouse = Warehouse.over(spark, source_dir)
    path = f"{resolve_output_folder(spark, target_dir)}/quarantine/lost_tickets"
    dropped_df = write_table(
        classify_ticket_outcomes(warehouse).filter(col("outcome") != KEPT), path
    )
    measures = {"tickets": count("*"), "total_paid": total("totalpaid")}
    return _build_waterfall(
        warehouse.raw["ticket_transactions"], dropped_df, _TICKET_DROP_REASONS, measures
    )


def membership_loss_waterfall(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine memberships excluded from the fact tables and count all records by outcome."""
    warehouse = Warehouse.over(spark, source_dir)
    path = f"{resolve_output_folder(spark, target_dir)}/quarantine/lost_memberships"
    dropped_df = write_table(
        classify_membership_outcomes(warehouse).filter(col("outcome") != KEPT), path
    )
    memberships = warehouse.raw["membershipjoinrecords"]
    return _build_waterfall(
        memberships, dropped_df, _MEMBERSHIP_DROP_REASONS, {"records": count("*")}
    )
