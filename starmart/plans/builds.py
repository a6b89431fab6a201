"""Jobs that build one part of the warehouse from a source directory.

Jobs with a `target_dir` write their tables to its `cleaned/`, `dimensions/` and `facts/`
subdirectories, overwriting earlier output, and compute their result from the written tables.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starmart.operators.frames import row_counts, union_all
from starmart.plans.warehouse import Warehouse, fact_name
from starmart.sources.schemas import SCHEMAS
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.tables import for_each_table, write_table
from starmart.warehouse import dimensions, facts
from starmart.warehouse.cleaning import summarize_cleaning
from starmart.warehouse.rules import Level

_ROUTE_DIMENSIONS = [
    "source_airport",
    "dest_airport",
    "airline",
    "service",
    "service_bridge",
]

STAR_DIMENSIONS = {
    "route_l2": _ROUTE_DIMENSIONS,
    "route_l0": ["route", *_ROUTE_DIMENSIONS],
    "membership_l2": ["membership_history", "membership_type", "age_category"],
    "membership_l0": ["membership_history", "passenger"],
    "transaction_l2": [
        "flight",
        "flight_date_l2",
        "flight_type",
        "flight_class",
        "age_category",
        "nationality",
    ],
    "transaction_l0": [
        "flight",
        "flight_date_l0",
        "passenger",
        "nationality",
        "source_country",
        "dest_country",
    ],
}

# Dimensions that hold untransformed source values, mapped to their declared columns.
_PLAIN_DIMENSIONS = {
    "airport": ["airportid", "name", "city", "country", "dst"],
    "route": ["routeid", "distance", "servicecost"],
    "flight": ["flightid", "flightdate", "fare"],
    "passenger": SCHEMAS["passengers"].names,
    "nationality": ["nationality"],
    "source_country": ["source_country AS country"],
    "dest_country": ["dest_country AS country"],
    "membership_type": SCHEMAS["membershipjoinrecords"].names,
}


def write_tables(warehouse: Warehouse, names: Iterable[str], target_dir: str) -> None:
    """Write the named facts and dimensions concurrently, each to its layer's directory."""

    def write_to_layer(name: str) -> None:
        layer_name = "facts" if name in list(warehouse.facts) else "dimensions"
        warehouse.layers()[layer_name].store(f"{target_dir}/{layer_name}", name)

    for_each_table(warehouse.spark, write_to_layer, names)


def clean_sources(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write cleaned copies of all sources and summarize the rows dropped, added or changed."""
    warehouse = Warehouse.over(spark, source_dir, checked=True)
    warehouse.cleaned.store_all(f"{resolve_output_folder(spark, target_dir)}/cleaned")
    return summarize_cleaning(warehouse.raw, warehouse.cleaned)


def clean_transactions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return transactions, excluding those whose flight is unknown or was dropped."""
    name = "ticket_transactions"
    cleaned_dir = f"{resolve_output_folder(spark, target_dir)}/cleaned"
    cleaned_df = Warehouse.over(spark, source_dir, checked=True).cleaned.store(
        cleaned_dir, name
    )
    return cleaned_df.select(SCHEMAS[name].names)


def build_dimensions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all dimension, lookup and bridge tables and return their row counts."""
    warehouse = Warehouse.over(spark, source_dir, checked=True)
    warehouse.dimensions.store_all(
        f"{resolve_output_folder(spark, target_dir)}/dimensions"
    )
    return row_counts(warehouse.dimensions, "dimension", "row_count")


def stored_dimension_rows(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the eight dimensions that hold untransformed source values and return their union."""
    warehouse = Warehouse.over(spark, source_dir, checked=True)
    write_tables(warehouse, _PLAIN_DIMENSIONS, resolve_output_folder(spark, target_dir))
    return union_all(
        warehouse.dimensions[name].select(
            lit(name).alias("dimension"), *map(expr, columns)
        )
        for name, columns in _PLAIN_DIMENSIONS.items()
    )


def airline_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return airlines with the weight factor and service list of their service bridge."""
    return Warehouse.over(spark, source_dir).dimensions["airline"]


def membership_history_dimension(
    spark: SparkSession, source_dir: str, current_year: int = dimensions.CURRENT_YEAR
) -> DataFrame:
    """Return membership records with a version key, net fee and current flag."""
    memberships = Warehouse.over(spark, source_dir).priced_memberships()
    return dimensions.membership_history(memberships, current_year)


def source_airport_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return airports that are the source of at least one route."""
    return Warehouse.over(spark, source_dir).dimensions["source_airport"]


def dest_airport_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return airports that are the destination of at least one route."""
    return Warehouse.over(spark, source_dir).dimensions["dest_airport"]


def route_country_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each route's endpoint countries, used to classify it as domestic or international."""
    cleaned = Warehouse.over(spark, source_dir).cleaned
    routes = facts.join_route_countries(cleaned["routes"], cleaned["airports"])
    return routes.select("routeid", "source_country", "dest_country")


def any_airport_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return airports used as a route source or destination, with their roles."""
    return Warehouse.over(spark, source_dir).airports_in_any_role()


def flight_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flight dates, as dates for the detailed star and string keys for the aggregated."""
    return dimensions.build_flight_date_dimension(
        Warehouse.over(spark, source_dir).cleaned["flights"]
    )


def build_star(
    spark: SparkSession,
    source_dir: str,
    star: str,
    level: Level,
    target_dir: str | None = None,
) -> DataFrame:
    """Write a star schema's tables and return the fact table without its partition column."""
    warehouse = Warehouse.over(spark, source_dir, checked=True)
    name = fact_name(star, level)
    write_tables(
        warehouse,
        [name, *STAR_DIMENSIONS[name]],
        resolve_output_folder(spark, target_dir),
    )
    return warehouse.facts[name].drop("flight_year", "join_year")


def aggregated_route_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema for route count, cost and distance per airline and airport pair."""
    return build_star(spark, source_dir, "route", Level.AGGREGATED, target_dir)


def detailed_route_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema for cost and distance per route."""
    return build_star(spark, source_dir, "route", Level.DETAILED, target_dir)


def aggregated_membership_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema for member count and net sales per type, age band and join date."""
    return build_star(spark, source_dir, "membership", Level.AGGREGATED, target_dir)


def detailed_membership_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema for member count and net sales per type, passenger and join date."""
    return build_star(spark, source_dir, "membership", Level.DETAILED, target_dir)


def aggregated_ticket_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema for ticket sales coded by age band, fare class and flight type."""
    return build_star(spark, source_dir, "transaction", Level.AGGREGATED, target_dir)


def detailed_ticket_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema for payments and agent profit per flight and passenger."""
    return build_star(spark, source_dir, "transaction", Level.DETAILED, target_dir)


def build_corrected_ticket_fact(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write an aggregated ticket fact with a unique key and fare classes assigned per ticket."""
    fact_df = facts.corrected_ticket_fact(Warehouse.over(spark, source_dir).tickets())
    path = f"{resolve_output_folder(spark, target_dir)}/facts/transaction_corrected"
    return write_table(fact_df, path, partition_by="flight_year").drop("flight_year")
