"""Reports on the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.functions.numbers import safe_divide
from starmart.operators.olap import SUBTOTAL_MASK, cube, label_subtotals
from starmart.operators.windows import dense_rank_within
from starmart.plans.warehouse import Warehouse
from starmart.reports.star_joins import with_airports
from starmart.warehouse.rules import Level

# Subtotal label for each dimension.
_CUBE_LABELS = {
    "departure_city": "Any City",
    "departure_country": "Any Country",
    "arrival_city": "Any City",
    "arrival_country": "Any Country",
}


def city_rank(warehouse: Warehouse, level: Level) -> DataFrame:
    """Rank destination cities within each country by number of incoming routes."""
    return (
        warehouse.fact("route", level)
        .join(warehouse.airport_lookup("destairportid"), "destairportid")
        .groupBy("country", "city")
        .agg(F.sum("total_incoming_routes").alias("total_incoming_routes"))
        .withColumn(
            "city_rank", dense_rank_within("total_incoming_routes", ["country"])
        )
    )


def route_cube(warehouse: Warehouse, level: Level) -> DataFrame:
    """Cube route counts and average distance by departure and arrival city and country.

    The standard report shows the departure country in the `arrival_country` column, although it
    groups by the actual arrival country. It also averages over fact rows instead of routes.
    `route_cube_by_route` corrects both issues.
    """
    cube_df = _build_route_cube(warehouse, level)
    return cube_df.withColumn("arrival_country", col("departure_country")).select(
        *_CUBE_LABELS,
        "number_of_routes",
        safe_divide(col("distance"), col("measured_rows")).alias("average_distance"),
    )


def route_cube_by_route(warehouse: Warehouse, level: Level) -> DataFrame:
    """Build the route cube with the actual arrival country, a unique key and per-route averages."""
    return _build_route_cube(warehouse, level).select(
        *_CUBE_LABELS,
        SUBTOTAL_MASK,
        "number_of_routes",
        safe_divide(col("distance"), col("number_of_routes")).alias("average_distance"),
    )


def _build_route_cube(warehouse: Warehouse, level: Level) -> DataFrame:
    fact = with_airports(
        warehouse.fact("route", level), warehouse, "departure_", "arrival_"
    )
    measures = {
        "number_of_routes": F.sum("total_number_of_routes"),
        "distance": F.sum("total_distance"),
        "measured_rows": count("total_distance"),
    }
    return label_subtotals(cube(fact, list(_CUBE_LABELS), measures), _CUBE_LABELS)


def aggregated_city_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank cities within each country by incoming routes, from the aggregated fact."""
    return city_rank(Warehouse.over(spark, source_dir), Level.AGGREGATED)


def detailed_city_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank cities within each country by incoming routes, from the detailed fact."""
    return city_rank(Warehouse.over(spark, source_dir), Level.DETAILED)


def aggregated_route_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube route counts and average distance by city and country, from the aggregated fact."""
    return route_cube(Warehouse.over(spark, source_dir), Level.AGGREGATED)


def detailed_route_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube route counts and average distance by city and country, from the detailed fact."""
    return route_cube(Warehouse.over(spark, source_dir), Level.DETAILED)


def corrected_route_cube(
    spark: SparkSession, source_dir: str, level: Level = Level.AGGREGATED
) -> DataFrame:
    """Build the route cube with the actual arrival country and average distance per route.

    The result is the same at both fact levels.
    """
    return route_cube_by_route(Warehouse.over(spark, source_dir), level)
