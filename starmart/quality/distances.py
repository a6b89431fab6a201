"""Validation of reported route distances against airport coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from starmart.functions.geo import great_circle_km, geo_point
from starmart.operators.dimensional import join_role_playing_dimension
from starmart.sources.tables import read_sources
from starmart.warehouse.facts import AIRPORT_ROLES


def with_great_circle_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `great_circle_km`, null unless both airports are known and have valid coordinates."""
    positions = airports.select(
        "airportid", geo_point(col("latitude"), col("longitude")).alias("position")
    )
    distance = great_circle_km(col("source_position"), col("dest_position"))
    return join_role_playing_dimension(
        routes, positions, "airportid", AIRPORT_ROLES, "left"
    ).select(*routes.columns, distance.alias("great_circle_km"))


def validate_route_distances(
    routes: DataFrame,
    airports: DataFrame,
    abs_tol_km: float = 25.0,
    rel_tol: float = 0.1,
) -> DataFrame:
    """Validate each route's distance; it is implausible if the error exceeds both tolerances."""
    reported_km = col("distance")
    expected_km = col("great_circle_km")
    tolerance_km = greatest(lit(abs_tol_km), expected_km * rel_tol)
    verdict = (
        when(reported_km.isNull(), "missing")
        .when(reported_km < 0, "negative")
        .when(expected_km.isNull(), "unchecked")
        .when(F.abs(reported_km - expected_km) > tolerance_km, "implausible")
        .otherwise("ok")
    )
    return with_great_circle_distance(routes, airports).select(
        "routeid", reported_km, expected_km, verdict.alias("verdict")
    )


def check_route_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every raw route's distance, since cleaning does not remove invalid distances."""
    return validate_route_distances(
        *read_sources(spark, source_dir, "routes", "airports")
    )
