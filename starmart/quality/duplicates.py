"""Near-duplicate detection for passenger and airport records."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from starmart.functions.geo import great_circle_km, grid_cell, geo_point
from starmart.functions.text import match_form
from starmart.operators.components import label_components
from starmart.operators.frames import alias_columns
from starmart.operators.skew import join_group_aggregates
from starmart.sources.tables import read_source, read_sources
from starmart.storage.scratch import materialize

# Side of a cubic grid cell as a fraction of the match radius. The cell diagonal is shorter than
# the radius, and two points within the radius are at most two cells apart along each axis.
_CELL_SIDE = 0.55
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def find_duplicate_passengers(passengers: DataFrame) -> DataFrame:
    """Return duplicates by age and normalized name and nationality, with their master ID."""
    match_keys = ["age", "fullname", "nationality"]
    normalized_columns = alias_columns(
        fullname=match_form("fullname"), nationality=match_form("nationality")
    )
    normalized_df = passengers.select("passid", "age", *normalized_columns)
    groups = normalized_df.groupBy(*match_keys).agg(
        *alias_columns(master_passid=F.min("passid"), group_size=count("*"))
    )
    return join_group_aggregates(
        normalized_df, groups.filter(col("group_size") > 1), match_keys
    ).drop(*match_keys)


def match_duplicate_airports(airports: DataFrame, radius_km: float) -> DataFrame:
    """Return edges (`src`, `dst`) whose connected components are the duplicate airport clusters.

    Two airports match if they share a normalized name and lie within `radius_km`. Airports are
    bucketed into grid cells small enough that all same-name airports in a cell match. Each is
    linked to its cell's representative (lowest ID), which is linked to the representatives of
    nearby cells containing a match. The edge count is therefore linear rather than quadratic.
    """
    cell_keys = ["name", "x", "y", "z"]
    points = airports.select(
        "airportid",
        *alias_columns(
            name=match_form("name"), place=geo_point(col("latitude"), col("longitude"))
        ),
    ).dropna()
    points = points.withColumn("cell", grid_cell(col("place"), radius_km * _CELL_SIDE))
    points = points.select("airportid", "name", "place", "cell.*")
    cell_min_ids = points.groupBy(*cell_keys).agg(F.min("airportid").alias("first"))
    cell_members = materialize(
        join_group_aggregates(points, cell_min_ids, cell_keys), "airport-cells"
    )

    distinct_points = cell_members.drop("airportid").distinct()
    offsets = expr(
        f"array({', '.join(f'array{offset}' for offset in _FORWARD_NEIGHBOUR_OFFSETS)})"
    )
    shifted_coords = {
        axis: col(axis) + col("step")[index] for index, axis in enumerate("xyz")
    }
    candidates = distinct_points.withColumn("step", explode(offsets)).withColumns(
        shifted_coords
    )
    representatives = cell_members.filter(col("airportid") == col("first"))
    candidates = candidates.join(
        representatives.select(*cell_keys, col("first").alias("dst")), cell_keys
    )
    other_points = distinct_points.select(
        *alias_columns(other_first=col("first"), other_place=col("place"))
    )
    is_within_radius = great_circle_km(col("place"), col("other_place")) <= radius_km
    inter_cell_edges = candidates.join(
        other_points, (col("dst") == col("other_first")) & is_within_radius, "left_semi"
    )

    intra_cell_edges = cell_members.select(
        *alias_columns(src=col("airportid"), dst=col("first"))
    )
    return intra_cell_edges.union(inter_cell_edges.select("first", "dst"))


def resolve_master_airports(
    airports: DataFrame, routes: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Return each airport's master ID, duplicate cluster size and number of routes to repoint."""
    clusters = label_components(
        airports, "airportid", match_duplicate_airports(airports, radius_km)
    )
    endpoints = explode(array_distinct(array("sourceairportid", "destairportid")))
    route_counts = (
        routes.select(endpoints.alias("airportid")).groupBy("airportid").count()
    )
    repoint_count = when(col("airportid") != col("component_id"), col("count"))
    return clusters.join(route_counts, "airportid", "left").select(
        "airportid",
        *alias_columns(
            master_airportid=col("component_id"),
            cluster_size=col("component_size"),
            routes_to_repoint=coalesce(repoint_count, lit(0)),
        ),
    )


def duplicate_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate passengers and identify the master record for each group."""
    return find_duplicate_passengers(read_source(spark, source_dir, "passengers"))


def resolve_duplicate_airports(
    spark: SparkSession, source_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Map airports with the same normalized name and nearby coordinates to one master ID."""
    airports, routes = read_sources(spark, source_dir, "airports", "routes")
    return resolve_master_airports(
        airports.filter(col("airportid") >= 0), routes, radius_km
    )
