"""Reachability, shortest paths and connected components in the route graph."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, struct

from starmart.functions.numbers import MONEY_TYPE
from starmart.network.links import route_links
from starmart.operators.components import label_components
from starmart.operators.frames import alias_columns
from starmart.operators.paths import find_shortest_paths
from starmart.plans.warehouse import Warehouse
from starmart.warehouse.rules import HOME_COUNTRY


def min_hop_counts(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum hop count from each of the `origins` to every other reachable airport."""
    airport = col("airportid")
    initial_paths = origins.select(
        *alias_columns(origin=airport, node=airport, cost=lit(0))
    )
    paths = find_shortest_paths(
        initial_paths, edges.select("src", "dst").distinct(), col("cost") + 1
    )
    return paths.filter("origin != node").select(
        *alias_columns(
            origin_airportid=col("origin"), airportid=col("node"), legs=col("cost")
        )
    )


def distances_from_hub(edges: DataFrame) -> DataFrame:
    """Find shortest paths from the airport with the most outgoing edges of positive distance.

    Ties are broken by fewest legs, then by lowest previous airport id.
    """

    def build_cost(distance: Column, legs: Column, predecessor: Column) -> Column:
        return struct(
            *alias_columns(
                shortest_distance=distance.cast(MONEY_TYPE),
                legs=legs,
                previous_airportid=predecessor,
            )
        )

    valid_edges = edges.filter(col("distance") > 0)
    hub = valid_edges.groupBy("src").count().orderBy(desc("count"), "src").limit(1)
    initial_cost = build_cost(lit(Decimal(0)), lit(0), lit(None).cast("long"))
    total_distance = col("cost.shortest_distance") + col("distance")
    paths = find_shortest_paths(
        hub.select(
            *alias_columns(origin=col("src"), node=col("src"), cost=initial_cost)
        ),
        valid_edges.groupBy("src", "dst").agg(F.min("distance").alias("distance")),
        build_cost(total_distance, col("cost.legs") + 1, col("src")),
    )
    return paths.select(col("node").alias("airportid"), "cost.*")


def network_components(route_edges: DataFrame) -> DataFrame:
    """Label the airports that each airline serves with their connected component in its network."""
    edges = route_edges.select("airlineid", "src", "dst").dropna().distinct()
    nodes = edges.select("airlineid", explode(array("src", "dst")).alias("airportid"))
    components = label_components(
        nodes.distinct(), "airportid", edges, within=["airlineid"]
    )
    return components.select("airlineid", "airportid", "component_id", "component_size")


def airport_fewest_legs(
    spark: SparkSession, source_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the fewest flight legs from every airport in `country` to each reachable airport."""
    warehouse = Warehouse.over(spark, source_dir)
    origins = warehouse.cleaned["airports"].filter(col("country") == country)
    return min_hop_counts(route_links(warehouse), origins)


def hub_shortest_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reachable airport's shortest distance from the busiest hub and its predecessor."""
    return distances_from_hub(route_links(Warehouse.over(spark, source_dir)))


def airline_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each airline's route network into connected components."""
    return network_components(route_links(Warehouse.over(spark, source_dir)))
