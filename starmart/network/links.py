"""Edge lists for the airport graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimensional import join_role_playing_dimension
from starmart.plans.warehouse import Warehouse
from starmart.warehouse.facts import AIRPORT_ROLES


def route_links(warehouse: Warehouse) -> DataFrame:
    """Return cleaned routes between known airports as `src` to `dst` edges, excluding self-loops."""
    airports = warehouse.cleaned["airports"].select("airportid")
    routes = join_role_playing_dimension(
        warehouse.cleaned["routes"], airports, "airportid", AIRPORT_ROLES
    )
    return routes.withColumnsRenamed(
        {"sourceairportid": "src", "destairportid": "dst"}
    ).filter("src != dst")


def ticket_flows(warehouse: Warehouse) -> DataFrame:
    """Return `src` to `dst` edges with the raw ticket count as `weight`."""
    return (
        warehouse.raw["ticket_transactions"]
        .groupBy("flightid")
        .count()
        .join(warehouse.raw["flights"], "flightid")
        .join(route_links(warehouse), "routeid")
        .groupBy("src", "dst")
        .agg(F.sum("count").alias("weight"))
    )
