"""Airport hub scoring and market region detection on the ticket flow graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from starmart.functions.numbers import coalesce_zero, sum_or_zero
from starmart.network.links import ticket_flows
from starmart.operators.communities import find_communities, symmetrise_edges
from starmart.operators.dimensional import join_role_playing_dimension
from starmart.operators.frames import alias_columns
from starmart.operators.pagerank import pagerank
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import materialize, resolve_output_folder
from starmart.storage.tables import write_table


def hub_scores(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each airport's arriving ticket count and its PageRank weighted by ticket flows."""
    arrivals = flows.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("arriving")
    )
    return (
        pagerank(flows, damping)
        .join(arrivals, "node", "left")
        .select(
            *alias_columns(
                airportid=col("node"),
                arriving_tickets=coalesce_zero("arriving", "long"),
                hub_score=col("score"),
            )
        )
    )


def market_regions(flows: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's region, total inbound and outbound tickets, and intra-region tickets.

    A region takes the id and name of its busiest airport. An airport without tickets falls back to
    the region of its country's busiest airport, or forms its own region if there is none.
    """
    communities = find_communities(flows)
    is_intra_region = col("community") == col("other_community")
    traffic = (
        join_role_playing_dimension(
            symmetrise_edges(flows), communities, "node", {"src": "", "dst": "other_"}
        )
        .groupBy(col("src").alias("airportid"), "community")
        .agg(
            F.sum("weight").alias("tickets"),
            sum_or_zero(when(is_intra_region, col("weight")), "long").alias(
                "regional_tickets"
            ),
        )
    )
    airport_traffic = airports.select("airportid", "country").join(
        traffic, "airportid", "left"
    )
    airport_traffic = materialize(airport_traffic, "region-traffic")
    busiest = max_by("airportid", struct("tickets", -col("airportid")))
    hubs = (
        airport_traffic.dropna(subset="community")
        .groupBy("community")
        .agg(busiest.alias("leader"))
    )
    airports_with_hub = airport_traffic.join(hubs, "community", "left")
    country_fallbacks = airports_with_hub.groupBy("country").agg(
        max_by("leader", struct("tickets", -col("airportid"))).alias("country_leader")
    )
    region_names = airports.select(
        *alias_columns(region_id=col("airportid"), region_name=col("name"))
    )
    return (
        airports_with_hub.join(country_fallbacks, "country", "left")
        .withColumn("region_id", coalesce("leader", "country_leader", "airportid"))
        .join(region_names, "region_id")
        .select("airportid", "region_id", "region_name", "tickets", "regional_tickets")
        .fillna(0, subset=["tickets", "regional_tickets"])
    )


def airport_hub_scores(
    spark: SparkSession, source_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score airports by their centrality in the ticket flow graph."""
    flows = materialize(ticket_flows(Warehouse.over(spark, source_dir)), "ticket-flows")
    return hub_scores(flows, damping)


def airport_market_regions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the market region dimension, derived by community detection on ticket flows."""
    warehouse = Warehouse.over(spark, source_dir)
    flows = materialize(ticket_flows(warehouse), "ticket-flows")
    path = f"{resolve_output_folder(spark, target_dir)}/dimensions/market_region"
    return write_table(market_regions(flows, warehouse.cleaned["airports"]), path)
