"""One-stop itineraries that an airline could sell where it has no direct route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from starmart.functions.numbers import MONEY_TYPE
from starmart.operators.frames import alias_columns
from starmart.operators.skew import repartition_for_fanout
from starmart.sources.tables import read_source

# Salt the inbound legs of each airline hub across this many buckets to mitigate skew.
_HUB_SALT_BUCKETS = 16


def one_stop_options(routes: DataFrame) -> DataFrame:
    """Count connections and find the shortest for each airline and airport pair with no direct leg.

    Parallel routes are pre-aggregated to a count and minimum distance before the self-join, so the
    cost scales with the number of airports an airline serves rather than its number of routes.
    """
    id_columns = ["routeid", "airlineid", "sourceairportid", "destairportid"]
    legs = (
        routes.dropna(subset=id_columns)
        .filter((least(*id_columns) >= 0) & (col("distance") > 0))
        .filter("sourceairportid != destairportid")
        .groupBy("airlineid", "sourceairportid", "destairportid")
        .agg(count("*"), F.min("distance"))
    )
    inbound = legs.toDF(
        "airlineid", "origin_airportid", "via", "routes_in", "distance_in"
    )
    onward = legs.toDF(
        "airlineid", "via", "final_airportid", "routes_on", "distance_on"
    )
    inbound = inbound.withColumn(
        "split", pmod(F.hash("origin_airportid"), lit(_HUB_SALT_BUCKETS))
    )
    onward = onward.withColumn(
        "split", explode(sequence(lit(0), lit(_HUB_SALT_BUCKETS - 1)))
    )

    join_keys = ["airlineid", "via", "split"]
    itinerary_keys = ["airlineid", "origin_airportid", "final_airportid"]
    distance = (col("distance_in") + col("distance_on")).alias("distance")
    shortest = F.min(struct(distance, "via"))
    return (
        repartition_for_fanout(inbound, *join_keys)
        # Force a sort-merge join: Spark's size estimates ignore salt replication and could trigger a broadcast.
        .join(repartition_for_fanout(onward, *join_keys).hint("merge"), join_keys)
        .filter("origin_airportid != final_airportid")
        .groupBy(*itinerary_keys)
        .agg(
            *alias_columns(
                connections=F.sum(col("routes_in") * col("routes_on")),
                via_airports=count("*"),
                shortest_distance=shortest["distance"].cast(MONEY_TYPE),
                best_via_airportid=shortest["via"],
            )
        )
        .join(
            legs.select(legs.columns[:3]).toDF(*itinerary_keys),
            itinerary_keys,
            "left_anti",
        )
    )


def one_stop_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each airline's one-stop options for airport pairs that it does not serve directly."""
    return one_stop_options(read_source(spark, source_dir, "routes"))
