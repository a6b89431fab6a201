"""Destination recommendations based on passengers who share the same home airports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)

from starmart.operators.frames import alias_columns, union_all
from starmart.operators.skew import repartition_for_fanout
from starmart.operators.windows import top_k_with_ties
from starmart.sources.views import read_routed_tickets
from starmart.storage.scratch import materialize, materialize_and_measure
from starmart.storage.sizing import bounded_tasks, materialize_if_large

# Weight, in flights, of the global group that every passenger belongs to in addition to their home
# airports. This group is also the fallback when the home airports yield too few candidates.
_GLOBAL_POPULARITY_WEIGHT = 2
# Pseudo-count of visits used to smooth each group's distribution towards global popularity.
_PRIOR_VISITS = 50
# Broadcast the rankings if they have at most this many entries (16 bytes each).
_MOST_BROADCAST_ENTRIES = 4_000_000
# Storage size ratio of a ticket to a home airport entry. Task sizing assumes ticket-sized rows.
_HOMES_PER_TICKET = 6


def recommend(history: DataFrame, count: int = 5) -> DataFrame:
    """Return each passenger's top `count` unvisited destinations among those others have visited.

    Every airport a passenger has used is a home airport, weighted by usage count. Each home airport
    group contributes its top `count` destinations that the passenger has not visited, scored by
    their share of the group's visits. Fan-out is therefore `count` rows per passenger and home
    airport, and all array sizes are bounded by the number of airports.
    """
    with bounded_tasks(history):
        usage = materialize(_airport_usage(history), "airport-usage")
    popularity = usage.groupBy("airport").agg(count_if("visited").alias("visitors"))
    popularity = materialize(popularity, "airport-popularity")
    by_passenger = repartition_for_fanout(usage, "passid", growth=_HOMES_PER_TICKET)
    travellers = materialize(_build_traveller_profiles(by_passenger), "travellers")
    with bounded_tasks(history):
        rankings, entry_count = materialize_and_measure(
            _rank_destinations(travellers, popularity),
            "destination-rankings",
            F.sum(size("visits")),
        )
    # Broadcasting the rankings lets one task compute and aggregate all of a passenger's scores.
    can_broadcast = (entry_count or 0) <= _MOST_BROADCAST_ENTRIES
    fanout = _HOMES_PER_TICKET * max(count, 1)

    # This prefix of the ranking is long enough to contain its top `count` unvisited airports.
    top_airports = F.slice("ranked_airports", 1, size("visited") + count)
    candidate = explode(F.slice(array_except(top_airports, "visited"), 1, count))
    position = array_position("ranked_airports", col("airport")).cast("int")
    global_group = expr(
        f"struct(bigint(null) AS home, bigint({_GLOBAL_POPULARITY_WEIGHT}) AS weight)"
    )
    # Use integer scores so that ranks do not depend on summation order.
    score = floor(
        1e9 * col("weight") * element_at("visits", position) / col("all_visits")
    )
    join_condition = col("home").eqNullSafe(col("group"))
    scores = (
        repartition_for_fanout(travellers, "passid", growth=fanout)
        .select("passid", "visited", inline(array_append("homes", global_group)))
        .join(broadcast(rankings) if can_broadcast else rankings, join_condition)
        .withColumn("airport", candidate)
        .groupBy("passid", col("airport").alias("destairportid"))
        .agg(F.sum(score).alias("votes"))
    )
    sort_key = struct("votes", -col("destairportid"))
    top_k = top_k_with_ties(
        scores, sort_key, count, "recommendation_rank", within=["passid"]
    )
    top_k = top_k.select("passid", "recommendation_rank", "destairportid")
    return (
        top_k
        if can_broadcast
        else materialize_if_large(top_k, "recommendations", fanout)
    )


def _airport_usage(history: DataFrame) -> DataFrame:
    endpoints = array(
        struct(*alias_columns(airport=col("sourceairportid"), arrives=lit(False))),
        struct(*alias_columns(airport=col("destairportid"), arrives=lit(True))),
    )
    return (
        history.select("passid", inline(endpoints))
        .dropna()
        .groupBy("passid", "airport")
        .agg(*alias_columns(uses=F.count("*"), visited=bool_or("arrives")))
    )


def _build_traveller_profiles(usage: DataFrame) -> DataFrame:
    """Collect each passenger's `visited` destinations and weighted home airports (`homes`)."""
    home = struct(*alias_columns(home=col("airport"), weight=col("uses")))
    return usage.groupBy("passid").agg(
        collect_list(when(col("visited"), col("airport"))).alias("visited"),
        collect_list(home).alias("homes"),
    )


def _rank_destinations(travellers: DataFrame, popularity: DataFrame) -> DataFrame:
    """Rank destinations by smoothed visits per home airport `group`. The null group is global."""
    destinations = popularity.filter(col("visitors") > 0)
    prior = _PRIOR_VISITS * col("visitors") / popularity.agg(F.sum("visitors")).scalar()
    visits_by_home = (
        travellers.select(explode("homes.home").alias("group"), "visited")
        .select("group", explode("visited").alias("airport"))
        .groupBy("group", "airport")
        .count()
        .join(destinations, "airport")
    )
    smoothed = union_all([visits_by_home, destinations]).withColumn(
        "visits", zeroifnull("count") + prior
    )
    ranked = sort_array(collect_list(struct("visits", "airport")), asc=False)
    return smoothed.groupBy("group").agg(
        *alias_columns(
            ranked_airports=ranked["airport"],
            visits=ranked["visits"],
            all_visits=zeroifnull(F.sum("count")) + _PRIOR_VISITS,
        )
    )


def recommend_destinations(
    spark: SparkSession, source_dir: str, before_year: int = 2014, count: int = 5
) -> DataFrame:
    """Recommend new destinations to passengers who flew before `before_year`, using only those flights."""
    visits = read_routed_tickets(spark, source_dir).dropna(
        subset=["passid", "destairportid"]
    )
    return recommend(visits.filter(year("flightdate") < before_year), count)
