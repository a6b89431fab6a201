"""Community detection using a synchronous variant of the Louvain method.

In each sweep, all nodes move in parallel to the neighbouring community with the highest modularity
gain. Once modularity stops improving, communities are aggregated into the nodes of a smaller graph,
and the process repeats until no communities merge (Blondel et al., 2008; Lu, Halappanavar and
Kalyanaraman, 2015).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starmart.operators.dimensional import join_role_playing_dimension
from starmart.operators.frames import alias_columns
from starmart.operators.skew import join_group_aggregates
from starmart.storage.scratch import Scratch, materialize, scratch_space

# Simultaneous moves can cancel out, so one sweep without improvement does not imply convergence.
_EARLY_STOPPING_ROUNDS = 2
# Modularity gains below this threshold are treated as rounding error.
_TOLERANCE = 1e-9
# Percentage of nodes in non-singleton communities that skip each sweep, to damp oscillation.
_SKIPPED_NODE_PERCENT = 30


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a `community` to each `node`, treating edges (`src`, `dst`, `weight`) as undirected."""
    with scratch_space(edges.sparkSession) as scratch:
        graph, total_weight = scratch.store_and_measure(
            symmetrise_edges(edges), "graph", F.sum("weight")
        )
        members = graph.select(
            *alias_columns(node=col("src"), community=col("src"))
        ).distinct()
        while (
            total_weight
            and (labels := _optimise_modularity(graph, total_weight, scratch))
            is not None
        ):
            graph = scratch.store(_aggregate_communities(graph, labels), "graph")
            merges = labels.select(col("node").alias("former"), "community")
            members = (
                members.toDF("node", "former").join(merges, "former").drop("former")
            )
        return materialize(members, "communities")


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each connected pair in both directions, with weights summed across directions."""
    reverse = struct(*alias_columns(src=col("dst"), dst=col("src")))
    bidirectional = edges.select(inline(array(struct("src", "dst"), reverse)), "weight")
    return bidirectional.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _optimise_modularity(
    graph: DataFrame, total_weight: float, scratch: Scratch
) -> DataFrame | None:
    """Return the highest-modularity labels found, or None if none improve on singletons."""
    labels = graph.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    labels = labels.withColumn("community", col("node"))
    metrics = struct(F.sum("standing") / total_weight, count_if("is_restless"))
    best_labels = None
    best_modularity = float("-inf")
    best_sweep = 0
    for sweep in count():
        updated = _run_local_move_sweep(graph, labels, total_weight, sweep)
        updated, (modularity, improvable_count) = scratch.store_and_measure(
            updated, "labels", metrics
        )
        if modularity > best_modularity + _TOLERANCE:
            best_labels = labels
            best_modularity = modularity
            best_sweep = sweep
        if not improvable_count or sweep - best_sweep >= _EARLY_STOPPING_ROUNDS:
            return best_labels if best_sweep else None
        labels = updated.select(labels.columns)


def _run_local_move_sweep(
    graph: DataFrame, labels: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Return each node's next community, along with metrics for its current assignment.

    The sum of `standing` divided by `total_weight` is the modularity of the input labels, up to an
    additive constant.
    """
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    nodes = join_group_aggregates(labels, volumes, "community")
    # A zero-weight self-loop lets a node stay in a community where it has no neighbours.
    edges = graph.filter("src != dst").union(labels.select("node", "node", lit(0)))
    candidates = (
        join_role_playing_dimension(edges, nodes, "node", {"src": "own_", "dst": ""})
        .groupBy(
            "src", "own_strength", "own_community", "own_volume", "community", "volume"
        )
        .agg(F.sum("weight").alias("pull"))
    )
    strength = col("own_strength")
    is_current = col("community") == col("own_community")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    gain = col("pull") - strength / total_weight * volume_without_node
    # Two singletons that select each other would swap indefinitely, so only the lower-volume one moves.
    outranks_target = array("own_volume", "own_community") > array(
        "volume", "community"
    )
    is_skipped = pmod(xxhash64(lit(seed), "src"), lit(100)) < _SKIPPED_NODE_PERCENT
    defer_move = when(col("own_volume") == strength, outranks_target).otherwise(
        is_skipped
    )
    next_community = when(defer_move, col("own_community")).otherwise(col("community"))
    return candidates.groupBy(*alias_columns(node=col("src"), strength=strength)).agg(
        *alias_columns(
            community=max_by(next_community, struct(gain, is_current, "community")),
            standing=F.max(when(is_current, gain)),
            is_restless=F.max(gain) > F.max(when(is_current, gain)),
        )
    )


def _aggregate_communities(graph: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        join_role_playing_dimension(
            graph, labels, "node", {"src": "src_", "dst": "dst_"}
        )
        .groupBy(*alias_columns(src=col("src_community"), dst=col("dst_community")))
        .agg(F.sum("weight").alias("weight"))
    )
