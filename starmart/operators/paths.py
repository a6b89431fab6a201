"""Multi-source shortest paths using Bellman-Ford relaxation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, when

from starmart.operators.frames import alias_columns, union_all
from starmart.storage.scratch import materialize, materialize_and_measure

_CHECKPOINT_INTERVAL = 5


def find_shortest_paths(
    sources: DataFrame, edges: DataFrame, extended_cost: Column
) -> DataFrame:
    """Return the minimum `cost` from each `origin` to every reachable `node`, with no hop limit.

    `sources` holds those three columns for the zero-length paths. `edges` has `src`, `dst` and any
    additional columns. Costs may be of any orderable type. `extended_cost` computes the cost of a
    path extended by one edge, from `cost` and the edge's columns, and must be greater than `cost`.
    """
    known_paths = frontier = materialize(
        sources.withColumn("improved", lit(True)), "paths"
    )
    transitions = materialize(_build_transitions(edges, known_paths), "path-moves")
    has_updates = True
    while has_updates:
        frontier = frontier.filter("improved")
        for _ in range(_CHECKPOINT_INTERVAL):
            frontier = _filter_improved_paths(
                _relax(frontier, transitions, extended_cost), known_paths
            )
        # Write only the newly found paths, so a long tail of small frontiers stays cheap.
        frontier, has_updates = materialize_and_measure(
            frontier, "paths", count_if("improved")
        )
        known_paths = known_paths.unionByName(frontier)
    return known_paths.groupBy("origin", "node").agg(F.min("cost").alias("cost"))


def _build_transitions(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build edge transitions for newly `improved` paths, plus self-loops (`stays`) for all paths."""
    nodes = edges.select("dst").union(sources.select("node")).distinct()
    improved_flags = explode(lit([True, False])).alias("improved")
    self_loops = nodes.select(
        "dst", improved_flags, *alias_columns(src=col("dst"), stays=lit(True))
    )
    return union_all(
        [edges.withColumns({"improved": lit(True), "stays": lit(False)}), self_loops]
    )


def _relax(
    paths: DataFrame, transitions: DataFrame, extended_cost: Column
) -> DataFrame:
    current_cost = when(col("stays"), col("cost"))
    min_cost = F.min(current_cost.otherwise(extended_cost))
    return (
        paths.withColumnRenamed("node", "src")
        .join(transitions, ["src", "improved"])
        .groupBy("origin", col("dst").alias("node"))
        .agg(
            *alias_columns(
                cost=min_cost, improved=~min_cost.eqNullSafe(F.min(current_cost))
            )
        )
    )


def _filter_improved_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    existing = known_paths.select(
        *(col(name).alias(f"known_{name}") for name in known_paths.columns)
    )
    is_dominated = expr(
        "known_origin = origin AND known_node = node AND known_cost <= cost"
    )
    return paths.join(existing, is_dominated, "left_anti")
