"""Weighted PageRank, solved to convergence.

Dangling nodes use the same teleport distribution as all other nodes, so the scores are proportional
to the solution of x = 1 + Mx, where M is the damped transition matrix. Fixed-point iteration takes
well over a hundred steps. Instead, each pass runs a few steps and combines their results by least
squares (restarted GMRES; Saad and Schultz, 1986), which takes about a third as many.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from starmart.operators.frames import alias_columns, union_all
from starmart.operators.skew import join_group_aggregates
from starmart.storage.scratch import materialize, materialize_and_measure

_STEPS_PER_PASS = 8
# Krylov vectors: column `flow_k` is the current residual propagated k steps along the edges.
_FLOW_COLUMNS = [f"flow_{step}" for step in range(_STEPS_PER_PASS + 1)]
# Column k encodes the residual reduction from adding flow k to the solution: flow k - flow (k + 1).
_RESIDUAL_UPDATE_MATRIX = -np.diff(np.eye(len(_FLOW_COLUMNS)), axis=1)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edges (`src`, `dst`, `weight`).

    Scores are positive and sum to 1. Their L1 error is at most about `tolerance / (1 - damping)`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(edges, damping), "pagerank-moves")
    state = transitions.filter("stays").select(
        *alias_columns(node=col("src"), score=lit(0.0), flow_0=lit(1.0))
    )
    residual, use_least_squares = 1.0, True
    while residual > tolerance:
        state, gram = _walk(state, transitions)
        weights = np.linalg.lstsq(
            _RESIDUAL_UPDATE_MATRIX.T @ gram @ _RESIDUAL_UPDATE_MATRIX,
            _RESIDUAL_UPDATE_MATRIX.T @ gram[0],
        )[0]
        # If least squares stalls, fall back to fixed-point iteration, which always converges.
        use_least_squares &= (
            _estimate_rms_norm(_compute_residual(weights), gram) <= damping * residual
        )
        if not use_least_squares:
            weights = np.ones(_STEPS_PER_PASS)
        state = state.select(
            "node",
            (col("score") + _combine_flows(weights)).alias("score"),
            _combine_flows(_compute_residual(weights)).alias("flow_0"),
        )
        residual = _estimate_rms_norm(_compute_residual(weights), gram)
    total_score = state.agg(F.sum("score")).scalar()
    return state.select("node", (col("score") / total_score).alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities, plus a self-loop that carries each node's state."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    probability = (damping * col("weight") / col("leaving")).alias("share")
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    return union_all(
        [
            join_group_aggregates(edges, out_weights, "src").select(
                "src", "dst", probability
            ),
            nodes.select(
                "src", *alias_columns(dst=col("src"), share=lit(0.0), stays=lit(True))
            ),
        ]
    )


def _walk(state: DataFrame, transitions: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the state with all flow columns added, and their Gram matrix (mean pairwise products)."""
    for previous, flow in pairwise(_FLOW_COLUMNS):
        carried_columns = {
            name: F.max(when(col("stays"), col(name))) for name in state.columns[1:]
        }
        state = (
            state.withColumnRenamed("node", "src")
            .join(transitions, "src")
            .groupBy(col("dst").alias("node"))
            .agg(
                *alias_columns(**carried_columns),
                F.sum(col(previous) * col("share")).alias(flow),
            )
        )
    upper = np.triu_indices(len(_FLOW_COLUMNS))
    means = (
        expr(f"coalesce(avg({_FLOW_COLUMNS[i]} * {_FLOW_COLUMNS[j]}), 0)")
        for i, j in zip(*upper)
    )
    state, mean_products = materialize_and_measure(state, "pagerank", array(*means))
    gram = np.zeros((len(_FLOW_COLUMNS), len(_FLOW_COLUMNS)))
    gram[upper] = gram.T[upper] = mean_products
    return state, gram


def _compute_residual(weights: np.ndarray) -> np.ndarray:
    """Return the residual's flow coefficients after adding the weighted flows to the solution."""
    return np.eye(len(_FLOW_COLUMNS))[0] - _RESIDUAL_UPDATE_MATRIX @ weights


def _estimate_rms_norm(weights: np.ndarray, gram: np.ndarray) -> float:
    """Estimate the RMS norm of a linear combination of flows, with a margin for rounding error."""
    rounding_error = (
        np.finfo(float).eps * np.abs(weights) @ np.abs(gram) @ np.abs(weights)
    )
    return np.sqrt(abs(weights @ gram @ weights) + rounding_error)


def _combine_flows(weights: np.ndarray) -> Column:
    return sum(
        col(flow) * weight for flow, weight in zip(_FLOW_COLUMNS, weights.tolist())
    )
