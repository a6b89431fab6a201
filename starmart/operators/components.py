"""Connected components by iterative graph contraction.

Each pass shuffles the edges by node, and every task contracts each of its local components to a
single root. Local components from different tasks that share a node are then linked, and those
links form the much smaller graph for the next pass. Roots are chosen by a hash that is reseeded on
each pass, so even a long chain shrinks geometrically (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from starmart.operators.frames import alias_columns
from starmart.operators.skew import join_group_aggregates
from starmart.session import register_pickle_by_value
from starmart.storage.scratch import materialize, materialize_and_measure

# Approximate maximum number of edges a task buffers, regardless of partition size.
_EDGES_IN_MEMORY = 2_000_000

register_pickle_by_value(__name__)


def label_components(
    nodes: DataFrame, key: str, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Label each node with its `component_id` (the smallest key) and `component_size`.

    `nodes` must be distinct. `edges` has `src` and `dst` columns and is treated as undirected. Each
    `within` group is a separate graph. All of these columns must be non-null 64-bit integers.
    """
    roots = _find_component_roots(edges, within).withColumnRenamed("node", key)
    node_roots = (
        nodes.select(*within, key)
        .join(roots, [*within, key], "left")
        .withColumn("root", coalesce("root", key))
    )
    node_roots = materialize(node_roots, "components")
    components = node_roots.groupBy(*within, "root").agg(
        *alias_columns(component_id=F.min(key), component_size=F.count("*"))
    )
    return join_group_aggregates(node_roots, components, [*within, "root"]).drop("root")


def _find_component_roots(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Map each `node` that has a neighbour to the `root` of its connected component."""
    node_keys = [*within, "node"]
    roots_by_pass = []
    for seed in count():
        contracted = materialize(
            _contract_graph(edges, within, seed), "component-pieces"
        )
        roots = contracted.groupBy(*node_keys).agg(F.min("piece").alias("root"))
        roots_by_pass.append(roots)
        links = join_group_aggregates(contracted, roots, node_keys).filter(
            col("piece") != col("root")
        )
        links = links.select(
            *within, *alias_columns(src=col("piece"), dst=col("root"))
        ).distinct()
        edges, edge_count = materialize_and_measure(
            links, "component-links", F.count("*")
        )
        if not edge_count:
            break

    roots = roots_by_pass.pop()
    for previous_roots in reversed(roots_by_pass):
        merged = roots.withColumnsRenamed({"root": "merged", "node": "root"})
        roots = join_group_aggregates(
            previous_roots, merged, [*within, "root"], "left"
        ).select(*node_keys, coalesce("merged", "root").alias("root"))
    return roots


def _contract_graph(edges: DataFrame, within: Sequence[str], seed: int) -> DataFrame:
    """Return (`node`, `piece`) pairs, where `piece` is the root node of a local component."""
    bidirectional = array(
        struct("src", "dst"), struct(*alias_columns(src=col("dst"), dst=col("src")))
    )
    ranks = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    schema = ", ".join(f"`{name}` long" for name in (*within, "node", "piece"))
    return (
        edges.filter(col("src") != col("dst"))
        .select(*within, inline(bidirectional))
        .hint("rebalance", *within, "src")
        .select("*", *ranks)
        .mapInArrow(partial(_contract_partition, within=list(within)), schema)
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], within: list[str]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _EDGES_IN_MEMORY:
            yield _contract_edges(pa.Table.from_batches(buffer), within)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _contract_edges(pa.Table.from_batches(buffer), within)


def _contract_edges(edges: pa.Table, within: list[str]) -> pa.RecordBatch:
    def concat_columns(first: str, second: str) -> np.ndarray:
        return np.concatenate([edges[first].to_numpy(), edges[second].to_numpy()])

    # Assign consecutive indices to the distinct nodes in hash order.
    keys = np.stack(
        [*(concat_columns(name, name) for name in within), concat_columns("src", "dst")]
    )
    order = np.lexsort([*keys, concat_columns("src_rank", "dst_rank")])
    keys = keys[:, order]
    is_first = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    node_indices = np.empty_like(order)
    node_indices[order] = np.cumsum(is_first) - 1
    nodes = keys[:, is_first]

    # Union-find: link each root to its lowest neighbour and compress paths until no edge spans two trees.
    parent = np.arange(nodes.shape[1])
    endpoints = node_indices.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        [*nodes, nodes[-1][parent]], names=[*within, "node", "piece"]
    )
