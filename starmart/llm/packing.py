"""Bin packing of document pieces into as few training sequences as possible.

Pieces are distributed across partitions of bounded size, and each partition is packed by best-fit
decreasing. Dual-feasible functions give a lower bound on the number of sequences a partition needs
(Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001). A partition
that meets its bound is provably optimal and is finalized. The sequences of the other partitions are
redistributed among them and repacked until the sequence count stops decreasing.

Packing operates on lengths only; the pieces themselves are shuffled once, at the end.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starmart.llm.documents import enrich_from_lookup
from starmart.operators.frames import alias_columns, union_all, unique_column_name
from starmart.operators.sequences import with_row_numbers
from starmart.storage.scratch import (
    Scratch,
    materialize,
    materialize_and_measure,
    scratch_space,
)

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "partition_bound",
)
_FEKETE_SCHEPERS_ORDERS = range(1, 21)


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 20_000
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to pieces with a `doc_id` and a `length`.

    Also adds columns for checking optimality: `partition_id`, `partition_sequences` (the number of
    sequences that partition uses) and `partition_bound` (a lower bound for any packing of it).

    Every row is packed, including duplicates. A null length counts as 0, and a length outside 0 to
    `capacity` raises `ValueError`. The packing depends only on the IDs and lengths, not on input
    partitioning or order; pieces with the same ID and length may be placed in either order.
    """
    row_id_col = unique_column_name(pieces, "row")
    length = coalesce(col("length").cast("long"), lit(0))
    indexed_pieces, num_invalid = materialize_and_measure(
        pieces.withColumn(row_id_col, monotonically_increasing_id()),
        "pieces",
        count_if(~length.between(0, capacity)),
    )
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")
    with scratch_space(pieces.sparkSession) as scratch:
        items = indexed_pieces.select(
            "doc_id", *alias_columns(row=col(row_id_col), length=length)
        )
        items, num_items = with_row_numbers(items, [desc("length"), "doc_id"], "item")
        placements = _assign_sequences(
            items.drop("doc_id"), num_items, capacity, partition_pieces, scratch
        )
        placements = materialize(
            placements.select("row", *_PLACEMENT_COLUMNS), "places"
        )
    return enrich_from_lookup(
        indexed_pieces,
        placements,
        {"row": col(row_id_col)},
        lambda p: {key: p[key] for key in _PLACEMENT_COLUMNS},
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `token_ids` and its source `pieces`."""
    piece = struct("offset", "length", "doc_id", "start", "token_ids")
    sorted_pieces = sort_array(collect_list(piece))
    sequences = packed.groupBy("sequence_id").agg(
        *alias_columns(length=F.sum("length"), pieces=sorted_pieces)
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("token_ids"))
    return sequences.withColumns({"token_ids": token_ids, "pieces": piece_metadata})


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items sorted by descending length; return the index of the first item in each one's bin."""
    residuals = []
    bins_by_residual = defaultdict(list)
    assignments = []
    for item, length in enumerate(lengths.tolist()):
        residual, bin_id = capacity, item
        if (best_fit_idx := bisect_left(residuals, length)) < len(residuals):
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        assignments.append(bin_id)
    return np.array(assignments, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function rounds lengths so that any set of items that fits into a bin still
    fits, which makes the rounded total a valid bound. One family rounds to multiples of a fraction
    of the capacity. The other ignores items below a threshold and counts items that leave less
    free space than that threshold as full bins.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    bounds = [min(len(lengths), 1)]
    for order in _FEKETE_SCHEPERS_ORDERS:
        quotient, remainder = np.divmod(sizes * (order + 1), capacity)
        rounded = np.where(remainder == 0, sizes * order, quotient * capacity)
        bounds.append(-(-(rounded @ counts) // (capacity * order)))

    cum_counts, cum_lengths = (
        np.append(0, np.cumsum(x)) for x in (counts, sizes * counts)
    )
    thresholds = np.arange((capacity + 1) // 2 + 1)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    medium_bins = -(-(cum_lengths[large_start] - cum_lengths[small_end]) // capacity)
    return int(
        max(*bounds, (len(lengths) - cum_counts[large_start] + medium_bins).max())
    )


def _assign_sequences(
    items: DataFrame,
    num_items: int,
    capacity: int,
    partition_pieces: int,
    scratch: Scratch,
) -> DataFrame:
    """Pack items, then iteratively redistribute and repack partitions above their lower bound.

    Sequences and partitions are each identified by their longest `item`.
    """
    # Round-robin assignment in length order gives every partition a similar length distribution.
    partition_key = col("item") % max(ceil(num_items / partition_pieces), 1)
    pending = items.withColumn("sequence_id", col("item"))
    num_sequences = num_items
    schema = ", ".join(
        f"{name} long" for name in ("row", "item", "length", *_PLACEMENT_COLUMNS)
    )
    exceeds_bound = col("partition_sequences") > col("partition_bound")
    is_sequence_start = col("item") == col("sequence_id")
    metrics_expr = struct(
        count_if(is_sequence_start).alias("sequences"),
        count_if(exceeds_bound & is_sequence_start).alias("open_sequences"),
        count_if(exceeds_bound & (col("item") == col("partition_id"))).alias(
            "open_partitions"
        ),
    )
    finished = []
    for iteration in count():
        keyed_items = pending.select(
            "row", "item", "length", "sequence_id", partition_key.alias("hand")
        )
        packed = keyed_items.groupBy("hand").applyInArrow(
            _make_repacker(capacity), schema
        )
        packed, metrics = scratch.store_and_measure(packed, "packed", metrics_expr)
        improved = metrics["sequences"] < num_sequences or iteration == 0
        if metrics["open_partitions"] < 2 or not improved:
            return union_all([*finished, packed])
        finished.append(packed.filter(~exceeds_bound))
        pending = packed.filter(exceeds_bound)
        num_sequences = metrics["open_sequences"]
        partition_key = pmod(
            xxhash64(lit(iteration), "sequence_id"), metrics["open_partitions"]
        )


def _make_repacker(capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that repacks a partition, keeping its sequences unless it can use fewer."""

    def repack(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        rows, items, lengths, current_packing = (
            partition[name].to_numpy()
            for name in ("row", "item", "length", "sequence_id")
        )
        packings = current_packing, items[best_fit_decreasing(lengths, capacity)]
        sequence_ids = min(
            packings, key=lambda packing: np.count_nonzero(packing == items)
        )
        order = np.argsort(sequence_ids, kind="stable")
        rows, items, lengths, sequence_ids = (
            x[order] for x in (rows, items, lengths, sequence_ids)
        )
        starts = np.cumsum(lengths) - lengths
        constant_column = partial(np.full, len(items))
        return pa.table(
            {
                "row": rows,
                "item": items,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": starts - starts[np.searchsorted(sequence_ids, sequence_ids)],
                "partition_id": constant_column(items.min()),
                "partition_sequences": constant_column(
                    np.count_nonzero(sequence_ids == items)
                ),
                "partition_bound": constant_column(
                    bin_count_lower_bound(lengths, capacity)
                ),
            }
        )

    return repack
