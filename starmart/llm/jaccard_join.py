"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

The global n-gram ordering is range-partitioned into fragments, which splits each document's set
into segments. Overlaps are counted per fragment in separate tasks and then summed per pair
(Rong et al., "Fast and scalable distributed set similarity joins for big data analytics", 2017).

Candidate pairs are pruned first, with no false negatives:

1. Identical sets are deduplicated, and sets with too many unshared n-grams (those found in no
   other set) are filtered out.
2. Equivalent sets, which differ only in unshared n-grams (e.g. a page with a visitor counter), are
   grouped. They are equally similar to any other set, so only one representative is compared.
3. Prefix filtering: similar sets must share one of their rarest n-grams. Sets that do are grouped
   into cells, and large groups are split into several cells of bounded size.
4. Two cells that share a prefix n-gram form a tile, as does each cell with itself.

Each pair of sets is compared in at most one tile. Overlaps exist only as entries in the tile's
matrix, and a tile emits one row per set, so a large cluster of near duplicates never explodes into
one row per pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm import arrays
from starmart.llm.documents import apply_text_udf, text_digest, enrich_from_lookup
from starmart.llm.shingles import SHINGLE_SET_SCHEMA, shingle_sets
from starmart.operators.components import label_components
from starmart.operators.frames import alias_columns, unique_column_name
from starmart.operators.skew import join_group_aggregates
from starmart.storage.scratch import Scratch, materialize, scratch_space

# Approximate upper bounds on the number of n-grams and the number of sets per cell.
_CELL_SHINGLES, _CELL_SETS = 1_000_000, 256
# Extra fraction of the ordering to scan for unshared n-grams, beyond what the threshold allows.
_SCREEN_MARGIN = Fraction(1, 8)
_MATRIX_COLUMNS = 4096
# Broadcast up to this many fixed-width rows (about 30 MB) to avoid shuffling the texts.
_BROADCAST_ROWS = 250_000
_TILE_MEMBER_COLUMNS = "is_high", "set_id", "size", "twin_rows"

_Numbers = TypeVar("_Numbers", Column, np.ndarray)


def jaccard_join(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least `threshold`.

    Returns one row per row of `docs`: `doc_id`, the `text_key` digest, `n_shingles`, `n_links` to
    other rows, `component_id` (the smallest id in the connected component), and `is_first`, which
    flags the document with that id. Ties on id are broken by the smaller digest.

    ASCII letters are lowercased. A text with fewer than `ngram` words yields one n-gram of all its
    words; a null or wordless text has an empty set and no links. Duplicate rows are linked to each
    other. N-grams are compared by 64-bit hash, and the threshold uses exact integer arithmetic.
    """
    if not (0 < threshold <= 1 and ngram >= 1 and fragments >= 1):
        raise ValueError(
            "threshold must be in (0, 1], and ngram and fragments positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_space(docs.sparkSession) as scratch:
        screening_set = _shingle_set_column(
            ngram, [min(1 - min_similarity + _SCREEN_MARGIN, 1)]
        )
        doc_sets = docs.select(
            "doc_id", *alias_columns(text_key=text_digest(), set=screening_set)
        ).select(
            "doc_id", "text_key", "set.*", monotonically_increasing_id().alias("row")
        )
        doc_sets = scratch.store(doc_sets, "described")
        distinct_sets = (
            doc_sets.filter("size > 0")
            .groupBy("set_key", "size")
            .agg(
                *alias_columns(
                    set_id=F.min("row"), copies=count("*"), text_key=F.min("text_key")
                ),
                first("segments").alias("segments"),
            )
        )
        sets = scratch.store(_with_unshared_counts(distinct_sets), "sets")
        pivots = [Fraction(fragment + 1, fragments) for fragment in range(fragments)]
        candidates = _recompute_segments(
            docs,
            sets.filter(col("unshared") <= _max_missing_shingles(min_similarity)),
            ngram,
            pivots,
        )
        candidates = scratch.store(candidates, "segments")
        prefixes = scratch.store(
            _build_prefixes(candidates, min_similarity), "prefixes"
        )
        equivalent_sets = scratch.store(
            _group_equivalent_sets(prefixes, sets, min_similarity), "twins"
        )
        representatives = equivalent_sets.filter("set_id = leader").select(
            "set_id", "twin_rows"
        )
        tile_assignments = _assign_tiles(
            prefixes.join(representatives, "set_id", "left_semi"), scratch
        )
        tile_members = tile_assignments.join(candidates, "set_id").join(
            representatives, "set_id"
        )
        links = scratch.store(
            _find_similarity_links(tile_members, min_similarity), "links"
        )
        linked_sets = scratch.store(
            _label_linked_sets(sets, equivalent_sets, links), "linked-sets"
        )
        return materialize(
            _join_components_to_documents(doc_sets, linked_sets, scratch),
            "jaccard-join",
        )


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the first row of each `jaccard_join` component, preserving all columns.

    Null and wordless texts have no links, so they are always kept.
    """
    linked_docs = jaccard_join(docs, ngram, threshold).filter("n_links > 0")
    linked_texts = linked_docs.groupBy("text_key", "component_id").agg(
        bool_or("is_first").alias("is_first")
    )
    linked_texts = _broadcast_if_small(materialize(linked_texts, "linked-texts"))
    is_first_col = unique_column_name(docs, "first")

    def flag_first(lookup_row: Column) -> dict[str, Column]:
        is_first = lookup_row["is_first"] & col("doc_id").eqNullSafe(
            lookup_row["component_id"]
        )
        return {is_first_col: when(lookup_row.isNotNull(), is_first)}

    flagged_docs = enrich_from_lookup(
        docs, linked_texts, {"text_key": text_digest()}, flag_first
    )
    # The first document may itself have duplicate rows.
    first_docs = flagged_docs.filter(col(is_first_col)).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged_docs.filter(col(is_first_col).isNull())
        .union(first_docs)
        .drop(is_first_col)
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= _BROADCAST_ROWS
        else materialized_df
    )


def _shingle_set_column(ngram: int, pivots: list[Fraction]) -> Column:
    return apply_text_udf(
        partial(shingle_sets, ngram=ngram, pivots=pivots),
        SHINGLE_SET_SCHEMA,
        col("text"),
    )


def _max_missing_shingles(least: Fraction) -> Column:
    """Return the maximum number of a set's n-grams that can be missing from a similar set."""
    return expr(f"size * {least.denominator - least.numerator} div {least.denominator}")


def _is_similar(overlap: _Numbers, size_sum: _Numbers, least: Fraction) -> _Numbers:
    return least.denominator * overlap >= least.numerator * (size_sum - overlap)


def _build_inverted_index(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(*columns, explode(flatten("segments")).alias("shingle"))


def _with_unshared_counts(sets: DataFrame) -> DataFrame:
    """Replace each set's `segments` with the count of their n-grams found in no other set."""
    unshared_counts = (
        _build_inverted_index(sets, "set_id")
        .groupBy("shingle")
        .agg(*alias_columns(holders=count("*"), set_id=F.min("set_id")))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )
    return (
        sets.drop("segments")
        .join(unshared_counts, "set_id", "left")
        .fillna({"unshared": 0})
    )


def _recompute_segments(
    docs: DataFrame, sets: DataFrame, ngram: int, pivots: list[Fraction]
) -> DataFrame:
    """Recompute all segments of the given sets from one source text per set."""
    texts = docs.select("text", text_digest().alias("text_key"))
    texts = texts.join(_broadcast_if_small(sets), "text_key")
    segments = _shingle_set_column(ngram, pivots)["segments"].alias("segments")
    return texts.dropDuplicates(["set_id"]).select("set_id", "size", "copies", segments)


def _build_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's `_max_missing_shingles` + 1 rarest n-grams, then drop the unshared ones.

    `shared` counts all of the set's n-grams that occur in other sets, and `core` is their digest.
    """
    postings = _build_inverted_index(sets, "set_id", "size")
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digests = (
        bit_xor(hash_col).over(set_window)
        for hash_col in ("shingle", xxhash64("shingle"))
    )
    ranked = join_group_aggregates(postings, frequencies, "shingle").withColumns(
        {
            "rank": row_number().over(frequency_window),
            "shared": count("*").over(set_window),
            "core": array(*digests),
        }
    )
    return ranked.filter(
        col("rank") >= col("size") - _max_missing_shingles(least)
    ).drop("count")


def _group_equivalent_sets(
    prefixes: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Group sets that have the same size and the same shared n-grams.

    Returns each set with its group's representative (`leader`), total document count (`twin_rows`),
    and whether the group's sets are similar to each other (`twins_link`).
    """
    set_digests = prefixes.filter("rank = shared").select("set_id", "shared", "core")
    members = set_digests.join(sets, "set_id")
    groups = members.groupBy("size", "core").agg(
        *alias_columns(leader=F.min("set_id"), twin_rows=F.sum("copies"))
    )
    is_similar = _is_similar(col("shared"), 2 * col("size"), least).alias("twins_link")
    equivalent_sets = join_group_aggregates(members, groups, ["size", "core"])
    return equivalent_sets.select("set_id", "leader", "twin_rows", is_similar)


def _assign_tiles(prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each set to its tiles (`low_cell`, `high_cell`), with `is_high` marking its side."""
    min_set_ids = prefixes.groupBy("shingle").agg(F.min("set_id").alias("home"))
    set_groups = join_group_aggregates(prefixes, min_set_ids, "shingle").groupBy(
        "set_id", "size"
    )
    set_groups = scratch.store(set_groups.agg(F.min("home").alias("home")), "homes")
    cell_load = greatest(col("size") / _CELL_SHINGLES, lit(1 / _CELL_SETS))
    cell_counts = set_groups.groupBy("home").agg(
        ceil(F.sum(cell_load.cast("decimal(20, 9)"))).alias("cells")
    )
    cell_id = xxhash64("home", pmod(xxhash64("set_id"), "cells")).alias("cell")
    set_cells = join_group_aggregates(set_groups, cell_counts, "home").select(
        "set_id", cell_id
    )
    cell_postings = scratch.store(
        prefixes.select("set_id", "shingle").join(set_cells, "set_id"), "placed"
    )

    shingle_cells = cell_postings.select(
        "shingle", col("cell").alias("host")
    ).distinct()
    tile_keys = alias_columns(
        low_cell=F.least("cell", "host"), high_cell=greatest("cell", "host")
    )
    is_high = (col("cell") > col("host")).alias("is_high")
    tile_assignments = join_group_aggregates(
        cell_postings, shingle_cells, "shingle"
    ).select("set_id", *tile_keys, is_high)
    return scratch.store(tile_assignments.distinct(), "visits")


def _find_similarity_links(tile_members: DataFrame, least: Fraction) -> DataFrame:
    """Return one edge per tile and linked set, with the number of rows it links to in that tile."""
    tile_keys = ["low_cell", "high_cell"]
    return (
        tile_members.select(
            *tile_keys,
            *_TILE_MEMBER_COLUMNS,
            posexplode("segments").alias("fragment", "segment"),
        )
        .repartition(*tile_keys, "fragment")
        .sortWithinPartitions(*tile_keys, "fragment", "is_high", "set_id")
        .mapInArrow(
            _count_overlaps,
            "low_cell long, high_cell long, sets binary, overlaps binary",
        )
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(
            partial(_sum_and_link, least=least), "src long, dst long, linked_rows long"
        )
    )


def _label_linked_sets(
    sets: DataFrame, equivalent_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the `component` and `n_links` of each set whose rows have at least one link."""
    degrees = links.groupBy(col("src").alias("leader")).agg(
        F.sum("linked_rows").alias("others")
    )
    labels = label_components(degrees, "leader", links).join(degrees, "leader")
    group_size = when(col("twins_link"), col("twin_rows")).otherwise(col("copies"))
    group_id = when(col("twins_link"), col("leader")).otherwise(col("set_id"))
    columns = alias_columns(
        component=coalesce("component_id", group_id),
        n_links=zeroifnull("others") + group_size - 1,
    )
    labelled = sets.join(
        join_group_aggregates(equivalent_sets, labels, "leader", "left"),
        "set_id",
        "left",
    )
    return labelled.select("set_key", *columns).filter("n_links > 0")


def _join_components_to_documents(
    doc_sets: DataFrame, linked_sets: DataFrame, scratch: Scratch
) -> DataFrame:
    members = doc_sets.join(linked_sets, "set_key", "left").select(
        "doc_id",
        "text_key",
        "size",
        "n_links",
        coalesce("component", "row").alias("component"),
    )
    members = scratch.store(members, "members")
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first_docs = (
        members.filter("n_links > 0")
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    first_key = coalesce("first", sort_key)
    return join_group_aggregates(members, first_docs, "component", "left").select(
        "doc_id",
        "text_key",
        *alias_columns(
            n_shingles=col("size"),
            n_links=coalesce("n_links", lit(0)),
            component_id=first_key["doc_id"],
            is_first=first_key == sort_key,
        ),
    )


def _split_tile_sides(is_high: np.ndarray) -> tuple[slice, slice]:
    """Return the slices of a tile's sets that form the rows and columns of its overlap matrix."""
    low = slice(0, np.count_nonzero(is_high == 0))
    return low, slice(low.stop, None) if is_high.any() else low


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the partial overlap matrix for each fragment of each tile."""

    def count_fragment_overlaps(fragment: pa.RecordBatch) -> dict[str, list]:
        sets = np.stack([fragment[name] for name in _TILE_MEMBER_COLUMNS])
        shingles = fragment["segment"].flatten().to_numpy()
        sort_order = np.argsort(shingles, kind="stable")
        set_indices = fragment["segment"].value_parent_indices().to_numpy()[sort_order]
        shingle_indices = np.cumsum(arrays.run_start_mask(shingles[sort_order])) - 1
        low, high = _split_tile_sides(sets[0])
        overlaps = np.zeros((len(fragment), len(fragment)), np.int32)[low, high]
        for start in range(0, shingle_indices.max(initial=-1) + 1, _MATRIX_COLUMNS):
            block = slice(
                *np.searchsorted(shingle_indices, [start, start + _MATRIX_COLUMNS])
            )
            incidence = np.zeros(
                (len(fragment), shingle_indices[block][-1] - start + 1), np.float32
            )
            incidence[set_indices[block], shingle_indices[block] - start] = 1
            overlaps += (incidence[low] @ incidence[high].T).astype(np.int32)
        tile_keys = {
            name: [fragment[name][0].as_py()] for name in ("low_cell", "high_cell")
        }
        return {**tile_keys, "sets": [sets.tobytes()], "overlaps": [overlaps.tobytes()]}

    fragments = arrays.iter_sorted_groups(batches, "low_cell", "high_cell", "fragment")
    return arrays.coalesce_batches(map(count_fragment_overlaps, fragments))


def _sum_and_link(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Sum each tile's partial overlaps and reduce the similar pairs to a spanning forest."""

    def build_tile_links(tile: pa.RecordBatch) -> dict[str, list]:
        sets = np.frombuffer(tile["sets"][0].as_py(), np.int64).reshape(4, -1)
        is_high, set_ids, sizes, row_counts = sets
        low, high = _split_tile_sides(is_high)
        size_sums = sizes[low, None] + sizes[high]
        overlaps = arrays.unpack_binary(tile["overlaps"], np.int32, size_sums.size).sum(
            axis=0
        )
        overlaps = overlaps.reshape(size_sums.shape)
        adjacency = np.zeros((len(set_ids), len(set_ids)), bool)
        adjacency[low, high] = _is_similar(overlaps, size_sums, least)
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        has_links = adjacency.any(axis=1)
        columns = {
            "src": set_ids,
            "dst": set_ids[_find_component_roots(adjacency)],
            "linked_rows": adjacency @ row_counts,
        }
        return {name: values[has_links].tolist() for name, values in columns.items()}

    return arrays.coalesce_batches(
        map(
            build_tile_links,
            arrays.iter_sorted_groups(batches, "low_cell", "high_cell"),
        )
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
