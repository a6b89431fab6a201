"""Boilerplate line removal using a log-template parse tree.

Boilerplate is rarely repeated verbatim: it contains names, dates and counts. Lines are therefore
parsed like log messages (He et al., "Drain: an online log parsing approach with fixed depth tree",
2017). The tree's first level is the word count and its next levels are the leading words. At a leaf,
a line is assigned to the most similar template, and positions where they differ become wildcards.

The path to a leaf is the shuffle key, so the full tree is never materialized. A leaf that is too
large for one task is parsed in slices, and an exact similarity search then finds the templates
that can be merged across slices.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_size,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm import arrays
from starmart.llm.documents import (
    evaluate_once,
    apply_text_udf,
    text_digest,
    enrich_from_lookup,
)
from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_row_numbers
from starmart.operators.skew import join_group_aggregates
from starmart.storage.scratch import Scratch, materialize, scratch_space

_LINES_SCHEMA = """array<struct<
    line: int, words: int, text_words: int, leaf: long, template: long, tokens: binary
>>"""
_TEMPLATES_SCHEMA = "template long, merged long, leaf long, tokens binary"
# Tokens are only compared at the same position within one leaf, so 16-bit hashes are sufficient.
_TOKEN, _WILDCARD = np.uint16, 0
# Below this fraction of digit-free words, a line's numbers are treated as content and not masked.
_MIN_LITERAL_FRACTION = 1 / 4
# Each pass over sorted slices reduces a very frequent template to one row per slice.
_SORTED_SWEEPS = 2


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    similarity: float = 0.7,
    leading_words: int = 2,
    leaf_capacity: int = 1000,
) -> DataFrame:
    """Remove lines whose template occurs in `min_texts` or more distinct texts; add `lines_removed`.

    Lines of one template have the same word count and the same `leading_words`, and all match in at
    least a `similarity` fraction of positions. Words containing a digit are masked before parsing.

    Exact duplicates and repeated rows count as one text and get the same result. A text that would
    lose most of its words is treated as a near-duplicate rather than a page with boilerplate. It
    keeps the templates that occur in no smaller `doc_id`, so its content is not lost entirely.
    Lines without words are always kept, and a null text stays null.

    A task compares about `leaf_capacity` lines at a time. Regardless of leaf size, parsing runs
    until no two templates in a leaf can be merged. A line matching two templates is assigned to one.
    """
    if not (
        min_texts >= 2
        and 0 < similarity <= 1
        and leading_words >= 0
        and leaf_capacity >= 2
    ):
        raise ValueError(
            "min_texts and leaf_capacity start at 2, and similarity is in (0, 1]"
        )
    with scratch_space(docs.sparkSession) as scratch:
        lines_col = apply_text_udf(
            partial(_split_lines, leading=leading_words), _LINES_SCHEMA, col("text")
        )
        lines = docs.select(
            "doc_id", *alias_columns(text_key=text_digest(), lines=lines_col)
        )
        lines = scratch.store(
            lines.select("doc_id", "text_key", inline("lines")), "lines"
        )
        merges = _merge_templates(
            _find_candidate_lines(lines, min_texts), similarity, leaf_capacity, scratch
        )
        parsed = lines.drop("leaf", "tokens").join(merges, "template", "left")
        parsed = parsed.withColumn("template", coalesce("merged", "template")).drop(
            "merged"
        )
        removals = materialize(
            _find_lines_to_remove(scratch.store(parsed, "parsed"), min_texts),
            "removals",
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(all_lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), F.size(all_lines) - 1), removal["lines"]
            )
            return array_join(transform(kept_indices, lambda idx: all_lines[idx]), "\n")

        cleaned_text = when(
            removal.isNotNull(),
            evaluate_once(split("text", "\n"), join_remaining_lines),
        )
        return {
            "text": coalesce(cleaned_text, "text"),
            "lines_removed": coalesce(array_size(removal["lines"]), lit(0)),
        }

    return enrich_from_lookup(
        docs, removals, {"text_key": text_digest()}, build_output_columns
    )


def _find_candidate_lines(lines: DataFrame, min_texts: int) -> DataFrame:
    """Return the distinct lines of leaves where merging could produce a frequent template."""
    leaves = lines.groupBy("leaf").agg(
        ((F.count("*") >= min_texts) & (F.min("template") < F.max("template"))).alias(
            "varied"
        )
    )
    candidates = join_group_aggregates(
        lines, leaves.filter("varied"), "leaf", "left_semi"
    )
    # Also grouping by leaf would reuse the join's partitioning and leave a hot leaf on one task.
    return candidates.groupBy("template", "tokens").agg(F.min("leaf").alias("leaf"))


def _merge_templates(
    lines: DataFrame, similarity: float, capacity: int, scratch: Scratch
) -> DataFrame:
    """Map each `template` (initially one line) that merges into another to its final `merged` ID."""
    pending = scratch.store(lines, "varied-lines").withColumn("branch", col("leaf"))
    merge_steps = []
    for iteration in count(1):
        parsed = _parse_templates(pending, similarity, capacity, iteration, scratch)
        parsed, num_pending = scratch.store_and_measure(
            parsed, "templates", F.count("tokens")
        )
        merge_steps.append(
            parsed.filter("template != merged").select("template", "merged")
        )
        templates = parsed.filter("tokens IS NOT NULL").drop("merged")
        if num_pending and iteration >= _SORTED_SWEEPS:
            candidates = _find_merge_candidates(templates, similarity, capacity)
            pending, num_pending = scratch.store_and_measure(
                candidates, "paired", F.count("*")
            )
        else:
            pending = templates.withColumn("branch", col("leaf"))
        if not num_pending:
            return reduce(_compose_merges, reversed(merge_steps))


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two successive merge mappings into one."""
    joined = earlier.join(later.toDF("merged", "final"), "merged", "left")
    return joined.select("template", coalesce("final", "merged").alias("merged")).union(
        later
    )


def _parse_templates(
    lines: DataFrame, similarity: float, capacity: int, iteration: int, scratch: Scratch
) -> DataFrame:
    """Parse each `branch` (a leaf or a subset of one), slicing those that exceed `capacity`."""
    oversized = lines.groupBy("branch").count().filter(col("count") > capacity)
    oversized, num_oversized = scratch.store_and_measure(
        oversized, "crowded", F.count("*")
    )
    groups = lines.withColumn("slice", lit(-1).cast("long"))
    if num_oversized:
        sliced, unsliced = (
            groups.join(oversized, "branch", how) for how in ("left_semi", "left_anti")
        )
        sliced, _ = with_row_numbers(sliced, ["branch", "tokens", "template"], "slice")
        # Shift the slice boundaries every iteration so adjacent rows are not separated permanently.
        slice_id = expr(f"(slice + {iteration}) div {capacity}")
        groups = unsliced.unionByName(sliced.withColumn("slice", slice_id))
    return (
        groups.repartition("branch", "slice")
        .sortWithinPartitions("branch", "slice", "tokens", "template")
        .mapInArrow(partial(_parse_branches, similarity=similarity), _TEMPLATES_SCHEMA)
    )


def _find_merge_candidates(
    templates: DataFrame, similarity: float, capacity: int
) -> DataFrame:
    """Return mergeable templates, each with its smallest match (itself included) as `branch`.

    Templates that share a blocking key form a bucket. A large bucket is split into cells, and each
    pair of cells is compared as one tile, which emits a row per template rather than per pair.
    """
    postings = templates.select(
        "template", explode(_blocking_keys(similarity)).alias("part")
    )
    # Identify a bucket by its members so it is searched once, however many keys they share.
    bucket_id = bit_xor(xxhash64("template"))
    size = F.count("*")
    buckets = postings.groupBy("part").agg(
        *alias_columns(bucket=bucket_id, size=size, cells=F.ceil(2 * size / capacity))
    )
    memberships = (
        join_group_aggregates(postings, buckets.filter("size > 1"), "part")
        .groupBy("template")
        .agg(collect_set(struct("bucket", "cells")).alias("buckets"))
    )
    cell_id = pmod(xxhash64("template"), "cells")
    tile_id = xxhash64("bucket", least(cell_id, "host"), greatest(cell_id, "host"))
    branches = (
        templates.join(memberships, "template")
        .select("template", "tokens", inline("buckets"))
        .withColumn("host", explode(sequence(lit(0), col("cells") - 1)))
        .select("template", "tokens", tile_id.alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile", "template")
        .mapInArrow(
            partial(_find_first_matches, similarity=similarity),
            "template long, branch long",
        )
        .groupBy("template")
        .agg(F.min("branch").alias("branch"))
    )
    return templates.join(branches, "template")


def _blocking_keys(similarity: float) -> Column:
    """Hash a template's parts into blocking keys; any two mergeable templates share at least one.

    Positions are assigned round-robin to k + 1 parts, where k is the number of mismatches allowed.
    Parts containing a wildcard can never match and are omitted.
    """
    wildcard = _TOKEN(_WILDCARD).tobytes()
    width = lit(len(wildcard))
    num_words = (length("tokens") / width).cast("int")
    num_parts = num_words - F.ceil(F.round(similarity * num_words, 9)).cast("int") + 1

    def get_part_tokens(part: Column) -> Column:
        positions = sequence(part, num_words - 1, num_parts)
        return transform(
            positions, lambda pos: col("tokens").substr(pos * width + 1, width)
        )

    def hash_part(tokens: Column, part: Column) -> Column:
        return when(
            ~array_contains(tokens, lit(wildcard)), xxhash64("leaf", part, tokens)
        )

    tokens_by_part = transform(sequence(lit(0), num_parts - 1), get_part_tokens)
    return array_compact(transform(tokens_by_part, hash_part))


def _find_lines_to_remove(lines: DataFrame, min_texts: int) -> DataFrame:
    """Return the indices of the `lines` to remove from each affected text."""
    template_stats = lines.groupBy("template").agg(
        *alias_columns(texts=count_distinct("text_key"), first_id=F.min("doc_id"))
    )
    frequent_lines = (
        join_group_aggregates(
            lines, template_stats.filter(col("texts") >= min_texts), "template"
        )
        .groupBy("text_key", "text_words", "line", "words")
        .agg(bool_or(col("doc_id").eqNullSafe(col("first_id"))).alias("is_first"))
    )
    is_near_duplicate = 2 * F.sum("words") > F.max("text_words")
    previously_seen = collect_list(when(~col("is_first"), col("line")))
    lines_to_remove = when(is_near_duplicate, previously_seen).otherwise(
        collect_list("line")
    )
    return frequent_lines.groupBy("text_key").agg(lines_to_remove.alias("lines"))


def _split_lines(texts: list[bytes], leading: int) -> pa.ListArray:
    """Split texts into lines with a leaf key and initial template, skipping lines without words."""
    words = arrays.TokenizedTexts(texts)
    line_offsets = np.flatnonzero(words.data == ord("\n")) + 1
    line_bounds = np.searchsorted(words.starts, line_offsets)
    line_indices = np.flatnonzero(np.diff(line_bounds))
    line_starts = line_bounds[line_indices]
    word_counts = np.diff(line_bounds)[line_indices]

    hashes = words.hashes()
    has_digit = np.zeros(len(hashes), bool)
    digit_offsets = np.flatnonzero(words.data - np.uint8(ord("0")) <= 9)
    has_digit[np.searchsorted(words.starts, digit_offsets, side="right") - 1] = True
    has_enough_literals = (
        np.add.reduceat(~has_digit, line_starts) >= _MIN_LITERAL_FRACTION * word_counts
    )
    hashes[has_digit & np.repeat(has_enough_literals, word_counts)] = 1

    positions = np.arange(len(hashes)) - np.repeat(line_starts, word_counts)
    positional_hashes = arrays.mix64(
        hashes + positions.view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    leaves = np.add.reduceat(
        positional_hashes * (positions < leading), line_starts
    ) + word_counts.view(np.uint64)
    tokens = np.maximum(hashes.astype(_TOKEN), _WILDCARD + 1)
    text_indices = np.searchsorted(words.bounds, line_starts, side="right") - 1
    line_structs = arrays.to_struct_array(
        line=(
            line_indices - np.searchsorted(line_offsets, words.offsets)[text_indices]
        ).astype(np.int32),
        words=word_counts.astype(np.int32),
        text_words=np.diff(words.bounds)[text_indices].astype(np.int32),
        leaf=leaves.view(np.int64),
        template=np.add.reduceat(positional_hashes, line_starts).view(np.int64),
        tokens=arrays.pack_binary(tokens, np.append(line_starts, len(tokens))),
    )
    return arrays.to_list_array(
        line_structs, np.searchsorted(line_starts, words.bounds)
    )


def _parse_branches(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    """Map each line to its cluster's first line. Partial leaves emit tokens for further merging."""

    def parse_group(group: pa.RecordBatch) -> dict[str, list]:
        assignments, templates = _cluster_lines(
            *_token_matrix_and_min_matches(group, similarity)
        )
        keys = group["template"].to_numpy()
        is_whole_leaf = (
            group["branch"][0] == group["leaf"][0] and group["slice"][0].as_py() < 0
        )
        pending_tokens = (
            {}
            if is_whole_leaf
            else {idx: row.tobytes() for idx, row in templates.items()}
        )
        return {
            "template": keys.tolist(),
            "merged": keys[assignments].tolist(),
            "leaf": group["leaf"].to_numpy().tolist(),
            "tokens": [pending_tokens.get(line_idx) for line_idx in range(len(group))],
        }

    schema = pa.schema(
        dict(template="int64", merged="int64", leaf="int64", tokens="binary")
    )
    for batch in arrays.coalesce_batches(
        map(parse_group, arrays.iter_sorted_groups(batches, "branch", "slice"))
    ):
        yield batch.cast(schema)


def _find_first_matches(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    """Return the first match (itself included) of each template matching another in a sorted tile."""

    def match_tile(tile: pa.RecordBatch) -> dict[str, list]:
        templates, min_matches = _token_matrix_and_min_matches(tile, similarity)
        matches = np.array(
            [
                _token_match_mask(templates, row).sum(axis=1) >= min_matches
                for row in templates
            ]
        )
        keys = tile["template"].to_numpy()
        has_match = matches.sum(axis=1) > 1
        first_matches = matches[has_match].argmax(axis=1)
        return {
            "template": keys[has_match].tolist(),
            "branch": keys[first_matches].tolist(),
        }

    return arrays.coalesce_batches(
        map(match_tile, arrays.iter_sorted_groups(batches, "tile"))
    )


def _token_matrix_and_min_matches(
    lines: pa.RecordBatch, similarity: float
) -> tuple[np.ndarray, int]:
    """Return the token matrix for lines of one leaf and how many positions must match to merge."""
    tokens = arrays.unpack_binary(lines["tokens"], _TOKEN, 1).reshape(len(lines), -1)
    return tokens, ceil(round(similarity * tokens.shape[1], 9))


def _token_match_mask(templates: np.ndarray, line: np.ndarray) -> np.ndarray:
    return (templates == line) & (line != _WILDCARD)


def _cluster_lines(
    lines: np.ndarray, min_matches: int
) -> tuple[list[int], dict[int, np.ndarray]]:
    """Return each line's cluster ID (the cluster's first line index) and the templates by ID."""
    templates = np.empty_like(lines)
    cluster_ids = []
    assignments = []
    for line_idx, line in enumerate(lines):
        match_mask = _token_match_mask(templates[: len(cluster_ids)], line)
        match_counts = match_mask.sum(axis=1)
        if cluster_ids and match_counts[best := match_counts.argmax()] >= min_matches:
            templates[best, ~match_mask[best]] = _WILDCARD
            assignments.append(cluster_ids[best])
        else:
            templates[len(cluster_ids)] = line
            cluster_ids.append(line_idx)
            assignments.append(line_idx)
    return assignments, dict(zip(cluster_ids, templates))
