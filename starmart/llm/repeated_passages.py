"""Deduplicate long passages with a sparse suffix array.

In each sliding window of the minimum passage length, the word n-gram with the smallest hash is the
window's minimiser (Roberts et al., 2004). Identical windows have the same minimiser, so only the
suffixes that start at a minimiser need indexing, about one in twenty (Grabowski and Raniszewski,
"Sampling the suffix array with minimizers", 2015).

Spark sorts those suffixes. Each task compares adjacent suffixes and extends their matches in both
directions to find exactly which windows are equal. Longer repeats are chains of such windows.
The suffixes of a very frequent minimiser may span many tasks; each task then deduplicates locally
and emits one copy of each distinct window for comparison across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from starmart.llm import arrays
from starmart.llm.documents import (
    apply_text_udf,
    with_struct_fields,
    enrich_from_lookup,
)
from starmart.operators.frames import alias_columns, unique_column_name
from starmart.operators.skew import join_group_aggregates
from starmart.storage.scratch import Scratch, materialize, scratch_space

# A suffix starts at word `position` and represents `windows` consecutive windows from `start`.
_MINIMISERS_SCHEMA = (
    "array<struct<anchor: long, position: int, start: int, windows: int>>"
)
_SUFFIXES_SCHEMA = """rank long, key long, anchor long, position int, start int, windows int,
    occurrences long, suffix binary, before binary"""
_SPAN_SCHEMA = "rank long, key long, start long, stop long, later boolean"
_COMPARISON_SCHEMA = (
    f"span struct<{_SPAN_SCHEMA}>, unsettled struct<bucket long, windows binary>"
)
_REMOVAL_RESULT_SCHEMA = """struct<
    text: binary, repeated_words: long, removed_words: long,
    removed_spans: array<struct<start: long, stop: long>>
>"""
_WINDOWS_PER_BUCKET = 1_000_000
_SUFFIXES_PER_BATCH = 10_000


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 8
) -> DataFrame:
    """Remove duplicate passages of at least `min_words` words, keeping the first occurrence.

    Occurrences are ordered by `doc_id`, then by position in the document. Words must match exactly
    (compared by hash), but whitespace may differ. Adds `repeated_words` (words in any repeated
    passage, including its first occurrence), `removed_words`, and `removed_spans` as word offsets.

    Texts with no such passage, including nulls, are unchanged. Rows with the same id and text count
    as one document and get the same result; different texts that share an id are ordered by hash.
    `anchor_words` is the minimiser length and only affects performance.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    join_keys = {
        "rank": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "key": xxhash64("text"),
    }
    texts_df = docs.select(*alias_columns(**join_keys), "text")
    with scratch_space(docs.sparkSession) as scratch:
        shared_df, n_suffixes = _find_shared_minimisers(
            texts_df, min_words, anchor_words, scratch
        )
        suffixes_df = (
            texts_df.join(shared_df, ["rank", "key"])
            .dropDuplicates(["document"])
            .select("rank", "key", col("text").cast("binary"), "minimisers")
            .mapInArrow(
                partial(_extract_suffixes, length=min_words, anchor=anchor_words),
                _SUFFIXES_SCHEMA,
            )
        )
        spans = _find_repeated_spans(
            suffixes_df, n_suffixes, min_words, scratch
        ).groupBy("rank", "key")
        spans = spans.agg(collect_list(struct("start", "stop", "later")).alias("spans"))
        spans = materialize(spans, "repeated-spans")

    def remove_passages(lookup_row: Column) -> dict[str, Column]:
        remove_spans_udf = arrow_udf(
            _remove_spans_batch, _REMOVAL_RESULT_SCHEMA
        ).asNondeterministic()
        return {
            result_col: remove_spans_udf(
                col("text").cast("binary"), lookup_row["spans"]
            )
        }

    result_col = unique_column_name(docs, "cut")
    cleaned_df = with_struct_fields(
        enrich_from_lookup(docs, spans, join_keys, remove_passages), col(result_col)
    ).drop(result_col)
    return cleaned_df.withColumn("text", col("text").cast("string"))


def _find_shared_minimisers(
    texts: DataFrame, length: int, anchor: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return each `document`'s `minimisers` that repeat in the corpus, and their total count."""
    minimisers = apply_text_udf(
        partial(_compute_minimisers, length=length, anchor=anchor),
        _MINIMISERS_SCHEMA,
        col("text"),
    )
    minimisers_df = texts.withColumn("found", minimisers).select(
        "rank", "key", inline("found")
    )
    minimisers_df = scratch.store(minimisers_df, "minimisers")
    counts_df = minimisers_df.groupBy("anchor").agg(count("*").alias("occurrences"))
    minimiser_struct = struct("anchor", "position", "start", "windows", "occurrences")
    shared_df = (
        join_group_aggregates(
            minimisers_df, counts_df.filter("occurrences > 1"), "anchor"
        )
        .groupBy("rank", "key")
        .agg(collect_set(minimiser_struct).alias("minimisers"))
        .withColumn("document", monotonically_increasing_id())
    )
    shared_df, n_shared = scratch.store_and_measure(
        shared_df, "shared", F.sum(size("minimisers"))
    )
    return shared_df, n_shared or 0


def _find_repeated_spans(
    suffixes_df: DataFrame, n_suffixes: int, length: int, scratch: Scratch
) -> DataFrame:
    """Return word spans covered by repeated windows, flagging non-first occurrences as `later`."""
    n_partitions = int(
        suffixes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = max(4 * n_partitions, n_suffixes * length // _WINDOWS_PER_BUCKET)
    compared_df = (
        suffixes_df.hint("rebalance", "anchor")
        .sortWithinPartitions("anchor", "suffix")
        .mapInArrow(
            partial(_compare_suffixes, length=length, buckets=n_buckets),
            _COMPARISON_SCHEMA,
        )
    )
    compared_df = scratch.store(compared_df, "compared")
    cross_task_spans_df = (
        compared_df.filter("unsettled IS NOT NULL")
        .select("unsettled.*")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_resolve_bucketed_windows, length=length), _SPAN_SCHEMA)
    )
    return (
        compared_df.filter("span IS NOT NULL")
        .select("span.*")
        .union(cross_task_spans_df)
    )


def _compute_minimisers(texts: list[bytes], length: int, anchor: int) -> pa.ListArray:
    words = arrays.TokenizedTexts(texts)
    anchor_hashes = arrays.window_hashes(words.hashes(), anchor)
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost one.
    rolling_min = anchor_hashes << np.uint64(32) | np.arange(
        len(anchor_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, length - anchor + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step

    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    window_starts = np.flatnonzero(np.arange(len(text_ends)) + length <= text_ends)
    min_positions = rolling_min[window_starts].astype(np.uint32)
    run_starts, window_counts = arrays.find_runs(min_positions)
    positions = min_positions[run_starts]
    bounds = np.searchsorted(positions, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(bounds))
    minimisers = arrays.to_struct_array(
        anchor=anchor_hashes[positions].view(np.int64),
        position=(positions - text_starts).astype(np.int32),
        start=(window_starts[run_starts] - text_starts).astype(np.int32),
        windows=window_counts.astype(np.int32),
    )
    return arrays.to_list_array(minimisers, bounds)


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for chunk in arrays.chunk_slices(list(map(len, texts))):
            words, rows = arrays.TokenizedTexts(texts[chunk]), batch[chunk]
            padded_hashes = np.pad(words.hashes().astype(np.uint32), length)
            contexts = np.lib.stride_tricks.sliding_window_view(
                padded_hashes, 2 * length
            )
            row_indexes = rows["minimisers"].value_parent_indices()
            minimisers = pa.Table.from_struct_array(rows["minimisers"].flatten())
            suffixes = pa.table(
                {
                    **{name: rows[name].take(row_indexes) for name in ("rank", "key")},
                    **dict(zip(minimisers.column_names, minimisers.columns)),
                    "text_start": words.bounds[row_indexes],
                }
            )
            for suffix_batch in suffixes.to_batches(_SUFFIXES_PER_BATCH):
                yield _with_context_words(suffix_batch, contexts, anchor)


def _with_context_words(
    suffixes: pa.RecordBatch, contexts: np.ndarray, anchor: int
) -> pa.RecordBatch:
    """Add `suffix` and its reversed left context `before`, zeroed outside the suffix's windows."""
    text_start, position, start, window_counts = (
        suffixes[name].to_numpy()
        for name in ("text_start", "position", "start", "windows")
    )
    context = contexts[text_start + position]
    length = contexts.shape[1] // 2
    word_positions = position[:, None] + np.arange(-length, length, dtype=np.int32)
    context *= (word_positions >= start[:, None]) & (
        word_positions < (start + window_counts + length - 1)[:, None]
    )
    return (
        suffixes.drop_columns("text_start")
        .append_column("suffix", arrays.pack_binary(context[:, length:]))
        .append_column(
            "before", arrays.pack_binary(context[:, anchor - 1 : length][:, ::-1])
        )
    )


def _compare_suffixes(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each batch of sorted suffixes, and unresolved windows by bucket."""
    for batch in batches:
        rank, key, anchor, start, window_counts, occurrences = (
            batch[name].to_numpy()
            for name in ("rank", "key", "anchor", "start", "windows", "occurrences")
        )
        _, local_counts = arrays.find_runs(anchor)
        occurs_elsewhere = occurrences > np.repeat(local_counts, local_counts)
        is_repeated, is_later, digests = _compare_windows(
            batch, length, occurs_elsewhere
        )

        row_indexes = np.repeat(np.arange(len(batch)), window_counts)
        window_starts = (
            np.arange(len(row_indexes))
            + (start - np.cumsum(window_counts) + window_counts)[row_indexes]
        )
        locations = np.stack([rank[row_indexes], key[row_indexes], window_starts])
        spans = _windows_to_spans(
            *locations[:, is_repeated], is_later[is_repeated], length
        )

        # Bucket windows by minimiser, except for hot keys, which are spread by digest to avoid skew.
        is_hot = 16 * length * occurrences > _WINDOWS_PER_BUCKET
        bucket = np.where(is_hot[row_indexes], digests, anchor[row_indexes]) % buckets
        pending = np.flatnonzero(occurs_elsewhere[row_indexes] & ~is_later)
        pending = pending[np.argsort(bucket[pending])]
        table = np.column_stack(
            [digests[pending], anchor[row_indexes[pending]], *locations[:, pending]]
        )
        bucket_starts, _ = arrays.find_runs(bucket[pending])
        unresolved = arrays.to_struct_array(
            bucket=bucket[pending[bucket_starts]],
            windows=arrays.pack_binary(table, np.append(bucket_starts, len(table))),
        )
        yield pa.record_batch(
            {
                "span": pa.concat_arrays(
                    [spans, pa.nulls(len(unresolved), spans.type)]
                ),
                "unsettled": pa.concat_arrays(
                    [pa.nulls(len(spans), unresolved.type), unresolved]
                ),
            }
        )


def _compare_windows(
    batch: pa.RecordBatch, length: int, needs_digest: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a repeated flag, a later-occurrence flag and a digest for each window of each suffix.

    Two windows with the same minimiser offset are equal if every adjacent pair between them has a
    long enough common prefix, both in suffix order and in reversed left-context order.
    """
    rank, key, position, start, window_counts = (
        batch[name].to_numpy()
        for name in ("rank", "key", "position", "start", "windows")
    )
    right = arrays.unpack_binary(batch["suffix"], np.uint32, length)
    left = arrays.unpack_binary(batch["before"], np.uint32, 1).reshape(len(batch), -1)
    left_order = np.argsort(left.view(f"V{left[0].nbytes}").ravel())
    right_lcp = _adjacent_lcp_lengths(right)
    left_lcp = _adjacent_lcp_lengths(left[left_order])
    left_rank = np.argsort(left_order)
    corpus_order = np.lexsort([position, key, rank])
    multipliers = arrays.mix64(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)

    is_repeated, is_later = np.zeros((2, window_counts.sum()), bool)
    digests = np.zeros(len(is_later), np.uint64)
    first_windows = np.cumsum(window_counts) - window_counts
    max_offsets = position - start
    for offset in range(max_offsets.max() + 1):
        right_group = np.cumsum(right_lcp < length - offset)
        left_group = np.cumsum(left_lcp < offset)[left_rank]
        group_ids = right_group * (len(batch) + 1) + left_group
        rows = corpus_order[
            ((offset <= max_offsets) & (offset > max_offsets - window_counts))[
                corpus_order
            ]
        ]
        rows = rows[np.argsort(group_ids[rows], kind="stable")]
        window_indexes = first_windows[rows] + max_offsets[rows] - offset
        is_repeated[window_indexes], is_later[window_indexes] = _flag_duplicates(
            group_ids[rows]
        )
        digest_rows = rows[needs_digest[rows]]
        word_hashes = np.hstack(
            [left[digest_rows, :offset], right[digest_rows, : length - offset]]
        )
        digests[window_indexes[needs_digest[rows]]] = (
            word_hashes @ multipliers + np.uint64(offset)
        )
    return is_repeated, is_later, arrays.mix64(digests).view(np.int64)


def _adjacent_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each row and the previous one."""
    lcp_lengths = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.append(0, lcp_lengths)


def _flag_duplicates(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted rows: all duplicates, and those after the first occurrence."""
    is_later = ~arrays.run_start_mask(*columns)
    return is_later | np.roll(is_later, -1), is_later


def _resolve_bucketed_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for bucket in arrays.iter_sorted_groups(batches, "bucket"):
        table = arrays.unpack_binary(bucket["windows"], np.int64, 5).T
        table = table[:, np.lexsort(table[::-1])]
        is_repeated, is_later = _flag_duplicates(*table[:2])
        locations = table[2:, is_repeated]
        is_later = is_later[is_repeated]
        corpus_order = np.lexsort(locations[::-1])
        spans = _windows_to_spans(
            *locations[:, corpus_order], is_later[corpus_order], length
        )
        yield pa.RecordBatch.from_struct_array(spans)


def _windows_to_spans(
    rank: np.ndarray,
    key: np.ndarray,
    start: np.ndarray,
    is_later: np.ndarray,
    length: int,
) -> pa.StructArray:
    """Merge a document's consecutive windows with the same `is_later` flag into spans."""
    run_starts, run_lengths = arrays.find_runs(
        rank, key, is_later, start - np.arange(len(start))
    )
    return arrays.to_struct_array(
        rank=rank[run_starts],
        key=key[run_starts],
        start=start[run_starts],
        stop=start[run_starts] + run_lengths + length - 1,
        later=is_later[run_starts],
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": "int64", "stop": "int64"})
    count_fields = dict.fromkeys(["repeated_words", "removed_words"], "int64")
    result_type = pa.struct(
        {"text": "binary", **count_fields, "removed_spans": pa.list_(span_type)}
    )
    return pa.array(
        map(_remove_spans, texts.to_pylist(), spans.to_pylist()), result_type
    )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    """Remove the spans flagged as `later` from a text, including their trailing whitespace."""
    repeated_spans = _merge_spans(spans or [])
    removed_spans = _merge_spans([span for span in spans or [] if span["later"]])
    if removed_spans:
        words = arrays.TokenizedTexts([text])
        offsets = np.append(words.starts - words.offsets[0], len(text))
        bounds = [0, *offsets[np.ravel(removed_spans)], len(text)]
        text = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    word_counts = (
        sum(stop - start for start, stop in ranges)
        for ranges in (repeated_spans, removed_spans)
    )
    return text, *word_counts, removed_spans


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged
