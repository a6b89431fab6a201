"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model (Chen and Goodman, "An empirical study of
smoothing techniques for language modeling", 1998), stored as sorted hash arrays. A text is assigned
the language with the lowest per-character cross-entropy. It is rejected if it scores worse than
nearly all held-out texts of that language, which catches unknown languages and noise.

Text is normalised to lowercase letters and marks; each run of other characters becomes one space.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    exp,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from starmart.llm import arrays
from starmart.llm.documents import (
    evaluate_once,
    apply_text_udf,
    broadcast_object,
    text_digest,
    text_or_empty,
    enrich_from_lookup,
)
from starmart.llm.kneser_ney import (
    KneserNey,
    ResidentEntries,
    estimate_entries,
    row_hashes,
)
from starmart.operators.frames import alias_columns, unique_column_name
from starmart.operators.skew import join_group_aggregates
from starmart.storage.scratch import Scratch, materialize, scratch_space

UNDETERMINED = "und"

_COUNTS_SCHEMA = "lang string, calibrates boolean, ngram binary, count long"
# A text's character count, cost (negative log-likelihood) per language, and n-grams not yet scored.
_COSTS_SCHEMA = "struct<length: long, nats: array<double>, unscored: array<binary>>"
_CALIBRATION_ONE_IN = 8
# Sizes in characters: long texts are split into segments, and segments are batched into chunks.
_STRETCH, _CHUNK = 1 << 18, 1 << 20
# Characters are not independent observations, so cap the effective sample size of a text.
_MAX_EFFECTIVE_LENGTH = 200
_MISFIT_DECIMALS = 1
# Sum across tasks as decimals so that the result does not depend on aggregation order.
_EXACT_SUM_TYPE = "decimal(27, 9)"


@dataclass(frozen=True)
class LanguageModels:
    """Character models with each language's baseline cross-entropy and `misfit` threshold."""

    characters: KneserNey
    usual_entropies: Mapping[str, float]
    misfit_limits: Mapping[str, float]


def train_language_models(
    labelled_docs: DataFrame,
    order: int = 4,
    rejection_rate: float = 0.01,
    max_resident: int = 2_000_000,
) -> LanguageModels:
    """Train on every n-gram in the `text` of rows that have a `lang` and at least one letter.

    `rejection_rate` is the approximate false rejection rate for each language. It is calibrated on
    a held-out eighth of the texts, using models trained without them or their exact duplicates. A
    language with too few held-out texts rejects nothing. Duplicate rows are each counted.

    `max_resident` limits how many model entries are collected and broadcast. The rest are looked up
    with joins, so it affects scoring performance but never the result.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        *alias_columns(
            lang=col("lang").cast("string"),
            text=text_or_empty().cast("binary"),
            calibrates=crc32(text_or_empty()) % _CALIBRATION_ONE_IN == 0,
        )
    )
    counts = (
        texts.mapInArrow(partial(_count_ngrams, order=order), _COUNTS_SCHEMA)
        .groupBy("lang", "ngram")
        .agg(
            *alias_columns(
                count=F.sum("count"), training=F.sum(expr("if(calibrates, 0, count)"))
            )
        )
    )
    with scratch_space(labelled_docs.sparkSession) as scratch:
        counts = scratch.store(counts, "ngrams")
        training_counts = counts.withColumn("count", col("training")).filter(
            "count > 0"
        )
        entries = scratch.store(
            estimate_entries(training_counts, order), "calibration-models"
        )
        calibration_models = LanguageModels(
            KneserNey.load(entries, order, max_resident), {}, {}
        )
        held_out = identify_language(
            texts.filter("calibrates"), calibration_models
        ).filter("lang_pred = lang")
        held_out = held_out.select("lang", "cross_entropy", "scored_chars")
        baselines, thresholds = _calibrate(
            scratch.store(held_out, "held-out"), rejection_rate
        )
        entries = materialize(estimate_entries(counts, order), "language-models")
    return LanguageModels(
        KneserNey.load(entries, order, max_resident), baselines, thresholds
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add each text's most likely language as `lang_pred`, breaking ties by language name.

    `confidence` is the posterior probability among the trained languages, and `cross_entropy` is in
    nats per character over `scored_chars`. `misfit` is the length-adjusted excess over the baseline
    cross-entropy, and `rejected` is true if it exceeds the threshold. If the text has no letters or
    no languages were trained, the result is 'und', rejected, with confidence 0. Duplicate rows get
    the same result. Requires no shuffle unless the models are too large to be fully resident.
    """
    costs_col = unique_column_name(docs, "costs")
    languages = models.characters.resident.languages
    length = col(costs_col)["length"]
    nats = col(costs_col)["nats"]
    cross_entropy = try_divide(array_min(nats), length)
    is_scored = cross_entropy.isNotNull()
    best_index = array_position(nats, array_min(nats)).cast("int") - 1
    best_language = get(lit(languages).cast("array<string>"), best_index)

    def compute_posterior(min_cost: Column) -> Column:
        odds = transform(
            nats,
            lambda cost: exp((min_cost - cost) / length * _effective_length(length)),
        )
        return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)

    misfit = _misfit(
        cross_entropy,
        _lookup_by_language(best_language, models.usual_entropies),
        length,
    )
    exceeds_threshold = coalesce(
        misfit > _lookup_by_language(best_language, models.misfit_limits), lit(False)
    )
    columns = {
        "lang_pred": when(is_scored, best_language).otherwise(UNDETERMINED),
        "confidence": when(
            is_scored, evaluate_once(array_min(nats), compute_posterior)
        ).otherwise(0.0),
        "cross_entropy": cross_entropy,
        "scored_chars": length,
        "misfit": misfit,
        "rejected": ~is_scored | exceeds_threshold,
    }
    return (
        _with_costs(docs, models.characters, costs_col)
        .withColumns(columns)
        .drop(costs_col)
    )


def _with_costs(docs: DataFrame, char_models: KneserNey, output_col: str) -> DataFrame:
    """Add a struct column with each text's `length` and total cost in `nats` per language."""
    get_resident = broadcast_object(docs.sparkSession, char_models.resident)
    costs = apply_text_udf(
        lambda texts: _resident_costs(texts, get_resident()), _COSTS_SCHEMA, col("text")
    )
    if char_models.resident.is_whole:
        return docs.withColumn(output_col, costs)
    with scratch_space(docs.sparkSession) as scratch:
        partial_costs = docs.select(
            *alias_columns(text_key=text_digest(), costs=costs)
        ).select("text_key", "costs.*")
        partial_costs = scratch.store(
            partial_costs.dropDuplicates(["text_key"]), "resident-costs"
        )
        total_costs = materialize(
            _add_unscored_costs(partial_costs, char_models, scratch), "costs"
        )
    keyed_docs = docs.withColumn(output_col, text_digest())
    return enrich_from_lookup(
        keyed_docs,
        total_costs,
        {"text_key": col(output_col)},
        lambda row: {output_col: row},
    )


def _resident_costs(
    texts: Sequence[bytes], resident: ResidentEntries
) -> pa.StructArray:
    nats = np.zeros((len(texts), len(resident.languages)))
    lengths, unscored_counts = np.zeros((2, len(texts)), np.int64)
    unscored = [np.empty((0, resident.order), np.uint32)]
    for ngrams, ngram_indices, text_indices, segment_sizes in _character_ngrams(
        texts, resident.order
    ):
        np.add.at(lengths, text_indices, segment_sizes)
        segment_starts = np.cumsum(segment_sizes) - segment_sizes
        is_covered = resident.covers(ngrams)
        for language_costs, log_probs in zip(
            nats.T, resident.log_probabilities(ngrams) * is_covered
        ):
            np.subtract.at(
                language_costs,
                text_indices,
                np.add.reduceat(log_probs.take(ngram_indices), segment_starts),
            )
        if not is_covered.all():
            is_unscored = ~is_covered[ngram_indices]
            unscored.append(ngrams[ngram_indices[is_unscored]])
            np.add.at(
                unscored_counts,
                text_indices,
                np.add.reduceat(is_unscored, segment_starts, dtype=np.int64),
            )
    return arrays.to_struct_array(
        length=lengths,
        nats=arrays.to_list_array(
            nats.ravel(), np.arange(len(texts) + 1) * nats.shape[1]
        ),
        unscored=arrays.to_list_array(
            arrays.pack_binary(np.vstack(unscored)),
            np.append(0, unscored_counts.cumsum()),
        ),
    )


def _add_unscored_costs(
    partial_costs: DataFrame, char_models: KneserNey, scratch: Scratch
) -> DataFrame:
    """Add the cost of each text's `unscored` n-grams to its `nats`."""
    unscored = partial_costs.select("text_key", explode("unscored").alias("ngram"))
    ngram_counts = unscored.groupBy("text_key", "ngram").count()
    ngrams = scratch.store(unscored.select("ngram").distinct(), "unscored")
    cost = (-col("count") * col("log_probability")).cast(_EXACT_SUM_TYPE)
    remaining_costs = (
        join_group_aggregates(
            ngram_counts, char_models.log_probabilities(ngrams), "ngram"
        )
        .groupBy("text_key", "lang")
        .agg(F.sum(cost).cast("double").alias("cost"))
        .groupBy("text_key")
        .agg(sort_array(collect_list(struct("lang", "cost")))["cost"].alias("further"))
    )
    nats = coalesce(zip_with("nats", "further", lambda x, y: x + y), "nats")
    return partial_costs.join(remaining_costs, "text_key", "left").select(
        "text_key", "length", nats.alias("nats")
    )


def _calibrate(
    held_out: DataFrame, rejection_rate: float
) -> tuple[dict[str, float], dict[str, float]]:
    """Compute each language's baseline cross-entropy and `misfit` threshold.

    The threshold is the lowest misfit whose estimated tail probability is at most `rejection_rate`.
    """
    entropy = col("cross_entropy")
    length = col("scored_chars")
    weighted_mean = F.sum((entropy * length).cast(_EXACT_SUM_TYPE)).cast(
        "double"
    ) / F.sum(length)
    baselines = dict(held_out.groupBy("lang").agg(weighted_mean).collect())

    misfit = _misfit(entropy, _lookup_by_language(col("lang"), baselines), length)
    histogram = held_out.groupBy("lang", misfit.alias("misfit")).count()
    language_window = Window.partitionBy("lang")
    tail_count = F.sum("count").over(language_window.orderBy(desc("misfit"))) - col(
        "count"
    )
    tail_probability = (tail_count + 1) / (F.sum("count").over(language_window) + 1)
    valid_thresholds = histogram.withColumn("chance", tail_probability).filter(
        col("chance") <= rejection_rate
    )
    return baselines, dict(
        valid_thresholds.groupBy("lang").agg(F.min("misfit")).collect()
    )


def _lookup_by_language(language: Column, mapping: Mapping[str, float]) -> Column:
    keys = lit(list(mapping))
    values = lit(list(mapping.values()))
    return map_from_arrays(keys.cast("array<string>"), values.cast("array<double>"))[
        language
    ]


def _effective_length(length: Column) -> Column:
    return length * _MAX_EFFECTIVE_LENGTH / (length + _MAX_EFFECTIVE_LENGTH)


def _misfit(cross_entropy: Column, baseline: Column, length: Column) -> Column:
    return F.round(
        (cross_entropy - baseline) * sqrt(_effective_length(length)), _MISFIT_DECIMALS
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = {}
        for lang, text, is_held_out in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            groups.setdefault((lang, is_held_out), []).append(text)
        for (lang, is_held_out), texts in groups.items():
            chunk_counts = [
                (ngrams, np.bincount(ngram_indices))
                for ngrams, ngram_indices, _, _ in _character_ngrams(texts, order)
            ]
            if not chunk_counts:
                continue
            ngrams, counts = map(np.concatenate, zip(*chunk_counts))
            _, first_indices, inverse_indices = np.unique(
                row_hashes(ngrams), return_index=True, return_inverse=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(first_indices)),
                    "calibrates": pa.repeat(is_held_out, len(first_indices)),
                    "ngram": arrays.pack_binary(ngrams[first_indices]),
                    "count": np.bincount(inverse_indices, counts).astype(np.int64),
                }
            )


def _character_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Extract the n-gram ending at each character, skipping texts with no letters.

    For each chunk, yields the distinct n-grams as rows of code points, the n-gram index of each
    character, and the source text index and length of each segment.
    """
    decoded = (text.decode(errors="replace").lower() for text in texts)
    segments = [
        (text_index, text[start : start + _STRETCH])
        for text_index, text in enumerate(decoded)
        if any(map(str.isalpha, text))
        for start in range(0, len(text), _STRETCH)
    ]
    for chunk in arrays.chunk_slices([len(segment) for _, segment in segments], _CHUNK):
        text_indices, strings = zip(*segments[chunk])
        code_points, ngram_starts, segment_sizes = _normalise_texts(strings, order)
        if not len(ngram_starts):
            continue
        # Sorting hashes packed with their positions is much faster than an argsort.
        position_mask = np.uint64((1 << len(ngram_starts).bit_length()) - 1)
        hashes = arrays.window_hashes(code_points, order).take(ngram_starts)
        sorted_by_hash = np.sort(
            hashes & ~position_mask | np.arange(len(ngram_starts), dtype=np.uint64)
        )
        positions = (sorted_by_hash & position_mask).view(np.int64)
        run_starts, run_lengths = arrays.find_runs(sorted_by_hash | position_mask)
        ngram_indices = np.empty(len(ngram_starts), np.int64)
        ngram_indices[positions] = np.repeat(np.arange(len(run_starts)), run_lengths)
        ngrams = code_points[
            ngram_starts[positions[run_starts], None] + np.arange(order)
        ]
        yield ngrams, ngram_indices, np.array(text_indices)[
            segment_sizes > 0
        ], segment_sizes[segment_sizes > 0]


def _normalise_texts(
    strings: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points, n-gram start offsets, and n-gram count per string."""
    padding = " " * (order - 1)
    joined = "".join(f"{padding}{string} " for string in strings)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    translation_table = np.full(max(code_points.max() + 1, 128), ord(" "), np.uint32)
    for code_point in (
        *range(128),
        *arrays.sorted_distinct(code_points[code_points >= 128]),
    ):
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = code_point
    code_points = translation_table.take(code_points)
    is_letter = code_points != ord(" ")
    is_scored = is_letter | np.roll(is_letter, 1)
    offsets = np.cumsum([0, *(len(string) + order for string in strings[:-1])])
    keep_mask = is_scored.copy()
    keep_mask[offsets[:, None] + np.arange(order - 1)] = True
    ngram_starts = np.flatnonzero(is_scored[keep_mask]) - (order - 1)
    return (
        code_points[keep_mask],
        ngram_starts,
        np.add.reduceat(is_scored, offsets, dtype=np.int32),
    )
