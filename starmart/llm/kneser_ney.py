"""Unpruned, interpolated Kneser-Ney character models for multiple languages.

Spark estimates the models into a table that grows with the corpus. The most frequent contexts, or
all of them if they fit, are also kept resident in memory as sorted hash arrays for direct lookup.
N-grams in other contexts are scored by joining with the table, which gives the same probabilities.

An n-gram is stored as a row of code points in arrays, and as four bytes per code point in tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    lpad,
    struct,
    substring,
    when,
    zeroifnull,
)

from starmart.llm import arrays
from starmart.operators.frames import alias_columns
from starmart.operators.skew import join_group_aggregates

# The lowest order backs off to a uniform distribution over all Unicode code points.
_ALPHABET_SIZE = 0x110000
_DEFAULT_DISCOUNT = 0.75
_CODE_POINT_BYTES = 4
_TIERS_PER_DOUBLING = 8


class SortedHashIndex:
    """A read-only map from 64-bit hashes to numbers, using binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, first_indices = np.unique(keys, return_index=True)
        self._values = values[first_indices]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or `default` if the key is missing."""
        if not len(self._keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[indices] == keys, self._values[indices], default)


class ResidentEntries:
    """The `size` model entries held in memory on each executor; the full models if `is_whole`."""

    def __init__(
        self, entries: pa.Table, languages: Sequence[str], order: int, is_whole: bool
    ):
        self.languages, self.order = languages, order
        self.size, self.is_whole = len(entries), is_whole
        ngram_hashes, context_hashes = (
            row_hashes(arrays.unpack_binary(entries[name], np.uint32, order))
            for name in ("ngram", "context")
        )
        discounted_probs, backoff_weights = (
            entries[name].to_numpy() for name in ("discounted", "left_over")
        )
        language_masks = [
            pc.equal(entries["lang"], language).to_numpy() for language in languages
        ]
        self._discounted = [
            SortedHashIndex(ngram_hashes[mask], discounted_probs[mask])
            for mask in language_masks
        ]
        self._left_over = [
            SortedHashIndex(context_hashes[mask], backoff_weights[mask])
            for mask in language_masks
        ]
        self._contexts = SortedHashIndex(
            context_hashes, np.ones(len(context_hashes), bool)
        )

    def covers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams for which `log_probabilities` matches the full models."""
        return self._contexts.get(row_hashes(ngrams[:, :-1]), self.is_whole)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each n-gram's last character under each language."""
        probabilities = np.full((len(self.languages), len(ngrams)), 1 / _ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            suffixes = ngrams[:, -length:]
            # Sort and deduplicate the keys once to speed up the lookups for every language.
            suffix_hashes, suffix_indices = np.unique(
                row_hashes(suffixes), return_inverse=True
            )
            context_hashes, context_indices = np.unique(
                row_hashes(suffixes[:, :-1]), return_inverse=True
            )
            for row, discounted_probs, backoff_weights in zip(
                probabilities, self._discounted, self._left_over
            ):
                row *= backoff_weights.get(context_hashes, 1)[context_indices]
                row += discounted_probs.get(suffix_hashes, 0)[suffix_indices]
        return np.log(probabilities)


@dataclass(frozen=True)
class KneserNey:
    """The materialized `entries` from `estimate_entries` and their in-memory `resident` subset."""

    entries: DataFrame
    resident: ResidentEntries

    @classmethod
    def load(cls, entries: DataFrame, order: int, max_resident: int) -> "KneserNey":
        """Load the most frequent contexts into memory, up to `max_resident` entries.

        Each context is loaded with all of its entries in all languages. The suffixes it backs off
        to are at least as frequent, so they are always loaded too.
        """
        entry_counts = dict(entries.groupBy("lang").count().collect())
        is_whole = sum(entry_counts.values()) <= max_resident
        resident_entries = (
            entries if is_whole else _filter_frequent_contexts(entries, max_resident)
        )
        # Left-padding with zeros does not change the hash.
        padded_cols = (
            lpad(name, order * _CODE_POINT_BYTES, lit(bytes(1))).alias(name)
            for name in ("ngram", "context")
        )
        arrow_table = resident_entries.select(
            "lang", *padded_cols, "discounted", "left_over"
        ).toArrow()
        return cls(
            entries, ResidentEntries(arrow_table, sorted(entry_counts), order, is_whole)
        )

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the `log_probability` of each distinct `ngram` per `lang`, resident or not.

        Each suffix is scored once, from shortest to longest, so the number of rows per join key is
        bounded by the alphabet size.
        """
        discounted_probs = self.entries.select("lang", "ngram", "discounted")
        backoff_weights = self.entries.select("lang", "context", "left_over").distinct()
        language = explode(lit(self.resident.languages).cast("array<string>")).alias(
            "lang"
        )
        weight = coalesce("left_over", lit(1.0))
        probability = (zeroifnull("discounted") + weight * col("backoff")).alias(
            "probability"
        )
        scored = None
        for length in range(1, self.resident.order + 1):
            suffixes = ngrams.select(_ngram_suffix(length).alias("ngram")).distinct()
            join_keys = alias_columns(
                context=_ngram_context(), shorter=_ngram_suffix(length - 1)
            )
            current_ngrams = suffixes.select("ngram", language, *join_keys)
            if scored is None:
                current_ngrams = current_ngrams.withColumn(
                    "backoff", lit(1 / _ALPHABET_SIZE)
                )
            else:
                current_ngrams = current_ngrams.join(
                    scored.toDF("lang", "shorter", "backoff"), ["lang", "shorter"]
                )
            current_ngrams = current_ngrams.join(
                backoff_weights, ["lang", "context"], "left"
            )
            current_ngrams = current_ngrams.join(
                discounted_probs, ["lang", "ngram"], "left"
            )
            scored = current_ngrams.select("lang", "ngram", probability)
        return scored.select(
            "lang", "ngram", log("probability").alias("log_probability")
        )


def estimate_entries(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the models from the `count` of each distinct `ngram` of length `order` per `lang`.

    Returns a row for each n-gram and each of its suffixes, with the `discounted` probability,
    `frequency`, `context`, and the context's backoff weight (`left_over`).
    """
    suffixes = (
        struct(
            *alias_columns(
                ngram=_ngram_suffix(length),
                longer=_ngram_suffix(min(length + 1, order)),
            )
        )
        for length in range(1, order + 1)
    )
    width = F.length("ngram")
    frequency = F.sum("count")
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    count = when(width < order * _CODE_POINT_BYTES, count_distinct("longer")).otherwise(
        frequency
    )
    ngrams = (
        counts.select("lang", "count", inline(array(*suffixes)))
        .groupBy("lang", "ngram")
        .agg(*alias_columns(count=count, frequency=frequency))
        .withColumns({"width": width, "context": _ngram_context()})
    )
    n_singletons, n_doubletons = (count_if(col("count") == n) for n in (1, 2))
    estimated_discount = when(
        least(n_singletons, n_doubletons) > 0,
        n_singletons / (n_singletons + 2 * n_doubletons),
    )
    discount = estimated_discount.otherwise(_DEFAULT_DISCOUNT).alias("discount")
    discounts = ngrams.groupBy("lang", "width").agg(discount)

    context_window = Window.partitionBy("lang", "context")
    context_total = F.sum("count").over(context_window)
    n_successors = F.count("*").over(context_window)
    weights = alias_columns(
        discounted=((col("count") - col("discount")) / context_total).cast("float"),
        left_over=(col("discount") * n_successors / context_total).cast("float"),
    )
    # Safe to broadcast: there are only `order` discounts per language.
    entries = ngrams.join(broadcast(discounts), ["lang", "width"])
    return entries.select("lang", "ngram", "context", "frequency", *weights)


def row_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = hashes * arrays.GOLDEN_GAMMA + code_points
    return hashes


def _filter_frequent_contexts(entries: DataFrame, max_entries: int) -> DataFrame:
    tier = floor(_TIERS_PER_DOUBLING * log2(F.sum("frequency")))
    contexts = entries.groupBy("context").agg(
        *alias_columns(tier=tier, entries=F.count("*"))
    )
    tier_sizes = dict(
        sorted(contexts.groupBy("tier").sum("entries").collect(), reverse=True)
    )
    cumulative_sizes = zip(tier_sizes, accumulate(tier_sizes.values()))
    within_limit = col("tier").isin(
        [tier for tier, total in cumulative_sizes if total <= max_entries]
    )
    return join_group_aggregates(
        entries, contexts.filter(within_limit), "context", "left_semi"
    )


def _ngram_suffix(length: int) -> Column:
    return substring("ngram", -length * _CODE_POINT_BYTES, length * _CODE_POINT_BYTES)


def _ngram_context() -> Column:
    return substring("ngram", 1, F.length("ngram") - _CODE_POINT_BYTES)
