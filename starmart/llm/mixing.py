"""Source mixing to target weights using Pareto order sampling.

Each source gets a target word count. Its documents are first replicated as many whole times as fit
into the target. The remainder is sampled without replacement: every document has an inclusion
probability and is ranked by its random odds divided by its inclusion odds, and the lowest ranks are
selected until the sample reaches its fixed size (Rosén, "On sampling with probability proportional
to size", 1997).

Sampling reduces to one rank cutoff per source, so the texts are never shuffled.
"""

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from starmart.llm.documents import text_or_empty, enrich_from_lookup, split_words
from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_running_totals
from starmart.storage.scratch import materialize, scratch_space


def word_count() -> Column:
    """Return the number of words in the text, which is the usual `size` of a document."""
    return F.size(split_words(text_or_empty())).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    importance: Callable[[Column], Column] = log1p,
    fixed_count: bool = False,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, along with its `source_size` and `target`.

    `docs` has `source` and `size` columns, and `weights` has one (`source`, `weight`) row per
    source. `budget` times the total size is split into targets by weight. Each target is capped at
    `max_copies` times its source size; the excess goes to the others by weight, up to their caps.

    The probability of one extra copy beyond the whole copies is proportional to `importance(size)`,
    which must be positive; the default slightly favours longer documents. The sample size is fixed
    in units of `size`, so a source misses its target by at most half a document. With `fixed_count`
    it is fixed in documents, at the sum of the probabilities, and meets the target only on average.

    A null source is treated like any other. Documents of size 0 or null, and those whose source has
    no positive weight, get no copies. The random value is derived from `seed` and the `identity`
    columns, so reruns are deterministic and duplicate rows are selected or rejected together.
    """
    size = greatest(col("size").cast("long"), lit(0))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *identity), 12) + 0.5) / 2.0**52
    with scratch_space(docs.sparkSession) as scratch:
        units = docs.select("source", *alias_columns(size=size, uniform=uniform))
        units, num_rows = scratch.store_and_measure(units, "units", count("*"))
        sources, total_size = scratch.store_and_measure(
            units.groupBy("source").agg(F.sum("size").alias("size")),
            "sources",
            F.sum("size"),
        )
        targets = _compute_source_targets(
            sources, weights, budget * (total_size or 0), max_copies, num_rows
        )
        targets = scratch.store(targets, "targets")
        units = units.filter("size > 0").withColumn(
            "importance", importance(col("size"))
        )
        rates = _solve_capped_rates(
            _join_on_source(units, targets), cap=1, within=["source"], rows=num_rows
        )
        targets_with_rates = scratch.store(_join_on_source(targets, rates), "rates")
        cutoffs = _compute_rank_cutoffs(
            _join_on_source(units, targets_with_rates), fixed_count, num_rows
        )
        sampling_plan = materialize(_join_on_source(targets_with_rates, cutoffs), "mix")

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        rank = _pareto_rank(
            uniform, _inclusion_probability(source_plan["rate"], importance(size))
        )
        extra_copy = when(rank <= source_plan["cutoff"], 1).otherwise(0)
        return {
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": when(
                size > 0, source_plan["whole_copies"] + extra_copy
            ).otherwise(0),
        }

    return enrich_from_lookup(
        docs, sampling_plan, {"source": col("source")}, build_output_columns
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a zero-based `copy` index."""
    selected = mixed.filter("copies > 0")
    return selected.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _join_on_source(rows: DataFrame, source_lookup: DataFrame) -> DataFrame:
    """Enrich `rows` with the columns of `source_lookup`, joining on `source`."""
    value_cols = [name for name in source_lookup.columns if name != "source"]
    join_keys = {"source": col("source")}
    return enrich_from_lookup(
        rows,
        source_lookup,
        join_keys,
        lambda row: {name: row[name] for name in value_cols},
    )


def _compute_source_targets(
    sources: DataFrame,
    weights: DataFrame,
    total_target: float,
    max_copies: int,
    rows: int,
) -> DataFrame:
    """Compute each source's `target`, split into `whole_copies` and a `quota` left to sample."""
    size = col("size")
    weighted = _join_on_source(
        sources, weights.select("source", col("weight").cast("double"))
    )
    weighted = weighted.withColumn("importance", try_divide("weight", size))
    eligible = weighted.filter("importance > 0")
    (eligible_size,) = eligible.agg(F.sum(size)).first()
    pooled = eligible.withColumns(
        {"quota": lit(total_target), "source_size": lit(eligible_size or 0)}
    )
    (rate,) = _solve_capped_rates(pooled, max_copies, within=[], rows=rows).first()

    uncapped_target = greatest(col("weight") * (rate or 0.0), lit(0.0))
    target = least(uncapped_target, (max_copies * size).cast("double"))
    whole_copies = coalesce(floor(try_divide(target, size)).cast("int"), lit(0))
    quota = target - whole_copies * size
    return weighted.select(
        "source",
        *alias_columns(
            source_size=size, target=target, whole_copies=whole_copies, quota=quota
        )
    )


def _solve_capped_rates(
    units: DataFrame, cap: int, within: Sequence[str], rows: int
) -> DataFrame:
    """Solve for the `rate` at which `size * min(cap, rate * importance)` sums to a group's `quota`.

    `source_size` is the group's total size. Each importance level is tried as the threshold above
    which the cap applies. A wrong threshold overestimates the sum and so underestimates the rate,
    while the correct one is exact, so the solution is the maximum rate.
    """
    levels = units.groupBy(*within, "quota", "source_size", "importance").agg(
        F.sum("size").alias("size")
    )
    sum_exprs = {"free_size": col("size"), "free_mass": col("size") * col("importance")}
    candidates = _sliced_running_totals(levels, "importance", sum_exprs, within, rows)
    remaining_quota = col("quota") - cap * (col("source_size") - col("free_size"))
    return candidates.groupBy(*within).agg(
        F.max(remaining_quota / col("free_mass")).alias("rate")
    )


def _compute_rank_cutoffs(units: DataFrame, fixed_count: bool, rows: int) -> DataFrame:
    """Compute the inclusive rank cutoff that brings each source's sample closest to its quota."""
    probability = _inclusion_probability(col("rate"), col("importance"))
    ranked = units.filter("quota > 0 AND rate > 0").withColumn(
        "rank", _pareto_rank(col("uniform"), probability)
    )
    if fixed_count:
        counts = ranked.groupBy("source").agg(
            F.round(F.sum(probability)).alias("quota")
        )
        ranked = _join_on_source(ranked, counts).withColumn("size", lit(1))
    rank_sizes = ranked.groupBy("source", "quota", "rank").agg(
        F.sum("size").alias("size")
    )
    totals = _sliced_running_totals(
        rank_sizes, "rank", {"so_far": col("size")}, ["source"], rows
    )
    selected = totals.filter(col("so_far") - col("size") / 2 <= col("quota"))
    return selected.groupBy("source").agg(F.max("rank").alias("cutoff"))


def _inclusion_probability(rate: Column, importance: Column) -> Column:
    # Cap just below 1 so that always-included documents sort first but still have distinct ranks.
    return least(rate * importance, lit(1 - 2.0**-52))


def _pareto_rank(uniform: Column, probability: Column) -> Column:
    return try_divide(uniform / (1 - uniform), probability / (1 - probability))


def _sliced_running_totals(
    units: DataFrame,
    order_col: str,
    totals: dict[str, Column],
    within: Sequence[str],
    rows: int,
) -> DataFrame:
    """Compute running totals in log-scale slices of `order_col`, which must be positive.

    Both the number and the size of the slices grow with the square root of `rows`.
    """
    slice_id = floor(log(order_col) * (isqrt(rows) // 32 + 1))
    return with_running_totals(units, totals, [order_col], slice_id, within)
