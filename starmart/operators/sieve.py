"""Bloom filtering that lets unaffected rows of a large table bypass a shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from starmart.operators.frames import unique_column_name
from starmart.storage.scratch import materialize
from starmart.storage.sizing import bounded_tasks, is_large

Transform = Callable[[DataFrame], DataFrame]

# Bloom filter size in 64-bit words. Caps the number of broadcast rows, regardless of key count.
_SIEVE_WORDS = 2**20


def split_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    fast_path: Transform,
    slow_path: Transform,
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Compute `slow_path(rows)`, using an equivalent `fast_path` for rows not matching `keys`.

    `keys` has one column, with the same name and type as in `rows`. Each key sets one bit in a
    broadcast Bloom filter, and rows whose bit is unset take the fast path. All rows of a
    false-positive key take the slow path, so the result is exact. Null is treated as a regular key.
    """
    if not is_large(rows):
        return slow_path(rows)
    word_column = unique_column_name(rows, "word")
    bits_column = unique_column_name(rows, "bits")
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    with bounded_tasks(keys):
        words = keys.groupBy(word_index.alias(word_column)).agg(
            bit_or(bit_mask).alias(bits_column)
        )
        bloom_filter = materialize_fn(words, "sieve")
    joined = rows.join(broadcast(bloom_filter), word_index == col(word_column), "left")
    is_absent = zeroifnull(bits_column).bitwiseAND(bit_mask) == 0
    unmatched, candidates = (
        joined.filter(condition).drop(word_column, bits_column)
        for condition in (is_absent, ~is_absent)
    )
    return fast_path(unmatched).unionByName(slow_path(candidates))


def split_by_duplicates(
    rows: DataFrame, key: str, fast_path: Transform, slow_path: Transform
) -> DataFrame:
    """Compute `slow_path(rows)`, using an equivalent `fast_path` for rows with a unique `key`."""
    key_counts = rows.groupBy(key).agg(count("*").alias("_size"))
    return split_by_keys(
        rows, key_counts.filter(col("_size") > 1).select(key), fast_path, slow_path
    )
