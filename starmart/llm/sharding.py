"""A reproducible shuffle into shards of equal row counts, in built-in functions only.

Rows are numbered along their key, and a keyed Feistel network permutes the numbers (Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002). The shuffled position gives shard and slot
by division, so either can be computed from a row number alone, and the other way round.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.llm.documents import evaluate_once
from starmart.operators.sequences import with_row_numbers

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random one-to-one map of the numbers from 0 up to `size` onto themselves.

    The network permutes the cells of the smallest square that holds all numbers. One that lands on
    a spare cell is sent through again until it is back in range, which is called cycle walking.
    """

    size: int
    seed: int = 0

    def position_of(self, number: Column) -> Column:
        """Where a number goes."""
        return self._walk(number, list(range(_FEISTEL_ROUNDS)), self._step)

    def number_at(self, position: Column) -> Column:
        """Which number goes to a position: the inverse of `position_of`."""
        return self._walk(
            position, list(reversed(range(_FEISTEL_ROUNDS))), self._step_back
        )

    @property
    def _side(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _walk(
        self, start: Column, steps: list[int], step: Callable[[Column, Column], Column]
    ) -> Column:
        def through_network(cell: Column) -> Column:
            return aggregate(lit(steps), cell, step)

        def unless_in_range(cell: Column, onwards: Column) -> Column:
            return when(cell < self.size, cell).otherwise(onwards)

        def walk_on(cell: Column) -> Column:
            # A cycle passes each spare cell at most once, so this many turns are always enough.
            turns = sequence(lit(0), lit(self._side**2 - self.size))
            return aggregate(
                turns, cell, lambda at, _: unless_in_range(at, through_network(at))
            )

        landed = through_network(start.cast("long"))
        return evaluate_once(landed, lambda cell: unless_in_range(cell, walk_on(cell)))

    def _step(self, cell: Column, index: Column) -> Column:
        left, right = _divmod_column(cell, self._side)
        return right * self._side + pmod(left + self._noise(right, index), self._side)

    def _step_back(self, cell: Column, index: Column) -> Column:
        right, mixed = _divmod_column(cell, self._side)
        return pmod(mixed - self._noise(right, index), self._side) * self._side + right

    def _noise(self, half: Column, index: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), index, half), self._side)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's `row_number`, its `shard`, and its `slot` there, gapless from 0.

    Shards differ by at most one row, and some stay empty if there are fewer rows than shards.
    Rows are numbered by `doc_id`, null last, and then by a hash of the text, so the result does not
    depend on how the input is laid out. Rows that agree in both take their places in either order.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    order = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    numbered, count = with_row_numbers(docs, order, "row_number")
    slot, shard = _divmod_column(
        FeistelPermutation(count, seed).position_of(col("row_number")), shards
    )
    return numbered.withColumns({"shard": shard.cast("int"), "slot": slot})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet table with one folder for each shard.

    A shard's files, taken by name, hold its rows in slot order. Many tasks share a large shard.
    """
    ranges = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ranges.write.parquet(path, partitionBy="shard")


def _divmod_column(number: Column, divisor: int) -> tuple[Column, Column]:
    return call_function("div", number, lit(divisor)), number % divisor
