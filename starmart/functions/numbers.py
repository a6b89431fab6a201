"""Exact sums, ratios and number formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    floor,
    format_number,
    get,
    lit,
    log2,
    lpad,
    signum,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,2)"
# Holds a fee multiplied by a four-decimal discount without rounding.
UNROUNDED_MONEY_TYPE = "decimal(38,6)"

# Formatted amounts have up to ten digits, three commas and a sign.
_AMOUNT_DIGITS = 10
_AMOUNT_WIDTH = 14


def total(amount: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Sum `amount`, returning null if there are no non-null values."""
    return F.sum(amount).cast(data_type)


def coalesce_zero(amount: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Replace a null `amount` with 0 and cast to `data_type`."""
    return coalesce(amount, lit(0)).cast(data_type)


def sum_or_zero(amount: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount), data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def decimal_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to 22 decimal places, to rank averages beyond double precision."""
    return try_divide(
        numerator.cast("decimal(38,22)"), denominator.cast("decimal(19,0)")
    )


def magnitude_slot(number: Column, slots_per_doubling: int = 512) -> Column:
    """Return a fine-grained log-scale bucket index that is non-decreasing in `number`."""
    value = number.cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * slots_per_doubling)


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal of longs as a single SQL expression, regardless of its length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def range_index(number: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search ascending `lower_bounds` for the index of the last one <= `number`, else 0."""
    if len(lower_bounds) < 2:
        return lit(0)
    bounds = long_array_literal(lower_bounds)
    step_sizes = lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    )
    return aggregate(
        step_sizes,
        lit(0),
        lambda idx, step: when(get(bounds, idx + step) <= number, idx + step).otherwise(
            idx
        ),
    )


def format_amount(amount: Column) -> Column:
    """Format as a right-aligned whole number with thousands separators, or all `#` on overflow."""
    rounded = F.round(amount, 0)
    return when(F.abs(rounded) >= 10**_AMOUNT_DIGITS, "#" * _AMOUNT_WIDTH).otherwise(
        lpad(format_number(rounded, 0), _AMOUNT_WIDTH, " ")
    )
