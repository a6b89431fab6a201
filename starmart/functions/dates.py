"""Date keys, date parsing and calendar arithmetic, independent of the session's time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    floor,
    lit,
    lpad,
    make_date,
    month,
    regexp_replace,
    trunc,
    when,
    year,
)

# Source system date formats: DD-MM-YY or DD/MM/YY (short), and DDMMYYYY (compact).
_SHORT_DATE_PATTERN = r"\A(\d\d)([-/])(\d\d)\2(\d\d)\z"
_COMPACT_DATE_PATTERN = r"\A(\d\d)(\d\d)(?!0000)(\d{4})\z"


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the `day`, `month` and `year` of a date as zero-padded strings."""
    parts = {"day": (dayofmonth, 2), "month": (month, 2), "year": (year, 4)}
    return {
        name: lpad(extract(date).cast("string"), width, "0")
        for name, (extract, width) in parts.items()
    }


def date_key(date: Column | str) -> Column:
    """Format a date as a DDMMYYYY string key, e.g. '05032009' for 5 March 2009."""
    return concat(*date_parts(date).values())


def parse_date(text: Column) -> Column:
    """Parse a date in any source format, or return null. Years 00-99 map to 2000-2099."""
    iso_date = when(
        text.rlike(_SHORT_DATE_PATTERN),
        regexp_replace(text, _SHORT_DATE_PATTERN, "20$4-$3-$1"),
    ).when(
        text.rlike(_COMPACT_DATE_PATTERN),
        regexp_replace(text, _COMPACT_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso_date.try_cast("date")


def month_start(date_or_timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_or_timestamp.cast("date"), "month")


def to_month_index(date: Column | str) -> Column:
    """Convert a date to months since year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_index_to_date(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `to_month_index`."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_since_year_one(timestamp: Column) -> Column:
    """Return the interval from the start of year 1 to a `timestamp_ntz` value.

    Spark's `date_trunc` and `unix_micros` would convert through the session time zone and shift
    timestamps that fall into a daylight-saving gap.
    """
    return timestamp - timestamp_ntz_literal(datetime.min)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a `timestamp_ntz` value."""
    return call_function("div", interval_since_year_one(timestamp), lit(width))
