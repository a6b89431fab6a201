"""Boundary and edge-case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import pi

import pytest
from pyspark.sql.functions import lit

from starmart.functions.dates import (
    date_key,
    to_month_index,
    month_index_to_date,
    parse_date,
    time_bucket,
    timestamp_ntz_literal,
)
from starmart.functions.geo import EARTH_RADIUS_KM, great_circle_km, geo_point
from starmart.functions.numbers import (
    format_amount,
    magnitude_slot,
    decimal_divide,
    range_index,
    safe_divide,
)
from starmart.functions.text import decode_labels, match_form
from starmart.warehouse.rules import (
    Level,
    age_band,
    current_flag,
    fare_class,
    flight_type,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on each of the given literal values."""

    def apply_to_literals(column_fn, values):
        return list(
            spark.range(1).select(*(column_fn(lit(value)) for value in values)).first()
        )

    return apply_to_literals


def test_age_band(evaluate):
    ages = [10, 11, 17, 17.5, 18, 60, 61, None]
    assert evaluate(age_band, ages) == [1, 2, 2, None, 3, 3, 4, None]


@pytest.mark.parametrize(
    ("level", "at_twice"), [(Level.AGGREGATED, 2), (Level.DETAILED, 1)]
)
def test_fare_class(evaluate, level, at_twice):
    payments = [Decimal("149.99"), 150, 200, Decimal("200.01"), None]
    classes = evaluate(lambda paid: fare_class(paid, lit(100), level), payments)
    assert classes == [3, 2, at_twice, 1, None]


def test_flight_type(evaluate):
    assert evaluate(lambda dest: flight_type(lit("A"), dest), ["A", "a", None]) == [
        1,
        2,
        None,
    ]


def test_current_flag(evaluate):
    end_dates = [date(2013, 12, 31), date(2014, 1, 1), date(2015, 1, 1), None]
    assert evaluate(lambda end: current_flag(end, 2014), end_dates) == [
        "N",
        "Y",
        "N",
        "N",
    ]


def test_format_amount(evaluate):
    cases = {
        "0": "0",
        "-0.4": "0",
        "2.5": "3",
        "-1234.5": "-1,235",
        "-9999999999.49": "-9,999,999,999",
        "9999999999.5": "#" * 14,
    }
    expected = [text.rjust(14) for text in cases.values()]
    assert evaluate(format_amount, [*map(Decimal, cases), None]) == [*expected, None]


def test_safe_divide_returns_null_for_zero_denominator(evaluate):
    assert evaluate(lambda denom: safe_divide(lit(1), denom), [4, 0, None]) == [
        0.25,
        None,
        None,
    ]


def test_decimal_divide_exceeds_double_precision(evaluate):
    counts = [10**10, 10**10 + 1]
    assert len(set(evaluate(lambda n: safe_divide(n * 40 + 1, n), counts))) == 1
    assert len(set(evaluate(lambda n: decimal_divide(n * 40 + 1, n), counts))) == 2


def test_magnitude_slot_is_non_decreasing(evaluate):
    slots = evaluate(
        magnitude_slot, [-1e30, -1000, -999, -1e-9, 0, 1e-9, 1, 1000, 1003, 1e30]
    )
    assert slots == sorted(slots) and len(set(slots)) > 7


def test_parse_date(evaluate):
    valid_dates = {
        "05-03-09": date(2009, 3, 5),
        "31/12/98": date(2098, 12, 31),
        "29021996": date(1996, 2, 29),
    }
    invalid_dates = [
        "31-02-09",
        "05-03/09",
        "5-3-09",
        "2009-03-05",
        "05032009\n",
        "01010000",
        "",
    ]
    assert evaluate(parse_date, valid_dates) == list(valid_dates.values())
    assert set(evaluate(parse_date, [*invalid_dates, None])) == {None}


def test_date_key_and_month_index_round_trip(evaluate):
    dates = [date(2009, 1, 1), date(2014, 12, 1), date(1960, 3, 1)]
    assert evaluate(date_key, dates) == ["01012009", "01122014", "01031960"]
    assert evaluate(lambda day: parse_date(date_key(day)), dates) == dates
    assert (
        evaluate(lambda day: month_index_to_date(to_month_index(day)), dates) == dates
    )


def test_date_key_handles_date_skipped_by_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert evaluate(date_key, [date(2011, 12, 30)]) == ["30122011"]


def test_time_bucket_ignores_daylight_saving(spark):
    timestamps = [datetime(2014, 3, 9, hour, 30) for hour in (1, 2, 3)]
    buckets = (
        time_bucket(timestamp_ntz_literal(ts), timedelta(hours=1)) for ts in timestamps
    )
    first, second, third = spark.range(1).select(*buckets).first()
    assert (second - first, third - second) == (1, 1)


def test_decode_labels(evaluate):
    labels = evaluate(
        lambda code: decode_labels(code, {1: "one"}, "other"), [1, 2, None]
    )
    assert labels == ["one", "other", "other"]


def test_match_form(evaluate):
    values = ["  ÉA   b ", "a\t b", "a\xa0", "   ", None]
    assert evaluate(match_form, values) == ["éa b", "a\t b", "a\xa0", None, None]


def test_great_circle_km(evaluate):
    def km_along_equator(longitude):
        return great_circle_km(
            geo_point(lit(0.0), lit(179.5)), geo_point(lit(0.0), longitude)
        )

    antipodal_km = pi * EARTH_RADIUS_KM
    same_point_km, *distances_km = evaluate(km_along_equator, [179.5, -179.5, -0.5])
    assert same_point_km == 0 and distances_km == pytest.approx(
        [antipodal_km / 180, antipodal_km]
    )
    assert evaluate(km_along_equator, [180.5, float("nan"), None]) == [None] * 3


def test_range_index(evaluate):
    bounds = [-(2**63), -5, 0, 10, 2**63 - 1]
    values = [None, -6, -5, 9, 10, 2**62, 2**63 - 1]
    assert evaluate(lambda value: range_index(value, bounds), values) == [
        0,
        0,
        1,
        2,
        3,
        3,
        4,
    ]
