"""Test report sort order and query plans, which unordered row comparisons do not cover."""

import re

import pytest

from starmart.plans.warehouse import Warehouse
from starmart.reports import ages, memberships, profit, routes
from starmart.warehouse.rules import Level
from tests.compare import assert_same_rows, sorted_rows
from tests.plans import physical_plan, subplans


def nulls_last(value):
    return value is None, value


def airport_number(label):
    return nulls_last(None if label == "All Airports" else int(label))


@pytest.mark.parametrize(
    ("job", "column", "key"),
    [
        (memberships.aggregated_new_members, "month", None),
        (
            profit.aggregated_transaction_cube,
            "number_of_transactions",
            lambda count: -count,
        ),
        (profit.detailed_transaction_cube, "flight_year", nulls_last),
        (profit.aggregated_airport_profit, "airportid", airport_number),
        (ages.aggregated_age_rollup, "nationality", nulls_last),
        (ages.detailed_age_rollup, "nationality", nulls_last),
    ],
)
def test_row_order(spark, sample_dir, job, column, key):
    values = job(spark, sample_dir).toArrow()[column].to_pylist()
    assert len(set(values)) > 2
    assert values == sorted(values, key=key)


def test_corrected_route_cube_is_equal_at_both_levels(spark, awkward_dir):
    assert_same_rows(
        *(
            sorted_rows(routes.corrected_route_cube(spark, awkward_dir, level))
            for level in Level
        )
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(ages.aggregated_oldest_business(spark, sample_dir))
    assert "EqualTo(country,Australia)" in plan
    assert "remarks" not in plan and "bookedat" not in plan


@pytest.mark.parametrize("level", Level)
@pytest.mark.parametrize(
    "report", [memberships.new_members, memberships.membership_trend]
)
def test_year_filter_is_pushed_down_to_scan(
    spark, configure, example_dir, report, level
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = physical_plan(report(Warehouse.over(spark, example_dir), level, 2011))
    pushed_filters = re.findall("PushedFilters.*", plan)
    bounds = (
        "GreaterThanOrEqual(joindate,2011-01-01)",
        "LessThanOrEqual(joindate,2011-12-31)",
    )
    assert any(all(bound in filters for bound in bounds) for filters in pushed_filters)


@pytest.mark.parametrize("level", Level)
def test_country_filter_is_applied_before_passenger_join(spark, example_dir, level):
    report_df = ages.oldest_business(Warehouse.over(spark, example_dir), level)
    (passenger_join,) = (
        plan for plan in subplans(report_df) if re.match(r"Join Inner.*passid", plan)
    )
    assert "Australia" in passenger_join


@pytest.mark.parametrize(
    "report", [profit.transaction_cube, profit.airport_profit, ages.age_rollup]
)
def test_routes_are_scanned_once(spark, example_dir, report):
    plan = physical_plan(report(Warehouse.over(spark, example_dir), Level.AGGREGATED))
    assert plan.count("routes.parquet") == 1
