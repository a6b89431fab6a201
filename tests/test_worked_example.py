"""Test facts and reports against hand-calculated values, derived independently of any SQL query."""

import pytest

from starmart.plans.warehouse import Warehouse
from starmart.quality.audit import build_audit_findings
from starmart.reports import ages, memberships, profit, routes
from starmart.warehouse.rules import Level
from tests.compare import assert_same_rows, sorted_rows

AGGREGATED = Level.AGGREGATED
DETAILED = Level.DETAILED
ALL_COUNTRIES = "source_country = 'Any Country' AND destination_country = 'Any Country'"


@pytest.fixture(scope="module")
def warehouse(spark, example_dir):
    return Warehouse.over(spark, example_dir)


def test_audit_detects_duplicate_airport(warehouse):
    duplicates_df = build_audit_findings(warehouse)["duplicate_airports"]
    assert sorted_rows(duplicates_df.select("name", "icao_count")) == [("Goroka", 2)]


def test_cleaning_keeps_airline_with_unknown_status(warehouse):
    assert sorted_rows(warehouse.cleaned["airlines"].select("airlineid")) == [
        (10,),
        (20,),
    ]


def test_flight_removal_cascades_to_tickets(warehouse):
    cleaned_tickets_df = warehouse.cleaned["ticket_transactions"].select(
        "transactionid"
    )
    assert sorted_rows(cleaned_tickets_df) == [(1,), (2,), (3,), (4,), (5,), (7,)]


def test_services_are_listed_in_numeric_order(warehouse):
    assert sorted_rows(warehouse.dimensions["airline"]) == [(10, "Alpha", 0.5, "2_10")]


def test_lookup_dimensions(warehouse):
    age_categories = [(1, "Child"), (2, "Teenager"), (3, "Adult"), (4, "Elder")]
    flight_classes = [(1, "First Class"), (2, "Business Class"), (3, "Economy Class")]
    assert sorted_rows(warehouse.dimensions["age_category"]) == age_categories
    assert sorted_rows(warehouse.dimensions["flight_class"]) == flight_classes
    assert sorted_rows(warehouse.dimensions["flight_type"]) == [
        (1, "Domestic"),
        (2, "International"),
    ]


def test_membership_history_assigns_same_version_to_equal_join_dates(warehouse):
    history_df = warehouse.dimensions["membership_history"]
    assert sorted_rows(
        history_df.select("membershiptypeid", "fee", "current_flag")
    ) == [
        ("M3_1", 900, "Y"),
        ("M3_1", 1000, "N"),
        ("M3_2", 1000, "N"),
        ("M3_3", 900, "N"),
        ("M3_4", 1000, "N"),
    ]


def test_route_fact_excludes_routes_of_removed_airlines(warehouse):
    assert sorted_rows(warehouse.fact("route", AGGREGATED)) == [
        (10, 1, 2, 2, 2, 2, 110, 1420),
        (20, 2, 3, 1, 1, 1, 200, 2600),
    ]


def test_aggregated_fact_derives_flight_class_from_summed_payments(warehouse):
    fact_df = warehouse.fact("transaction", AGGREGATED)
    measures_df = fact_df.select(
        "total_paid_ticket", "total_agent_profit", "total_passengers", "classid"
    )
    assert sorted_rows(measures_df) == [
        (200, 100, 1, 2),
        (230, 30, 2, 1),
        (320, -80, 2, 2),
    ]


@pytest.mark.parametrize(
    ("level", "expected"),
    [
        (AGGREGATED, [("Melbourne Intl", 61.0, 1), ("Sydney Intl", 10.0, 2)]),
        (DETAILED, [("Melbourne Intl", 30.5, 1)]),
    ],
)
def test_oldest_business(warehouse, level, expected):
    assert sorted_rows(ages.oldest_business(warehouse, level)) == expected
    assert sorted_rows(ages.oldest_business(warehouse, level, top=1)) == expected[:1]
    assert sorted_rows(ages.oldest_business(warehouse, level, country="PNG")) == []


@pytest.mark.parametrize("level", Level)
def test_new_members(warehouse, level):
    assert sorted_rows(memberships.new_members(warehouse, level)) == [(3, 1)]
    assert sorted_rows(memberships.new_members(warehouse, level, year=2009)) == [(1, 2)]


@pytest.mark.parametrize(
    ("level", "any_type", "first", "business"),
    [
        (AGGREGATED, "Any Types", (2, 15.0), (3, 20 / 3)),
        (DETAILED, "Any Type", (3, 130 / 3), (2, -40.0)),
    ],
)
def test_transaction_cube(warehouse, level, any_type, first, business):
    cube_df = profit.transaction_cube(warehouse, level)
    by_class_df = cube_df.filter(f"flight_type = '{any_type}' AND {ALL_COUNTRIES}")
    assert_same_rows(
        sorted_rows(
            by_class_df.select(
                "flight_class", "number_of_transactions", "average_agent_profit"
            )
        ),
        [
            ("Any Class", 5, 10.0),
            ("First Class", *first),
            ("Business Class", *business),
        ],
    )


def test_corrected_cube_derives_flight_class_per_ticket(warehouse):
    cube_df = profit.transaction_cube_by_ticket(warehouse).filter("subtotal_mask = 11")
    counts_by_class = sorted_rows(
        cube_df.select("flight_class", "number_of_transactions")
    )
    assert counts_by_class == [("Economy Class", 4), ("First Class", 1)]


@pytest.mark.parametrize("level", Level)
def test_profit_is_attributed_to_source_and_destination_airports(warehouse, level):
    totals_df = profit.airport_profit(warehouse, level).filter(
        "airlineid = 'All Airlines'"
    )
    expected = [("1", 130), ("2", 50), ("3", -80), ("All Airports", 100)]
    assert sorted_rows(totals_df.drop("airlineid")) == expected


@pytest.mark.parametrize(
    ("level", "last_average"), [(AGGREGATED, "950"), (DETAILED, "1,267")]
)
def test_membership_trend(warehouse, level, last_average):
    expected = [
        (1, "1,900", "1,900", "1,900"),
        (2, "1,000", "2,900", "1,450"),
        (5, "900", "3,800", last_average),
    ]
    padded = [
        (month, *(amount.rjust(14) for amount in amounts))
        for month, *amounts in expected
    ]
    assert sorted_rows(memberships.membership_trend(warehouse, level)) == padded


@pytest.mark.parametrize("level", Level)
def test_city_rank(warehouse, level):
    expected = [("Australia", "Melbourne", 2, 1), ("New Zealand", "Auckland", 1, 1)]
    assert sorted_rows(routes.city_rank(warehouse, level)) == expected


@pytest.mark.parametrize(
    ("level", "average"), [(AGGREGATED, 2010.0), (DETAILED, 1340.0)]
)
def test_route_cube_averages_over_fact_rows(warehouse, level, average):
    def get_overall_average(cube_df):
        return sorted_rows(
            cube_df.filter("number_of_routes = 3").select("average_distance").distinct()
        )

    assert get_overall_average(routes.route_cube(warehouse, level)) == [(average,)]
    assert get_overall_average(routes.route_cube_by_route(warehouse, level)) == [
        (1340.0,)
    ]


@pytest.mark.parametrize(("level", "average"), [(AGGREGATED, 61.0), (DETAILED, 30.5)])
def test_multiple_tickets_per_passenger_lower_detailed_average_age(
    warehouse, level, average
):
    totals_df = ages.age_rollup(warehouse, level).filter("passenger_type = 'Any'")
    assert_same_rows(
        sorted_rows(totals_df.select("nationality", "average_passenger_age")),
        [("AU", 70 / 3), ("NZ", average)],
    )
