"""Test analytics, quality checks and dimensions against hand-computed results on synthetic data."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from starmart.jobs import JOBS
from starmart.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, sorted_rows
from tests.made_up import make_records, worked_example, write_sources

ROUTE_COLUMNS = "routeid airlineid sourceairportid destairportid distance servicecost"
FLIGHT_COLUMNS = "flightid routeid flightdate fare"
TICKET_COLUMNS = "flightid passid totalpaid"
MEMBERSHIP_COLUMNS = "passid membershiptypeid joindate enddate"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the worked example plus extra rows. Tables listed in `replaced` start empty."""

    def run_job(job, replaced=(), **extra_rows):
        tables = {
            name: rows
            for name, rows in worked_example().items()
            if name not in replaced
        }
        tables |= {
            name: tables.get(name, []) + rows for name, rows in extra_rows.items()
        }
        return sorted_rows(JOBS[job](spark, write_sources(tmp_path, tables)))

    return run_job


def test_duplicate_service_gets_double_allocation_weight(run):
    result = run(
        "allocate_profit_to_services",
        provides=make_records("airlineid serviceid", (10, 2)),
        airline_services=make_records("serviceid name", (2, "Meal")),
    )
    assert_same_rows(
        result, [(2009, 2, "Meal", 2.0, 260 / 3), (2009, 10, None, 1.0, 130 / 3)]
    )


def test_drill_across_counts_cost_once_per_route_and_includes_unsold_routes(run):
    expected = [
        (10, 1, 2, 2, 110, 3, 1, 130, 130 / 110),
        (10, 2, 1, 1, 0, 0, 0, 0, None),
        (20, 2, 3, 1, 200, 2, 1, -80, -0.4),
    ]
    unsold_routes = make_records(ROUTE_COLUMNS, (104, 10, 2, 1, 700, 0))
    assert_same_rows(run("route_profit_drill_across", routes=unsold_routes), expected)


def test_monthly_trend_fills_missing_months(run):
    result = run(
        "airline_monthly_trend",
        flights=make_records(
            FLIGHT_COLUMNS,
            (4, 100, date(2010, 3, 10), 100),
            (5, 100, date(2009, 4, 2), 100),
        ),
        ticket_transactions=make_records(TICKET_COLUMNS, (4, 1, 90), (5, 1, 50)),
    )
    expected = [
        (10, date(2009, 3, 1), 3, 430, 430, 430.0, None),
        (10, date(2009, 4, 1), 1, 50, 480, 240.0, None),
        (10, date(2009, 5, 1), 0, 0, 480, 160.0, None),
        (10, date(2009, 6, 1), 0, 0, 480, 50 / 3, None),
        *((10, date(2009, month, 1), 0, 0, 480, 0.0, None) for month in range(7, 13)),
        *((10, date(2010, month, 1), 0, 0, 0, 0.0, None) for month in (1, 2)),
        (10, date(2010, 3, 1), 1, 90, 90, 30.0, 430),
        (20, date(2009, 7, 1), 2, 320, 320, 320.0, None),
    ]
    assert_same_rows(result, expected)


def test_top_routes_keep_ties_and_report_share_of_total_profit(run):
    payments = {110: 150, 111: 120, 112: 120, 113: 80}
    result = run(
        "top_routes_per_airline",
        routes=make_records(
            ROUTE_COLUMNS, *((route_id, 10, 1, 2, 700, 50) for route_id in payments)
        ),
        flights=make_records(
            FLIGHT_COLUMNS,
            *((route_id, route_id, date(2009, 1, 1), 100) for route_id in payments),
        ),
        ticket_transactions=make_records(
            TICKET_COLUMNS,
            *((flight_id, 1, paid) for flight_id, paid in payments.items()),
        ),
    )
    expected = [
        (10, 2009, 100, 3, 130, 1, 0.65),
        (10, 2009, 110, 1, 50, 2, 0.25),
        (10, 2009, 111, 1, 20, 3, 0.1),
        (10, 2009, 112, 1, 20, 3, 0.1),
        (20, 2009, 102, 2, -80, 1, None),
    ]
    assert_same_rows(result, expected)


def test_ticket_counts_are_additive_but_distinct_travellers_are_not(run):
    destinations = [
        ("Australia", 0, 3, 3, 0),
        ("New Zealand", 0, 3, 2, 0),
        (None, 1, 6, 4, 1),
    ]
    expected = [
        (
            year,
            source,
            destination,
            4 * (year is None) + 2 * (source is None) + mask,
            *counts,
        )
        for year, source in product([2009, None], ["Australia", None])
        for destination, mask, *counts in destinations
    ]
    extra_tickets = make_records(TICKET_COLUMNS, (2, 1, 200))
    assert_same_rows(
        run("distinct_traveller_cube", ticket_transactions=extra_tickets), expected
    )


def test_member_gains_and_churn_are_measured_at_month_end(run):
    result = run("active_members_by_month")
    assert len(result) == 120 and result[-1] == ("M3", date(2014, 12, 31), 2, 0, 0)
    assert [row[1:] for row in result if any(row[3:])] == [
        (date(2009, 1, 31), 2, 2, 0),
        (date(2009, 2, 28), 3, 1, 0),
        (date(2009, 5, 31), 4, 1, 0),
        (date(2010, 1, 31), 3, 0, 1),
        (date(2010, 2, 28), 2, 0, 1),
        (date(2014, 1, 31), 1, 0, 1),
        (date(2014, 3, 31), 2, 1, 0),
    ]


def test_reactivated_member_counts_as_retained(run):
    terms = (9, "M3", date(2013, 6, 1), date(2013, 12, 30)), (
        9,
        "M1",
        date(2014, 12, 31),
        None,
    )
    assert run(
        "membership_cohort_retention",
        membershipjoinrecords=make_records(MEMBERSHIP_COLUMNS, *terms),
    ) == [
        (2009, 0, 4, 4, 1.0),
        *((2009, year_offset, 4, 2, 0.5) for year_offset in range(1, 6)),
        (2013, 0, 1, 0, 0.0),
        (2013, 1, 1, 1, 1.0),
    ]


def test_tier_uses_latest_membership_active_on_flight_date(run):
    terms = [
        (2, "M1", date(2009, 3, 5), date(2009, 3, 5)),
        (3, "M5", date(2009, 3, 1), date(2009, 3, 4)),
    ]
    assert run(
        "tier_at_flight_date",
        membershipjoinrecords=make_records(MEMBERSHIP_COLUMNS, *terms),
    ) == [
        (2009, None, 1, 1, 100),
        (2009, "M1", 1, 1, 120),
        (2009, "M3", 5, 3, 680),
    ]


def test_promotion_rollup_reports_cost_and_uses_outside_validity_period(run):
    promotion = "P1", Decimal("0.1"), date(2009, 1, 10), date(2009, 4, 30)
    promotions = make_records("promotionid discount startdate enddate", promotion)
    assert run(
        "promotion_cost_rollup", replaced=["promotion"], promotion=promotions
    ) == [
        (None, None, None, 3, 5, 5000, 200, 1),
        ("P1", None, None, 2, 2, 2000, 200, 1),
        ("P1", "M3", None, 1, 2, 2000, 200, 1),
        ("P1", "M3", 2009, 0, 2, 2000, 200, 1),
        ("P6", None, None, 2, 3, 3000, 0, 0),
        ("P6", "M3", None, 1, 3, 3000, 0, 0),
        ("P6", "M3", 2009, 0, 2, 2000, 0, 0),
        ("P6", "M3", 2014, 0, 1, 1000, 0, 0),
    ]


def test_null_and_orphan_foreign_keys_are_counted_separately(run):
    orphan_tickets = make_records(TICKET_COLUMNS, (99, None, 1), (99, None, 1))
    result = run("referential_integrity", ticket_transactions=orphan_tickets)
    assert len(result) == 12
    assert [row for row in result if any(row[3:])] == [
        ("flights", "aircraftid", 3, 3, 0, 0),
        ("membershipjoinrecords", "promotion", 5, 3, 0, 0),
        ("provides", "serviceid", 2, 0, 2, 2),
        ("ticket_transactions", "flightid", 9, 0, 2, 1),
        ("ticket_transactions", "passid", 9, 2, 0, 0),
    ]


def test_profiles_passenger_columns(run):
    assert [
        row[1:] for row in run("profile_source_columns") if row[0] == "passengers"
    ] == [
        ("age", 5, 0, 4, 2, 1),
        ("fullname", 5, 5, 0, 0, None),
        ("nationality", 5, 0, 2, 4, None),
        ("passid", 5, 0, 5, 1, 0),
        ("remarks", 5, 5, 0, 0, None),
    ]


def test_parallel_routes_count_as_separate_connections(run):
    legs = (104, 10, 2, 3, 2000, 1), (105, 10, 1, 4, 100, 1), (106, 10, 4, 3, 2500, 1)
    assert run("one_stop_connections", routes=make_records(ROUTE_COLUMNS, *legs)) == [
        (10, 1, 3, 3, 2, 2600, 4)
    ]


def test_fare_classification_differs_between_levels(run):
    expected = [(1, 1, 2, 1, 200), (3, 2, 2, 2, 320), (3, 3, 1, 2, 230)]
    assert run("reconcile_fare_classes") == expected


def test_business_passengers_count_once_per_ticket(run):
    tickets = make_records(
        TICKET_COLUMNS, (1, 4, 150), (1, 4, 199), (1, 3, 150), (2, 1, 300), (2, 4, 400)
    )
    assert run("oldest_business_by_country", ticket_transactions=tickets) == [
        ("Australia", "Melbourne Intl", 1, 30.0, 2),
        ("Australia", "Sydney Intl", 3, 44.0, 1),
    ]


def test_corrected_average_age_is_not_lowered_by_repeat_tickets_or_null_ages(run):
    result = run(
        "corrected_age_rollup",
        passengers=make_records("passid age nationality", (6, None, "NZ")),
        ticket_transactions=make_records(TICKET_COLUMNS, (2, 6, 200)),
    )
    groups = ("Australia", "New Zealand", 0), ("Australia", "Any", 1), ("Any", "Any", 3)
    expected = [
        (band, *group, age)
        for band, age in (("Elder", 61.0), (None, None))
        for group in groups
    ]
    nz_rows = [row[1:] for row in result if row[0] == "NZ"]
    assert_same_rows(nz_rows, [*expected, ("Any", "Any", "Any", 7, 61.0)])


def test_dropped_membership_is_attributed_to_first_failed_check(run):
    invalid_rows = [(99, "m3", "P9"), *[(1, "M3", "P9")] * 2]
    invalid_rows += [(None, "M3", "P9")] * 3 + [(5, "M3", "P9")] * 4
    extra_memberships = make_records("passid membershiptypeid promotion", *invalid_rows)
    assert dict(
        run("membership_loss_waterfall", membershipjoinrecords=extra_memberships)
    ) == {
        "unknown_type": 1,
        "unknown_promotion": 2,
        "unknown_passenger": 3,
        "negative_age": 4,
        "kept": 5,
    }


def test_membership_revenue_is_prorated_daily(run):
    terms = (1, "M3", date(2009, 1, 22), date(2009, 2, 10)), (
        2,
        "M3",
        date(2009, 4, 30),
        None,
    )
    table_name = "membershipjoinrecords"
    assert run(
        "recognise_membership_revenue",
        [table_name],
        **{table_name: make_records(MEMBERSHIP_COLUMNS, *terms)},
    ) == [
        ("M3", date(2009, 1, 1), 1000, 500.0, 500.0),
        ("M3", date(2009, 2, 1), 0, 500.0, 0.0),
        ("M3", date(2009, 3, 1), 0, 0.0, 0.0),
        ("M3", date(2009, 4, 1), 1000, 1000.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("dimension", "columns", "expected"),
    [
        (
            "airport",
            "airportid name city country dst",
            [
                (1, "Sydney Intl", "Sydney", "Australia", None),
                (2, "Melbourne Intl", "Melbourne", "Australia", None),
                (3, "Auckland Intl", "Auckland", "New Zealand", None),
                (4, "Goroka", "Goroka", "PNG", None),
            ],
        ),
        (
            "route",
            "routeid distance servicecost",
            [(100, 700, 50), (101, 720, 60), (102, 2600, 200), (103, 2200, 150)],
        ),
        (
            "flight",
            "flightid flightdate fare",
            [(1, date(2009, 3, 5), 100), (2, date(2009, 7, 1), 200)],
        ),
        (
            "passenger",
            "passid age nationality fullname remarks",
            [
                (1, 30, "AU", None, None),
                (2, 30, "AU", None, None),
                (3, 10, "AU", None, None),
                (4, 61, "NZ", None, None),
            ],
        ),
        ("nationality", "nationality", [("AU",), ("NZ",)]),
        ("source_country", "source_country", [("Australia",)]),
        ("dest_country", "dest_country", [("Australia",), ("New Zealand",)]),
        (
            "membership_type",
            f"{MEMBERSHIP_COLUMNS} promotion loadedat",
            [
                (1, "M3", date(2009, 1, 10), date(2014, 1, 10), "P1", None),
                (1, "M3", date(2014, 3, 1), date(2015, 3, 1), "P6", None),
                (2, "M3", date(2009, 1, 10), date(2010, 1, 10), "P6", None),
                (3, "M3", date(2009, 2, 1), date(2010, 2, 1), "P6", None),
                (4, "M3", date(2009, 5, 1), None, "P1", None),
            ],
        ),
    ],
)
def test_simple_dimensions_have_expected_columns_and_rows(
    spark, example_dir, dimension, columns, expected
):
    dimension_df = Warehouse.over(spark, example_dir).dimensions[dimension]
    assert (
        dimension_df.columns == columns.split()
        and sorted_rows(dimension_df) == expected
    )


def test_cleaning_drops_only_aircraft_with_invalid_wake_category(spark, tmp_path):
    valid_rows = [
        ("A", "Jet", "L"),
        ("B", None, "M"),
        ("C", "Jet", "H"),
        ("D", "Jet", None),
    ]
    aircrafts = make_records(
        "iatacode model wakecategory", *valid_rows, ("E", "Jet", "l"), ("F", "Jet", "J")
    )
    warehouse = Warehouse.over(spark, write_sources(tmp_path, {"aircrafts": aircrafts}))
    assert sorted_rows(warehouse.cleaned["aircrafts"]) == valid_rows
