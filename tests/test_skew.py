"""Test that no single task receives all rows of a hot key that holds 30% of the data.

The session is configured to simulate large tables: only small lookup tables are broadcast, and
skewed partitions are split at kilobytes instead of hundreds of megabytes.
"""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from starmart.jobs import JOBS
from starmart.operators.skew import HOT_KEY_ROWS_SETTING
from tests.made_up import deliver, worked_example, write_sources
from tests.plans import shuffled_rows_per_task

ROWS = 100_000
HOT_ROWS = 30_000
FILES = 10

HUGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    HOT_KEY_ROWS_SETTING: "5000",
}

# One job for each pattern the library uses to join, group or sort on a potentially skewed key.
SKEW_PRONE_JOBS = [
    "aggregated_ticket_star",
    "detailed_ticket_star",
    "build_corrected_ticket_fact",
    "detailed_membership_star",
    "clean_transactions",
    "orphan_transactions",
    "referential_integrity",
    "ticket_loss_waterfall",
    "reconcile_fare_classes",
    "duplicate_passengers",
    "payment_outliers",
    "sample_tickets_by_airline",
    "top_routes_per_airline",
    "passenger_value_ranking",
    "distinct_traveller_cube",
    "passenger_running_spend",
    "passenger_trips",
    "membership_spells",
    "tier_at_flight_date",
    "travel_party_groups",
    "upsert_ticket_versions",
    "reload_fact_year",
    "merge_membership_tier_history",
    "close_sales_ledger",
    "erase_inactive_passengers",
    "recognise_membership_revenue",
    "aggregated_oldest_business",
    "stream_ticket_cleaning",
    "stream_booking_sessions",
    "stream_new_member_bookings",
    "estimate_missing_fares",
    "predict_premium_class",
    "recommend_destinations",
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write synthetic source data with hot keys in the large tables and return its directory."""
    randrange = Random(6).randrange

    def random_date():
        return date(2005, 1, 1) + timedelta(randrange(3650))

    def make_ticket(row_id):
        booked_at = datetime(2005, 1, 1) + timedelta(
            minutes=randrange(3650) * 1440 + randrange(60)
        )
        sale = {
            "flightid": randrange(ROWS),
            "passid": randrange(ROWS),
            "totalpaid": randrange(100_000),
        }
        return {
            "transactionid": row_id,
            **sale,
            "bookedat": booked_at,
            "loadedat": booked_at,
        }

    def make_membership(_):
        join_date = random_date()
        term = {
            "joindate": join_date,
            "enddate": join_date + timedelta(364),
            "membershiptypeid": "M3",
        }
        return {
            "passid": randrange(ROWS),
            **term,
            "loadedat": datetime(join_date.year, 12, 31),
        }

    def make_passenger(row_id):
        return {
            "passid": row_id,
            "age": randrange(90),
            "nationality": "AU",
            "fullname": str(row_id),
        }

    def make_flight(row_id):
        return {
            "flightid": row_id,
            "routeid": randrange(ROWS),
            "flightdate": random_date(),
            "fare": 40_000,
        }

    def make_route(row_id):
        endpoints = {
            "sourceairportid": 1 + randrange(4),
            "destairportid": 1 + randrange(4),
        }
        return {
            "routeid": row_id,
            "airlineid": 10,
            **endpoints,
            "distance": randrange(9000),
        }

    large_tables = {
        "ticket_transactions": (
            make_ticket,
            [{"passid": 1}, {"flightid": 1}, make_ticket(0)],
        ),
        "membershipjoinrecords": (make_membership, [{"passid": 1}, make_membership(0)]),
        "passengers": (make_passenger, [{"age": 40, "fullname": "Same Name"}]),
        "flights": (make_flight, [{"routeid": 1}]),
        "routes": (make_route, []),
    }
    small_tables = {
        name: rows
        for name, rows in worked_example().items()
        if name not in large_tables
    }
    source_dir = write_sources(tmp_path_factory.mktemp("skewed"), small_tables)
    for name, (make_row, hot_values) in large_tables.items():
        rows = [make_row(row_id) for row_id in range(ROWS)]
        for block, overrides in enumerate(hot_values):
            for row in rows[block * HOT_ROWS : (block + 1) * HOT_ROWS]:
                row.update(overrides)
        for file_index in range(FILES):
            deliver(source_dir, name, rows[file_index::FILES])
    return source_dir


def test_naive_window_sends_entire_hot_key_to_one_task(spark, configure, skewed_dir):
    configure(HUGE_TABLE_SETTINGS)
    tickets_df = spark.read.parquet(f"{skewed_dir}/ticket_transactions.parquet")
    counts_df = tickets_df.selectExpr("count(*) OVER (PARTITION BY passid)")
    with shuffled_rows_per_task(spark) as rows_per_task:
        counts_df.write.save(format="noop", mode="append")
    assert max(rows_per_task) >= HOT_ROWS


@pytest.mark.parametrize("job", SKEW_PRONE_JOBS)
def test_no_task_receives_entire_hot_key(spark, configure, skewed_dir, job):
    configure(HUGE_TABLE_SETTINGS)
    with shuffled_rows_per_task(spark) as rows_per_task:
        JOBS[job](spark, skewed_dir).write.save(format="noop", mode="append")
    assert max(rows_per_task, default=0) < 0.7 * HOT_ROWS
