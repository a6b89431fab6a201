"""Check that large inputs keep tasks small, limit ticket shuffles and produce the same results.

The target task size is reduced to kilobytes so that small synthetic tables are treated as large.
"""

from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from starmart.definitions import sql_definition
from starmart.jobs import JOBS
from starmart.models import destinations
from starmart.operators import sieve
from starmart.operators.skew import HOT_KEY_ROWS_SETTING
from starmart.plans.builds import write_tables
from starmart.plans.warehouse import Warehouse
from starmart.storage import scratch, sizing
from tests.compare import assert_matches_sql, sorted_rows
from tests.made_up import make_edge_case_tables, deliver, worked_example, write_sources
from tests.plans import shuffled_rows_per_task, task_metrics

TICKETS = 20_000
FLIGHTS = PASSENGERS = 500
FILES = 8
TICKET_FACTS = ["transaction_l0", "transaction_l2"]

LARGE_TABLE_SETTINGS = {
    sizing.TASK_BYTES_SETTING: "96k",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

JOBS_WITH_SMALL_TASKS = [
    "distinct_traveller_cube",
    "recommend_destinations",
    "aggregated_transaction_cube",
    "aggregated_age_rollup",
    "aggregated_airport_profit",
    "sample_tickets_by_airline",
    "aggregated_ticket_star",
    "corrected_transaction_cube",
    "profile_source_columns",
    "reconcile_fare_classes",
]

# A ticket's flight, passenger and payment columns take 36 bytes in an uncompressed shuffle.
MAX_SHUFFLE_BYTES_PER_TICKET = {
    "rebuild_warehouse": 350,
    "erase_inactive_passengers": 280,
    "close_sales_ledger": 250,
    "reports_from_stored_facts": 350,
    "build_corrected_ticket_fact": 140,
    "reload_fact_year": 120,
    "upsert_ticket_versions": 165,
}

JOBS_WITH_FAST_PATHS = [
    "clean_transactions",
    "orphan_transactions",
    "orphan_flights",
    "erase_inactive_passengers",
    "close_sales_ledger",
    "upsert_ticket_versions",
]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    return write_large_sources(tmp_path_factory.mktemp("large"), FLIGHTS)


def write_large_sources(path, flights):
    """Write synthetic sources in which the ticket table is much larger than the others."""
    randrange = Random(3).randrange

    def make_ticket(txn_id):
        booked_at = datetime(2005, 1, 1) + timedelta(minutes=250 * txn_id)
        sale = {
            "flightid": randrange(flights),
            "passid": randrange(PASSENGERS),
            "totalpaid": randrange(300),
        }
        return {
            "transactionid": txn_id,
            **sale,
            "bookedat": booked_at,
            "loadedat": booked_at,
        }

    def make_flight(flight_id):
        flight_date = date(2005, 1, 1) + timedelta(7 * (flight_id % FLIGHTS))
        return {
            "flightid": flight_id,
            "routeid": 100 + randrange(3),
            "flightdate": flight_date,
            "fare": 100,
        }

    def make_passenger(passenger_id):
        return {
            "passid": passenger_id,
            "age": randrange(90),
            "nationality": f"N{randrange(20)}",
        }

    tickets = [make_ticket(txn_id) for txn_id in range(TICKETS)]
    tables = {
        "ticket_transactions": [{**tickets[0], "flightid": 0, "passid": PASSENGERS}],
        "flights": [make_flight(flight_id) for flight_id in range(flights)],
        "passengers": [
            make_passenger(passenger_id) for passenger_id in range(PASSENGERS + 1)
        ],
    }
    source_dir = write_sources(path, worked_example() | tables)
    for file_index in range(FILES):
        deliver(source_dir, "ticket_transactions", tickets[file_index::FILES])
    return source_dir


def run_and_check(spark, job_name, source_dir):
    result_df = JOBS[job_name](spark, source_dir)
    sql = sql_definition(JOBS[job_name])
    if sql:
        assert_matches_sql(result_df, source_dir, sql)
    else:
        assert sorted_rows(result_df)


@pytest.mark.parametrize("job", JOBS_WITH_SMALL_TASKS)
def test_task_size_is_bounded_with_few_shuffle_partitions(
    spark, configure, large_dir, job
):
    configure(LARGE_TABLE_SETTINGS)
    with shuffled_rows_per_task(spark) as row_counts:
        run_and_check(spark, job, large_dir)
    assert max(row_counts) < TICKETS / 4


def test_task_size_is_bounded_with_many_flights(spark, configure, tmp_path):
    source_dir = write_large_sources(tmp_path / "in", 6 * FLIGHTS)
    configure(LARGE_TABLE_SETTINGS)
    with shuffled_rows_per_task(spark) as row_counts:
        run_and_check(spark, "aggregated_ticket_star", source_dir)
    assert max(row_counts) < TICKETS / 4


def test_bounded_tasks_restores_session_config(spark, configure, large_dir):
    max_partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    configure({**LARGE_TABLE_SETTINGS, max_partition_bytes_key: "64k"})
    tickets_df = spark.read.parquet(f"{large_dir}/ticket_transactions.parquet")
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), sizing.bounded_tasks(tickets_df):
        assert spark.conf.get(max_partition_bytes_key) == "65536"
        with sizing.bounded_tasks(tickets_df, growth=3):
            assert spark.conf.get(max_partition_bytes_key) == "32768"
        assert spark.conf.getAll != original_conf
        raise InterruptedError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job", MAX_SHUFFLE_BYTES_PER_TICKET)
def test_shuffle_bytes_per_ticket_are_within_limit(spark, configure, large_dir, job):
    configure(LARGE_TABLE_SETTINGS)
    with task_metrics(spark) as tasks:
        run_and_check(spark, job, large_dir)
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks if task
    )
    assert shuffle_bytes / TICKETS < MAX_SHUFFLE_BYTES_PER_TICKET[job]


def test_current_ticket_files_are_compact_and_sorted_by_key(spark, configure, tmp_path):
    source_dir = write_large_sources(tmp_path / "in", FLIGHTS)
    configure(LARGE_TABLE_SETTINGS)
    job = JOBS["upsert_ticket_versions"]
    assert_matches_sql(
        job(spark, source_dir, tmp_path / "out"), source_dir, sql_definition(job)
    )
    written_files = list(tmp_path.glob("out/**/*.parquet"))
    # Exclude Parquet footers, which are half of these small files but negligible in production.
    sizes = (
        file.stat().st_size - pq.read_metadata(file).serialized_size
        for file in written_files
    )
    assert sum(sizes) / TICKETS < 12
    for file in written_files:
        keys = pq.ParquetFile(file).read(["transactionid"])[0].to_pylist()
        assert keys == sorted(keys)


@pytest.mark.parametrize("job", JOBS_WITH_FAST_PATHS)
def test_fast_paths_are_exact_despite_hash_collisions(
    spark, monkeypatch, awkward_dir, job
):
    monkeypatch.setattr(sizing, "_FEW_TASKS", 0)
    monkeypatch.setattr(sieve, "_SIEVE_WORDS", 8)
    run_and_check(spark, job, awkward_dir)


@pytest.mark.parametrize("hot_from", [50, 100_000])
def test_ticket_facts_match_across_query_plans(
    spark, configure, monkeypatch, tmp_path, hot_from
):
    tables = make_edge_case_tables()
    with_duplicates = {
        name: tables[name] + tables[name][::3] for name in ("passengers", "flights")
    }
    source_dir = write_sources(tmp_path / "100% odd", tables | with_duplicates)

    def collect_facts():
        warehouse = Warehouse.over(spark, source_dir)
        dfs = warehouse.tickets(), *map(
            warehouse.facts.get, ("transaction_l0", "transaction_l2")
        )
        return [sorted_rows(df.select(sorted(df.columns))) for df in dfs]

    small_plan_facts = collect_facts()
    configure({HOT_KEY_ROWS_SETTING: hot_from})
    monkeypatch.setattr(sizing, "_FEW_TASKS", 0)
    assert collect_facts() == small_plan_facts


def test_second_ticket_fact_does_not_reshuffle_tickets(spark, configure, large_dir):
    configure(LARGE_TABLE_SETTINGS)
    with shuffled_rows_per_task(spark) as row_counts:
        JOBS["reports_from_stored_facts"](spark, large_dir)
    assert sum(row_counts) < 3 * TICKETS


@pytest.mark.parametrize("hot_from", [1, 50, 100_000])
def test_ticket_facts_match_when_built_together_or_separately(
    spark, configure, monkeypatch, tmp_path, hot_from
):
    tables = make_edge_case_tables()
    with_duplicates = {
        name: tables[name] + tables[name][::3] for name in ("passengers", "flights")
    }
    source_dir = write_sources(tmp_path / "in", tables | with_duplicates)
    separate_facts = Warehouse.over(spark, source_dir).facts
    expected = [
        (separate_facts[name].dtypes, sorted_rows(separate_facts[name]))
        for name in TICKET_FACTS
    ]

    configure({HOT_KEY_ROWS_SETTING: hot_from})
    monkeypatch.setattr(sizing, "_FEW_TASKS", 0)
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: f"{tmp_path}/100% odd")
    catalog_before = spark.catalog.listTables()
    combined_warehouse = Warehouse.over(spark, source_dir, both_levels=True)
    write_tables(combined_warehouse, TICKET_FACTS, tmp_path / "out")
    stored_facts = [combined_warehouse.facts[name] for name in TICKET_FACTS]
    assert [(df.dtypes, sorted_rows(df)) for df in stored_facts] == expected
    assert spark.catalog.listTables() == catalog_before


def test_recommendations_match_with_and_without_broadcast(
    spark, monkeypatch, awkward_dir
):
    with_broadcast = sorted_rows(
        destinations.recommend_destinations(spark, awkward_dir)
    )
    monkeypatch.setattr(sizing, "_FEW_TASKS", 0)
    monkeypatch.setattr(destinations, "_MOST_BROADCAST_ENTRIES", 0)
    assert (
        sorted_rows(destinations.recommend_destinations(spark, awkward_dir))
        == with_broadcast
        != []
    )
