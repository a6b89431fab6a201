"""Check that incremental and streaming results do not depend on batching or interruptions."""

import os
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from starmart.definitions import sql_definition
from starmart.incremental.inferred_members import infer_missing_passengers
from starmart.incremental.ledger import close_sales_ledger
from starmart.incremental.loads import FIRST_CUTOFF
from starmart.incremental.ticket_facts import merge_transaction_fact, reload_fact_year
from starmart.incremental.ticket_versions import (
    current_tickets_table,
    upsert_ticket_versions,
)
from starmart.incremental.tier_history import merge_membership_tier_history
from starmart.jobs import TOPICS
from starmart.storage import files, versioned
from starmart.streaming.new_members import stream_new_member_bookings
from starmart.streaming.sessions import stream_booking_sessions
from starmart.streaming.tickets import stream_ticket_dedup
from tests.compare import assert_matches_sql, list_parquet_files, sorted_rows
from tests.made_up import make_edge_case_tables, deliver, read_tables, write_sources

MERGE_JOBS = [
    upsert_ticket_versions,
    merge_transaction_fact,
    merge_membership_tier_history,
]
INCREMENTAL_SOURCES = ["ticket_transactions", "membershipjoinrecords"]


@pytest.fixture
def many_partitions(monkeypatch):
    """Partition small tables like large ones, so that a batch touches only some partitions."""
    monkeypatch.setattr(
        versioned, "_target_rows", lambda row_count: row_count // 12 + 1
    )


@contextmanager
def stopped_at_commit(monkeypatch, number):
    """Fail the enclosed job at the given commit, after writing its batch but before publishing."""
    original_publish = files.publish_json
    commit_counter = count(1)

    def publish_or_fail(*args):
        if "_commits" in args[1] and next(commit_counter) == number:
            raise InterruptedError("told to stop")
        original_publish(*args)

    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_json", publish_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="told to stop"
        ):
            yield


def loaded_before(tables, cutoff):
    filtered = {
        name: [row for row in tables[name] if row["loadedat"] < cutoff]
        for name in INCREMENTAL_SOURCES
    }
    return tables | filtered


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merges_resume_after_failure_and_process_new_loads(
    spark, monkeypatch, tmp_path, job
):
    tables = make_edge_case_tables()
    cutoff = datetime(2014, 4, 1)
    target = tmp_path / "out"
    source_dir = write_sources(tmp_path / "in", loaded_before(tables, cutoff))
    with stopped_at_commit(monkeypatch, 2):
        job(spark, source_dir, target, first_cut=datetime(2013, 1, 1))
    assert_matches_sql(job(spark, source_dir, target), source_dir, sql_definition(job))

    for name in INCREMENTAL_SOURCES:
        deliver(
            source_dir, name, [row for row in tables[name] if row["loadedat"] >= cutoff]
        )
    job(spark, source_dir, target, period="quarter")
    written_files = list_parquet_files(target)
    assert_matches_sql(job(spark, source_dir, target), source_dir, sql_definition(job))
    assert list_parquet_files(target) == written_files


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merges_handle_late_and_out_of_order_files(spark, monkeypatch, tmp_path, job):
    tables = make_edge_case_tables()
    target = tmp_path / "out"
    source_dir = write_sources(
        tmp_path / "in", tables | dict.fromkeys(INCREMENTAL_SOURCES, [])
    )
    name = INCREMENTAL_SOURCES[job is merge_membership_tier_history]
    rows = Random(5).sample(tables[name], len(tables[name]))
    max_loaded_at = max(row["loadedat"] for row in rows)
    latest_rows = [{**row, "loadedat": max_loaded_at} for row in rows[0::4]]

    def run_and_check():
        assert_matches_sql(
            job(spark, source_dir, target), source_dir, sql_definition(job)
        )

    # Rows with the same load timestamp, split across two runs.
    for batch in (latest_rows[0::2], latest_rows[1::2]):
        deliver(source_dir, name, batch)
        run_and_check()
    # A late-arriving file that contains only older rows.
    deliver(
        source_dir, name, [row for row in rows[1::4] if row["loadedat"] < FIRST_CUTOFF]
    )
    run_and_check()
    # Out-of-order files, one of which arrives between a failure and the restart.
    deliver(source_dir, name, rows[2::4])
    with stopped_at_commit(monkeypatch, 2):
        job(spark, source_dir, target)
    deliver(source_dir, name, rows[3::4])
    run_and_check()


def test_modifying_an_ingested_file_raises_error(spark, tmp_path):
    sales = [{"transactionid": txn_id, "loadedat": FIRST_CUTOFF} for txn_id in range(9)]
    for folder, rows in (("before", sales[:1]), ("after", sales)):
        deliver(tmp_path / folder, "ticket_transactions", rows)
    upsert_ticket_versions(spark, tmp_path / "before", tmp_path / "out")
    with pytest.raises(ValueError, match="0000.parquet has changed"):
        upsert_ticket_versions(spark, tmp_path / "after", tmp_path / "out")


@pytest.mark.parametrize(
    "job",
    [
        *MERGE_JOBS,
        stream_ticket_dedup,
        stream_booking_sessions,
        stream_new_member_bookings,
    ],
)
def test_daily_load_writes_few_rows_after_30x_table_growth(
    spark, sample_dir, tmp_path, job
):
    tables = read_tables(sample_dir)
    target = tmp_path / "out"
    initial_cutoff = datetime(2005, 3, 1)
    load_day = datetime(2013, 12, 30)
    source_dir = write_sources(tmp_path / "in", loaded_before(tables, initial_cutoff))
    row_counts = [job(spark, source_dir, target).count()]
    for start, end in ((initial_cutoff, load_day), (load_day, load_day + timedelta(1))):
        for name in INCREMENTAL_SOURCES:
            rows = [row for row in tables[name] if start <= row["loadedat"] < end]
            late_row = {
                **min(tables[name], key=lambda row: row["loadedat"]),
                "loadedat": start,
            }
            deliver(source_dir, name, [*rows, late_row])
        files_before = list_parquet_files(target)
        row_counts.append((result_df := job(spark, source_dir, target)).count())
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(target) - files_before
    )
    assert row_counts[1] > 30 * row_counts[0] and 0 < rows_written < row_counts[1] / 4
    assert_matches_sql(result_df, source_dir, sql_definition(job))


@pytest.mark.parametrize("job", TOPICS["Streams"])
def test_micro_batch_is_read_once_and_leaves_no_temp_files(
    spark, monkeypatch, tmp_path, job
):
    tables = make_edge_case_tables()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source_dir = write_sources(tmp_path / "in", tables)
    deliver(source_dir, "ticket_transactions", tables["ticket_transactions"])
    paths_before = set(checkpoint_dir.iterdir())
    rows_read = set()
    original_stop = StreamingQuery.stop

    def record_input_rows_and_stop(query):
        for progress in query.recentProgress:
            rows_read.update(source.numInputRows for source in progress.sources)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_input_rows_and_stop)
    job(spark, source_dir, tmp_path / "out", files_per_batch=1)
    assert any(rows_read) and rows_read <= {
        0,
        *(len(tables[name]) for name in INCREMENTAL_SOURCES),
    }
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_closed_ledger_months_are_immutable(spark, monkeypatch, tmp_path):
    def run_close(*transactions):
        rows = [
            {
                "transactionid": txn_id,
                "totalpaid": paid,
                "loadedat": datetime(2014, month, day),
            }
            for txn_id, paid, month, day in transactions
        ]
        deliver(tmp_path, "ticket_transactions", rows)
        ledger_df = close_sales_ledger(spark, tmp_path, tmp_path / "out")
        return sorted_rows(
            ledger_df.select("close_month", "transactionid", "entry", "amount")
        )

    january = run_close((1, 90, 1, 5), (1, 100, 1, 6), (2, 50, 1, 9), (2, 50, 1, 20))
    assert january == [
        (date(2014, 1, 1), 1, "sale", 100),
        (date(2014, 1, 1), 2, "sale", 50),
    ]
    # An update, a late version that is already superseded, and a late sale for a closed month.
    with stopped_at_commit(monkeypatch, 2):
        run_close((1, 70, 2, 1), (2, 60, 1, 10), (3, 30, 1, 2))
    february = [(1, "correction", 70), (1, "reversal", -100), (3, "sale", 30)]
    assert (
        run_close()
        == run_close()
        == january + [(date(2014, 2, 1), *entry) for entry in february]
    )


def test_readers_see_only_committed_batches_after_failure(
    spark, monkeypatch, awkward_dir, tmp_path
):
    with stopped_at_commit(monkeypatch, 2):
        upsert_ticket_versions(spark, awkward_dir, tmp_path / "out")
    first_batch_dir = write_sources(
        tmp_path / "in", loaded_before(make_edge_case_tables(), FIRST_CUTOFF)
    )
    stored_df = current_tickets_table(spark, tmp_path / "out").read()
    assert_matches_sql(
        stored_df, first_batch_dir, sql_definition(upsert_ticket_versions)
    )


def test_reload_fact_year_is_idempotent(spark, awkward_dir, tmp_path):
    def list_other_year_files():
        return {
            file
            for file in list_parquet_files(tmp_path)
            if "flight_year=2009" not in file.parts
        }

    first_run = sorted_rows(reload_fact_year(spark, awkward_dir, tmp_path))
    files_before = list_other_year_files()
    second_run = sorted_rows(reload_fact_year(spark, awkward_dir, tmp_path))
    assert any(added for *_, added in first_run)
    assert second_run == [(*totals, 0) for *totals, _ in first_run]
    assert files_before and list_other_year_files() == files_before


def test_inferred_members_are_append_only(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", make_edge_case_tables())
    target = tmp_path / "out"
    initial_rows = sorted_rows(infer_missing_passengers(spark, source_dir, target))
    written_files = list_parquet_files(target)
    assert (
        sorted_rows(infer_missing_passengers(spark, source_dir, target)) == initial_rows
    )

    deliver(source_dir, "ticket_transactions", [{"passid": -99}])
    final_rows = sorted_rows(infer_missing_passengers(spark, source_dir, target))
    assert final_rows == [(-99, None, "Unknown", True), *initial_rows]
    assert written_files < list_parquet_files(target)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", TOPICS["Streams"])
def test_streams_handle_out_of_order_rows_across_restarts(
    spark, monkeypatch, tmp_path, job
):
    tables = make_edge_case_tables()
    shuffled = {
        name: Random(5).sample(tables[name], len(tables[name]))
        for name in INCREMENTAL_SOURCES
    }
    first_batch = {name: rows[0::3] for name, rows in shuffled.items()}
    source_dir = write_sources(tmp_path / "in", tables | first_batch)
    target = tmp_path / "out"
    for name, rows in shuffled.items():
        deliver(source_dir, name, rows[1::3])
    with stopped_at_commit(monkeypatch, 2):
        job(spark, source_dir, target, files_per_batch=1)
    assert_matches_sql(job(spark, source_dir, target), source_dir, sql_definition(job))

    for name, rows in shuffled.items():
        deliver(source_dir, name, rows[2::3])
    assert_matches_sql(job(spark, source_dir, target), source_dir, sql_definition(job))


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for txn_id in (1, 2):
        deliver(tmp_path, "ticket_transactions", [{"transactionid": txn_id}])
        if txn_id == 2:
            os.utime(
                max(list_parquet_files(tmp_path / "ticket_transactions.parquet")),
                (1e9, 1e9),
            )
        assert stream_ticket_dedup(spark, tmp_path, tmp_path / "out").count() == txn_id


def test_late_purchase_merges_sessions_across_partitions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(versioned, "_target_rows", lambda row_count: 1)
    start_ts = datetime(2013, 12, 31, 23, 40)
    middle_ts = datetime(2014, 1, 1, 0, 10)
    end_ts = datetime(2014, 1, 1, 0, 40)

    def ingest_and_get_sessions(*timestamps):
        purchases = [{"passid": 1, "bookedat": ts, "totalpaid": 5} for ts in timestamps]
        deliver(tmp_path, "ticket_transactions", purchases)
        return sorted_rows(stream_booking_sessions(spark, tmp_path, tmp_path / "out"))

    week_timestamps = [
        datetime(2015, 1, 1) + timedelta(minutes=30 * step) for step in range(337)
    ]
    assert len(ingest_and_get_sessions(start_ts, end_ts, *week_timestamps[:-1])) == 3
    assert ingest_and_get_sessions(middle_ts, week_timestamps[-1]) == [
        (1, start_ts, end_ts, 3, 15),
        (1, week_timestamps[0], week_timestamps[-1], 337, 1685),
    ]
