"""Tests for build job outputs, idempotency and recovery from interrupted runs."""

from collections import Counter
from itertools import compress, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.plans import builds, layer
from starmart.plans.rebuild import rebuild_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.quality.audit import AUDIT_CHECKS, audit_sources
from starmart.quality.losses import ticket_loss_waterfall
from starmart.reports.catalog import REPORTS, reports_from_stored_facts, stored_report
from starmart.sources.schemas import SchemaError
from starmart.warehouse.rules import Level
from tests.compare import assert_same_rows, list_parquet_files, sorted_rows
from tests.made_up import make_edge_case_tables, deliver, worked_example, write_sources
from tests.plans import physical_plan


def change_source(source_dir, table, transform):
    (file,) = list_parquet_files(Path(source_dir, f"{table}.parquet"))
    pq.write_table(transform(pq.read_table(file)), file)


def table_names(directory):
    return sorted(path.name for path in directory.iterdir())


def run_interrupted_rebuild(spark, monkeypatch, source_dir, target, table):
    """Run a rebuild that fails while writing `table`, leaving a partially written file."""
    write_table = layer.write_table

    def write_or_fail(df, path, partition_by):
        if not path.endswith(table):
            return write_table(df, path, partition_by)
        Path(path).mkdir(parents=True)
        # Simulate a partially written file with dummy bytes.
        Path(path, "part-torn").write_bytes(b"PAR1 torn")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layer, "write_table", write_or_fail)
        rebuild_warehouse(spark, source_dir, target)


@pytest.fixture(scope="module")
def rebuilt(spark, awkward_dir, tmp_path_factory):
    target = tmp_path_factory.mktemp("warehouse")
    rebuild_warehouse(spark, awkward_dir, target)
    return target


def test_rebuild_writes_every_table(rebuilt):
    table_counts = {
        "audit": 16,
        "cleaned": 12,
        "dimensions": 19,
        "facts": 6,
        "reports": 16,
    }
    assert {
        stage: len(table_names(rebuilt / stage)) for stage in table_counts
    } == table_counts


@pytest.mark.parametrize("level", Level)
@pytest.mark.parametrize("report", REPORTS)
def test_written_reports_match_reports_run_on_sources(
    spark, awkward_dir, rebuilt, report, level
):
    actual = pq.read_table(rebuilt / "reports" / f"{report}_l{level:d}")
    expected = REPORTS[report](Warehouse.over(spark, awkward_dir), level)
    assert actual.num_rows
    assert_same_rows(sorted_rows(actual), sorted_rows(expected))


def test_stored_report_prunes_partitions_by_year(spark, rebuilt):
    report = stored_report(spark, rebuilt, "membership_trend")
    plan = physical_plan(report)
    assert "= 2009" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert sorted_rows(report) == sorted_rows(
        pq.read_table(rebuilt / "reports" / "membership_trend_l2")
    )


def test_reports_from_stored_facts_match_reports_run_on_sources(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reports_df = reports_from_stored_facts(spark, awkward_dir, tmp_path)
    assert all(str(tmp_path) in file for file in reports_df.inputFiles())
    assert {
        len(list_parquet_files(year_dir))
        for year_dir in tmp_path.glob("facts/*/*_year=*")
    } == {1}

    countries = Counter(
        airport["country"] for airport in make_edge_case_tables()["airports"]
    )
    top_foreign_country = min(
        countries.keys() - {"Australia", None},
        key=lambda name: (-countries[name], name),
    )
    custom_options = {1: [top_foreign_country], 2: [2009, "M1"], 5: [2014, "M2"]}
    requests = [("default", report_number, []) for report_number in range(1, 9)]
    requests += [
        ("other", report_number, options)
        for report_number, options in custom_options.items()
    ]
    warehouse = Warehouse.over(spark, awkward_dir)
    expected = []
    for (request, report_number, options), level in product(requests, Level):
        report = list(REPORTS.values())[report_number - 1](warehouse, level, *options)
        text_mask = [dtype == "string" for _, dtype in report.dtypes]
        for row in sorted_rows(report):
            texts = [*compress(row, text_mask), *[None] * 4]
            numbers = [
                cell and float(cell)
                for cell, is_text in zip(row, text_mask)
                if not is_text
            ]
            expected.append(
                (request, report_number, level, *texts[:4], *[*numbers, None, None][:3])
            )
    assert_same_rows(sorted_rows(reports_df), expected)


def test_stored_report_accepts_only_supported_parameters(spark, awkward_dir, rebuilt):
    options = {"year": 2009, "membership_type": "M1"}
    expected = REPORTS["new_members"](
        Warehouse.over(spark, awkward_dir), Level.AGGREGATED, **options
    )
    assert (
        sorted_rows(stored_report(spark, rebuilt, "new_members", **options))
        == sorted_rows(expected)
        != []
    )
    with pytest.raises(ValueError, match="city_rank takes no year"):
        stored_report(spark, rebuilt, "city_rank", year=2012)


def test_empty_fact_table_can_be_read_back(spark, empty_dir, tmp_path):
    builds.aggregated_membership_star(spark, empty_dir, tmp_path)
    assert stored_report(spark, tmp_path, "new_members").isEmpty()


def test_rebuild_resumes_after_failure_and_overwrites_after_success(
    spark, monkeypatch, example_dir, tmp_path
):
    run_interrupted_rebuild(
        spark, monkeypatch, example_dir, tmp_path, "facts/transaction_l0"
    )
    completed_files = list_parquet_files(tmp_path)
    assert not (tmp_path / "reports").exists()
    with pytest.raises(FileNotFoundError):
        stored_report(spark, tmp_path, "transaction_cube", Level.DETAILED)

    resumed = sorted_rows(rebuild_warehouse(spark, example_dir, tmp_path))
    assert completed_files < list_parquet_files(tmp_path)
    assert ("transaction", 0, 4, 5, 750) in resumed

    assert sorted_rows(rebuild_warehouse(spark, example_dir, tmp_path)) == resumed
    assert not completed_files & list_parquet_files(tmp_path)


def test_rebuild_does_not_resume_when_sources_change(spark, monkeypatch, tmp_path):
    source_dir = write_sources(tmp_path / "in", worked_example())
    target = tmp_path / "out"
    run_interrupted_rebuild(spark, monkeypatch, source_dir, target, "cleaned/routes")
    deliver(source_dir, "passengers", [{"passid": 6, "age": -6}])
    run_interrupted_rebuild(spark, monkeypatch, source_dir, target, "dimensions/route")
    assert pq.read_table(target / "audit" / "negative_age").num_rows == 2


def test_schema_mismatch_fails_rebuild_before_any_write(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", worked_example())
    change_source(
        source_dir,
        "flights",
        lambda flights: flights.drop(["routeid", "fare"]).append_column(
            "fare", [["1"] * 3]
        ),
    )
    with pytest.raises(
        SchemaError, match="flights: routeid is missing; fare is string"
    ):
        rebuild_warehouse(spark, source_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cleaning_preserves_undeclared_columns_and_is_idempotent(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", worked_example())
    target = tmp_path / "out"
    change_source(
        source_dir,
        "promotion",
        lambda table: table.append_column("note", pa.array(["x"])),
    )
    source_bytes = {
        file: file.read_bytes() for file in list_parquet_files(tmp_path / "in")
    }

    first_result = sorted_rows(builds.clean_sources(spark, source_dir, target))
    assert sorted_rows(builds.clean_sources(spark, source_dir, target)) == first_result
    promotions = pq.read_table(
        target / "cleaned" / "promotion", columns=["promotionid", "note"]
    )
    assert sorted_rows(promotions) == [("P1", "x"), ("P6", None)]
    assert source_bytes == {
        file: file.read_bytes() for file in list_parquet_files(tmp_path / "in")
    }


def test_audit_counts_match_written_rows(spark, awkward_dir, tmp_path):
    reported_counts = dict(sorted_rows(audit_sources(spark, awkward_dir, tmp_path)))
    written_counts = {
        check: pq.read_table(tmp_path / "audit" / check).num_rows
        for check in AUDIT_CHECKS
    }
    assert reported_counts == written_counts


def test_star_schema_build_writes_and_overwrites_dimensions(
    spark, awkward_dir, example_dir, tmp_path
):
    builds.detailed_ticket_star(spark, awkward_dir, tmp_path)
    assert builds.detailed_ticket_star(spark, example_dir, tmp_path).count() == 4
    assert table_names(tmp_path / "dimensions") == sorted(
        builds.STAR_DIMENSIONS["transaction_l0"]
    )
    assert pq.read_table(tmp_path / "dimensions" / "passenger").num_rows == 4


def test_dropped_tickets_are_quarantined_with_reason(spark, example_dir, tmp_path):
    ticket_loss_waterfall(spark, example_dir, tmp_path)
    quarantined = pq.read_table(
        tmp_path / "quarantine/lost_tickets", columns=["transactionid", "outcome"]
    )
    assert sorted_rows(quarantined) == [(6, "negative_fare"), (7, "negative_age")]
