"""Standard source audit: sixteen data quality checks, each returning the raw rows that fail it."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import row_counts
from starmart.operators.quality import find_duplicate_groups, find_orphans
from starmart.plans.layer import Layer
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import resolve_output_folder
from starmart.warehouse import cleaning

AuditCheck = Callable[[Mapping[str, DataFrame]], DataFrame]


def _make_row_check(table: str, condition: str, *columns: str) -> AuditCheck:
    return lambda raw: raw[table].filter(condition).select(*columns or "*")


def _make_orphan_check(
    child: str, foreign_key: str, parent: str, parent_key: str
) -> AuditCheck:
    return lambda raw: find_orphans(raw[child], foreign_key, raw[parent], parent_key)


def _find_duplicate_airports(raw: Mapping[str, DataFrame]) -> DataFrame:
    match_keys = ["name", "longitude", "latitude", "city", "country"]
    return find_duplicate_groups(raw["airports"], match_keys, counted="icao")


AUDIT_CHECKS: dict[str, AuditCheck] = {
    "wake_category": _make_row_check(
        "aircrafts", cleaning.BAD_WAKE_CATEGORY, "iatacode", "wakecategory"
    ),
    "aircraft_model": _make_row_check("aircrafts", "model IS NULL"),
    "negative_fare": _make_row_check("flights", cleaning.NEGATIVE_FARE),
    "orphan_flights": _make_orphan_check(
        "flights", "aircraftid", "aircrafts", "iatacode"
    ),
    "orphan_transactions": _make_orphan_check(
        "ticket_transactions", "flightid", "flights", "flightid"
    ),
    "negative_age": _make_row_check("passengers", cleaning.NEGATIVE_AGE),
    "negative_distance": _make_row_check("routes", "distance < 0"),
    "negative_airline_id": _make_row_check("airlines", cleaning.NEGATIVE_AIRLINE_ID),
    "unknown_country": _make_row_check("airlines", "country = 'Unknown'"),
    "duplicate_airports": _find_duplicate_airports,
    # A known duplicate airport.
    "airport_by_name": _make_row_check("airports", "name = 'Goroka'"),
    "airline_iata": _make_row_check("airlines", "iatacode IS NULL"),
    "airline_icao": _make_row_check("airlines", "icao IS NULL"),
    "airline_callsign": _make_row_check("airlines", "callsign IS NULL"),
    "airport_iata": _make_row_check("airports", "iata_faacode IS NULL"),
    "airport_icao": _make_row_check("airports", "icao IS NULL"),
}


def build_audit_findings(warehouse: Warehouse) -> Layer:
    """Return the failing rows of every audit check, keyed by check name."""
    return Layer(
        warehouse.spark, AUDIT_CHECKS, lambda name: AUDIT_CHECKS[name](warehouse.raw)
    )


def audit_sources(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each check's failing rows under `audit/` and return their counts."""
    findings = build_audit_findings(Warehouse.over(spark, source_dir, checked=True))
    findings.store_all(f"{resolve_output_folder(spark, target_dir)}/audit")
    return row_counts(findings, "probe", "findings")


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw transactions that reference an unknown flight."""
    return build_audit_findings(Warehouse.over(spark, source_dir))[
        "orphan_transactions"
    ]


def orphan_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw flights with an unknown aircraft type; empty if any aircraft has a null code."""
    return build_audit_findings(Warehouse.over(spark, source_dir))["orphan_flights"]


def duplicate_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate airports with the same name, coordinates, city and country."""
    return build_audit_findings(Warehouse.over(spark, source_dir))["duplicate_airports"]
