"""Upserts that maintain the current version of each ticket across duplicate and amended sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starmart.incremental.loads import FIRST_CUTOFF, iter_pending_loads
from starmart.operators.frames import alias_columns
from starmart.operators.sieve import split_by_duplicates
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.versioned import VersionedTable

_SCHEMA = """
    transactionid bigint, flightid bigint, passid bigint, totalpaid decimal(18,2),
    bookedat timestamp_ntz, loadedat timestamp_ntz, first_loadedat timestamp_ntz, deliveries bigint
"""
# The current version is the record that sorts highest on these columns, compared in this order.
PRECEDENCE_COLUMNS = ["loadedat", "totalpaid", "flightid", "passid", "bookedat"]


def current_tickets_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the current tickets table, which has one row per `transactionid`."""
    return VersionedTable(
        spark, f"{target_dir}/current/tickets", _SCHEMA, "transactionid"
    )


def upsert_tickets(
    table: VersionedTable, version: int, transactions: DataFrame
) -> None:
    """Upsert one batch. The highest-precedence record replaces the entire row, including nulls."""
    deliveries = transactions.select(
        "transactionid",
        *PRECEDENCE_COLUMNS,
        *alias_columns(first_loadedat=col("loadedat"), deliveries=lit(1)),
    )
    table.make_room(deliveries)
    table.merge(version, deliveries, _merge_deliveries)


def _merge_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    versions = stored.unionByName(deliveries)
    return split_by_duplicates(
        versions, "transactionid", lambda df: df, _deduplicate_versions
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    audit_aggs = {
        "first_loadedat": F.min("first_loadedat"),
        "deliveries": F.sum("deliveries"),
    }
    return (
        versions.groupBy("transactionid")
        .agg(*alias_columns(current=F.max(struct(*PRECEDENCE_COLUMNS)), **audit_aggs))
        .select("transactionid", "current.*", *audit_aggs)
    )


def upsert_ticket_versions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_cut: datetime = FIRST_CUTOFF,
    period: str = "year",
) -> DataFrame:
    """Upsert all pending batches into the current tickets table and return it."""
    table = current_tickets_table(spark, resolve_output_folder(spark, target_dir))
    for batch in iter_pending_loads(
        spark, source_dir, "ticket_transactions", table, first_cut, period
    ):
        upsert_tickets(table, batch.version, batch.rows)
    return table.read()
