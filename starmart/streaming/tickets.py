"""Validate and deduplicate the ticket stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from starmart.functions.dates import month_start
from starmart.functions.numbers import sum_or_zero
from starmart.operators.frames import alias_columns
from starmart.sources.tables import read_source, stream_source
from starmart.storage.scratch import resolve_output_folder, scratch_space
from starmart.storage.versioned import VersionedTable
from starmart.streaming.runner import process_available_batches
from starmart.warehouse.cleaning import NEGATIVE_FARE

ACCEPTED = "accepted"

_SALE_SCHEMA = """
    transactionid bigint, flightid bigint, passid bigint, totalpaid decimal(18,2),
    bookedat timestamp_ntz
"""
_DELIVERY_SCHEMA = f"{_SALE_SCHEMA}, loadedat timestamp_ntz"


def validate_tickets(transactions: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the `outcome`: 'unknown_flight', 'negative_fare' or 'accepted'. Nulls are accepted."""
    fare_outcome = when(expr(NEGATIVE_FARE), "negative_fare").otherwise(ACCEPTED)
    unmatched_outcome = when(col("flightid").isNull(), ACCEPTED).otherwise(
        "unknown_flight"
    )
    return transactions.join(
        flights.select("flightid", fare_outcome.alias("verdict")), "flightid", "left"
    ).select(
        *transactions.columns, coalesce("verdict", unmatched_outcome).alias("outcome")
    )


def stream_ticket_cleaning(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route tickets to the cleaned or quarantine table; return totals by load month and outcome."""
    folder = f"{resolve_output_folder(spark, target_dir)}/streams/ticket_cleaning"
    cleaned = VersionedTable(spark, f"{folder}/cleaned", _DELIVERY_SCHEMA)
    quarantine = VersionedTable(
        spark, f"{folder}/quarantine", f"{_DELIVERY_SCHEMA}, outcome string"
    )
    flights = read_source(spark, source_dir, "flights")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark) as scratch:
            validated_df = scratch.store(
                validate_tickets(batch_df, flights), "validated"
            )
            cleaned.commit(batch_id, validated_df.filter(col("outcome") == ACCEPTED))
            quarantine.commit(batch_id, validated_df.filter(col("outcome") != ACCEPTED))

    process_available_batches(
        stream_source(spark, source_dir, "ticket_transactions", files_per_batch),
        process_batch,
        folder,
    )
    all_tickets = (
        cleaned.read()
        .withColumn("outcome", lit(ACCEPTED))
        .unionByName(quarantine.read())
    )
    return all_tickets.groupBy(
        month_start(col("loadedat")).alias("load_month"), "outcome"
    ).agg(*alias_columns(tickets=count("*"), total_paid=sum_or_zero("totalpaid")))


def stream_ticket_dedup(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate sales, however late duplicates arrive. An amended sale is stored as a new row."""
    folder = f"{resolve_output_folder(spark, target_dir)}/streams/ticket_dedup"
    sales = VersionedTable(spark, f"{folder}/sales", _SALE_SCHEMA, "transactionid")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark) as scratch:
            sales.commit(
                batch_id,
                sales.unseen(scratch.store(batch_df.drop("loadedat"), "batch")),
            )

    process_available_batches(
        stream_source(spark, source_dir, "ticket_transactions", files_per_batch),
        process_batch,
        folder,
    )
    return sales.read()
