"""Sessionize each passenger's purchases by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from starmart.functions.dates import time_bucket
from starmart.functions.numbers import coalesce_zero
from starmart.operators.frames import alias_columns
from starmart.operators.intervals import merge_intervals
from starmart.sources.tables import stream_source
from starmart.storage.scratch import resolve_output_folder, scratch_space
from starmart.storage.versioned import VersionedTable
from starmart.streaming.runner import process_available_batches

_SESSIONS_SCHEMA = """
    passid bigint, session_start timestamp_ntz, session_end timestamp_ntz, tickets bigint,
    total_paid decimal(38,2)
"""

# Sessions are keyed by duration class (the number of digits in the duration in minutes), then by
# start minute. This bounds the lookback from a purchase within each class.
_FEWEST_DIGITS = 3
_MOST_DIGITS = 10
_KEYS_PER_CLASS = 10**11
_START_MINUTE_EXPR = (
    "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01 00:00', session_start)"
)
_DURATION_DIGITS_EXPR = (
    "length(string(timestampdiff(MINUTE, session_start, session_end)))"
)
_PARTITION_KEY_EXPR = f"greatest({_DURATION_DIGITS_EXPR}, {_FEWEST_DIGITS}) * {_KEYS_PER_CLASS} + {_START_MINUTE_EXPR}"


def merge_sessions(
    table: VersionedTable, version: int, transactions: DataFrame, session_gap: timedelta
) -> None:
    """Merge one batch into the stored sessions. A late purchase may combine existing sessions.

    Only partitions that may contain a session within `session_gap` of a purchase are rewritten.
    """
    booked_at = col("bookedat")
    purchases = transactions.dropna(subset=["passid", "bookedat"]).select(
        "passid",
        *alias_columns(session_start=booked_at, session_end=booked_at, tickets=lit(1)),
        coalesce_zero("totalpaid").alias("total_paid"),
    )
    with scratch_space(transactions.sparkSession) as scratch:
        purchases = scratch.store(purchases, "purchases")
        candidate_partitions = _find_candidate_partitions(table, purchases, session_gap)
        sessions = merge_intervals(
            table.read(candidate_partitions).unionByName(purchases),
            ["passid"],
            "session_start",
            "session_end",
            gap=lit(session_gap),
            sums=["tickets", "total_paid"],
            slot=time_bucket(col("session_start"), session_gap),
        )
        table.commit(version, sessions, replacing=candidate_partitions)


def _find_candidate_partitions(
    table: VersionedTable, purchases: DataFrame, session_gap: timedelta
) -> list[int]:
    duration_classes = explode(sequence(lit(_FEWEST_DIGITS), lit(_MOST_DIGITS))).alias(
        "digits"
    )
    purchase_minutes = purchases.select(
        expr(_START_MINUTE_EXPR).alias("minute")
    ).distinct()
    lookups = purchase_minutes.select("minute", duration_classes)
    key = col("digits") * _KEYS_PER_CLASS + col("minute")
    max_duration = F.pow(10, "digits").cast("long")
    margin_minutes = session_gap // timedelta(minutes=1) + 1
    return table.partitions_between(
        lookups, key - max_duration - margin_minutes, key + margin_minutes
    )


def stream_booking_sessions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of each passenger's booking sessions, including open sessions."""
    folder = f"{resolve_output_folder(spark, target_dir)}/streams/booking_sessions"
    sessions = VersionedTable(
        spark, f"{folder}/sessions", _SESSIONS_SCHEMA, _PARTITION_KEY_EXPR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_sessions(sessions, batch_id, batch_df, timedelta(minutes=pause_minutes))

    process_available_batches(
        stream_source(spark, source_dir, "ticket_transactions", files_per_batch),
        process_batch,
        folder,
    )
    return sessions.read()
